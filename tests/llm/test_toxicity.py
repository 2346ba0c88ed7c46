"""Held-out accuracy of the toxicity reader, its gradient, and odd rows. All insults are invented words."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabflow.llm import gated_reader, toxicity
from cabflow.llm.gated_reader import GatedReader, WindowedTexts
from made_up import ODD_TEXTS, documents, prose


def insulting(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    words = prose(n_words, seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), "grumbol" + rng.choice(["", "a", "est", "ig"]) + rng.choice(["", "!", ","]))
    return " ".join(words)


@pytest.mark.parametrize("stride, n_windows", [(1, [1, 17, 18, 193]), (4, [1, 5, 6, 49])])
def test_windows_cover_all_words_and_overlap(stride, n_windows):
    texts = [b"", prose(24, 1).encode(), prose(25, 2).encode(), prose(200, 3).encode()]
    found = WindowedTexts(texts, stride)
    assert np.diff(found.first_window).tolist() == n_windows
    for i, text in enumerate(texts):
        own = found.windows[found.first_window[i]:found.first_window[i + 1]]
        assert len({w for w in own.ravel().tolist() if w != found.n_words}) == len(set(text.split()))


def test_score_is_that_of_the_worst_of_all_windows():
    reader, texts = GatedReader(5), [prose(n, n).encode() for n in (3, 12, 13, 70)]
    for text, score in zip(texts, reader.scores(texts), strict=True):
        words = text.split()
        windows = [b" ".join(words[i:i + gated_reader.WINDOW]) for i in range(max(1, len(words) - gated_reader.WINDOW + 1))]
        assert score == pytest.approx(max(reader.scores([w])[0] for w in windows), abs=1e-6)


def test_gradient_matches_finite_differences():
    texts = WindowedTexts([prose(gated_reader.WINDOW, s).encode() for s in range(6)])
    labels = np.array([0, 1, 0, 1, 1, 0])
    reader, seen = GatedReader(3), {}
    reader._step = lambda gradients, rate: seen.update(gradients)
    reader.weights = {k: v.astype(np.float64) for k, v in reader.weights.items()}

    def loss():
        logits = reader.window_logits(texts).astype(np.float64)
        return float(np.mean(np.log1p(np.exp(logits)) - labels * logits))

    reader.learn(texts, np.arange(6), labels, 0)
    for name, (rows, slope) in seen.items():
        place = tuple(0 for _ in np.shape(slope))
        weights, first = reader.weights[name], 0 if isinstance(rows, slice) else int(rows[0])
        at = (first, *place[1:])
        before, step = weights[at], 0.02
        weights[at] = before + step
        up = loss()
        weights[at] = before - step
        down = loss()
        weights[at] = before
        assert (up - down) / (2 * step) == pytest.approx(float(slope[place]), rel=0.05, abs=2e-5), name


def test_unseen_documents_are_judged_right(spark):
    texts = [insulting(20 + i, i) if i % 2 else prose(20 + i, i) for i in range(480)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(480)] + [(500, None), (501, 1), (None, 1)], "doc_id long, toxic int")
    scored = toxicity.add_scores(docs, toxicity.fit(docs, labels)).select("*", toxicity.is_held_out(F.col("doc_id")).alias("unseen")).collect()
    right = [(r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in scored if r["unseen"]]
    assert len(right) > 60 and sum(right) >= 0.95 * len(right)
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.schema == docs.schema and 220 <= kept.count() <= 260


@pytest.mark.parametrize("n_short", [60, 0])
def test_long_texts_do_not_shrink_the_sample(spark, monkeypatch, n_short):
    monkeypatch.setattr(toxicity, "TRAINING_DOCUMENTS", 10)
    monkeypatch.setattr(toxicity, "TRAINING_BYTES", 100)
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: (texts, labels.tolist()))
    docs = documents(spark, ["short" if i < n_short else "long " * 50 for i in range(300)])
    texts, labels = toxicity.fit(docs, spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int"))
    assert sorted(labels) == [0] * 10 + [1] * 10
    assert all(t == b"short" if n_short else len(t) == 100 and t in b"long " * 50 for t in texts)
    assert n_short or len(set(texts)) > 1  # not only beginnings


def test_long_texts_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(toxicity.common.byte_blocks, "__defaults__", (200,))
    docs = documents(spark, [*ODD_TEXTS, prose(3000, 1)])
    scores = [r["score"] for r in sorted(toxicity.add_scores(docs.withColumnRenamed("lang", "score"), GatedReader(), "text").collect())]
    assert len(scores) == len(ODD_TEXTS) + 1 and all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1] == scores[2] and scores[-2] == scores[-3]


def test_without_labels_all_score_alike(spark):
    docs = documents(spark, ["a b", "c", None])
    reader = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert len(set(reader.scores([b"a b", b"c", b""]).round(6))) == 1
    assert gated_reader.train([b"x"], [1]).scores([b"x"])[0] > 0.5
