"""Removed words against comparing all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from cabflow.llm import common, substring_dedup
from cabflow.llm.substring_dedup import drop_repeats, remove_repeats
from made_up import ODD_TEXTS, documents, prose


def plain(texts, window):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(words[i:i + window]) for words in split for i in range(len(words) - window + 1))
    result = []
    for words in split:
        gone = {j for i in range(len(words) - window + 1) if seen[tuple(words[i:i + window])] > 1 for j in range(i, i + window)}
        result.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return result


@pytest.mark.parametrize("window", [35, 8, 1])
def test_equals_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(common.byte_blocks, "__defaults__", (300,))
    monkeypatch.setattr(substring_dedup, "GATHERED", 500)
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 5000)
    rng = random.Random(window)
    passages = [prose(n, n) for n in (34, 35, 36, 60, 7, 8, 9)]
    texts = [" ".join([prose(rng.randrange(90), 100 + i), rng.choice(passages), prose(rng.randrange(9), 200 + i), rng.choice(passages)])
             for i in range(60)]
    texts += [*ODD_TEXTS, prose(400, 1), prose(400, 1), prose(90, 2) + "\n\n" + prose(90, 2), prose(10_000, 7, 10**6), "A " * 80]
    found = sorted(remove_repeats(documents(spark, texts).repartition(5), window=window).collect())
    assert [(r["n_words"], r["n_removed"], r["kept"]) for r in found] == plain(texts, window)


def test_texts_without_repeats_keep_their_layout(spark):
    passage = prose(50, 3)
    docs = documents(spark, ["a\n\nb", passage + " end", "start " + passage, None]).withColumnRenamed("lang", "kept")
    found = drop_repeats(docs)
    assert found.schema == docs.schema
    assert sorted(tuple(r) for r in found.collect()) == [(0, "a\n\nb", "en", 4), (1, "end", "en", 3), (2, "start", "en", 5), (3, None, "en", None)]


def test_no_documents(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
