"""The byte model against a direct reading of its definition, and against word frequencies on held-out texts."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from math import isclose, log10
from string import ascii_letters, digits

import numpy as np
import pytest

from cabflow.llm import ppm_scoring
from cabflow.llm.ppm_scoring import byte_scores, gram_scores, grams, in_blocks, pieces, score_documents
from made_up import ODD_TEXTS, documents, prose

ORDER = 3


def plain_counts(texts):
    counts = defaultdict(Counter)
    for text in texts:
        data = b"\xff" * ORDER + (text or "").encode() + b"\xff"
        for i in range(ORDER, len(data)):
            for n in range(ORDER + 1):
                counts[data[i - n:i]][data[i]] += 1
    return counts


def plain_probability(counts, context: bytes, symbol: int) -> float:
    probability, excluded = 1.0, set()
    for n in range(ORDER, -1, -1):
        known = {s: c for s, c in counts.get(context[ORDER - n:], {}).items() if s not in excluded}
        if not known:
            continue
        total = sum(known.values()) + len(known)
        if symbol in known:
            return probability * known[symbol] / total
        probability *= len(known) / total
        excluded |= set(known)
    return probability / (256 - len(excluded))


def by_definition(counts, text) -> float:
    data = b"\xff" * ORDER + (text or "").encode() + b"\xff"
    return sum(log10(plain_probability(counts, data[i - ORDER:i], data[i])) for i in range(ORDER, len(data)))


def scores(spark, learned, others, shard_grams):
    """The score of each text, learned ones first, with blocks of one batch."""
    rows = [(i, text, i < len(learned)) for i, text in enumerate([*learned, *others])]
    texts = in_blocks(spark.createDataFrame(rows, "row long, text string, learned boolean"), 1)
    return [r["score"] for r in sorted(byte_scores(texts, ORDER, shard_grams).collect())]


@pytest.mark.parametrize("texts", [["abracadabra", "abc", None, "café bar"], []])
def test_probabilities_follow_the_definition(spark, texts):
    others = ["abracadabra", "", "xyz", "cab bar é", *texts]
    counts = plain_counts(texts)
    for text, score in zip([*texts, *others], scores(spark, texts, others, 5), strict=True):
        assert isclose(score, by_definition(counts, text), abs_tol=1e-9)


def test_texts_longer_than_a_piece(monkeypatch):
    text = "abracadabra, café bar".encode()
    whole = grams(next(pieces([text], ORDER)), ORDER)[0]
    monkeypatch.setattr(ppm_scoring, "PIECE_BYTES", 7)
    cut = []
    for group in pieces([text], ORDER):
        packed, starts, ends = grams(group, ORDER)
        cut += [packed[a:b] for a, b in zip(starts, ends, strict=True)]
    assert np.concatenate(cut).tolist() == whole.tolist()


@pytest.mark.parametrize("shard_grams", [20, 1 << 16])
def test_probabilities_add_up_to_one_in_any_number_of_shards(spark, shard_grams):
    counts = plain_counts([prose(400, 1), prose(300, 2)])
    seen = {int.from_bytes(c + bytes([s]), "big"): n for c, after in counts.items() if len(c) == ORDER for s, n in after.items()}
    contexts = (b"w1a", b" w2", b"zzz", b"\xff\xff\xff")
    asked = [[int.from_bytes(context + bytes([s]), "big") for s in range(256)] for context in contexts]
    counted = spark.createDataFrame(list((dict.fromkeys(sum(asked, []), 0) | seen).items()), "gram long, n long")
    found = {r["gram"]: r["log"] for r in gram_scores(counted, ORDER, shard_grams).collect()}
    assert len(found) == counted.count()
    for own in asked:
        assert isclose(sum(10 ** found[g] for g in own), 1, rel_tol=1e-9)


def test_no_context_is_left_out_of_a_large_corpus(spark):
    """More than a million distinct sequences, most of them seen once: all count."""
    rng = random.Random(1)
    texts = ["".join(rng.choices(ascii_letters + digits, k=300_000)) for _ in range(6)]
    texts += [text[1000:1400] for text in texts]
    counts = plain_counts(t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 10)
    for row in score_documents(documents(spark, texts), order=ORDER).where("doc_id > 5").collect():
        assert isclose(row["score"], by_definition(counts, texts[row["doc_id"]]), rel_tol=1e-9)


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(ppm_scoring, "HEAD_WORDS", 20)
    sentences = [prose(12, s) for s in range(8)]
    texts = [*ODD_TEXTS, *[" ".join(sentences[(i * j) % 8] for j in range(1, 9)) for i in range(60)]]
    found = {r["doc_id"]: r for r in score_documents(documents(spark, texts)).collect()}
    assert sorted(found) == list(range(len(texts)))
    tokens = [[w.lower() for w in (t or "").encode().split()] + [None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = Counter(w for words, h in zip(tokens, held, strict=True) for w in words if not h)
    total, base = counts.total(), 0
    for i, words in enumerate(tokens):
        wanted = sum(log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        row = found[i]
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held[i], len(words), total)
        assert row["n_known"] == sum(counts[w] > 0 for w in words)
        assert isclose(row["base_score"], wanted, rel_tol=1e-9)
        base += held[i] * wanted
    assert sum(r["score"] for r in found.values() if r["held_out"]) > base


def test_repeated_rows_and_rows_without_an_id(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (None, None)], "doc_id long, text string")
    found = score_documents(docs).collect()
    assert sorted(r["n_tokens"] for r in found) == [1, 2, 3, 3]
    assert score_documents(docs.limit(0)).count() == 0
