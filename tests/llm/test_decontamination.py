"""Benchmark hits against comparing all spans."""

from __future__ import annotations

import random
import re

import pytest

from cabflow.llm import decontamination
from cabflow.llm.decontamination import drop_contaminated, find_passages
from made_up import ODD_TEXTS, documents, prose

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split(text):
    return re.findall(WORD, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items):
    words, hit, named = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        size = min(13, len(item))
        spans = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in spans:
                hit |= set(range(i, i + size))
                named.add(str(item_id))
    return len(words), len(hit), sorted(named), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_equals_brute_force(spark, monkeypatch, broadcast):
    monkeypatch.setattr(decontamination, "SEGMENT_WORDS", 50)
    monkeypatch.setattr(decontamination, "BROADCAST_FINGERPRINTS", broadcast)
    rng = random.Random(4)
    items = [(i, prose(n, 50 + i)) for i, n in enumerate((40, 13, 14, 12, 5, 1, 60))]
    items += [(7, None), (8, "  "), (9, items[0][1]), (10, "a a a a a a a a a a a a a a a"), (10, "É tude, W1a!")]
    texts = [*ODD_TEXTS, "a " * 40, "É tude w1A", "é tude w1a", prose(20_000, 1, 10**6)]
    for i in range(40):
        words = (items[rng.choice([0, 1, 2, 3, 4, 6])][1]).split()
        start = rng.randrange(len(words))
        part = ", ".join(words[start:start + rng.randrange(5, 30)]).upper() if i % 2 else " ".join(words)
        texts.append(f"{prose(rng.randrange(300), 300 + i)} {part} {prose(rng.randrange(60), 400 + i)}")
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = sorted(find_passages(documents(spark, texts), benchmark).drop("key1", "key2").collect())
    assert [tuple(r)[1:] for r in found] == [plain(t, items) for t in texts]


def test_clean_documents_stay(spark):
    item = prose(30, 1)
    docs = documents(spark, [item, prose(100, 2), None, item])
    benchmark = spark.createDataFrame([(1, item)], "item_id int, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert find_passages(docs.limit(0), benchmark).count() == 0
