"""Search results against scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from cabflow.llm import ranked_search
from made_up import ODD_TEXTS, documents, prose

ITEMS = "item_id long, text string, score string"  # a column with the name of a result


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, top=10):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_words = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    found = []
    for item, text in items:
        scored = []
        for i, bag in bags:
            m = 100 - 75 + 75 * bag.total() * n_docs // max(1, n_words)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in terms(text))
            if score > 0:
                scored.append((-score, i is None, i))
        found += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("block_terms, cells", [(1 << 20, 1 << 20), (20, 60)])
def test_equals_scoring_everything(spark, monkeypatch, block_terms, cells):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    copy = prose(60, 77, 40)
    texts = [*ODD_TEXTS, *[prose(5 + i % 90, i, 40) for i in range(150)], *[copy] * 25, *[copy.upper() + " other words here"] * 12]
    docs = documents(spark, texts).union(documents(spark, [copy, copy])).repartition(6)
    rows = [*enumerate(texts), (0, copy), (1, copy)]
    items = [(1, copy), (2, prose(9, 5, 40)), (3, "TIE tie, x?"), (4, None), (5, ""), (None, prose(4, 6, 40)), (2, "w1a w1a"), (6, "É é 你好"), (7, "absent")]
    found = ranked_search.search(docs, spark.createDataFrame([(*i, "x") for i in items], ITEMS))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(rows, items)


@pytest.mark.parametrize("texts, items", [([], [(1, "a")]), (["a"], []), ([None], [(1, "a")]), (["a"], [(1, None)])])
def test_nothing_to_find(spark, texts, items):
    rows = spark.createDataFrame([(*i, "x") for i in items], ITEMS)
    assert ranked_search.search(documents(spark, texts), rows).collect() == []
