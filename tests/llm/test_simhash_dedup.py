"""Fingerprints, trees and components against brute force."""

from __future__ import annotations
import random

import pytest
from xxhash import xxh64_intdigest

from cabflow.llm import common, simhash_dedup
from cabflow.llm.simhash_dedup import BKTree, near_duplicates, shard_links, simhash
from made_up import ODD_TEXTS, documents, prose


def plain_simhash(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: dict[int, int], radius: int) -> dict[int, int]:
    """Smallest reachable key of each key, by comparing all pairs."""
    found = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= radius and found[a] > found[b]:
                    found[a], changed = found[b], True
    return found


def test_tree_finds_all_within_the_radius():
    rng = random.Random(1)
    values = [rng.getrandbits(10) for _ in range(300)]
    tree = BKTree()
    for v in values:
        tree.add(v)
    for wanted in range(0, 1024, 37):
        assert sorted(tree.within(wanted, 2)) == [i for i, v in enumerate(values) if (v ^ wanted).bit_count() <= 2]


def test_links_are_few_but_connect_everything():
    links = shard_links([0, 1, 3, 7, 15, 3 << 20], 1)
    assert sorted(links) == [(0, 1), (1, 2), (2, 3), (3, 4)]


def test_fingerprint_matches_the_plain_one_also_across_blocks(monkeypatch):
    texts = [*ODD_TEXTS, prose(500, 1), "A B c  d\u000be"]
    monkeypatch.setattr(common.byte_blocks, "__defaults__", (40,))
    assert [simhash((t or "").encode()) for t in texts] == [plain_simhash(t) for t in texts]


def test_components_equal_brute_force(spark):
    base = prose(300, 3)
    edited = [base.replace(" w1", " v1", i) for i in range(6)]
    texts = [*ODD_TEXTS, base, base, *edited, *[prose(200, s) for s in range(5)]]
    docs = documents(spark, texts).union(documents(spark, [base, base]))
    found = near_duplicates(docs).collect()
    assert len(found) == len(texts) + 2
    prints = {i: plain_simhash(t) for i, t in enumerate(texts)}
    prints_of_rows = [(r["doc_id"], r["fingerprint"] & (1 << 64) - 1) for r in found]
    assert all(p in (prints[i], plain_simhash(base)) for i, p in prints_of_rows)
    only_once = near_duplicates(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in only_once} == components(prints, 2)


def test_one_document_of_each_group_stays(spark):
    texts = [prose(80, 1), prose(80, 1), None, "", prose(80, 2)]
    kept = simhash_dedup.drop_near_duplicates(documents(spark, texts))
    assert kept.columns == documents(spark, texts).columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 4]


def test_repeated_rows_and_rows_without_id_leave_one(spark):
    text, other = prose(80, 1), prose(80, 2)
    rows = [(5, text), (5, text), (None, other), (None, other), (5, prose(80, 3)), (None, text), (7, prose(80, 4))]
    kept = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows, "row long, text string"), "row")
    assert kept.columns == ["row", "text"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2], rows[4], rows[6]], key=str)


@pytest.mark.parametrize("texts", [[], [None]])
def test_tiny_tables(spark, texts):
    assert near_duplicates(documents(spark, texts)).count() == len(texts)
