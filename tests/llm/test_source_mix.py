"""Apportionment against highest quotients one by one, and the mix against its targets."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from cabflow.llm.source_mix import apportion, mix
from made_up import ODD_TEXTS, prose

SCHEMA = "doc_id long, text string, source string, target string"  # a column with the name of a result


def seat_by_seat(weights: dict[int, float], seats: int) -> dict[int, int]:
    won = dict.fromkeys(weights, 0)
    for _ in range(seats if any(weights.values()) else 0):
        won[max(weights, key=lambda p: (weights[p] / (2 * won[p] + 1), -p))] += 1
    return won


def test_quotas_equal_dealing_seat_by_seat(spark):
    rng = random.Random(4)
    groups = {0: ([5.0, 2.0, 1.0], 7), 1: ([1000.0, *[1.0] * 9], 40), 2: ([3.0], 5), 3: ([0.0, 2.5], 3), 4: ([1.0, 3.0, 9.0], 0),
              5: ([rng.uniform(0.1, 50) for _ in range(30)], 101), 6: ([0.0], 4)}
    rows = [(g, p, w, seats) for g, (weights, seats) in groups.items() for p, w in enumerate(weights)]
    found = defaultdict(dict)
    for r in apportion(spark.createDataFrame(rows, "g int, p int, w double, s long"), "g", "p", "w", "s").collect():
        found[r["g"]][r["p"]] = r["quota"]
    assert found == {g: seat_by_seat(dict(enumerate(weights)), seats) for g, (weights, seats) in groups.items()}


def plain_targets(sizes: dict, weights=(5, 2, 1), share=1.5, repeats=2) -> dict:
    """Cut what is above its bound and share it out again, until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    stopped, open_ = {}, set(names)
    while open_:
        rest = share * sum(sizes.values()) - sum(stopped.values())
        found = {s: rest * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if found[s] > repeats * sizes[s]}
        if not above:
            return {**stopped, **found}
        stopped |= {s: repeats * sizes[s] for s in above}
        open_ -= above
    return stopped


@pytest.mark.parametrize("shard_words", [1 << 19, 700])
def test_taken_words_meet_the_targets(spark, shard_words):
    rng = random.Random(2)
    names = ["b", "a", "Z", "é", None, "", "big"]
    rows = [(i, prose(rng.randrange(1, 200), i), "big" if i % 3 == 0 else names[i % 7], "x") for i in range(300)]
    rows += [(1000 + i, t, "a", None) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", "b", "x"), (7, rows[7][1], rows[7][2], "x")]
    rows += [(2000, None, "empty source", "x")]
    found = mix(spark.createDataFrame(rows, SCHEMA), shard_words=shard_words)
    assert found.columns == ["doc_id", "size", "source_size", "target", "taken"]
    again = mix(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5), shard_words=shard_words)
    found = found.collect()
    assert sorted(map(str, found)) == sorted(map(str, again.collect()))
    words = {(i, t): len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _, _ in rows}
    sizes, source_of = defaultdict(int), {}
    for i, t, s, _ in rows:
        sizes[s] += words[i, t]
        source_of[i] = s
    targets, taken = plain_targets(sizes), defaultdict(int)
    assert sorted((r["doc_id"] or -1, r["size"]) for r in found) == sorted((i or -1, n) for (i, t), n in
                                                                        [((i, t), words[i, t]) for i, t, _, _ in rows])
    for r in found:
        source = source_of[r["doc_id"]]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(targets[source])
        assert 0 <= r["taken"] <= 2 * r["size"]
        taken[source] += r["taken"]
    shards = {s: -(-n // shard_words) for s, n in sizes.items()}
    assert all(abs(taken[s] - targets[s]) <= 16 * (2 + shards[s]) for s in sizes)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, "", "a", "x"), (2, "", "b", "x")]])
def test_nothing_to_mix(spark, rows):
    assert [r["taken"] for r in mix(spark.createDataFrame(rows, SCHEMA)).collect()] == [0] * len(rows)
