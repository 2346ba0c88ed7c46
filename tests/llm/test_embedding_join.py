"""Vector links against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from cabflow.llm import embedding_join
from cabflow.llm.embedding_join import near_duplicates

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def plain(rows, threshold):
    """Number of links and smallest reachable id of each row."""
    def unit(v):
        v = np.array([np.nan if x is None else x for x in v or [0]], np.float64)
        return v / np.linalg.norm(v) if np.isfinite(v).all() and v.any() else None

    units = [unit(v) for _, v, _, _ in rows]
    near = [[i != j and a is not None and b is not None and rows[i][2] is not None and rows[i][2] == rows[j][2] and len(a) == len(b)
             and float(a @ b) >= threshold for j, b in enumerate(units)] for i, a in enumerate(units)]
    component = [r[0] for r in rows]
    for _ in rows:
        component = [min([c, *[component[j] for j in range(len(rows)) if near[i][j]]]) for i, c in enumerate(component)]
    return [(r[0], sum(near[i]), component[i], component[i] == r[0]) for i, r in enumerate(rows)]


@pytest.mark.parametrize("size", [3, 24])
def test_equals_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(embedding_join, "INTERVAL", 20)
    monkeypatch.setattr(embedding_join, "LEAF", 6)
    rng = np.random.default_rng(size)
    centres = rng.standard_normal((12, size))
    rows = [(i, (centres[i % 12] + rng.standard_normal(size) * 0.09).tolist(), int(i % 12 > 6), "x") for i in range(170)]
    rows += [(200 + i, rows[5][1], 0, None) for i in range(5)]
    rows += [(210, None, 0, "x"), (211, [], 0, "x"), (212, [0.0] * size, 0, "x"), (213, [float("nan")] * size, 0, "x"), (214, [None] * size, 0, "x"),
             (215, rows[0][1], None, "x"), (216, [float("inf")] * size, 1, "x"), (217, [1.0], 0, "x"), (218, [2.0], 0, "x"),
             (219, [3 * x for x in rows[0][1]], 0, "x")]
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], label, n) for i, v, label, n in rows]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted(tuple(r) for r in found) == plain(rows, 0.98)


def test_few_vectors(spark):
    rows = spark.createDataFrame([(4, [1.0, 2.0], 1, None)], SCHEMA)
    assert [tuple(r) for r in near_duplicates(rows).collect()] == [(4, 0, 4, True)]
    assert near_duplicates(rows.limit(0)).count() == 0
