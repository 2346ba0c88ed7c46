"""Centroid clustering in whole numbers, with Ptolemaic lower bounds.

Vectors become whole numbers, so that distances, sums and centroids are exact
and do not depend on how rows are dealt to tasks. Every vector's distances to
a few fixed pivots are computed once and stored beside it. For two pivots p
and s, Ptolemy's inequality bounds the distance of a vector v and a centroid c:

    d(v, c) * d(p, s) >= |d(v, p) * d(c, s) - d(v, s) * d(c, p)|

A centroid is compared with a vector only if no pair of pivots shows that it
is farther than the best one so far. Bounds are rounded down by more than
floating-point errors amount to, and all comparisons left are exact.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm import common

DIMENSIONS = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
PIVOTS = 4
#: Whole numbers beyond this would make squared distances too large for a long.
MAX_COMPONENT = 1 << 27
#: Many times the relative error of the few operations behind a bound.
SLACK = 1e-12


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """``id`` and ``vector``: floor(scale * component) for vectors of that many finite components."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < MAX_COMPONENT // scale))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return (vectors.select(F.col(id_col).alias("id"), F.when((F.size(vector_col) == dimensions) & usable, whole).alias("vector"))
            .where("vector is not null"))


def first_centroids(whole: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """The vectors whose ids have the smallest SHA-256 with the seed."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    return [r["vector"] for r in whole.withColumn("drawn", drawn).orderBy("drawn", "vector").limit(clusters).collect()]


def squared(a, b):
    """Exact squared distances of rows of whole numbers."""
    import numpy as np

    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


def choose_pivots(points, n: int):
    """Up to ``n`` different points: the first, then always the one farthest from those chosen."""
    import numpy as np

    chosen, gap = [0], squared(points, points[:1])
    while len(chosen) < n and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, squared(points, points[chosen[-1:]]))
    return points[chosen]


def pivot_distances(points, pivots):
    import numpy as np

    return np.sqrt(np.stack([squared(points, p[None]) for p in pivots], axis=1).astype(np.float64))


def lower_bounds(to_pivots, centroid_to_pivots, between_pivots):
    """A distance that each vector (row) and centroid (column) are apart at least."""
    import numpy as np

    found = np.zeros((len(to_pivots), len(centroid_to_pivots)))
    for p, s in combinations(range(to_pivots.shape[1]), 2):
        one = to_pivots[:, p, None] * centroid_to_pivots[None, :, s]
        other = to_pivots[:, s, None] * centroid_to_pivots[None, :, p]
        np.maximum(found, (np.abs(one - other) - SLACK * (one + other)) / between_pivots[p, s], out=found)
    return found * (1 - SLACK)


class Nearest:
    """Finds the nearest of some centroids; of equally near ones, that of the smallest number."""

    def __init__(self, centroids, pivots) -> None:
        self.centroids = centroids
        self.to_pivots, self.between = pivot_distances(centroids, pivots), pivot_distances(pivots, pivots)
        self.compared = 0

    def find(self, points, to_pivots):
        """Number and exact squared distance of the nearest centroid of each point."""
        import numpy as np

        bounds = lower_bounds(to_pivots, self.to_pivots, self.between)
        first = bounds.argmin(axis=1)
        label, best = first.copy(), squared(points, self.centroids[first])
        self.compared += len(points)
        for number, centroid in enumerate(self.centroids):
            rows = np.flatnonzero((bounds[:, number] <= np.sqrt(best.astype(np.float64)) * (1 + SLACK)) & (first != number))
            distance = squared(points[rows], centroid[None])
            nearer = (distance < best[rows]) | ((distance == best[rows]) & (number < label[rows]))
            best[rows[nearer]], label[rows[nearer]] = distance[nearer], number
            self.compared += len(rows)
        return label, best


def _rows_of(column, width: int, kind):
    """An Arrow column of lists of one length as a matrix."""
    return column.flatten().to_numpy().reshape(-1, width).astype(kind)


def _moved(stored: DataFrame, centroids, pivots):
    """The centroids after one round: the rounded-down means of their vectors."""
    import pyarrow as pa

    width = centroids.shape[1]

    def run(batches):
        import numpy as np

        nearest = Nearest(centroids, pivots)
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            points = _rows_of(batch.column("vector"), width, np.int64)
            label, _ = nearest.find(points, _rows_of(batch.column("to_pivots"), len(pivots), np.float64))
            counts += np.bincount(label, minlength=len(counts))
            for number in np.unique(label):
                sums[number] += points[label == number].sum(axis=0)
        cluster, place = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (cluster, place, sums, np.repeat(counts, width))],
                                         ["cluster", "place", "total", "n"])

    parts = stored.select("vector", "to_pivots").mapInArrow(run, "cluster long, place long, total long, n long")
    moved = centroids.copy()
    for cluster, place, total, n in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n")).collect():
        if n:
            moved[cluster, place] = int(total) // n
    return moved


def cluster(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = CLUSTERS,
            rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """One row per usable vector: the id column, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia``, ``centroid_sha256``.

    Left out are vectors that are null, of another length, hold a null or
    non-finite component, or one of 131,072 or more at the default scale,
    whose squared distances would not fit. Repeated rows count each time; a
    null id counts as an empty text when the first centroids are drawn. Fewer
    vectors than clusters give fewer centroids, an empty table no rows. A
    cluster that loses all its vectors stays where it is. An inertia beyond
    the range of a long is null.
    """
    import numpy as np
    import pyarrow as pa

    spark = vectors.sparkSession
    whole = whole_vectors(vectors, id_col, vector_col, dimensions, scale)
    centroids = np.array(first_centroids(whole, clusters, seed), np.int64).reshape(-1, dimensions)
    kind = whole.schema["id"].dataType
    columns = "cluster int, distance long"
    if not len(centroids):
        schema = common.extended(T.StructType([T.StructField(id_col, kind)]), f"{columns}, cluster_inertia long, inertia long, centroid_sha256 string")
        return spark.createDataFrame([], schema)
    pivots = choose_pivots(centroids, PIVOTS)

    def measure(batches):
        for batch in batches:
            found = pivot_distances(_rows_of(batch.column("vector"), dimensions, np.int64), pivots)
            yield batch.append_column("to_pivots", pa.array(list(found), pa.list_(pa.float64())))

    stored = common.stored(whole.mapInArrow(measure, common.extended(whole.schema, "to_pivots array<double>")), "vectors")
    for _ in range(rounds):
        centroids = _moved(stored, centroids, pivots)

    def label(batches):
        nearest = Nearest(centroids, pivots)
        for batch in batches:
            number, distance = nearest.find(_rows_of(batch.column("vector"), dimensions, np.int64),
                                            _rows_of(batch.column("to_pivots"), len(pivots), np.float64))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(number.astype(np.int32)), pa.array(distance)],
                                             [id_col, "cluster", "distance"])

    labelled = common.stored(stored.mapInArrow(label, common.extended(T.StructType([T.StructField(id_col, kind)]), columns)), "labelled")
    sums = {r[0]: int(r[1]) for r in labelled.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    fits = [None if n >= 1 << 63 else n for n in (*sums.values(), sum(sums.values()))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(c, n, fits[-1], digests[c]) for c, n in zip(sums, fits, strict=False)],
                                  "of int, cluster_inertia long, inertia long, centroid_sha256 string")
    return labelled.join(F.broadcast(facts), F.col("cluster") == F.col("of")).drop("of")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, distance and inertia of every embedding."""
    return cluster(common.read(spark, data_dir, "embeddings"))
