"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a cosine of at least ``threshold`` lie within a distance
epsilon of each other. Vectors are turned onto their principal axes, and the
grid cells of width epsilon on the leading axes give them an order in which
near vectors are near. The ordered sequence is cut into intervals. Two
intervals are joined only if their extents on the leading axes come within
epsilon; within a task the join halves them and skips what is provably
distant again, and only small intervals are compared vector by vector.

Equal vectors are joined once, with their number. An interval reports a
count for each vector and links enough to connect it, never all pairs.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm import common
from cabflow.llm.components import connected_components

THRESHOLD = 0.98
#: Leading axes used for the order and for skipping.
AXES = 8
#: Vectors on which the axes are fitted. Other axes skip less but find the same links.
AXES_SAMPLE = 20_000
AXES_SAMPLE_VALUES = 4_000_000
INTERVAL = 2048
LEAF = 256


def principal_axes(vectors):
    """Orthonormal axes (columns), those of most variance first."""
    import numpy as np

    return np.linalg.eigh(np.cov(vectors.T).reshape(vectors.shape[1], -1))[1][:, ::-1]


def _apart(a, b, epsilon: float) -> bool:
    """Whether all of ``a`` is further than epsilon from all of ``b``, by their extents."""
    import numpy as np

    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float(gap @ gap) > epsilon * epsilon


class IntervalJoin:
    """Counts and links between two intervals of unit vectors, or within one."""

    def __init__(self, a, b, threshold: float) -> None:
        """``a`` and ``b``: vectors, their coordinates on the leading axes, and how often each vector occurs."""
        import numpy as np

        self.a, self.b, self.same = a, b, a is b
        self.threshold, self.epsilon = threshold, sqrt(2 * (1 - threshold)) + 1e-9
        self.count_a, self.count_b = np.zeros(len(a[0]), np.int64), np.zeros(len(b[0]), np.int64)
        self.links: set[tuple[int, int]] = set()
        self.join(0, len(a[0]), 0, len(b[0]))

    def join(self, a0: int, a1: int, b0: int, b1: int) -> None:
        if a0 == a1 or b0 == b1 or self.same and a0 > b0 or _apart(self.a[1][a0:a1], self.b[1][b0:b1], self.epsilon):
            return
        if max(a1 - a0, b1 - b0) <= LEAF:
            self.compare(a0, a1, b0, b1)
            return
        a_half, b_half = (a0 + a1) // 2, (b0 + b1) // 2
        for i, j in ((a0, a_half), (a_half, a1)):
            for k, m in ((b0, b_half), (b_half, b1)):
                self.join(i, j, k, m)

    def compare(self, a0: int, a1: int, b0: int, b1: int) -> None:
        import numpy as np

        near = self.a[0][a0:a1] @ self.b[0][b0:b1].T >= self.threshold
        itself = self.same and a0 == b0
        if itself:
            np.fill_diagonal(near, False)
        if not near.any():
            return
        self.count_a[a0:a1] += near @ self.b[2][b0:b1]
        if not itself:
            self.count_b[b0:b1] += self.a[2][a0:a1] @ near
        rows, columns = np.arange(a1 - a0), np.arange(b1 - b0) if itself else np.arange(b1 - b0) + a1 - a0
        far = a1 - a0 + b1 - b0
        while True:  # the smallest node that each can reach
            low = np.minimum(rows, np.where(near, columns, far).min(1))
            across = np.minimum(columns, np.where(near, low[:, None], far).min(0))
            if itself:
                low = across = np.minimum(low, across)
            if (low == rows).all() and (across == columns).all():
                break
            rows, columns = low, across
        for i in np.flatnonzero(near.any(1)).tolist():
            self.links.add(self._link(int(rows[i]), i, a0, a1, b0))
        if not itself:
            for j in np.flatnonzero(near.any(0)).tolist():
                self.links.add(self._link(int(columns[j]), a1 - a0 + j, a0, a1, b0))

    def _link(self, low: int, node: int, a0: int, a1: int, b0: int) -> tuple[int, int]:
        """Nodes as positions: those of ``a``, then those of ``b``."""
        own = a1 - a0
        return tuple(n + a0 if n < own else n - own + b0 + (0 if self.same else len(self.a[0])) for n in (low, node))


def _with_nodes(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """All rows; ``node`` stands for the label and vector, and is null for vectors that link with nothing."""
    value = F.col(vector_col)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col(label_col).isNotNull() & (F.size(value) > 0) & finite & F.exists(value, lambda x: x != 0)
    return vectors.select(F.col(id_col), F.col(label_col).alias("label"), value.alias("vector"),
                          F.when(usable, F.xxhash64(label_col, value)).alias("node"))


def _unit(values, size: int):
    import numpy as np

    rows = np.asarray(values, np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _matrices(column):
    """Unit vectors of an Arrow list column as one matrix for each length, with their rows."""
    import numpy as np

    sizes = column.value_lengths().to_numpy()
    values, starts = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes) - sizes
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        yield rows, _unit(values[common.ragged(starts[rows], sizes[rows])], size)


def _fit_axes(distinct: DataFrame) -> dict[int, object]:
    """Axes for each length of vector that a bounded sample holds enough of."""
    import numpy as np

    longest = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = (distinct.orderBy(F.xxhash64("id", "label")).select("vector")
              .limit(max(1, min(AXES_SAMPLE, AXES_SAMPLE_VALUES // longest))).toArrow()["vector"].to_pylist())
    axes = {}
    for size in {len(v) for v in sample}:
        own = [v for v in sample if len(v) == size]
        if len(own) > 1:
            axes[size] = np.ascontiguousarray(principal_axes(_unit(own, size))[:, :AXES])
    return axes


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    threshold: float = THRESHOLD) -> DataFrame:
    """One row per vector: the id column, ``n_links``, ``component_id`` and ``kept`` (it names its component).

    Vectors link if their labels are equal and their cosine is at least
    ``threshold`` (positive). Null, empty and zero vectors, vectors with null,
    NaN or infinite components and vectors without a label link with nothing,
    nor do vectors of different length. Repeated rows link with each other. A
    row without an id can link but names no component unless all its rows
    have none.
    """
    import pyarrow as pa

    epsilon = sqrt(2 * (1 - threshold)) + 1e-9
    rows = _with_nodes(vectors, id_col, vector_col, label_col)
    distinct = common.stored(rows.where("node is not null").groupBy("node").agg(
        F.any_value("label").alias("label"), F.any_value("vector").alias("vector"), F.min(id_col).alias("id"),
        F.count(F.lit(1)).alias("times")), "vectors")
    axes = _fit_axes(distinct)

    def project(units):
        import numpy as np

        own = axes.get(units.shape[1])
        return units[:, :AXES] if own is None else np.ascontiguousarray(units @ own)

    def cells(batches):
        import numpy as np

        for batch in batches:
            found = [[]] * batch.num_rows
            for rows, units in _matrices(batch.column("vector")):
                for row, cell in zip(rows.tolist(), np.floor(project(units) / epsilon).astype(int).tolist(), strict=True):
                    found[row] = cell
            yield batch.append_column("cells", pa.array(found, pa.list_(pa.int32())))

    count = distinct.count()
    sized = distinct.withColumn("dim", F.size("vector"))
    ordered = (sized.mapInArrow(cells, common.extended(sized.schema, "cells array<int>"))
        .repartitionByRange(count // (8 * INTERVAL) + 1, "label", "dim", "cells", "node")
        .sortWithinPartitions("label", "dim", "cells", "node"))
    label_type = distinct.schema["label"].dataType
    schema = T.StructType([T.StructField("label", label_type), *T.StructType.fromDDL(
        "dim int, low array<double>, high array<double>, nodes binary, times binary, units binary")])

    def cut(batches):
        """Intervals of the sequence, each of one label and length."""
        import numpy as np

        held, kind, label_kind = [], None, None

        def interval():
            units = _unit([v for v, _, _ in held], kind[1])
            at = project(units)
            row = [[kind[0]], [kind[1]], [at.min(0).tolist()], [at.max(0).tolist()],
                   [np.array([n for _, n, _ in held], np.int64).tobytes()], [np.array([t for _, _, t in held], np.int64).tobytes()],
                   [units.tobytes()]]
            held.clear()
            kinds = [label_kind, pa.int32(), *[pa.list_(pa.float64())] * 2, *[pa.binary()] * 3]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(row, kinds, strict=True)], schema.names)

        for batch in batches:
            label_kind = batch.schema.field("label").type
            columns = [batch.column(c).to_pylist() for c in ("label", "dim", "vector", "node", "times")]
            for label, dim, vector, node, times in zip(*columns, strict=True):
                if held and ((label, dim) != kind or len(held) == INTERVAL):
                    yield interval()
                kind = label, dim
                held.append((vector, node, times))
        if held:
            yield interval()

    intervals = common.stored(ordered.mapInArrow(cut, schema).withColumn("interval", F.monotonically_increasing_id()), "intervals")

    def stripes(axis: int):
        """Stripes of width epsilon that an interval's extent, widened by half of that, touches."""
        low, high = F.coalesce(F.get("low", F.lit(axis)), F.lit(0.0)), F.coalesce(F.get("high", F.lit(axis)), F.lit(0.0))
        return F.explode(F.sequence(F.floor(low / epsilon - 0.5), F.floor(high / epsilon + 0.5)))

    extents = (intervals.select("label", "dim", "interval", "low", "high", stripes(0).alias("stripe0"))
               .select("*", stripes(1).alias("stripe1")))
    a = extents.select("label", "dim", "stripe0", "stripe1", *[F.col(c).alias(f"{c}_a") for c in ("interval", "low", "high")])
    b = extents.select("label", "dim", "stripe0", "stripe1", *[F.col(c).alias(f"{c}_b") for c in ("interval", "low", "high")])
    gaps = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y),
                      lambda x, y: F.greatest(x, y, F.lit(0.0)))
    near = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap) <= epsilon * epsilon
    pairs = (a.join(b, ["label", "dim", "stripe0", "stripe1"]).where((F.col("interval_a") <= F.col("interval_b")) & near)
             .select("interval_a", "interval_b").distinct())
    content = ["nodes", "times", "units"]
    left = intervals.select("dim", F.col("interval").alias("interval_a"), *[F.col(c).alias(f"{c}_a") for c in content])
    right = intervals.select(F.col("interval").alias("interval_b"), *[F.col(c).alias(f"{c}_b") for c in content])
    tasks = pairs.join(left, "interval_a").join(right, "interval_b").select(
        "interval_a", "interval_b", "dim", *[f"{c}_{side}" for side in "ab" for c in content])

    def join(batches):
        import numpy as np

        for batch in batches:
            for i in range(batch.num_rows):
                one, two, dim, *data = (c[i].as_py() for c in batch.columns)
                sides = []
                for nodes, times, units in (data[:3], data[3:]):
                    units = np.frombuffer(units).reshape(-1, dim)
                    sides.append((units, project(units), np.frombuffer(times, np.int64), np.frombuffer(nodes, np.int64)))
                if one == two:
                    sides[1] = sides[0]
                found = IntervalJoin(*sides, threshold)
                nodes = sides[0][3] if one == two else np.concatenate([sides[0][3], sides[1][3]])
                counts = found.count_a + found.count_b if one == two else np.concatenate([found.count_a, found.count_b])
                hit = np.flatnonzero(counts)
                linked = dict((high, low) for low, high in found.links)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[hit]), pa.array(counts[hit]), pa.array(nodes[[linked.get(h, h) for h in hit.tolist()]])],
                    ["node", "n", "other"])
                extra = [(low, high) for low, high in found.links if linked[high] != low]
                if extra:
                    ends = np.array(extra)
                    yield pa.RecordBatch.from_arrays([pa.array(nodes[ends[:, 1]]), pa.array(np.zeros(len(ends), np.int64)),
                                                      pa.array(nodes[ends[:, 0]])], ["node", "n", "other"])

    links = common.stored(tasks.repartition("interval_a", "interval_b").mapInArrow(join, "node long, n long, other long"), "links")
    components = connected_components(links.select("node", "other"), "node", "other")
    named = (distinct.select("node", "id", "times").join(links.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
             .join(components, F.col("node") == components["id"], "left")
             .select("node", distinct["id"], F.col("n"), "times", F.coalesce("component", "node").alias("group")))
    smallest = named.groupBy("group").agg(F.min("id").alias("component_id"))
    result = named.join(smallest, "group").select("node", "component_id", (F.coalesce("n", F.lit(0)) + F.col("times") - 1).alias("n_links"))
    return rows.select(id_col, "node").join(result, "node", "left").select(
        id_col, F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", F.col(id_col)).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(False)))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates(common.read(spark, data_dir, "embeddings"))
