"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Each text gets a 64-bit fingerprint in which similar texts differ in few
bits. Fingerprints that differ in at most ``max_distance`` bits are linked,
and linked documents form components.

To find the links, the 64 bits are cut into blocks. Two fingerprints within
the distance agree on all blocks but ``max_distance`` of them, so each
fingerprint goes to one shard for every choice of blocks to leave out. A
shard's members differ only in the bits left out, which bounds its size
(65,536 fingerprints for two differing bits), however many documents there
are and however alike they are. Each shard builds a BK-tree, whose children
are keyed by their Hamming distance to the parent, and a search follows only
the edges within the radius.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm import common
from cabflow.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
XXH64_SEED = 42
#: Blocks on which two linked fingerprints agree at least.
SHARED_BLOCKS = 6


def shingle_hashes(words: list[bytes], size: int):
    """XXH64 of every run of ``size`` words joined by a space; of the whole sequence if it is shorter."""
    import numpy as np
    from xxhash import xxh64_intdigest

    joined = b" ".join(words)
    if len(words) <= size:
        return np.array([xxh64_intdigest(joined, XXH64_SEED)] if words else [], np.uint64)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-size].tolist()]
    return np.array([xxh64_intdigest(joined[s:e], XXH64_SEED)
                     for s, e in zip(starts, (ends[size - 1:] - 1).tolist(), strict=True)], np.uint64)


def simhash(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """Bit i is 1 if it is 1 in over half of the shingles' hashes; 0 for a text without words."""
    import numpy as np

    total, ones, carry = 0, np.zeros(64, np.int64), []
    for block in common.byte_blocks(text):
        words = carry + block.translate(common.LOWER).split()
        if len(words) < size and len(block) < len(text):
            carry = words
            continue
        hashes = shingle_hashes(words, size)
        total += len(hashes)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
        carry = words[len(words) - size + 1:] if len(words) >= size else []
    if not total and carry:
        return simhash(b" ".join(carry), size)
    return int(sum(1 << i for i, n in enumerate(ones.tolist()) if 2 * n > total))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The id column and ``fingerprint``, the SimHash bits as a signed long."""
    import pyarrow as pa

    rows = docs.select(F.col(id_col), F.col(text_col))

    def run(batches):
        import numpy as np

        for batch in common.small_batches(batches):
            found = np.array([simhash(t, shingle_words) for t in common.text_bytes(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], [id_col, "fingerprint"])

    schema = T.StructType([rows.schema[0], T.StructField("fingerprint", T.LongType())])
    return rows.mapInArrow(run, schema)


class BKTree:
    """Fingerprints by Hamming distance: each node's children are keyed by their distance to it."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        node = 0
        while self.values and node >= 0:
            distance = (self.values[node] ^ value).bit_count()
            parent, node = node, self.children[node].get(distance, -1)
        if self.values:
            self.children[parent][distance] = len(self.values)
        self.values.append(value)
        self.children.append({})

    def within(self, value: int, radius: int) -> list[int]:
        """Positions, in order of insertion, of the values at most ``radius`` bits away."""
        found, stack = [], [0] if self.values else []
        values, children = self.values, self.children
        while stack:
            node = stack.pop()
            distance = (values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            edges = children[node]
            if edges:
                stack += [child for d, child in edges.items() if distance - radius <= d <= distance + radius]
        return found


def shard_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links (positions in ``values``) that connect whatever lies within the radius; one less than the values at most."""
    tree, links, root = BKTree(), [], list(range(len(values)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, value in enumerate(values):
        for near in tree.within(value, radius):
            a, b = top(near), top(i)
            if a != b:
                root[b] = a
                links.append((near, i))
        tree.add(value)
    return links


def block_masks(max_distance: int) -> list[int]:
    """For each choice of ``max_distance`` blocks to leave out, the bits of the others, as signed longs."""
    blocks = max_distance + SHARED_BLOCKS
    edges = [64 * i // blocks for i in range(blocks + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(kept) for kept in combinations(bits, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: the id column, ``fingerprint`` (long) and ``component_id``, the smallest id reachable by links.

    Null and empty texts, and texts without words, have fingerprint zero and
    are linked like any other. Repeated rows share a component. A null id is
    kept, but never names a component unless all ids of the component are null.
    """
    import pyarrow as pa

    prints = common.stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    id_type = prints.schema[id_col].dataType
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    shards = (distinct.where("first is not null")
              .select("fingerprint", "first", F.explode(F.array(*[
                  F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
                  for i, m in enumerate(block_masks(max_distance))])).alias("shard"))
              .groupBy("shard").agg(F.collect_list("fingerprint").alias("values"), F.collect_list("first").alias("ids"))
              .where(F.size("values") > 1).select("values", "ids"))

    def link(batches):
        for batch in batches:
            a, b = [], []
            for values, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for x, y in shard_links([v & (1 << 64) - 1 for v in values], max_distance):
                    a.append(ids[x])
                    b.append(ids[y])
            kind = batch.schema.field(1).type.value_type
            yield pa.RecordBatch.from_arrays([pa.array(a, kind), pa.array(b, kind)], ["a", "b"])

    links = shards.mapInArrow(link, T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)]))
    components = connected_components(links, "a", "b")
    named = (distinct.join(components, distinct["first"] == components["id"], "left")
             .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Exactly one document of each group of near-duplicates: that of the smallest id, or one without an id if none has any.

    Rows are numbered as they are stored, so repeated rows and rows without
    an id are told apart.
    """
    names = docs.columns
    own_id, text = f"c{names.index(id_col)}", f"c{names.index(text_col)}"
    numbered = docs.toDF(*[f"c{i}" for i in range(len(names))]).withColumn("row", F.monotonically_increasing_id())
    rows = common.stored(numbered, "numbered")
    groups = near_duplicates(rows, "row", text).join(rows.select(F.col("row").alias("_row"), own_id), F.col("row") == F.col("_row"))
    first = F.min_by("row", F.struct(F.col(own_id).isNull(), own_id, "row"))
    kept = groups.groupBy("component_id").agg(first.alias("_kept")).select("_kept")
    return rows.join(kept, F.col("row") == F.col("_kept"), "left_semi").drop("row").toDF(*names)


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and component of every document."""
    found = near_duplicates(common.read(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
