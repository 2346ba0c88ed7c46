"""Token ids in compressed files: a static range asymmetric numeral system.

One table of token frequencies, counted over all documents, serves all files.
Documents lie in ascending order of their ids. Each file is a Parquet table
of blocks. A block holds whole documents up to ``BLOCK_TOKENS`` ids (a longer
document has a block of its own) and is coded by many interleaved coders, its
lanes, that numpy advances together. At checkpoints the lanes' states are
kept, so that the segments between them can be decoded in parallel; each has
a checksum of its ids.

Layout of a folder: ``frequencies`` (token, frequency; they add up to
``SCALE``) and ``blocks``:

=========  ======================================================================
part       number of the file's range of documents, ascending
first      ids of earlier documents within the part
ids        the documents' ids, in the type of the id column
sizes      number of ids of each document, its end id included
segments   lane states (unsigned 64-bit), words (unsigned 32-bit), ids, CRC-32
=========  ======================================================================
"""

from __future__ import annotations

import zlib
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import storage
from cabflow.llm import common, tokens

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SCALE_BITS = 20
SCALE = 1 << SCALE_BITS
BLOCK_TOKENS = 1 << 20
SEGMENT_STEPS = 1 << 8
MAX_LANES = 1 << 11
#: A lane's state stays at or above this; below it, a word is read.
LOW = 1 << 31
PART_BYTES = 64 << 20


def scaled_frequencies(counts: dict[int, int]) -> dict[int, int]:
    """Frequencies of at least 1 that add up to ``SCALE``, as near to the counts' shares as whole numbers allow."""
    if len(counts) > SCALE:
        raise ValueError(f"more than {SCALE} distinct tokens")
    total, spare = sum(counts.values()), SCALE - len(counts)
    found = {t: 1 + n * spare // total for t, n in sorted(counts.items())}
    if found:
        found[max(found, key=found.get)] += SCALE - sum(found.values())
    return found


class Coder:
    """Codes arrays of tokens by one frequency table."""

    def __init__(self, frequencies: tuple[tuple[int, int], ...]) -> None:
        import numpy as np

        known = np.array([t for t, _ in frequencies], np.int64)
        share = np.array([f for _, f in frequencies], np.uint64)
        size = int(known.max(initial=0)) + 1
        self.frequency, self.start = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self.frequency[known] = share
        self.start[known] = np.cumsum(share) - share
        self.token_at = np.repeat(known.astype(np.uint32), share.astype(np.int64))

    def encode(self, ids) -> list[dict]:
        """Segments in reading order. Coding runs from the last id to the first."""
        import numpy as np

        lanes = max(1, min(MAX_LANES, len(ids) // 256))
        steps = -(-len(ids) // lanes)
        state = np.full(lanes, LOW, np.uint64)
        bits, word = np.uint64(SCALE_BITS), np.uint64(32)
        limit = np.uint64(LOW >> SCALE_BITS << 32)
        segments, words = [], []
        for step in range(steps - 1, -1, -1):
            now = ids[step * lanes:(step + 1) * lanes]
            frequency, x = self.frequency[now], state[:len(now)]
            full = x >= limit * frequency
            words.append(x[full].astype("<u4"))
            x[full] >>= word
            quotient = x // frequency
            x[:] = (quotient << bits) + x - quotient * frequency + self.start[now]
            if step % SEGMENT_STEPS == 0:
                own = ids[step * lanes:(step + SEGMENT_STEPS) * lanes]
                segments.append({"states": state.astype("<u8").tobytes(), "words": b"".join(w.tobytes() for w in reversed(words)),
                                 "n": len(own), "crc": zlib.crc32(own.astype("<u4").tobytes())})
                words = []
        return segments[::-1]

    def decode(self, segment: dict):
        """The ids of one segment, which needs no other."""
        import numpy as np

        state = np.frombuffer(segment["states"], "<u8").astype(np.uint64)
        words = np.frombuffer(segment["words"], "<u4").astype(np.uint64)
        ids, lanes, read = np.empty(segment["n"], np.uint32), len(state), 0
        bits, mask, low, word = np.uint64(SCALE_BITS), np.uint64(SCALE - 1), np.uint64(LOW), np.uint64(32)
        for at in range(0, len(ids), lanes):
            x = state[:len(ids) - at]
            slot = x & mask
            now = ids[at:at + lanes] = self.token_at[slot]
            x[:] = self.frequency[now] * (x >> bits) + slot - self.start[now]
            empty = np.flatnonzero(x < low)
            x[empty] = (x[empty] << word) | words[read:read + len(empty)]
            read += len(empty)
        if zlib.crc32(ids.astype("<u4").tobytes()) != segment["crc"]:
            raise ValueError("checksum of a token segment does not match")
        return ids


@lru_cache(maxsize=2)
def coder(frequencies: tuple[tuple[int, int], ...]) -> Coder:
    return Coder(frequencies)


def _type_of_ids(definition: str) -> str:
    return "<u2" if tokens.encoder(definition).tokenizer.get_vocab_size() <= 1 << 16 else "<u4"


def _ordered_ids(docs: DataFrame, definition: str, id_col: str, text_col: str, end_id: int, kind: str) -> DataFrame:
    """Every document's ids in ascending order of documents, with the ids before it in its part."""
    import pyarrow as pa

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("row", F.monotonically_increasing_id())
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = (rows.repartitionByRange(size // PART_BYTES + 1, "id", "row").sortWithinPartitions("id", "row")
               .select(F.spark_partition_id().alias("part"), "id", "text"))
    schema = T.StructType([*ordered.schema[:2], *T.StructType.fromDDL("before long, size long, ids binary")])

    def run(batches):
        import numpy as np

        before = 0
        for batch in common.small_batches(batches):
            found = [np.append(ids, np.uint32(end_id)).astype(kind)
                     for ids in tokens.encoder(definition).encode(common.text_bytes(batch.column(2)))]
            sizes = np.array([len(ids) for ids in found], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(before + np.cumsum(sizes) - sizes), pa.array(sizes),
                 pa.array([ids.tobytes() for ids in found], pa.binary())], schema.names)
            before += int(sizes.sum())

    return ordered.mapInArrow(run, schema)


def _count_tokens(ordered: DataFrame, kind: str) -> dict[int, int]:
    """Occurrences of each token; as many entries as the vocabulary has at most."""
    import pyarrow as pa

    def run(batches):
        import numpy as np

        counts = np.zeros(1, np.int64)
        for batch in common.small_batches(batches):
            more = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), minlength=len(counts))
            more[:len(counts)] += counts
            counts = more
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(counts[seen])], ["token", "n"])

    counted = ordered.select("ids").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n"))
    return {token: n for token, n in counted.collect()}


def _blocks(ordered: DataFrame, frequencies: dict[int, int], kind: str) -> DataFrame:
    import pyarrow as pa

    table = tuple(sorted(frequencies.items()))
    id_type = ordered.schema["id"].dataType
    schema = T.StructType([
        *T.StructType.fromDDL("part int, first long, tokens long"), T.StructField("ids", T.ArrayType(id_type)),
        *T.StructType.fromDDL("sizes array<long>, segments array<struct<states binary, words binary, n long, crc long>>")])

    def run(batches):
        import numpy as np

        held, part, expected = [], None, 0

        def block():
            ids = np.concatenate([np.frombuffer(x, kind) for _, _, _, x in held])
            row = {"part": part, "first": held[0][1], "tokens": len(ids), "ids": [i for i, _, _, _ in held],
                   "sizes": [n for _, _, n, _ in held], "segments": coder(table).encode(ids)}
            held.clear()
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        arrow = None
        for batch in batches:
            if arrow is None:
                segment = pa.struct([("states", pa.binary()), ("words", pa.binary()), ("n", pa.int64()), ("crc", pa.int64())])
                arrow = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("tokens", pa.int64()),
                                   ("ids", pa.list_(batch.schema.field("id").type)), ("sizes", pa.list_(pa.int64())),
                                   ("segments", pa.list_(segment))])
            for at, id_, before, size, ids in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if held and (at != part or before != expected or before + size - held[0][1] > BLOCK_TOKENS):
                    yield block()
                held.append((id_, before, size, ids))
                part, expected = at, before + size
        if held:
            yield block()

    return ordered.mapInArrow(run, schema)


def write_token_files(docs: DataFrame, path: str, definition: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID) -> None:
    """Encode all texts into a new folder ``path``, in ascending order of the id column (nulls first).

    A null or empty text is the end id alone. Rows that share an id stay
    separate documents, in the order in which they were read. An empty table
    gives files without blocks.
    """
    spark, kind = docs.sparkSession, _type_of_ids(definition)
    ordered = common.stored(_ordered_ids(docs, definition, id_col, text_col, end_id, kind), "ids", compression="zstd")
    frequencies = scaled_frequencies(_count_tokens(ordered, kind))
    spark.createDataFrame(list(frequencies.items()), "token long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")
    _blocks(ordered, frequencies, kind).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    import pyarrow as pa

    table = tuple(sorted((t, f) for t, f in spark.read.parquet(f"{path}/frequencies").collect()))
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(F.col("part").alias("of"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    id_type = blocks.schema["ids"].dataType.elementType
    schema = T.StructType([T.StructField("id", id_type), *T.StructType.fromDDL("part int, start long, n_tokens long, ids binary")])

    def run(batches):
        import numpy as np

        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                sizes = row.column("sizes").flatten().to_numpy()
                ids = np.concatenate([coder(table).decode(s) for s in row.column("segments").to_pylist()[0]]).astype("<u4")
                ends = np.concatenate([[0], np.cumsum(sizes)])
                content = pa.Array.from_buffers(pa.binary(), len(sizes),
                                                [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [row.column("ids").flatten(), pa.array([row.column("part")[0].as_py()] * len(sizes), pa.int32()),
                     pa.array(row.column("first")[0].as_py() + ends[:-1]), pa.array(sizes), content], schema.names)

    found = blocks.select("part", "first", "ids", "sizes", "segments").mapInArrow(run, schema)
    return (found.join(storage.broadcast_if_small(starts), F.col("part") == F.col("of"))
            .select("id", (found["start"] + starts["start"]).alias("start"), "n_tokens", "ids"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, size and checksum of every document's ids, as read back from the files."""
    path = common.scratch_path(spark, "token-files")
    write_token_files(common.read(spark, data_dir, "documents"), path, tokens.tokenizer_definition(TOKENIZER, tokenizer_dir))
    return read_token_files(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
