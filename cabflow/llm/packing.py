"""Training sequences without padding that never mix documents.

A document's length is a sum of powers of two. Its ids are cut into pieces of
those lengths, at most ``max_length`` each, and every piece is a sequence of
its own. Sequences of equal length form a bucket, from which batches of one
shape are drawn: nothing is padded, and no attention crosses documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.llm import common, tokens

MAX_LENGTH = 2048
END_ID = 1
TOKENIZER = "byte_bpe_50k.json"


def piece_lengths(n: int, max_length: int = MAX_LENGTH) -> list[int]:
    """Powers of two that add up to ``n``, longest first, none over ``max_length`` (itself one)."""
    rest = n % max_length
    return [max_length] * (n // max_length) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def pack(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
         end_id: int = END_ID, max_length: int = MAX_LENGTH) -> DataFrame:
    """One row per sequence: its bucket is ``length``, its content ``ids`` (little-endian unsigned 32-bit).

    ``start`` counts the document's ids before the piece, ``doc_tokens`` all
    of them with the end id. ``sequence_id`` is unique; ``offset``, the
    piece's place in its sequence, is always 0. A null or empty text is the
    end id alone. Repeated rows and rows without an id are packed like others.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    import pyarrow as pa

    rows = docs.select(F.col(id_col), F.col(text_col))
    schema = T.StructType([rows.schema[0], *T.StructType.fromDDL("start long, length long, ids binary, doc_tokens long")])

    def run(batches):
        import numpy as np

        def out(ids, at, lengths, starts, totals):
            data = np.concatenate(ids).astype("<u4")
            offsets = np.concatenate([[0], np.cumsum(lengths)]) * 4
            content = pa.Array.from_buffers(pa.binary(), len(lengths),
                                            [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                 content, pa.array(totals, pa.int64())], schema.names)

        for batch in common.small_batches(batches):
            columns, size = ([], [], [], [], []), 0
            for row, found in enumerate(tokens.encoder(definition).encode(common.text_bytes(batch.column(1)))):
                lengths = piece_lengths(len(found) + 1, max_length)
                starts = np.cumsum(lengths) - lengths
                for column, more in zip(columns, ([found, [end_id]], [row] * len(lengths), lengths, starts.tolist(),
                                                  [len(found) + 1] * len(lengths)), strict=True):
                    column.extend(more)
                size += len(found)
                if size > 1 << 20:
                    yield out(*columns)
                    columns, size = ([], [], [], [], []), 0
            if columns[1]:
                yield out(*columns)

    return (rows.mapInArrow(run, schema)
            .withColumn("sequence_id", F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))


def write_buckets(packed: DataFrame, path: str) -> None:
    """A folder for each sequence length."""
    packed.write.partitionBy("length").parquet(path)


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document went, with a checksum of its ids."""
    packed = pack(common.read(spark, data_dir, "documents"), tokens.tokenizer_definition(TOKENIZER, tokenizer_dir))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
