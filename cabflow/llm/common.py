"""What the text operators share: session settings, stored intermediate tables and word splitting."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import storage
from cabflow.session import configure

#: Separators of whitespace-delimited words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Upper-case A-Z to lower case; all other bytes, those of non-ASCII letters too, stay.
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: The same, with every ASCII character that is neither letter nor digit turned into a space.
LOWER_ALNUM = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in LOWER)
BLOCK_BYTES = 1 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the text operators.

    Jobs here run in steps over stored tables. The shuffle files of a
    finished step are not read again, so Spark may delete them at its end.
    Small Arrow batches bound what a task holds of the texts it hands to Python.
    """
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
    return spark


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder on the cluster's shared storage."""
    return f"{storage.workspace(spark)}/text/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write a frame to shared storage and return the written rows.

    Cuts the lineage: when an executor is lost, later steps reread files
    rather than recompute what led to them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def byte_blocks(text: bytes, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Cut a long text after white space, so that its words are never all in memory as objects."""
    start = 0
    while len(text) - start > size:
        cut = SPACE.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def extended(schema: T.StructType, columns: str) -> T.StructType:
    """A schema with more columns, given as DDL."""
    return T.StructType([*schema, *T.StructType.fromDDL(columns)])


def text_key(text) -> list:
    """Two 64-bit hashes that stand for a text; null is the empty text.

    What depends on a text alone is joined back by these, so that repeated
    rows and rows without an id get their result like all others.
    """
    text = F.coalesce(text, F.lit(""))
    return [F.xxhash64(text).alias("key1"), F.xxhash64(F.lit(1), text).alias("key2")]


def ragged(starts, lengths):
    """Positions start, start + 1, ... of each run, one run after another."""
    import numpy as np

    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def small_batches(batches, n_bytes: int = 8 << 20) -> Iterator:
    """Arrow batches cut to about ``n_bytes``, so that a task holds what it derives from few texts at a time."""
    for batch in batches:
        rows = max(1, batch.num_rows * n_bytes // max(1, batch.nbytes))
        for start in range(0, max(1, batch.num_rows), rows):
            yield batch.slice(start, rows)


def text_bytes(column) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8; null is the empty text."""
    import pyarrow as pa

    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]
