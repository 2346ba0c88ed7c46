"""CSV files read by Spark's CSV source: plain, typed, and as catalog tables.

For raw export lines already held in a table, see :mod:`cabflow.sources.csv_text`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options that keep a projection-independent view of each line: every field
# is parsed (PERMISSIVE) and nothing is trimmed.
_BASE_OPTIONS = {"header": "true", "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
                 "ignoreTrailingWhiteSpace": "false"}


def csv_scan(spark: SparkSession, *paths: str, charset: str = "UTF-8") -> DataFrame:
    """Header CSV (plain, gzip or a folder) with every column as a string."""
    return spark.read.options(**_BASE_OPTIONS, encoding=charset).csv(list(paths))


def csv_scan_typed(spark: SparkSession, schema: T.StructType, *paths: str, enforce_header: bool = False,
                   charset: str = "UTF-8") -> DataFrame:
    """Header CSV under a declared schema, bound by position.

    With ``enforce_header`` the header names must match the schema (case
    insensitive), which catches files whose columns drifted.
    """
    reader = spark.read.options(**_BASE_OPTIONS, encoding=charset).schema(schema)
    if enforce_header:
        reader = reader.option("enforceSchema", "false")
    return reader.csv(list(paths))


def csv_infer(spark: SparkSession, *paths: str, sampling_ratio: float = 1.0) -> DataFrame:
    """Header CSV with column types inferred from a sample of rows."""
    return spark.read.options(**_BASE_OPTIONS).option("inferSchema", "true").option(
        "samplingRatio", str(sampling_ratio)).csv(list(paths))


def external_table_csv(spark: SparkSession, name: str, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Register header CSV files (a path or glob) as a catalog table queried in place."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = f"({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in schema.fields)}) " if schema else ""
    spark.sql(f"CREATE TABLE {name} {cols}USING csv OPTIONS (path '{path}', header 'true')")
    return spark.table(name)
