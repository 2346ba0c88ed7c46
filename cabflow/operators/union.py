"""Bag unions of trip services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tag_service(df: DataFrame, tag: str, column: str = "service_type") -> DataFrame:
    return df.withColumn(column, F.lit(tag))


def union_all_tagged(frames: dict[str, DataFrame], column: str = "service_type") -> DataFrame:
    """Bag union by name of frames with one schema, each tagged with its key."""
    out = None
    for tag, df in frames.items():
        t = tag_service(df, tag, column)
        out = t if out is None else out.unionByName(t)
    return out


def union_common_columns(
    green: DataFrame,
    yellow: DataFrame,
    green_tag: str = "green",
    yellow_tag: str = "yellow",
    column: str = "service_type",
) -> DataFrame:
    """Green and yellow on their shared columns, with unified time names.

    The ``lpep_``/``tpep_`` pickup and dropoff times become ``pickup_datetime``
    and ``dropoff_datetime``; the columns both then share are kept in green's
    order and a service tag is added. No dedup and no filter.
    """
    g = green.withColumnsRenamed(
        {"lpep_pickup_datetime": "pickup_datetime", "lpep_dropoff_datetime": "dropoff_datetime"}
    )
    y = yellow.withColumnsRenamed(
        {"tpep_pickup_datetime": "pickup_datetime", "tpep_dropoff_datetime": "dropoff_datetime"}
    )
    ycols = set(y.columns)
    common = [c for c in g.columns if c in ycols]
    return tag_service(g.select(*common), green_tag, column).unionByName(
        tag_service(y.select(*common), yellow_tag, column)
    )
