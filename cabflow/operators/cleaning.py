"""Row filters and fixes applied before loading trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.trips import col_


def drop_zero_passengers(df: DataFrame, column: str = "passenger_count") -> DataFrame:
    """Remove rows whose passenger count is 0; rows with an unknown count stay."""
    return df.filter(~F.col(column).eqNullSafe(0))


def fill_missing_passengers(df: DataFrame, column: str = "passenger_count", value: int = 0) -> DataFrame:
    """Set a null passenger count to ``value``; column order and type stay."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value).cast(df.schema[column].dataType)))


def date_in_range(ts: str | Column, start: str | dt.date, end: str | dt.date) -> Column:
    """Pickup *date* within [start, end], both ends included (whole last day)."""
    return col_(ts).cast("date").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))


def filter_date_range(
    df: DataFrame,
    ts: str,
    start: str | dt.date,
    end: str | dt.date,
    partition_column: str | None = None,
) -> DataFrame:
    """Keep rows whose date of ``ts`` lies in [start, end].

    When the table is partitioned on a date column, the same bounds are also
    applied to that column so the scan prunes partitions; a filter on the
    timestamp alone cannot prune them.
    """
    cond = date_in_range(ts, start, end)
    if partition_column:
        cond = cond & F.col(partition_column).between(
            F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
        )
    return df.filter(cond)


def month_range(ts: str | Column, year: int, month: int) -> Column:
    """Rows whose timestamp falls in one calendar month, as a sargable range."""
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    c = col_(ts)
    return (c >= F.lit(start)) & (c < F.lit(end))


def normalize_timestamps(df: DataFrame, fmt: str | None = None) -> DataFrame:
    """Parse the pickup and dropoff time columns of whichever service the frame holds.

    The ``tpep_`` pair is used when present, otherwise the ``lpep_`` pair;
    text columns are parsed (with ``fmt`` if given), timestamp columns kept.
    """
    for prefix in ("tpep", "lpep"):
        pair = [f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"]
        if all(c in df.columns for c in pair):
            out = df
            for c in pair:
                if df.schema[c].dataType.simpleString() != "timestamp":
                    parsed = F.try_to_timestamp(F.col(c), F.lit(fmt)) if fmt else F.col(c).try_cast("timestamp")
                    out = out.withColumn(c, parsed)
            return out
    return df
