"""Declarative data checks.

A check counts offending rows or values and passes when the count is 0.
Each check returns a one-row frame with a ``failures`` column; a suite
unions them into one report so the scans share one job (Spark reuses the
identical shuffles of a model that several checks read).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.storage import broadcast_if_small

REPORT_COLUMNS = ["model", "column", "check", "severity", "failures", "status"]


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Number of distinct non-null values that occur more than once."""
    dup = df.filter(F.col(column).isNotNull()).groupBy(column).count().filter(F.col("count") > 1)
    return dup.agg(F.count(F.lit(1)).alias("failures"))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Number of rows where ``column`` is null."""
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures"))


def check_relationships(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows whose non-null ``column`` has no row in ``parent``.

    The parent is de-duplicated and broadcast after a size check; past the
    bound the anti join is shuffled instead.
    """
    keys = broadcast_if_small(parent.select(F.col(parent_column).alias("_parent_key")).distinct())
    orphans = df.filter(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_parent_key"), "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("failures"))


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Number of distinct non-null values outside ``values``."""
    values = list(values)
    bad = F.when(F.col(column).isNotNull() & ~F.col(column).isin(values), F.col(column))
    return df.agg(F.count_distinct(bad).alias("failures"))


def combined_checks(
    df: DataFrame,
    model: str,
    not_null: Sequence[tuple[str, str]] = (),
    relationships: Sequence[tuple[str, str]] = (),
    accepted_values: Sequence[tuple[str, str, Iterable]] = (),
    parent: DataFrame | None = None,
    parent_column: str | None = None,
) -> DataFrame:
    """Several row-level checks of one model in a single scan.

    ``not_null`` and ``relationships`` take (column, severity) pairs,
    ``accepted_values`` (column, severity, values). Every relationship is
    checked against the same ``parent`` key set, joined once per column as
    a broadcast flag (after a size check). Returns report rows (model,
    column, check, severity, failures).
    """
    scan = df
    aggs, rows = [], []
    if relationships:
        keys = broadcast_if_small(parent.select(F.col(parent_column).alias("_k")).distinct())
        for i, (column, _) in enumerate(relationships):
            flag = keys.select(F.col("_k").alias(f"_k{i}"), F.lit(True).alias(f"_hit{i}"))
            scan = scan.join(flag, scan[column] == flag[f"_k{i}"], "left")
    for column, severity in not_null:
        aggs.append(F.count_if(F.col(column).isNull()).alias(f"_f{len(rows)}"))
        rows.append((column, "not_null", severity))
    for i, (column, severity) in enumerate(relationships):
        aggs.append(F.count_if(F.col(column).isNotNull() & F.col(f"_hit{i}").isNull()).alias(f"_f{len(rows)}"))
        rows.append((column, "relationships", severity))
    for column, severity, values in accepted_values:
        bad = F.when(F.col(column).isNotNull() & ~F.col(column).isin(list(values)), F.col(column))
        aggs.append(F.count_distinct(bad).alias(f"_f{len(rows)}"))
        rows.append((column, "accepted_values", severity))
    one = scan.agg(*aggs)
    entries = [
        F.struct(F.lit(model).alias("model"), F.lit(c).alias("column"), F.lit(k).alias("check"),
                 F.lit(sev).alias("severity"), F.col(f"_f{i}").cast("bigint").alias("failures"))
        for i, (c, k, sev) in enumerate(rows)
    ]
    return one.select(F.inline(F.array(*entries)))


def with_status(report_rows: DataFrame) -> DataFrame:
    return report_rows.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    check: str
    severity: str
    frame: DataFrame


def report(checks: Sequence[Check]) -> DataFrame:
    """Union the checks into (model, column, check, severity, failures, status)."""
    out = None
    for c in checks:
        row = c.frame.select(
            F.lit(c.model).alias("model"),
            F.lit(c.column).alias("column"),
            F.lit(c.check).alias("check"),
            F.lit(c.severity).alias("severity"),
            F.col("failures").cast("bigint").alias("failures"),
        )
        out = row if out is None else out.unionByName(row)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")))


class DataQualityError(RuntimeError):
    """Raised when a check of severity 'error' fails."""


def raise_on_errors(report_df: DataFrame) -> DataFrame:
    """Fail the run if any check has status 'error'; return the report."""
    failed = report_df.filter(F.col("status") == "error").select("model", "column", "check", "failures").collect()
    if failed:
        detail = ", ".join(f"{r.model}.{r.column} {r.check}: {r.failures}" for r in failed)
        raise DataQualityError(f"data checks failed: {detail}")
    return report_df
