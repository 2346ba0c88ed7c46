"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedup_first(
    df: DataFrame,
    keys: Sequence[str],
    tiebreak: Sequence[str] | None = None,
    rank_column: str = "_rn",
) -> DataFrame:
    """One whole input row per ``keys``.

    The survivor is the first row in ``tiebreak`` order (default: every other
    column, ascending, nulls first), so the choice is the same under any
    partitioning. The plan is a shuffle on the keys and a sort; Spark inserts
    a partial group limit before the shuffle, so repeated keys are thinned
    map-side and a hot key never ships all its copies.
    """
    keys = list(keys)
    if tiebreak is None:
        tiebreak = [c for c in df.columns if c not in keys]
    order = [F.col(c).asc_nulls_first() for c in tiebreak] or [F.lit(1)]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_column, F.row_number().over(w)).filter(F.col(rank_column) == 1).drop(rank_column)
