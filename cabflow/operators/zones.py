"""Joins of trips to the zone dimension.

The zone lookup is a fixed dimension (one row per location id), so the joins
broadcast it after a size check and never shuffle the trip side. A pickup
zone that holds a large share of trips therefore costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.storage import broadcast_if_small

# Largest dimension we are willing to broadcast.
ZONE_BROADCAST_ROWS = 1_000_000


def join_pickup_dropoff_zones(
    trips: DataFrame,
    zones: DataFrame,
    pickup_col: str = "pickup_locationid",
    dropoff_col: str = "dropoff_locationid",
    zone_id: str = "locationid",
    borough: str = "borough",
    zone: str = "zone",
    exclude_borough: str | None = "Unknown",
) -> DataFrame:
    """Inner-join both trip ends to ``zones``; add borough and zone names.

    Null, unmatched or excluded ids drop the trip. Adds ``pickup_borough``,
    ``pickup_zone``, ``dropoff_borough`` and ``dropoff_zone``.
    """
    dim = zones.select(F.col(zone_id).alias("_zid"), F.col(borough).alias("_b"), F.col(zone).alias("_z"))
    if exclude_borough is not None:
        dim = dim.filter(F.col("_b") != exclude_borough)
    dim = broadcast_if_small(dim, ZONE_BROADCAST_ROWS)
    pu = dim.select(F.col("_zid").alias("_pu_id"), F.col("_b").alias("pickup_borough"), F.col("_z").alias("pickup_zone"))
    do = dim.select(F.col("_zid").alias("_do_id"), F.col("_b").alias("dropoff_borough"), F.col("_z").alias("dropoff_zone"))
    out = trips.join(pu, trips[pickup_col] == pu["_pu_id"], "inner")
    out = out.join(do, out[dropoff_col] == do["_do_id"], "inner")
    return out.drop("_pu_id", "_do_id")


def join_zone_lookup(
    report: DataFrame,
    zones: DataFrame,
    report_key: str = "zone",
    zone_id: str = "LocationID",
    keep: tuple[str, ...] = ("Borough", "Zone", "service_zone"),
    rename: dict[str, str] | None = None,
) -> DataFrame:
    """Inner-join a report to zones on differently named keys, then drop both keys."""
    rename = rename or {"Zone": "zone_name"}
    dim = zones.select(F.col(zone_id).alias("_zid"), *[F.col(c).alias(rename.get(c, c)) for c in keep])
    dim = broadcast_if_small(dim, ZONE_BROADCAST_ROWS)
    out = report.join(dim, report[report_key] == dim["_zid"], "inner")
    return out.drop("_zid", report_key)
