"""Keeps the monthly revenue mart up to date as trips are delivered.

Staged trips and the mart are stored by month of pickup. A delivery is
staged, trips that are stored already are left out, and the mart is built
anew for the months that gained trips, from all their stored trips. Other
months are neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.operators.union import union_all_tagged
from cabflow.operators.zones import join_pickup_dropoff_zones
from cabflow.partition_store import PartitionStore
from cabflow.plans import models
from cabflow.schemas import GREEN_SCHEMA, YELLOW_SCHEMA
from cabflow.session import configure

#: What tells trips of a service apart; equal keys lie in the same month.
TRIP_KEY = ["service_type", "vendorid", "pickup_datetime"]
MONTH = ("year", "month")


def _with_month(rows: DataFrame, time: str) -> DataFrame:
    return rows.withColumns({"year": F.year(time), "month": F.month(time)})


class RevenueMart:
    """The stored trips and revenue mart below a folder."""

    def __init__(self, spark: SparkSession, folder: str, zones: DataFrame) -> None:
        configure(spark)
        self.zones = models.build_dim_zones(zones)
        trips = self._stage(*[spark.createDataFrame([], s) for s in (GREEN_SCHEMA, YELLOW_SCHEMA)])
        self.trips = PartitionStore(spark, f"{folder}/trips", self._nullable(trips), MONTH)
        mart = _with_month(self._revenue(trips), "revenue_month")
        self.mart = PartitionStore(spark, f"{folder}/mart", self._nullable(mart), MONTH)

    @staticmethod
    def _nullable(rows: DataFrame) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema])

    @staticmethod
    def _stage(green: DataFrame, yellow: DataFrame) -> DataFrame:
        staged = union_all_tagged({"Green": models.stage_green(green), "Yellow": models.stage_yellow(yellow)})
        return _with_month(staged, "pickup_datetime")

    def _revenue(self, trips: DataFrame) -> DataFrame:
        return models.build_monthly_zone_revenue(join_pickup_dropoff_zones(trips, self.zones))

    def deliver(self, green: DataFrame, yellow: DataFrame) -> list[str]:
        """Take in raw trips; returns the months whose revenue was built anew.

        Of trips with the same service, vendor and pickup time, the one that
        came first stays, so a repeated delivery changes nothing. If a
        delivery breaks off between its two writes, the next one makes up
        for it, whatever it brings.
        """
        delivered = self._stage(green, yellow)
        months = [self.trips.partition(*r) for r in delivered.select(*MONTH).distinct().collect()]
        known = self.trips.read(months).select(*[F.col(c).alias(f"known_{c}") for c in TRIP_KEY])
        same = [F.col(c) == F.col(f"known_{c}") for c in TRIP_KEY]
        self.trips.commit(delivered.join(known, same, "left_anti").hint("rebalance", *MONTH))
        held = self.trips.manifest()
        touched = [m for m, folders in held["folders"].items() if self.mart.built_from(m) != folders]
        if touched:
            revenue = _with_month(self._revenue(self.trips.read(touched)), "revenue_month")
            self.mart.commit(revenue.coalesce(1), touched, sources={m: held["folders"][m] for m in touched})
        return touched

    def read(self) -> DataFrame:
        return self.mart.read().drop(*MONTH)


def revenue_after_deliveries(spark: SparkSession, folder: str, zones: DataFrame,
                             deliveries: list[tuple[DataFrame, DataFrame]]) -> DataFrame:
    """The mart after some deliveries of green and yellow trips."""
    mart = RevenueMart(spark, folder, zones)
    for green, yellow in deliveries:
        mart.deliver(green, yellow)
    return mart.read()
