"""Where cabs are wanted: waits for the next ride of a zone, and forecasts of pickups."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow import storage
from cabflow.operators.ordered import prefix_aggregate
from cabflow.plans.reports import trips_union_common
from cabflow.sources import tables
from cabflow.storage import broadcast_if_small

DAY_MICROS = 86_400_000_000


def known_zones(zones: DataFrame) -> DataFrame:
    return zones.where("Borough <> 'Unknown'").select("LocationID", "Zone")


# ---------------------------------------------------------------- waits

def zone_events(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """One row for each known zone and moment: how many rides end there, and whether one starts."""
    starts = trips.select(F.col("PULocationID").alias("LocationID"), F.col("pickup_datetime").alias("at"), F.lit(0).alias("ends"))
    ends = trips.where("dropoff_datetime > pickup_datetime").select(F.col("DOLocationID").alias("LocationID"), F.col("dropoff_datetime").alias("at"), F.lit(1).alias("ends"))
    known = broadcast_if_small(known_zones(zones).select("LocationID"))
    return (starts.unionByName(ends).where("at is not null").join(known, "LocationID", "left_semi")
            .groupBy("LocationID", "at").agg(F.sum("ends").alias("dropoffs"), (F.min("ends") == 0).alias("starts")))


def next_pickups(events: DataFrame) -> DataFrame:
    """Adds ``wait``: microseconds until the next start in the zone, 0 at the same moment, null if there is none.

    Time is scanned backwards, one task for each zone and day, so that a busy zone is spread over its days.
    """
    back = -F.unix_micros("at")
    rows = events.withColumn("_back", back)
    found = prefix_aggregate(rows, ["LocationID"], F.floor(F.col("_back") / DAY_MICROS), ["_back"], F.when(F.col("starts"), F.col("_back")), "max", "_next", inclusive=True)
    return found.withColumn("wait", F.col("_back") - F.col("_next")).drop("_back", "_next")


def build_next_pickup_waits(events: DataFrame, zones: DataFrame, soon_seconds: int = 660) -> DataFrame:
    """Dropoffs, those soon followed by a pickup, and the exact median wait, for each zone and hour of day.

    Dropoffs are counted per wait before an hour is brought together. A busy zone has short waits, so few different ones.
    """
    group = ["LocationID", "dropoff_hour"]
    waits = next_pickups(events).where("dropoffs > 0").groupBy("LocationID", F.hour("at").alias("dropoff_hour"), "wait").agg(F.sum("dropoffs").alias("n"))
    timed = F.when(F.col("wait").isNotNull(), F.col("n"))
    of_group = Window.partitionBy(*group)
    up_to = of_group.orderBy(F.col("wait").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = waits.withColumns({"rank": F.sum(timed).over(up_to), "timed": F.sum(timed).over(of_group)})
    hours = ranked.groupBy(*group).agg(
        F.sum("n").alias("dropoffs"),
        F.coalesce(F.sum(F.when(F.col("wait") < soon_seconds * 1_000_000, F.col("n"))), F.lit(0)).alias("soon_followed"),
        (F.min(F.when(2 * F.col("rank") >= F.col("timed"), F.col("wait"))) / 1e6).alias("median_wait_seconds"))
    return hours.join(broadcast_if_small(known_zones(zones)), "LocationID").select(*group, "Zone", "dropoffs", "soon_followed", "median_wait_seconds")


def next_pickup_wait_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon after a dropoff the next ride starts in the same zone, by zone and hour of day."""
    zones = tables.taxi_zones(spark, data_dir)
    events = storage.store_table(zone_events(trips_union_common(spark, data_dir), zones), spark, data_dir, "zone_events")
    return build_next_pickup_waits(events, zones)


# ---------------------------------------------------------------- forecast

SPANS = (28, 91, 364, 10_000)  # days looked back; the last one means all there are
PRIOR_TRIPS = 500  # a zone's weekdays lean on those of all zones as if by this many trips


def month_after(day: dt.date, months: int = 1) -> dt.date:
    """First day of the month ``months`` after that of ``day``; a negative number goes back."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, 1)


def forecast_month(daily: DataFrame, zones: DataFrame, since: dt.date, month: dt.date, span: int) -> DataFrame:
    """Expected trips of each zone and day of a month from the ``span`` days before it, at the earliest ``since``.

    ``even`` is the zone's mean per day; ``weekly`` spreads it over the days of the week. Nothing from ``month`` on is looked at.
    """
    start = max(since, month - dt.timedelta(days=span))
    days = (month - start).days
    past = daily.where((F.col("pickup_date") >= F.lit(start)) & (F.col("pickup_date") < F.lit(month)))
    past = past.groupBy("LocationID", F.weekday("pickup_date").alias("weekday")).agg(F.sum("trips").alias("trips"))
    by_weekday = past.groupBy("weekday").agg(F.sum("trips").alias("all_trips"))
    by_weekday = by_weekday.withColumn("usual", F.col("all_trips") / F.sum("all_trips").over(Window.partitionBy())).drop("all_trips")  # seven rows
    by_zone = past.groupBy("LocationID").agg(F.sum("trips").alias("zone_trips"))
    last = month_after(month) - dt.timedelta(days=1)
    grid = zones.select("LocationID", F.explode(F.sequence(F.lit(month), F.lit(last))).alias("pickup_date")).withColumn("weekday", F.weekday("pickup_date"))
    seen = grid.join(by_zone, "LocationID", "left").join(past, ["LocationID", "weekday"], "left").join(F.broadcast(by_weekday), "weekday", "left")
    seen = seen.na.fill(0, ["zone_trips", "trips", "usual"])
    share = (F.col("trips") + PRIOR_TRIPS * F.col("usual")) / (F.col("zone_trips") + PRIOR_TRIPS)
    even = F.col("zone_trips") / days
    return seen.select("LocationID", "pickup_date", F.lit(span).alias("span"), even.alias("even"), (even * 7 * share).alias("weekly"))


def with_actual(forecast: DataFrame, daily: DataFrame) -> DataFrame:
    return forecast.join(daily, ["LocationID", "pickup_date"], "left").na.fill(0, ["trips"])


def best_setting(daily: DataFrame, zones: DataFrame, since: dt.date, month: dt.date, trials: int = 3) -> tuple[int, str]:
    """The span and the column of :func:`forecast_month` that would have erred least in the months before ``month``."""
    past = reduce(DataFrame.unionByName, [forecast_month(daily, zones, since, month_after(month, -back), span)
                                          for back in range(1, trials + 1) for span in SPANS])
    squares = {kind: F.sum((F.col(kind) - F.col("trips")) ** 2).alias(kind) for kind in ("even", "weekly")}
    errors = with_actual(past, daily).groupBy("span").agg(*squares.values()).collect()  # one row for each span
    ranked = sorted((r[kind], kind, -r["span"]) for r in errors for kind in squares)
    return (-ranked[0][2], ranked[0][1]) if ranked else (SPANS[-1], "even")


def build_demand_forecast(daily: DataFrame, zones: DataFrame, since: dt.date, month: dt.date) -> DataFrame:
    """Forecast of one month for every known zone and day, beside what took place."""
    zones = broadcast_if_small(known_zones(zones))
    span, kind = best_setting(daily, zones, since, month)
    rows = with_actual(forecast_month(daily, zones, since, month, span), daily).join(zones, "LocationID")
    return rows.select("LocationID", "Zone", "pickup_date", F.col(kind).alias("expected_trips"), F.col("trips").alias("actual_trips"))


def zone_demand_forecast(spark: SparkSession, data_dir: str, since: dt.date = dt.date(2019, 1, 1), month: dt.date = dt.date(2020, 12, 1)) -> DataFrame:
    """Taxi pickups to expect in every zone on each day of ``month``, learnt from the days between ``since`` and it.

    How far to look back and whether weekdays matter is settled by the three months before.
    """
    trips = trips_union_common(spark, data_dir).select(F.col("PULocationID").alias("LocationID"), F.to_date("pickup_datetime").alias("pickup_date"))
    daily = trips.where((F.col("pickup_date") >= F.lit(since)) & (F.col("pickup_date") < F.lit(month_after(month)))).groupBy(
        "LocationID", "pickup_date").agg(F.count(F.lit(1)).alias("trips"))
    return build_demand_forecast(storage.store_table(daily, spark, data_dir, "daily_zone_pickups"), tables.taxi_zones(spark, data_dir), since, month)
