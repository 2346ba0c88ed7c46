"""Revenue reports and ad-hoc trip queries over the raw trip tables.

Every aggregate here is a single partial-then-final hash aggregation, so a
busy zone or day is combined on the map side before the shuffle. Money is
summed as exact decimals and shown as double at the end, so results do not
depend on the order rows arrive in.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import storage
from cabflow.functions.trips import base_id, to_staged_decimal
from cabflow.operators.cleaning import drop_zero_passengers as drop_zero_passenger_rows
from cabflow.operators.union import union_common_columns
from cabflow.operators.zones import join_pickup_dropoff_zones, join_zone_lookup
from cabflow.session import configure
from cabflow.sinks.files import write_parquet
from cabflow.sources import tables
from cabflow.storage import broadcast_if_small


def exact_sum(c: str) -> F.Column:
    """Sum of two-decimal money values as an exact decimal, shown as double."""
    return F.sum(to_staged_decimal(c)).cast("double")


def exact_mean(c: str) -> F.Column:
    return (F.sum(to_staged_decimal(c)).cast("double") / F.count(c)).cast("double")


def report_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{storage.dataset_root(spark, data_dir)}/reports/{name}"


# ---------------------------------------------------------------- unions

def trips_union_common(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow trips on their 18 shared columns, tagged by service."""
    configure(spark)
    return union_common_columns(tables.green_trips(spark, data_dir), tables.yellow_trips(spark, data_dir))


def count_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per service over the green and yellow union."""
    return trips_union_common(spark, data_dir).groupBy("service_type").agg(F.count(F.lit(1)).alias("trips"))


# Money sums of the monthly location report: source column -> report column.
MONTHLY_LOCATION_SUMS = {
    "fare_amount": "revenue_monthly_fare",
    "extra": "revenue_monthly_extra",
    "mta_tax": "revenue_monthly_mta_tax",
    "tip_amount": "revenue_monthly_tip_amount",
    "tolls_amount": "revenue_monthly_tolls_amount",
    "improvement_surcharge": "revenue_monthly_improvement_surcharge",
    "total_amount": "revenue_monthly_total_amount",
    "congestion_surcharge": "revenue_monthly_congestion_surcharge",
}


def build_monthly_location_revenue(union: DataFrame) -> DataFrame:
    sums = [exact_sum(src).alias(dst) for src, dst in MONTHLY_LOCATION_SUMS.items()]
    return union.groupBy(
        F.col("PULocationID").alias("revenue_zone"),
        F.date_trunc("month", F.col("pickup_datetime")).alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *sums,
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        exact_mean("trip_distance").alias("avg_monthly_trip_distance"),
    )


def monthly_location_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per pickup location id and service, written as one Parquet file."""
    report = build_monthly_location_revenue(trips_union_common(spark, data_dir))
    return write_parquet(report, report_path(spark, data_dir, "monthly_location_revenue"), single_file=True)


# ---------------------------------------------------------------- hourly revenue

def hourly_revenue(trips: DataFrame, pickup: str, since: dt.datetime) -> DataFrame:
    """Per hour and pickup location from ``since``: amount and record count."""
    return (
        trips.filter(F.col(pickup) >= F.lit(since))
        .groupBy(F.date_trunc("hour", F.col(pickup)).alias("hour"), F.col("PULocationID").alias("zone"))
        .agg(exact_sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("number_records"))
    )


def join_outer_revenue(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Full outer join of two hourly reports on (hour, zone); null keys never match."""
    g = green.select("hour", "zone", F.col("amount").alias("green_amount"),
                     F.col("number_records").alias("green_number_records"))
    y = yellow.select(F.col("hour").alias("_yh"), F.col("zone").alias("_yz"),
                      F.col("amount").alias("yellow_amount"),
                      F.col("number_records").alias("yellow_number_records"))
    j = g.join(y, (g["hour"] == y["_yh"]) & (g["zone"] == y["_yz"]), "full_outer")
    return j.select(
        F.coalesce("hour", "_yh").alias("hour"),
        F.coalesce("zone", "_yz").alias("zone"),
        "green_amount", "green_number_records", "yellow_amount", "yellow_number_records",
    )


def hourly_revenue_by_zone(spark: SparkSession, data_dir: str, since: dt.datetime = dt.datetime(2020, 1, 1)) -> DataFrame:
    """Hourly green and yellow revenue side by side, named by zone.

    Each service's hourly report is written as Parquet first; the joined
    report reads them back, so the join works on small aggregates.
    """
    configure(spark)
    g = write_parquet(hourly_revenue(tables.green_trips(spark, data_dir), "lpep_pickup_datetime", since),
                      report_path(spark, data_dir, "revenue_green_hourly"))
    y = write_parquet(hourly_revenue(tables.yellow_trips(spark, data_dir), "tpep_pickup_datetime", since),
                      report_path(spark, data_dir, "revenue_yellow_hourly"))
    joined = join_outer_revenue(g, y)
    named = join_zone_lookup(joined, tables.taxi_zones(spark, data_dir)).select(
        "hour", "green_amount", "green_number_records", "yellow_amount", "yellow_number_records",
        "Borough", "zone_name", "service_zone",
    )
    return write_parquet(named, report_path(spark, data_dir, "revenue_hourly_joined"))


def keyed_reduce_revenue(spark: SparkSession, data_dir: str, since: dt.datetime = dt.datetime(2020, 1, 1)) -> DataFrame:
    """Hourly green revenue per pickup location as a keyed sum-and-count reduction.

    The partial aggregate before the shuffle plays the role of a combiner;
    the final aggregate after it is the reduce.
    """
    configure(spark)
    green = tables.green_trips(spark, data_dir)
    return (
        green.filter(F.col("lpep_pickup_datetime") >= F.lit(since))
        .groupBy(F.date_trunc("hour", "lpep_pickup_datetime").alias("hour"), F.col("PULocationID").alias("zone"))
        .agg(exact_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("count"))
    )


# ---------------------------------------------------------------- green trip questions

def same_day_trip_count(spark: SparkSession, data_dir: str, day: str = "2019-01-15") -> DataFrame:
    """Green trips that start and end on ``day``."""
    configure(spark)
    d = F.lit(day).cast("date")
    green = tables.green_trips(spark, data_dir)
    return green.filter(
        (F.to_date("lpep_pickup_datetime") == d) & (F.to_date("lpep_dropoff_datetime") == d)
    ).agg(F.count(F.lit(1)).alias("trips"))


def daily_max_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest green trip per pickup day, longest first."""
    configure(spark)
    green = tables.green_trips(spark, data_dir)
    return (
        green.groupBy(F.to_date("lpep_pickup_datetime").alias("day"))
        .agg(F.max("trip_distance").alias("max_trip_distance"))
        .orderBy(F.col("max_trip_distance").desc_nulls_last())
    )


def passenger_count_breakdown(
    spark: SparkSession, data_dir: str, day: str = "2019-01-01", counts: tuple[int, ...] = (2, 3)
) -> DataFrame:
    """Green trips per passenger count among ``counts`` picked up on ``day``."""
    configure(spark)
    green = tables.green_trips(spark, data_dir)
    return (
        green.filter((F.to_date("lpep_pickup_datetime") == F.lit(day).cast("date")) & F.col("passenger_count").isin(list(counts)))
        .groupBy("passenger_count")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def max_tip_by_zone_pair(
    spark: SparkSession, data_dir: str, pickup_zone: str | None = None, pickup_location_id: int = 74
) -> DataFrame:
    """Largest tip per dropoff zone name for trips from one pickup zone name.

    The pickup zone is given by name, or else by the name of
    ``pickup_location_id``; the name is resolved by a join, not collected.
    Ids that share a name merge.
    """
    configure(spark)
    green = tables.green_trips(spark, data_dir).select("PULocationID", "DOLocationID", "tip_amount")
    zones = broadcast_if_small(tables.taxi_zones(spark, data_dir).select("LocationID", "Zone"))
    if pickup_zone is not None:
        target = spark.range(1).select(F.lit(pickup_zone).alias("_target"))
    else:
        target = zones.filter(F.col("LocationID") == pickup_location_id).select(F.col("Zone").alias("_target"))
    pz = zones.join(F.broadcast(target), zones["Zone"] == target["_target"]).select(
        F.col("LocationID").alias("_pu"), F.col("Zone").alias("pickup_zone"))
    dz = zones.select(F.col("LocationID").alias("_do"), F.col("Zone").alias("dropoff_zone"))
    j = green.join(pz, green["PULocationID"] == pz["_pu"]).join(dz, F.col("DOLocationID") == dz["_do"])
    return (
        j.groupBy("pickup_zone", "dropoff_zone")
        .agg(F.max("tip_amount").alias("max_tip_amount"))
        .orderBy(F.col("max_tip_amount").desc_nulls_last())
    )


# ---------------------------------------------------------------- high-volume FHV

def hvfhv_dates_base_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-volume trips with pickup and dropoff dates and a coded base id."""
    configure(spark)
    hv = tables.hvfhv_trips(spark, data_dir)
    return hv.select(
        base_id("dispatching_base_num").alias("base_id"),
        F.to_date("pickup_datetime").alias("pickup_date"),
        F.to_date("dropoff_datetime").alias("dropoff_date"),
        "PULocationID",
        "DOLocationID",
    )


def hvfhv_license_trips(spark: SparkSession, data_dir: str, license_num: str = "HV0003", num_files: int = 24) -> DataFrame:
    """Trips of one high-volume licence, written as Parquet in ``num_files`` files."""
    configure(spark)
    hv = tables.hvfhv_trips(spark, data_dir)
    trips = hv.filter(F.col("hvfhs_license_num") == license_num).select(
        "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID"
    )
    return write_parquet(trips, report_path(spark, data_dir, f"hvfhv_{license_num.lower()}"), num_files=num_files)


# ---------------------------------------------------------------- batch scoring

def stand_in_duration_model(batch: pd.DataFrame) -> pd.Series:
    """Placeholder duration model: five times the trip distance."""
    return batch["trip_distance"] * 5.0


def apply_model_in_batches(
    df: DataFrame,
    model: Callable[[pd.DataFrame], pd.Series],
    output: str = "predicted_duration",
    output_type: T.DataType = T.DoubleType(),
) -> DataFrame:
    """Score Arrow batches with a pandas model, keeping rows and input columns.

    ``model`` receives a pandas DataFrame of one batch and returns one value
    per row. Batches stream through the Python worker; no partition is held
    whole in memory.
    """
    schema = T.StructType(df.schema.fields + [T.StructField(output, output_type, True)])

    def score(batches):
        for pdf in batches:
            pred = model(pdf)
            out = pdf.copy()
            out[output] = pd.Series(pred, index=pdf.index)
            yield out

    return df.mapInPandas(score, schema)


def batch_predict_duration(
    spark: SparkSession, data_dir: str, model: Callable[[pd.DataFrame], pd.Series] = stand_in_duration_model
) -> DataFrame:
    """Score green trips with a duration model applied to whole batches."""
    configure(spark)
    green = tables.green_trips(spark, data_dir).select(
        "VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance"
    )
    return apply_model_in_batches(green, model)


# ---------------------------------------------------------------- cleaning and profiling

def drop_zero_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips without zero-passenger rows, loaded to table ``yellow_trips_clean``."""
    configure(spark)
    kept = drop_zero_passenger_rows(tables.yellow_trips(spark, data_dir))
    return storage.store_table(kept, spark, data_dir, "yellow_trips_clean")


def profile_columns(df: DataFrame, keep: F.Column, stages: tuple[str, str] = ("raw", "clean")) -> DataFrame:
    """Row count and per-column type, null and zero counts, before and after a filter.

    One scan computes both stages: the 'clean' counts are the same counts
    restricted to rows where ``keep`` holds. The single result row is then
    unpivoted to one row per (stage, column).
    """
    numeric = (T.NumericType,)
    aggs = []
    for stage, cond in ((stages[0], F.lit(True)), (stages[1], keep)):
        aggs.append(F.count_if(cond).alias(f"{stage}__rows"))
        for f in df.schema.fields:
            c = F.col(f.name)
            aggs.append(F.count_if(cond & c.isNull()).alias(f"{stage}__{f.name}__null"))
            zero = F.count_if(cond & (c == 0)) if isinstance(f.dataType, numeric) else F.lit(0).cast("bigint")
            aggs.append(zero.alias(f"{stage}__{f.name}__zero"))
    one = df.agg(*aggs)
    entries = []
    for stage in stages:
        for f in df.schema.fields:
            entries.append(
                F.struct(
                    F.lit(stage).alias("stage"),
                    F.lit(f.name).alias("column"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"{stage}__rows").cast("bigint").alias("row_count"),
                    F.col(f"{stage}__{f.name}__null").cast("bigint").alias("null_count"),
                    F.col(f"{stage}__{f.name}__zero").cast("bigint").alias("zero_count"),
                )
            )
    return one.select(F.inline(F.array(*entries)))


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile yellow trips before and after dropping zero-passenger rows."""
    configure(spark)
    yellow = tables.yellow_trips(spark, data_dir)
    return profile_columns(yellow, ~F.col("passenger_count").eqNullSafe(0))


# ---------------------------------------------------------------- travel times

def build_zone_pair_travel_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, median and 90th percentile of the duration per pair of known zones.

    Trips are counted per pair and duration before any pair is brought
    together, so the busiest pair costs no more rows than it has distinct
    durations. The ranks are whole numbers: both percentiles are exact.
    """
    duration = F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")
    pair = ["PULocationID", "DOLocationID"]
    counted = trips.select(*pair, duration.alias("duration")).filter("duration > 0").groupBy(*pair, "duration").agg(
        F.count(F.lit(1)).alias("n"))
    of_pair = Window.partitionBy(*pair)
    up_to = of_pair.orderBy("duration").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.select(*pair, "duration", F.sum("n").over(up_to).alias("rank"), F.sum("n").over(of_pair).alias("trips"))
    times = ranked.groupBy(*pair).agg(
        F.max("trips").alias("trips"),
        (F.min(F.when(2 * F.col("rank") >= F.col("trips"), F.col("duration"))) / 1e6).alias("median_seconds"),
        (F.min(F.when(10 * F.col("rank") >= 9 * F.col("trips"), F.col("duration"))) / 1e6).alias("p90_seconds"),
    )
    named = join_pickup_dropoff_zones(times, zones, *pair, zone_id="LocationID", borough="Borough", zone="Zone")
    return named.select(*[F.col(c).cast("int").alias(c) for c in pair], "pickup_zone", "dropoff_zone",
                        "trips", "median_seconds", "p90_seconds")


def zone_pair_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and slow travel times between every two zones, over all green and yellow trips."""
    return build_zone_pair_travel_times(trips_union_common(spark, data_dir), tables.taxi_zones(spark, data_dir))


# ---------------------------------------------------------------- duplicates

def trip_versions(trips: DataFrame) -> DataFrame:
    """The different rows of trips with a vendor, each with ``copies``, how often it stands."""
    return trips.filter(F.col("VendorID").isNotNull()).groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What keeping one row per vendor and pickup time discards, by service and month of pickup.

    Plain copies of a row are told from trips with several different rows.
    The month's revenue lies between ``lowest_total`` and ``highest_total``,
    whichever rows are kept. All versions of the latter trips are stored for
    review in tables ``conflicting_green_trips`` and ``conflicting_yellow_trips``.
    """
    configure(spark)
    parts = []
    for service, table, pickup in (("Green", "green_trips", "lpep_pickup_datetime"), ("Yellow", "yellow_trips", "tpep_pickup_datetime")):
        versions = trip_versions(tables.read_table(spark, data_dir, table))
        total = F.coalesce(F.col("total_amount"), F.lit(0.0)).cast("decimal(38,9)")
        trips = versions.groupBy("VendorID", F.col(pickup).alias("pickup")).agg(
            F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"), F.min(total).alias("low"), F.max(total).alias("high"))
        conflicts = trips.filter("versions > 1").select(F.col("VendorID").alias("_vendor"), "pickup")
        storage.store_table(versions.join(conflicts, (F.col("VendorID") == F.col("_vendor")) & (F.col(pickup) == F.col("pickup")), "left_semi"),
                            spark, data_dir, f"conflicting_{table}")
        parts.append(trips.groupBy(F.lit(service).alias("service_type"), F.date_trunc("month", "pickup").alias("revenue_month")).agg(
            F.sum("rows").alias("source_rows"), F.count(F.lit(1)).alias("trips"), F.sum(F.col("rows") - F.col("versions")).alias("surplus_copies"),
            F.count_if(F.col("versions") > 1).alias("conflicting_trips"),
            F.sum("low").cast("double").alias("lowest_total"), F.sum("high").cast("double").alias("highest_total")))
    return parts[0].unionByName(parts[1])
