"""Staging, star and mart models of the trip warehouse.

Staging models are views over the raw tables (nothing is computed until a
core model reads them); the zone dimension, the trip facts and the monthly
revenue mart are stored tables, so downstream reads start from files.

Data flow::

    green_trips ─┐ stage (filter, dedup, key, cast) ─┐
    yellow_trips ┘                                   ├ union ─ zones x2 ─ fact_trips ─ monthly_zone_revenue
    taxi_zones ──── dim_zones ───────────────────────┘
    fhv_trips ───── stage (2019) ─ zones x2 ─ fact_fhv_trips
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow import storage
from cabflow.functions.trips import payment_type_description, to_staged_decimal, trip_key
from cabflow.operators import quality
from cabflow.operators.cleaning import date_in_range
from cabflow.operators.dedup import dedup_first
from cabflow.operators.union import union_all_tagged
from cabflow.operators.zones import join_pickup_dropoff_zones
from cabflow.schemas import STAGED_DECIMAL, STAGED_FHV_COLUMNS, STAGED_TRIP_COLUMNS, ZONE_NAME_COLUMNS
from cabflow.session import configure
from cabflow.sources import tables

FACT_COLUMNS = STAGED_TRIP_COLUMNS + ["service_type"] + ZONE_NAME_COLUMNS
FHV_FACT_COLUMNS = STAGED_FHV_COLUMNS + ZONE_NAME_COLUMNS

# Money sums of the monthly mart, by source column.
MART_SUMS = [
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("ehail_fee", "revenue_monthly_ehail_fee"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
    ("congestion_surcharge", "revenue_monthly_congestion_surcharge"),
]


# ---------------------------------------------------------------- staging

def stage_trips(
    raw: DataFrame,
    pickup: str,
    dropoff: str,
    trip_type: str | int = "trip_type",
    ehail_fee: str | int = "ehail_fee",
    tiebreak: list[str] | None = None,
) -> DataFrame:
    """Stage green or yellow trips into the 22 staged columns.

    Drops null vendors, keeps one whole row per (vendor, pickup time), adds
    the trip key, renames, casts codes to bigint and money to decimal(38,9),
    and decodes the payment type. ``trip_type`` and ``ehail_fee`` name a
    column or give a constant for services that lack it.
    """
    df = raw.filter(F.col("VendorID").isNotNull())
    df = dedup_first(df, ["VendorID", pickup], tiebreak)

    def const_or_col(v, cast):
        return (F.lit(v) if not isinstance(v, str) else F.col(v)).cast(cast)

    return df.select(
        trip_key("VendorID", pickup).alias("tripid"),
        F.col("VendorID").cast("bigint").alias("vendorid"),
        F.col("RatecodeID").cast("bigint").alias("ratecodeid"),
        F.col("PULocationID").cast("bigint").alias("pickup_locationid"),
        F.col("DOLocationID").cast("bigint").alias("dropoff_locationid"),
        F.col(pickup).alias("pickup_datetime"),
        F.col(dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        to_staged_decimal("trip_distance").alias("trip_distance"),
        const_or_col(trip_type, "bigint").alias("trip_type"),
        to_staged_decimal("fare_amount").alias("fare_amount"),
        to_staged_decimal("extra").alias("extra"),
        to_staged_decimal("mta_tax").alias("mta_tax"),
        to_staged_decimal("tip_amount").alias("tip_amount"),
        to_staged_decimal("tolls_amount").alias("tolls_amount"),
        (to_staged_decimal(ehail_fee) if isinstance(ehail_fee, str) else F.lit(ehail_fee).cast(STAGED_DECIMAL)).alias(
            "ehail_fee"
        ),
        to_staged_decimal("improvement_surcharge").alias("improvement_surcharge"),
        to_staged_decimal("total_amount").alias("total_amount"),
        F.col("payment_type").cast("bigint").alias("payment_type"),
        payment_type_description("payment_type").alias("payment_type_description"),
        to_staged_decimal("congestion_surcharge").alias("congestion_surcharge"),
    )


def stage_green(raw: DataFrame) -> DataFrame:
    return stage_trips(raw, "lpep_pickup_datetime", "lpep_dropoff_datetime")


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Yellow trips have no trip type or e-hail fee: type 1 and fee 0."""
    return stage_trips(raw, "tpep_pickup_datetime", "tpep_dropoff_datetime", trip_type=1, ehail_fee=0)


def stg_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green trips, exposed as view ``stg_green_trips``."""
    df = stage_green(tables.green_trips(spark, data_dir))
    df.createOrReplaceTempView("stg_green_trips")
    return df


def stg_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips (trip type 1, e-hail fee 0), exposed as view ``stg_yellow_trips``."""
    df = stage_yellow(tables.yellow_trips(spark, data_dir))
    df.createOrReplaceTempView("stg_yellow_trips")
    return df


def stage_fhv(raw: DataFrame, start: str = "2019-01-01", end: str = "2019-12-31") -> DataFrame:
    """FHV trips picked up in [start, end] renamed and cast; no dedup, no key."""
    return raw.filter(date_in_range("pickup_datetime", start, end)).select(
        F.col("dispatching_base_num"),
        F.col("Affiliated_base_number"),
        F.col("PUlocationID").cast("bigint").alias("pickup_locationid"),
        F.col("DOlocationID").cast("bigint").alias("dropoff_locationid"),
        F.col("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        F.col("SR_Flag").cast("bigint").alias("SR_Flag"),
    )


def stg_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged 2019 FHV trips, exposed as view ``stg_fhv_trips``."""
    df = stage_fhv(tables.fhv_trips(spark, data_dir))
    df.createOrReplaceTempView("stg_fhv_trips")
    return df


# ---------------------------------------------------------------- core

def build_dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: 'Boro' in the service zone becomes 'Green'."""
    return zones.select(
        F.col("LocationID").cast("int").alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension, stored as table ``dim_zones``."""
    dim = build_dim_zones(tables.taxi_zones(spark, data_dir))
    return storage.store_table(dim.coalesce(1), spark, data_dir, "dim_zones")


def build_fact_trips(green: DataFrame, yellow: DataFrame, zones_dim: DataFrame) -> DataFrame:
    """Union staged services and keep trips whose two zones are known."""
    union = union_all_tagged({"Green": green, "Yellow": yellow})
    return join_pickup_dropoff_zones(union, zones_dim).select(*FACT_COLUMNS)


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip fact over staged green and yellow, stored as table ``fact_trips``."""
    zones_dim = dim_zones(spark, data_dir)
    fact = build_fact_trips(stg_green_trips(spark, data_dir), stg_yellow_trips(spark, data_dir), zones_dim)
    return storage.store_table(fact, spark, data_dir, "fact_trips")


def build_fact_fhv_trips(stg_fhv: DataFrame, zones_dim: DataFrame) -> DataFrame:
    return join_pickup_dropoff_zones(stg_fhv, zones_dim).select(*FHV_FACT_COLUMNS)


def fact_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """FHV trip fact, stored as table ``fact_fhv_trips``."""
    zones_dim = dim_zones(spark, data_dir)
    fact = build_fact_fhv_trips(stg_fhv_trips(spark, data_dir), zones_dim)
    return storage.store_table(fact, spark, data_dir, "fact_fhv_trips")


# ---------------------------------------------------------------- mart

def build_monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Per pickup zone name, month and service: 9 sums, trip count, 2 averages.

    Sums stay exact decimals until the end and are shown as double; an
    average is that sum divided by the non-null count. The aggregate is
    partial-then-final, so a busy zone is combined map-side.
    """
    aggs = [F.sum(src).alias(f"_s_{dst}") for src, dst in MART_SUMS]
    aggs += [
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.sum("passenger_count").alias("_sum_pc"),
        F.count("passenger_count").alias("_n_pc"),
        F.sum("trip_distance").alias("_sum_td"),
        F.count("trip_distance").alias("_n_td"),
    ]
    g = fact.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        F.date_trunc("month", F.col("pickup_datetime")).alias("revenue_month"),
        F.col("service_type"),
    ).agg(*aggs)
    return g.select(
        "revenue_zone",
        "revenue_month",
        "service_type",
        *[F.col(f"_s_{dst}").cast("double").alias(dst) for _, dst in MART_SUMS],
        F.col("total_monthly_trips"),
        (F.col("_sum_pc").cast("double") / F.col("_n_pc")).alias("avg_monthly_passenger_count"),
        (F.col("_sum_td").cast("double") / F.col("_n_td")).alias("avg_monthly_trip_distance"),
    )


def mart_checks(mart: DataFrame) -> list[quality.Check]:
    return [
        quality.Check(
            "monthly_zone_revenue",
            "revenue_monthly_total_amount",
            "not_null",
            "error",
            quality.check_not_null(mart, "revenue_monthly_total_amount"),
        )
    ]


def monthly_zone_revenue(spark: SparkSession, data_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Flagship: build staging, dimension and fact, then the stored revenue mart.

    The mart's not-null check runs after the build and is stored as table
    ``monthly_zone_revenue_checks``; with ``fail_on_error`` a failure raises.
    """
    configure(spark)
    fact = fact_trips(spark, data_dir)
    mart = storage.store_table(build_monthly_zone_revenue(fact), spark, data_dir, "monthly_zone_revenue")
    checks = storage.store_table(quality.report(mart_checks(mart)), spark, data_dir, "monthly_zone_revenue_checks")
    if fail_on_error:
        quality.raise_on_errors(checks)
    return mart


def daily_trip_counts_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips of the trip fact per pickup day and service, for a dashboard of volumes."""
    configure(spark)
    day = F.to_date("pickup_datetime").alias("pickup_date")
    return fact_trips(spark, data_dir).groupBy(day, "service_type").agg(F.count(F.lit(1)).alias("trips"))


# ---------------------------------------------------------------- checks and counts

def staging_checks(model: str, staged: DataFrame, zones: DataFrame, dropoff_severity: str) -> DataFrame:
    """The five declared checks of a staged trip model, in two passes.

    Uniqueness needs a group-by on the key; the other four (not-null,
    two relationships, accepted values) share one aggregate over a single
    scan of the staged model.
    """
    unique = quality.check_unique(staged, "tripid").select(
        F.lit(model).alias("model"), F.lit("tripid").alias("column"), F.lit("unique").alias("check"),
        F.lit("warn").alias("severity"), F.col("failures").cast("bigint").alias("failures"))
    others = quality.combined_checks(
        staged, model,
        not_null=[("tripid", "warn")],
        relationships=[("pickup_locationid", "warn"), ("dropoff_locationid", dropoff_severity)],
        accepted_values=[("payment_type", "warn", range(1, 7))],
        parent=zones, parent_column="LocationID",
    )
    return unique.unionByName(others)


def check_suite(spark: SparkSession, data_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Run the eleven declared checks on the staged trips and the mart.

    Relationships are checked against the raw zone lookup, so ids of
    'Unknown' zones pass. Returns one row per check with its status; with
    ``fail_on_error`` any 'error' status raises :class:`DataQualityError`.
    """
    configure(spark)
    zones = tables.taxi_zones(spark, data_dir)
    green = stg_green_trips(spark, data_dir)
    yellow = stg_yellow_trips(spark, data_dir)
    mart = monthly_zone_revenue(spark, data_dir)
    rows = (
        staging_checks("stg_green_trips", green, zones, "error")
        .unionByName(staging_checks("stg_yellow_trips", yellow, zones, "warn"))
        .unionByName(quality.report(mart_checks(mart)).drop("status"))
    )
    out = storage.store_table(quality.with_status(rows).coalesce(1), spark, data_dir, "check_results")
    if fail_on_error:
        quality.raise_on_errors(out)
    return out


def model_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the built models; the trip fact counted within 2019-2020."""
    configure(spark)
    fact = fact_trips(spark, data_dir)
    fhv_fact = fact_fhv_trips(spark, data_dir)
    parts = [
        ("stg_green_trips", stg_green_trips(spark, data_dir)),
        ("stg_yellow_trips", stg_yellow_trips(spark, data_dir)),
        ("fact_trips", fact.filter(date_in_range("pickup_datetime", "2019-01-01", "2020-12-31"))),
        ("stg_fhv_trips", stg_fhv_trips(spark, data_dir)),
        ("fact_fhv_trips", fhv_fact),
    ]
    out = None
    for name, df in parts:
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("model"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out
