"""Edge cases of single operators and jobs, on small rows built by the tests.

All trips, zones, CSV lines and messages below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from cabflow.functions.trips import base_id, payment_type_description
from cabflow.operators.cleaning import drop_zero_passengers, fill_missing_passengers, filter_date_range
from cabflow.plans import models, reports
from cabflow.streaming import windows
from tables import source_folder, ts

ZONES = [
    {"LocationID": 1, "Borough": "EWR", "Zone": "Newark Airport", "service_zone": "EWR"},
    {"LocationID": 2, "Borough": "Queens", "Zone": "Same Name", "service_zone": "Boro Zone"},
    {"LocationID": 3, "Borough": "Queens", "Zone": "Same Name", "service_zone": "Boro Zone"},
    {"LocationID": 4, "Borough": "Manhattan", "Zone": "Alphabet City ", "service_zone": "Yellow Zone"},
    {"LocationID": 5, "Borough": "Unknown", "Zone": "NA", "service_zone": None},
]


def green(vendor, pickup, pu=2, do=4, **kw):
    row = {"VendorID": vendor, "lpep_pickup_datetime": pickup, "lpep_dropoff_datetime": pickup,
           "PULocationID": pu, "DOLocationID": do, "passenger_count": 1, "trip_distance": 1.0,
           "fare_amount": 10.0, "total_amount": 12.0, "payment_type": 1, "trip_type": 1}
    row.update(kw)
    return row


def yellow(vendor, pickup, pu=2, do=4, **kw):
    row = {"VendorID": vendor, "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup,
           "PULocationID": pu, "DOLocationID": do, "passenger_count": 1, "trip_distance": 1.0,
           "fare_amount": 10.0, "total_amount": 12.0, "payment_type": 1}
    row.update(kw)
    return row


# ---------------------------------------------------------------- cleaning

def test_drop_and_fill_passengers(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "passenger_count int")
    assert sorted(r[0] for r in drop_zero_passengers(df).collect() if r[0] is not None) == [1]
    assert drop_zero_passengers(df).count() == 2
    filled = [r[0] for r in fill_missing_passengers(df).orderBy(F.col("passenger_count").asc_nulls_last()).collect()]
    assert sorted(filled) == [0, 0, 1]
    assert fill_missing_passengers(df).schema["passenger_count"].dataType.simpleString() == "int"


def test_date_range_keeps_whole_last_day(spark):
    df = spark.createDataFrame([(ts(2019, 3, 31, 23, 59, 59),), (ts(2019, 4, 1, 0, 0, 0),), (ts(2019, 3, 1),)],
                               "t timestamp")
    kept = filter_date_range(df, "t", "2019-03-01", "2019-03-31").collect()
    assert sorted(r.t for r in kept) == [ts(2019, 3, 1), ts(2019, 3, 31, 23, 59, 59)]


# ---------------------------------------------------------------- functions

def test_payment_type_description(spark):
    df = spark.createDataFrame([(5,), (7,), (None,), (1,), (6,)], "p int")
    got = [r[0] for r in df.select(payment_type_description("p")).collect()]
    assert got == ["Unknown", None, None, "Credit card", "Voided trip"]


@pytest.mark.parametrize("raw,want", [
    ("B02884", "s/b44"), ("B00021", "s/015"), ("B00009", "a/009"), ("B04096", "e/1000"),
    (None, None), ("BXXXXX", None), ("", None), ("b02884", "s/b44"), ("B00001", "e/001"), ("B00000", "s/000"),
])
def test_base_id(spark, raw, want):
    df = spark.createDataFrame([(raw,)], "b string")
    assert df.select(base_id("b")).first()[0] == want


# ---------------------------------------------------------------- staging, fact, mart

def test_staging_keeps_one_whole_row_per_key_under_any_partitioning(spark):
    rows = [green(1, ts(2019, 1, 1, 10), fare_amount=5.0), green(1, ts(2019, 1, 1, 10), fare_amount=7.0),
            green(None, ts(2019, 1, 1, 11)), green(2, ts(2019, 1, 1, 10))]
    folder = source_folder(green_trips=rows, taxi_zones=ZONES)
    results = []
    for parts in (1, 3):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        df = models.stg_green_trips(spark, folder)
        results.append(sorted((r.vendorid, float(r.fare_amount)) for r in df.collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
    assert len(results[0]) == 2
    assert (1, 5.0) in results[0] or (1, 7.0) in results[0]


def test_fact_drops_unknown_unmatched_and_null_zones(spark):
    rows = [green(1, ts(2019, 1, 1, 1)), green(1, ts(2019, 1, 1, 2), pu=5), green(1, ts(2019, 1, 1, 3), do=99),
            green(1, ts(2019, 1, 1, 4), pu=None), green(1, ts(2019, 1, 1, 5), do=5)]
    folder = source_folder(green_trips=rows, taxi_zones=ZONES)
    fact = models.fact_trips(spark, folder).collect()
    assert len(fact) == 1
    assert fact[0].pickup_zone == "Same Name" and fact[0].dropoff_zone == "Alphabet City "


def test_mart_merges_ids_sharing_a_name_and_sums_ehail_fee(spark):
    g = [green(1, ts(2019, 1, 1, 1), pu=2), green(1, ts(2019, 1, 2, 1), pu=3)]
    y = [yellow(1, ts(2019, 1, 1, 1), pu=2)]
    folder = source_folder(green_trips=g, yellow_trips=y, taxi_zones=ZONES)
    mart = {r.service_type: r for r in models.monthly_zone_revenue(spark, folder).collect()}
    assert mart["Green"].total_monthly_trips == 2
    assert mart["Green"].revenue_monthly_ehail_fee is None
    assert mart["Yellow"].revenue_monthly_ehail_fee == 0.0
    assert mart["Green"].revenue_monthly_fare == 20.0


def test_check_suite_counts_planted_violations(spark):
    g = [green(1, ts(2019, 1, 1, 1), do=99), green(1, ts(2019, 1, 1, 2), payment_type=7),
         green(1, ts(2019, 1, 1, 3), payment_type=0), green(1, ts(2019, 1, 1, 4), pu=5)]
    folder = source_folder(green_trips=g, yellow_trips=[yellow(1, ts(2019, 1, 1, 1))], taxi_zones=ZONES)
    rep = {(r.model, r.column, r.check): r for r in models.check_suite(spark, folder).collect()}
    assert len(rep) == 11
    assert rep[("stg_green_trips", "dropoff_locationid", "relationships")].failures == 1
    assert rep[("stg_green_trips", "dropoff_locationid", "relationships")].status == "error"
    assert rep[("stg_green_trips", "pickup_locationid", "relationships")].failures == 0
    assert rep[("stg_green_trips", "payment_type", "accepted_values")].failures == 2
    assert rep[("stg_yellow_trips", "tripid", "unique")].status == "pass"
    with pytest.raises(Exception):
        models.check_suite(spark, folder, fail_on_error=True)


def test_batch_predict_keeps_rows_and_nulls(spark):
    folder = source_folder(green_trips=[green(1, ts(2019, 1, 1, 1), trip_distance=2.5),
                                        green(1, ts(2019, 1, 1, 2), trip_distance=None)])
    got = sorted((r.predicted_duration is None, r.predicted_duration)
                 for r in reports.batch_predict_duration(spark, folder).collect())
    assert got == [(False, 12.5), (True, None)]


# ---------------------------------------------------------------- streams

def ride_value(vendor=1, pu=238, do=75, total=9.3, pickup="2024-03-04T10:00:00", dropoff="2024-03-04T10:30:00",
               payment_type=2):
    return json.dumps({"VendorID": vendor, "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": dropoff,
                       "passenger_count": 1, "trip_distance": 1.5, "PULocationID": pu, "DOLocationID": do,
                       "payment_type": payment_type, "total_amount": total})


def msg(topic, offset, key, value, t, partition=0):
    return {"topic": topic, "partition": partition, "offset": offset, "key": key, "value": value, "timestamp": t}


def test_sessions_close_after_gap(spark):
    import datetime as dt

    base = ts(2024, 3, 4, 10)
    rides = [msg("rides", i, "1", ride_value(payment_type=1), base + dt.timedelta(seconds=s))
             for i, s in enumerate([0, 60, 121])]
    got = sorted(r["count"] for r in windows.stream_session_count(spark, source_folder(ride_messages=rides)).collect())
    assert got == [1, 2]
