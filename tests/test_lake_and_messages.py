"""CSV policies, lake writes, loads and message round trips.

CSV lines and trips below are made up for the tests.
"""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from cabflow import storage
from cabflow.plans import messages, reports
from tables import source_folder

YELLOW_HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID,"
                 "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount,"
                 "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge")
FHV_HEADER = "dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,SR_Flag,Affiliated_base_number"


def lines(source_file: str, texts: list[bytes]) -> list[dict]:
    return [{"source_file": source_file, "line_number": i + 1, "line": t} for i, t in enumerate(texts)]


def yellow_line(vendor="1", pickup="2020-02-01 10:00:00", extra_fields=0, drop_fields=0, fare=".8") -> bytes:
    fields = [vendor, pickup, "2020-02-01 10:10:00", "1", "1.5", "1", "N", "132", "75", "1", fare, "0", "0.5",
              "1", "0", "0.3", "3.1", "2.5"]
    fields = fields[:len(fields) - drop_fields] + ["X"] * extra_fields
    return ",".join(fields).encode("latin-1")


def test_single_file_and_fixed_file_count_reports(spark, sf001):
    reports.monthly_location_revenue(spark, sf001)
    path = reports.report_path(spark, sf001, "monthly_location_revenue")
    assert len(glob.glob(os.path.join(path.replace("file:", ""), "*.parquet"))) == 1
    reports.hvfhv_license_trips(spark, sf001)
    path = reports.report_path(spark, sf001, "hvfhv_hv0003")
    assert len(glob.glob(os.path.join(path.replace("file:", ""), "*.parquet"))) == 24


# ---------------------------------------------------------------- messages

def test_delimited_records_round_trip(spark, odd):
    from cabflow.sources import tables

    y = tables.yellow_trips(spark, odd)
    msgs = messages.delimited_records(y).withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0))
    dec = messages.decode_delimited(msgs).drop("partition", "offset")
    want = y.select(F.col("VendorID").cast("int"), "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
                    F.col("trip_distance").cast("float"), "payment_type", F.col("total_amount").cast("float"))
    assert dec.count() == y.count()
    assert sorted(map(tuple, dec.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_keyed_json_records_round_trip(spark, odd):
    from cabflow.schemas import YELLOW_SCHEMA
    from cabflow.sources import tables

    y = tables.yellow_trips(spark, odd)
    msgs = messages.keyed_json_records(y)
    dec = msgs.select(F.from_json("value", YELLOW_SCHEMA, {"timestampFormat": "yyyy-MM-dd HH:mm:ss"}).alias("r")).select("r.*")
    assert sorted(map(tuple, dec.collect()), key=str) == sorted(map(tuple, y.collect()), key=str)
    keys = msgs.select("key").collect()
    assert sum(k.key is None for k in keys) == y.filter("DOLocationID is null").count()


def test_avro_incompatible_schema_fails(spark, sf001):
    messages.avro_schema_evolution(spark, sf001)
    path = f"{storage.dataset_root(spark, sf001)}/avro/rides_v1"
    with pytest.raises(messages.IncompatibleSchemaError):
        messages.read_under_schema(spark, path, messages.RIDE_RECORD_V1, messages.RIDE_RECORD_INCOMPATIBLE)


def test_avro_schemas_are_compared_without_records(spark, tmp_path):
    def conflicts(*wanted):
        written = messages.avro_schema("R", [{"name": "a", "type": "int"}, {"name": "b", "type": ["null", "string"]}])
        return [c.split(":")[0] for c in messages.schema_conflicts(written, messages.avro_schema("R", list(wanted)))]

    assert conflicts() == []
    assert conflicts({"name": "a", "type": "double"}, {"name": "c", "type": ["string", "null"], "aliases": ["x", "b"]}) == []
    assert conflicts({"name": "a", "type": ["null", {"type": "long"}]}, {"name": "n", "type": "int", "default": 0}) == []
    assert conflicts({"name": "a", "type": "string"}, {"name": "b", "type": "string"}, {"name": "n", "type": "int"}) == ["a", "b", "n"]
    with pytest.raises(Exception) as missing:  # a missing folder is not taken for a schema that does not fit
        messages.read_under_schema(spark, f"{tmp_path}/none", messages.RIDE_RECORD_V1, messages.RIDE_RECORD_V2)
    assert not isinstance(missing.value, messages.IncompatibleSchemaError)


def test_avro_evolution_without_records(spark):
    assert messages.avro_schema_evolution(spark, source_folder()).count() == 0
