"""File readers, timestamp normalisation, monthly scans and the console sink.

CSV files below are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cabflow import storage
from cabflow.operators.cleaning import normalize_timestamps
from cabflow.schemas import YELLOW_SCHEMA
from cabflow.sources import csv_files, tables
from cabflow.streaming import topics


def _write_csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="cabflow-csv-")
    path = os.path.join(folder, "trips.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


HEADER = ",".join(YELLOW_SCHEMA.fieldNames())
ROW = "1,2020-01-01 10:00:00,2020-01-01 10:05:00,1,.8,1,N,132,75,1,5,0,0.5,1,0,0.3,6.8,2.5"


def test_csv_scans_plain_typed_and_external(spark):
    path = _write_csv(f"{HEADER}\n{ROW}\n")
    plain = csv_files.csv_scan(spark, path)
    assert all(t == "string" for _, t in plain.dtypes) and plain.count() == 1
    typed = csv_files.csv_scan_typed(spark, YELLOW_SCHEMA, path, enforce_header=True).first()
    assert typed.trip_distance == 0.8 and typed.VendorID == 1
    ext = csv_files.external_table_csv(spark, "trips_csv_external", path, YELLOW_SCHEMA)
    assert ext.filter(F.col("PULocationID") == 132).count() == 1


def test_normalize_timestamps_picks_the_service_pair(spark):
    df = spark.createDataFrame([("2020-01-01 10:00:00", "2020-01-01 10:05:00")],
                               "lpep_pickup_datetime string, lpep_dropoff_datetime string")
    out = normalize_timestamps(df)
    assert dict(out.dtypes)["lpep_pickup_datetime"] == "timestamp"


def test_streams_read_a_folder_by_local_path_and_by_uri(spark, sf001, tmp_path):
    path = f"{tmp_path}/ride_messages.parquet"
    dump = tables.ride_messages(spark, sf001)
    dump.repartition(12).write.parquet(path)
    for place in (path, f"file://{path}"):
        name = "rides_" + str(place.startswith("file"))
        query = (topics.dump_stream(spark, place, "rides").writeStream.format("memory").queryName(name)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(name).count() == dump.filter("topic = 'rides'").count() > 0


def test_rebuilding_a_table_keeps_earlier_frames_readable(spark, tmp_path):
    first = storage.store_table(spark.range(3), spark, str(tmp_path), "numbers")
    assert storage.store_table(spark.range(5), spark, str(tmp_path), "numbers").count() == 5
    assert first.count() == 3
    assert storage.store_table(spark.range(2), spark, str(tmp_path), "numbers", mode="append").count() == 7


def test_console_sink_runs(spark, sf001):
    stream = topics.dump_stream(spark, tables.table_path(sf001, "ride_messages"), "rides").groupBy("partition").count()
    q = topics.console_sink(stream, output_mode="complete", processing_time="1 second", rows=5)
    q.processAllAvailable()
    q.stop()
    assert q.lastProgress is not None
