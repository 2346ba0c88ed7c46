"""Stream jobs: restart law, and the streaming join against the replay.

Ride messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from tables import source_folder


def _rides(n: int = 40):
    base = dt.datetime(2024, 3, 4, 10)
    out = []
    for i in range(n):
        key = str(i % 3)
        t = base + dt.timedelta(seconds=30 * i)
        value = json.dumps({"VendorID": 1 + i % 2, "tpep_dropoff_datetime": t.strftime("%Y-%m-%dT%H:%M:%S"),
                            "PULocationID": 7, "DOLocationID": int(key)})
        out.append({"topic": "rides", "partition": i % 2, "offset": i // 2, "key": key, "value": value,
                    "timestamp": t})
        pick = {"PULocationID": int(key), "tpep_pickup_datetime": (t + dt.timedelta(minutes=3)).strftime("%Y-%m-%dT%H:%M:%S")}
        out.append({"topic": "rides_pickup_location", "partition": 0, "offset": i, "key": key,
                    "value": json.dumps(pick), "timestamp": t + dt.timedelta(seconds=5)})
    return out


def test_gaps_between_offsets_make_no_more_segments(spark, tmp_path):
    from cabflow.streaming import topics

    rows = [r | {"offset": r["offset"] % 5 + r["offset"] // 5 * 10_000_000} for r in _rides() if r["topic"] == "rides"]
    records = topics.dump_batch(spark, f"{source_folder(ride_messages=rows)}/ride_messages.parquet", "rides")
    sizes = [spark.read.parquet(f"{tmp_path}/topic/segment-{i:06d}").count() for i, _ in enumerate(topics.publish_new(records, f"{tmp_path}/topic", 4))]
    assert sizes == [10] * 4


def test_a_large_topic_is_scanned_no_more_often(spark):
    from cabflow.streaming import topics

    offsets = spark.range(17_000_000).withColumnRenamed("id", "offset")
    assert len(topics.segment_ends(offsets, 4)) == 4
    assert len(topics.segment_ends(offsets, 4, topics.MAX_SEGMENT_RECORDS)) == 5
