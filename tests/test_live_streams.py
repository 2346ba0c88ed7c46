"""Live stream jobs give the same rows for any batches, stops and repetitions.

Topics are those of the test tables, cut into files of rising offsets, or
made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from cabflow.sources import tables
from cabflow.streaming import windows
from tables import source_folder, write_table

T0 = dt.datetime(2024, 3, 4, 10)


def cut(spark, source: str, folder: str, pieces: int, ahead: str | None = None) -> list:
    """The ride messages in ``pieces`` files of rising offsets; with ``ahead``, that topic comes as a whole first."""
    rows = tables.ride_messages(spark, source).toPandas()
    rank = rows.groupby(["topic", "partition"])["offset"].rank(pct=True)
    part = (rank * pieces).clip(upper=pieces - 1).astype(int)
    if ahead:
        part = part.where(rows["topic"] != ahead, -1)
    return [rows[part == i] for i in sorted(part.unique())]


def put(folder: str, number: int, rows) -> None:
    """Add one file to the topic dump; later files are newer."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(f"{folder}/ride_messages.parquet", exist_ok=True)
    path = f"{folder}/ride_messages.parquet/part-{number:05d}.parquet"
    table = pa.Table.from_pandas(rows, preserve_index=False)
    times = table.schema.get_field_index("timestamp")
    pq.write_table(table.set_column(times, "timestamp", table["timestamp"].cast(pa.timestamp("us", tz="UTC"))), path)
    os.utime(path, (1_700_000_000 + 10 * number,) * 2)


def rows_of(df) -> list:
    return sorted(map(str, df.collect()))


def message(topic, offset, value, minute=0, key="5"):
    return {"topic": topic, "partition": 0, "offset": offset, "key": key, "value": value, "timestamp": T0 + dt.timedelta(minutes=minute)}


def test_expired_windows_leave_the_state(spark, tmp_path):
    counts, sizes = windows.ExpiringCounts(spark, str(tmp_path), [("rides", 0)]), []
    value = json.dumps({"VendorID": 1})
    for number, start in enumerate(range(0, 600, 120)):
        rows = [message("rides", m, value, m) for m in range(start, start + 120)]
        if number == 4:
            rows.append(message("rides", 600, value, 599 - 61))  # its window expires at this very moment
            rows.append(message("rides", 601, value, 599 - 60))
        counts.take(tables.ride_messages(spark, source_folder(ride_messages=rows)), number)
        counts.take(tables.ride_messages(spark, source_folder(ride_messages=rows)), number)  # a repeated batch changes nothing
        sizes.append(counts.store.read(["side=open"]).count())
    assert sizes == [61] * 5  # a window lives for its minute and an hour
    found = {(r["window_start"] - T0).seconds // 60: r["count"] for r in counts.read().collect()}
    assert found == dict.fromkeys(range(600), 1) | {539: 2}


def test_a_late_record_joins_sessions_also_across_midnight(spark, tmp_path):
    sessions = windows.SessionCounts(spark, str(tmp_path))
    value, midnight = json.dumps({"payment_type": 2}), dt.datetime(2024, 3, 5)

    def take(number, *seconds):
        rows = [message("rides", number, value) | {"timestamp": midnight + dt.timedelta(seconds=s)} for s in seconds]
        sessions.take(tables.ride_messages(spark, source_folder(ride_messages=rows)), number)
        return sorted(((r["session_start"] - midnight).total_seconds(), (r["session_end"] - midnight).total_seconds(), r["count"]) for r in sessions.read().collect())

    assert take(0, -200, -90, 30, 91, 500) == [(-200, -200, 1), (-90, -90, 1), (30, 30, 1), (91, 91, 1), (500, 500, 1)]
    assert take(1, -30, 31) == [(-200, -200, 1), (-90, 91, 5), (500, 500, 1)]
    assert take(2, -145) == [(-200, 91, 7), (500, 500, 1)]
