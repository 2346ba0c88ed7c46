"""Build small source folders for tests: one Parquet file per table."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from cabflow.schemas import FHV_SCHEMA, GREEN_SCHEMA, HVFHV_SCHEMA, YELLOW_SCHEMA, ZONES_SCHEMA

_ARROW = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "binary": pa.binary(),
}

MESSAGE_COLUMNS = [("topic", "string"), ("partition", "int"), ("offset", "bigint"), ("key", "string"),
                   ("value", "string"), ("timestamp", "timestamp")]
CSV_LINE_COLUMNS = [("source_file", "string"), ("line_number", "bigint"), ("line", "binary")]


def _columns(schema) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


TABLE_COLUMNS = {
    "yellow_trips": _columns(YELLOW_SCHEMA),
    "green_trips": _columns(GREEN_SCHEMA),
    "fhv_trips": _columns(FHV_SCHEMA),
    "hvfhv_trips": _columns(HVFHV_SCHEMA),
    "taxi_zones": _columns(ZONES_SCHEMA),
    "ride_messages": MESSAGE_COLUMNS,
    "csv_lines": CSV_LINE_COLUMNS,
}


def _value(v, kind):
    if kind == "timestamp" and isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.replace(tzinfo=dt.timezone.utc)
    return v


def write_table(folder: str, name: str, rows: list[dict]) -> None:
    cols = TABLE_COLUMNS[name]
    arrays = [pa.array([_value(r.get(c), k) for r in rows], type=_ARROW[k]) for c, k in cols]
    pq.write_table(pa.Table.from_arrays(arrays, names=[c for c, _ in cols]), os.path.join(folder, f"{name}.parquet"))


def source_folder(**tables: list[dict]) -> str:
    """A fresh folder holding the given tables; missing trip tables are empty."""
    folder = tempfile.mkdtemp(prefix="cabflow-src-")
    for name in TABLE_COLUMNS:
        write_table(folder, name, tables.get(name, []))
    return folder


def ts(*args) -> dt.datetime:
    return dt.datetime(*args)
