"""Ride messages: encode trips as topic records, decode records into rows, Avro files.

Encoders turn whole tables into keyed messages with column expressions
(``to_json``, ``concat_ws``); decoders do the reverse and never fail a batch
on a bad message: JSON values that are not objects go to a quarantine table,
bad fields become null.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import storage
from cabflow.functions import codecs
from cabflow.schemas import YELLOW_COLUMNS
from cabflow.session import configure
from cabflow.sinks.files import write_parquet
from cabflow.sources import tables
from cabflow.streaming import topics

# Spark's Avro container-file format, addressed by class name so it also
# works where the short name ``avro`` is not registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def _topic_dir(spark: SparkSession, data_dir: str, topic: str) -> str:
    return f"{storage.dataset_root(spark, data_dir)}/topics/{topic}"


# ---------------------------------------------------------------- encode

def keyed_json_records(trips: DataFrame, key_column: str = "DOLocationID", columns: list[str] = YELLOW_COLUMNS) -> DataFrame:
    """One message per trip: key = ``key_column`` as text, value = the row as JSON."""
    return trips.select(
        F.col(key_column).cast("string").alias("key"),
        codecs.to_json_record(columns).alias("value"),
    )


def publish_keyed_records(spark: SparkSession, data_dir: str, topic: str = "rides") -> DataFrame:
    """Yellow trips as JSON ride messages keyed by dropoff zone, sent to the rides topic."""
    configure(spark)
    msgs = keyed_json_records(tables.yellow_trips(spark, data_dir))
    return write_parquet(msgs, _topic_dir(spark, data_dir, topic))


DELIMITED_FIELDS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
                    "trip_distance", "payment_type", "total_amount"]


def delimited_records(trips: DataFrame, key_column: str = "VendorID", fields: list[str] = DELIMITED_FIELDS) -> DataFrame:
    """One message per trip: key = vendor id text, value = fields joined by ', '."""
    types = {f.name: f.dataType for f in trips.schema.fields}
    return trips.select(
        F.col(key_column).cast("string").alias("key"),
        codecs.delimited_encode(fields, types=types).alias("value"),
    )


def publish_delimited_records(spark: SparkSession, data_dir: str, topic: str = "rides_csv") -> DataFrame:
    """Yellow trips as ', '-delimited ride messages keyed by vendor id."""
    configure(spark)
    msgs = delimited_records(tables.yellow_trips(spark, data_dir))
    return write_parquet(msgs, _topic_dir(spark, data_dir, topic))


# ---------------------------------------------------------------- decode

DELIMITED_RIDE_SCHEMA = T.StructType([
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.FloatType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("total_amount", T.FloatType()),
])


def decode_delimited(records: DataFrame, schema: T.StructType = DELIMITED_RIDE_SCHEMA) -> DataFrame:
    """Typed rows of ', '-delimited values by position; fields past the schema are ignored."""
    return records.filter(F.col("value").isNotNull()).select(
        "partition", "offset", *codecs.delimited_decode(F.col("value"), schema)
    )


def delimited_decode_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimited ride messages of topic 'rides_csv' as typed rows."""
    configure(spark)
    return decode_delimited(topics.dump_batch(spark, tables.table_path(data_dir, "ride_messages"), "rides_csv"))


# Fields of the snake-case JSON ride message and their types.
JSON_RIDE_FIELDS = [
    ("vendor_id", "int"), ("tpep_pickup_datetime", "timestamp"), ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "int"), ("trip_distance", "decimal"), ("rate_code_id", "int"),
    ("store_and_fwd_flag", "string"), ("pu_location_id", "int"), ("do_location_id", "int"),
    ("payment_type", "int"), ("fare_amount", "decimal"), ("extra", "decimal"), ("mta_tax", "decimal"),
    ("tip_amount", "decimal"), ("tolls_amount", "decimal"), ("improvement_surcharge", "decimal"),
    ("total_amount", "decimal"), ("congestion_surcharge", "decimal"),
]


def decode_json_rides(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded, quarantined) JSON ride records.

    Times may be strings or one-element arrays; ids, counts and codes may be
    numbers or integer text; money may be numbers or decimal text and is
    kept as exact decimal(38,9). Unknown fields are ignored.
    """
    parsed = records.withColumn("_f", codecs.json_fields("value"))
    cols = []
    for name, kind in JSON_RIDE_FIELDS:
        text = codecs.json_field(F.col("_f"), name)
        if kind == "int":
            cols.append(codecs.json_int(text).alias(name))
        elif kind == "timestamp":
            cols.append(codecs.json_timestamp(text).alias(name))
        elif kind == "decimal":
            cols.append(codecs.json_decimal(text).alias(name))
        else:
            cols.append(text.alias(name))
    decoded = parsed.filter(F.col("_f").isNotNull()).select("partition", "offset", *cols)
    quarantined = parsed.filter(F.col("_f").isNull()).drop("_f")
    return decoded, quarantined


def json_decode_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode topic 'rides_json'; values that are not JSON objects go to quarantine."""
    configure(spark)
    records = topics.dump_batch(spark, tables.table_path(data_dir, "ride_messages"), "rides_json")
    decoded, quarantined = decode_json_rides(records)
    storage.store_table(quarantined, spark, data_dir, "rides_json_quarantine")
    return decoded


# ---------------------------------------------------------------- Avro

def avro_schema(name: str, fields: list[dict]) -> str:
    return json.dumps({"type": "record", "name": name, "namespace": "cabflow.rides", "fields": fields})


# Key and value records of a ride, as Avro schemas.
RIDE_KEY_SCHEMA = avro_schema("RideKey", [{"name": "vendor_id", "type": "int"}])
RIDE_VALUE_SCHEMA = avro_schema("RideValue", [
    {"name": "vendor_id", "type": "int"},
    {"name": "passenger_count", "type": "int"},
    {"name": "trip_distance", "type": "float"},
    {"name": "payment_type", "type": "int"},
    {"name": "total_amount", "type": "float"},
])

# Three versions of the simple ride record: the first, a compatible
# successor (renamed field with an alias, new optional field) and an
# incompatible one (string field turned int).
RIDE_RECORD_V1 = avro_schema("RideRecord", [
    {"name": "vendor_id", "type": "string"},
    {"name": "passenger_count", "type": "int"},
    {"name": "trip_distance", "type": "double"},
])
RIDE_RECORD_V2 = avro_schema("RideRecord", [
    {"name": "vendorId", "type": "string", "aliases": ["vendor_id"]},
    {"name": "passenger_count", "type": "int"},
    {"name": "trip_distance", "type": "double"},
    {"name": "pu_location_id", "type": ["null", "long"], "default": None},
])
RIDE_RECORD_INCOMPATIBLE = avro_schema("RideRecord", [
    {"name": "vendorId", "type": "int", "aliases": ["vendor_id"]},
    {"name": "passenger_count", "type": "int"},
    {"name": "trip_distance", "type": "double"},
])


def write_avro(df: DataFrame, path: str, schema_json: str | None = None) -> None:
    w = df.write.mode("overwrite").format(AVRO_FORMAT)
    if schema_json:
        w = w.option("avroSchema", schema_json)
    w.save(path)


def read_avro(spark: SparkSession, path: str, schema_json: str | None = None) -> DataFrame:
    r = spark.read.format(AVRO_FORMAT)
    if schema_json:
        r = r.option("avroSchema", schema_json)
    return r.load(path)


def avro_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode trips as Avro key and value records, write them, read them back.

    Trips with a null in any encoded field are not sent.
    """
    configure(spark)
    y = tables.yellow_trips(spark, data_dir)
    fields = ["VendorID", "passenger_count", "trip_distance", "payment_type", "total_amount"]
    sent = y.dropna(subset=fields)
    records = sent.select(
        F.struct(F.col("VendorID").cast("int").alias("vendor_id")).alias("key"),
        F.struct(
            F.col("VendorID").cast("int").alias("vendor_id"),
            F.col("passenger_count").cast("int").alias("passenger_count"),
            F.col("trip_distance").cast("float").alias("trip_distance"),
            F.col("payment_type").cast("int").alias("payment_type"),
            F.col("total_amount").cast("float").alias("total_amount"),
        ).alias("value"),
    )
    path = f"{storage.dataset_root(spark, data_dir)}/avro/rides_key_value"
    write_avro(records, path)
    return read_avro(spark, path).select("value.*")


class IncompatibleSchemaError(RuntimeError):
    """Raised when records written under one schema cannot be read under another."""


# What a value may be read as, beside its own type.
WIDER_TYPES = {"int": {"long", "float", "double"}, "long": {"float", "double"}, "float": {"double"}, "string": {"bytes"}, "bytes": {"string"}}


def _branches(schema_type) -> list:
    return schema_type if isinstance(schema_type, list) else [schema_type]


def _readable(written, wanted) -> bool:
    """Whether every value of a written type fits the wanted one; of a union, every branch."""
    def fits(one, other) -> bool:
        one, other = (t["type"] if isinstance(t, dict) and isinstance(t["type"], str) and len(t) == 1 else t for t in (one, other))
        return one == other or (isinstance(one, str) and isinstance(other, str) and other in WIDER_TYPES.get(one, ()))

    return all(any(fits(w, r) for r in _branches(wanted)) for w in _branches(written))


def schema_conflicts(writer_json: str, reader_json: str) -> list[str]:
    """Why records of one flat Avro schema cannot be read under another; empty if they can.

    A field is found by its name or an alias. One that the records lack needs
    a default; one that they have must be of the same type or a narrower one.
    Nested types count as equal only if they are written alike.
    """
    written = {f["name"]: f["type"] for f in json.loads(writer_json)["fields"]}
    conflicts = []
    for field in json.loads(reader_json)["fields"]:
        source = next((n for n in (field["name"], *field.get("aliases", ())) if n in written), None)
        if source is None:
            if "default" not in field:
                conflicts.append(f"{field['name']}: not in the records, and without a default")
        elif not _readable(written[source], field["type"]):
            conflicts.append(f"{field['name']}: written as {json.dumps(written[source])}, wanted as {json.dumps(field['type'])}")
    return conflicts


def read_under_schema(spark: SparkSession, path: str, writer_json: str, reader_json: str) -> DataFrame:
    """Read Avro records written with one schema under another; fails before reading if the schemas do not fit."""
    conflicts = schema_conflicts(writer_json, reader_json)
    if conflicts:
        raise IncompatibleSchemaError("; ".join(conflicts))
    return read_avro(spark, path, reader_json)


def avro_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ride records with the first schema, read them under the compatible successor.

    Reading under the incompatible schema must fail; if it does not, this
    job raises.
    """
    configure(spark)
    y = tables.yellow_trips(spark, data_dir).filter(
        F.col("VendorID").isNotNull() & F.col("passenger_count").isNotNull() & F.col("trip_distance").isNotNull())
    v1 = y.select(
        F.col("VendorID").cast("string").alias("vendor_id"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
    )
    path = f"{storage.dataset_root(spark, data_dir)}/avro/rides_v1"
    write_avro(v1, path, RIDE_RECORD_V1)
    try:
        read_under_schema(spark, path, RIDE_RECORD_V1, RIDE_RECORD_INCOMPATIBLE)
    except IncompatibleSchemaError:
        pass
    else:
        raise IncompatibleSchemaError("records were readable under the incompatible schema")
    v2 = read_under_schema(spark, path, RIDE_RECORD_V1, RIDE_RECORD_V2)
    return v2.select("vendorId", "passenger_count", "trip_distance", "pu_location_id")
