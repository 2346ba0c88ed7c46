"""Parquet tables of a source folder: ``{data_dir}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabflow.session import configure

TRIP_TABLES = ("yellow_trips", "green_trips", "fhv_trips", "hvfhv_trips")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the Parquet scan."""
    configure(spark)
    return spark.read.parquet(table_path(data_dir, name))


def parquet_scan(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet by file, directory or glob; several paths form one frame."""
    configure(spark)
    return spark.read.parquet(*paths)


def yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "yellow_trips")


def green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "green_trips")


def fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fhv_trips")


def hvfhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hvfhv_trips")


def taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")


def ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_messages")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines")
