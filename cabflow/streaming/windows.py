"""Counts in windows and sessions of record time, kept up to date batch by batch.

What has to be remembered lies in a :class:`~cabflow.partition_store.PartitionStore`
and is small: windows that may still grow, or runs of records within a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions import codecs
from cabflow.partition_store import PartitionStore
from cabflow.session import configure
from cabflow.sources import tables
from cabflow.streaming import topics
from cabflow.streaming.jobs import continued_stream_time, latest_times

DAY_MICROS = 86_400_000_000


# ---------------------------------------------------------------- windows that expire

class ExpiringCounts:
    """Rides per vendor in tumbling windows of record time.

    A record is dropped if its window ended ``expiry_seconds`` or more before
    its partition's stream time. Once that holds in every partition, a window
    can no longer grow: it leaves the state and joins the finished counts.
    ``partitions`` lists the topic's partitions; none expires anything before
    its first record.
    """

    def __init__(self, spark: SparkSession, folder: str, partitions: list[tuple[str, int]], size_seconds: int = 60, expiry_seconds: int = 3600) -> None:
        self.spark, self.partitions, self.size = spark, partitions, size_seconds
        self.life = F.make_dt_interval(secs=F.lit(size_seconds + expiry_seconds))
        schema = "topic string, partition int, timestamp timestamp, VendorID bigint, window_start timestamp, count bigint, side string"
        self.store = PartitionStore(spark, folder, T.StructType.fromDDL(schema), ("side",))

    def take(self, batch: DataFrame, number: int) -> None:
        if self.store.manifest()["batch"] >= number:
            return
        field = codecs.json_fields("value")
        rides = batch.withColumn("_f", field).where(F.col("_f").isNotNull() & codecs.has_field(F.col("_f"), "VendorID"))
        start = F.timestamp_seconds(F.floor(F.unix_micros("timestamp") / (self.size * 1_000_000)) * self.size)
        new = rides.select("topic", "partition", "offset", "timestamp", start.alias("window_start"),
                           codecs.json_int(codecs.json_field(F.col("_f"), "VendorID"), "bigint").alias("VendorID")).persist()
        clocks = self.store.read(["side=clock"]).select("topic", "partition", "timestamp")
        timed = continued_stream_time(new, clocks)
        counted = timed.where(F.col("stream_time").isNull() | (F.col("window_start") + self.life > F.col("stream_time")))
        window = ["VendorID", "window_start"]
        counts = counted.groupBy(*window).agg(F.count(F.lit(1)).alias("count")).unionByName(self.store.read(["side=open"]).select(*window, "count"))
        now = latest_times(new, clocks)
        expired = F.lit(False)
        if all(p in now for p in self.partitions) and now:
            expired = F.col("window_start") + self.life <= F.lit(min(now.values()))
        side = F.when(expired, "finished").otherwise("open")
        rows = counts.groupBy(*window).agg(F.sum("count").alias("count")).withColumn("side", side)
        stamps = self.spark.createDataFrame([(*p, t, "clock") for p, t in now.items()], "topic string, partition int, timestamp timestamp, side string")
        self.store.commit(rows.unionByName(stamps, allowMissingColumns=True).hint("rebalance", "side"), ["side=clock", "side=open"], batch=number)
        new.unpersist()

    def read(self) -> DataFrame:
        """Finished and open windows. A partition that the topic gained later may have brought more for a finished one."""
        end = F.col("window_start") + F.make_dt_interval(secs=F.lit(self.size))
        rows = self.store.read(["side=open", "side=finished"]).groupBy("VendorID", "window_start").agg(F.sum("count").alias("count"))
        return rows.select("VendorID", "window_start", end.alias("window_end"), "count")


def stream_tumbling_expiry(spark: SparkSession, data_dir: str, run_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Count rides per vendor in 1-minute windows that are forgotten an hour after their end; a run with the same ``run_dir`` goes on."""
    configure(spark)
    run, dump = run_dir or topics.new_run_dir(spark, data_dir, "tumbling_expiry"), tables.table_path(data_dir, "ride_messages")
    partitions = [tuple(r) for r in topics.dump_batch(spark, dump, "rides").select("topic", "partition").distinct().collect()]
    counts = ExpiringCounts(spark, f"{run}/counts", partitions)
    topics.run_batches(topics.dump_stream(spark, dump, "rides", files_per_batch), counts.take, f"{run}/checkpoint")
    return counts.read()


# ---------------------------------------------------------------- sessions

RUN = {"session_start": F.min, "session_end": F.max, "count": F.sum}


def join_runs(runs: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Join runs of records (``session_start``, ``session_end``, ``count``) of equal ``keys`` that lie at most the gap apart."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("session_start") - F.unix_micros("_reached") > gap_seconds * 1_000_000
    starts = runs.withColumn("_reached", reached).withColumn("_first", F.coalesce(apart, F.lit(True)).cast("int"))
    numbered = starts.withColumn("_run", F.sum("_first").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*keys, "_run").agg(*[how(c).alias(c) for c, how in RUN.items()]).drop("_run")


class SessionCounts:
    """Sessions per payment type: records at most ``gap_seconds`` apart. No record is too late, so a late one may join two sessions.

    The store holds each day's runs of records. A batch changes those of its
    own days only. Records in one slot of the gap's length always belong
    together, so a type has at most one run per slot before runs are joined,
    however many records it has.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = 60) -> None:
        self.gap = gap_seconds
        schema = "payment_type string, session_start timestamp, session_end timestamp, count bigint, day date"
        self.store = PartitionStore(spark, folder, T.StructType.fromDDL(schema), ("day",))

    def take(self, batch: DataFrame, number: int) -> None:
        if self.store.manifest()["batch"] >= number:
            return
        paid = batch.select("timestamp", F.to_date("timestamp").alias("day"), codecs.json_field(codecs.json_fields("value"), "payment_type").alias("payment_type"))
        slot = F.floor(F.unix_micros("timestamp") / (self.gap * 1_000_000))
        new = paid.where("payment_type is not null").groupBy("payment_type", "day", slot.alias("slot")).agg(
            F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"), F.count(F.lit(1)).alias("count")).drop("slot").persist()
        days = [self.store.partition(r[0]) for r in new.select("day").distinct().collect()]
        runs = join_runs(self.store.read(days).unionByName(new), ["payment_type", "day"], self.gap)
        self.store.commit(runs.hint("rebalance", "day"), days, batch=number)
        new.unpersist()

    def read(self) -> DataFrame:
        """All sessions. Only a day's first and last runs can go on in another day, so only these are joined across days."""
        runs, edge = self.store.read(), self.gap * 1_000_000
        at_edge = (F.unix_micros("session_start") % DAY_MICROS <= edge) | (DAY_MICROS - F.unix_micros("session_end") % DAY_MICROS <= edge)
        columns = ["payment_type", *RUN]
        return runs.where(~at_edge).select(*columns).unionByName(join_runs(runs.where(at_edge), ["payment_type"], self.gap).select(*columns))


def stream_session_count(spark: SparkSession, data_dir: str, run_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Count ride records per payment type in sessions closed by a gap of a minute; a run with the same ``run_dir`` goes on."""
    configure(spark)
    run = run_dir or topics.new_run_dir(spark, data_dir, "session_count")
    sessions = SessionCounts(spark, f"{run}/sessions")
    topics.run_batches(topics.dump_stream(spark, tables.table_path(data_dir, "ride_messages"), "rides", files_per_batch), sessions.take, f"{run}/checkpoint")
    return sessions.read()
