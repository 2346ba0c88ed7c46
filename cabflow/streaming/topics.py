"""Message topics as Structured Streaming sources and sinks.

A topic's records carry Kafka's columns: ``topic, partition, offset, key,
value, timestamp``. Three transports are supported:

* ``kafka`` - a broker, through Spark's Kafka source and sink (needs the
  Kafka connector on the classpath);
* a **topic dump** - a Parquet table of stored records, read as a file
  stream (every record in one micro-batch) or as a batch;
* a **file topic** - a folder of Parquet segments, one folder per publish.
  It keeps a stream restartable and lets a job stop
  part-way through a topic and resume from its checkpoint.

Sinks write each micro-batch to ``<sink>/batch_id=<n>`` with overwrite, so a
retried batch replaces its own output and nothing is written twice.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cabflow import storage

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)


def _of_topics(records: DataFrame, topic: str | list[str]) -> DataFrame:
    return records.filter(F.col("topic").isin([topic] if isinstance(topic, str) else topic))


def dump_stream(spark: SparkSession, dump_path: str, topic: str | list[str], files_per_batch: int | None = None) -> DataFrame:
    """Records of one or more topics from a Parquet topic dump, as a stream; files are read from oldest to newest."""
    folder, name = os.path.split(dump_path.rstrip("/"))
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if storage.is_folder(spark, dump_path):
        stream = reader.parquet(dump_path)
    else:
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    return _of_topics(stream, topic)


def dump_batch(spark: SparkSession, dump_path: str, topic: str | list[str]) -> DataFrame:
    return _of_topics(spark.read.schema(MESSAGE_SCHEMA).parquet(dump_path), topic)


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Records of a broker topic with the same columns as a dump (needs the Kafka connector)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .select(
            "topic", "partition", "offset",
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "timestamp",
        )
    )


# ---------------------------------------------------------------- file topics

def publish_segment(records: DataFrame, topic_dir: str, number: int) -> None:
    """Add one segment of records (Kafka's columns) to a file topic, unless it is there already."""
    path = f"{topic_dir}/segment-{number:06d}"
    if not storage.exists(records.sparkSession, f"{path}/_SUCCESS"):
        records.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields]).write.mode("overwrite").parquet(path)


# Most records of one segment, for jobs that hold the records of a key in a micro-batch in memory.
MAX_SEGMENT_RECORDS = 4_000_000


def segment_ends(records: DataFrame, segments: int, max_records: int | None = None) -> list[int]:
    """Last offsets of segments with about equally many records, wherever the offsets have gaps; empty without records.

    There are ``segments`` of them, more if they would exceed ``max_records``, and fewer only if there are fewer offsets.
    """
    def cut(count: int) -> Row:
        shares = [i / count for i in range(1, count + 1)]
        return records.agg(F.count("offset").alias("total"), F.max("offset").alias("last"),
                           F.percentile_approx("offset", shares, max(10_000, 10 * count)).alias("ends")).first()

    found = cut(segments)
    if max_records and found["total"] > segments * max_records:
        found = cut(-(-found["total"] // max_records))
    return sorted({*found["ends"], found["last"]}) if found["total"] else []


def publish_new(records: DataFrame, topic_dir: str, segments: int, max_records: int | None = None) -> Iterator[None]:
    """Publish what a topic has beyond its segments so far, one more segment at each step.

    New segments are successive ranges of the new offsets, across all
    partitions, like successive polls of a broker; :func:`segment_ends` says
    where they end. Each is a scan of ``records``, so without ``max_records``
    the number of scans does not grow with the topic.
    """
    spark, number = records.sparkSession, 0
    while storage.exists(spark, f"{topic_dir}/segment-{number:06d}/_SUCCESS"):
        number += 1
    if number:
        past = spark.read.schema(MESSAGE_SCHEMA).parquet(*[f"{topic_dir}/segment-{i:06d}" for i in range(number)])
        last = past.groupBy(F.col("partition").alias("_partition")).agg(F.max("offset").alias("_last")).collect()  # one for each partition
        last = spark.createDataFrame(last, "_partition int, _last bigint")
        records = records.join(F.broadcast(last), F.col("partition") == F.col("_partition"), "left").where(
            F.col("_last").isNull() | (F.col("offset") > F.col("_last")))
    ends = segment_ends(records, segments, max_records)
    if not ends:
        if not number:
            publish_segment(records, topic_dir, 0)
        yield
    for i, end in enumerate(ends):
        new = F.col("offset") <= end
        publish_segment(records.filter(new & (F.col("offset") > ends[i - 1]) if i else new), topic_dir, number + i)
        yield


def file_topic_stream(spark: SparkSession, topic_dir: str) -> DataFrame:
    """All segments not read yet, as one micro-batch when run over what is available."""
    return spark.readStream.schema(MESSAGE_SCHEMA).option("recursiveFileLookup", "true").parquet(topic_dir)


# ---------------------------------------------------------------- runs and sinks

def new_run_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """A fresh folder for one run of a streaming job (checkpoints, sinks)."""
    return f"{storage.dataset_root(spark, data_dir)}/streams/{job}/{uuid.uuid4().hex[:12]}"


def batch_sink(out_dir: str):
    """foreachBatch writer: each micro-batch replaces ``out_dir/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return write


def run_to_sink(
    stream: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    output_mode: str = "update",
    query_name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run a streaming query over everything available, then stop.

    Each micro-batch goes to the sink folder; progress and state go to the
    checkpoint, so a later run with the same checkpoint resumes where this
    one stopped. A new query keeps its state in ``state_partitions``
    partitions (default: the cluster's parallelism); the number is fixed in
    the checkpoint at the first start.
    """
    # An empty first batch folder lets the sink be read even if no batch ran.
    none = stream.sparkSession.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in stream.schema])
    none.write.mode("overwrite").parquet(f"{sink_dir}/batch_id=-1")
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_sink(sink_dir))
        .trigger(availableNow=True)
    )
    if query_name:
        writer = writer.queryName(query_name)
    q = start_with_partitions(writer, stream.sparkSession, state_partitions)
    q.awaitTermination()
    return q


def start_with_partitions(writer, spark: SparkSession, partitions: int | None = None) -> StreamingQuery:
    """Start a streaming query whose shuffles and state use ``partitions`` partitions.

    The query copies the session's settings when it starts, so the session
    value is changed only around ``start()`` and restored right after.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def run_batches(stream: DataFrame, take: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    """Hand everything available to ``take``, batch by batch; progress goes to the checkpoint."""
    query = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(take).trigger(availableNow=True).start()
    query.awaitTermination()


def read_sink(spark: SparkSession, sink_dir: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs of a sink, with their ``batch_id``."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType(), True)])
    return spark.read.schema(full).option("basePath", sink_dir).parquet(sink_dir)


def latest_per_key(updates: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """The last update per key across micro-batches (an upsert's final state)."""
    latest = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_last")
    )
    return latest.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in value_cols])


def console_sink(stream: DataFrame, output_mode: str = "append", processing_time: str = "5 seconds",
                 rows: int = 20, checkpoint_dir: str | None = None) -> StreamingQuery:
    """Print each micro-batch on a fixed processing-time trigger (for watching a stream)."""
    writer = (stream.writeStream.format("console").outputMode(output_mode).option("numRows", rows)
              .option("truncate", "false").trigger(processingTime=processing_time))
    if checkpoint_dir:
        writer = writer.option("checkpointLocation", checkpoint_dir)
    return writer.start()
