"""Where jobs keep what they store, and guards for what they broadcast.

Stored tables live in the shared folder the cluster names in
``spark.checkpoint.dir``; executors can be lost at any time, so anything a
job persists must be on storage every node sees. Only when that setting is
absent (a laptop or a test) does :func:`workspace` pick a fresh local folder
and register it as the checkpoint directory.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WORKSPACE_SUBDIR = "cabflow"


def workspace(spark: SparkSession) -> str:
    """Root folder for stored tables, lakes, models and stream checkpoints."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            base = None
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="cabflow-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/") + "/" + _WORKSPACE_SUBDIR


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path."""
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def exists(spark: SparkSession, path: str) -> bool:
    files, at = _file_system(spark, path)
    return files.exists(at)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path on any storage is a folder; raises if there is nothing."""
    files, at = _file_system(spark, path)
    return files.getFileStatus(at).isDirectory()


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders on any storage whose path matches a glob pattern."""
    files, at = _file_system(spark, pattern)
    return sorted(s.getPath().toString() for s in files.globStatus(at) or [])


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    return [p.rsplit("/", 1)[-1] for p in list_paths(spark, pattern)]


def read_text(spark: SparkSession, path: str) -> str:
    """A small file on any storage."""
    files, at = _file_system(spark, path)
    stream = files.open(at)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file on any storage; it appears whole. Fails if there is one already."""
    files, at = _file_system(spark, f"{path}.{uuid.uuid4().hex}.part")
    stream = files.create(at, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    _, target = _file_system(spark, path)
    if files.exists(target) or not files.rename(at, target):
        raise FileExistsError(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode("utf-8"))


def source_version(spark: SparkSession, path: str) -> str:
    """Changes whenever a file or a folder of files at ``path`` is written anew."""
    files, at = _file_system(spark, path)
    parts = sorted(f"{s.getPath().getName()} {s.getLen()} {s.getModificationTime()}" for s in files.listStatus(at))
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:12]


def dataset_tag(data_dir: str) -> str:
    """A short stable name for a source folder, used to namespace outputs."""
    norm = os.path.abspath(data_dir.rstrip("/")) if "://" not in data_dir else data_dir.rstrip("/")
    base = re.sub(r"[^0-9A-Za-z]+", "_", os.path.basename(norm)).strip("_").lower() or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:8]
    return f"{base}_{digest}"


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Output root for everything derived from one source folder."""
    return f"{workspace(spark)}/{dataset_tag(data_dir)}"


def database_for(spark: SparkSession, data_dir: str) -> str:
    """Catalog database that holds the tables built from one source folder."""
    name = "cabflow_" + dataset_tag(data_dir)
    location = f"{dataset_root(spark, data_dir)}/catalog"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def store_table(
    df: DataFrame,
    spark: SparkSession,
    data_dir: str,
    name: str,
    partition_by: list[str] | None = None,
    sort_within: list[str] | None = None,
    mode: str = "overwrite",
    managed: bool = False,
) -> DataFrame:
    """Persist ``df`` as catalog table ``name`` and return its stored rows.

    With ``mode='overwrite'`` the rows go to a new folder, to which the
    table then points, so frames that read the earlier version stay valid;
    ``'append'`` adds to the table. A ``managed`` table's files belong to the
    catalog, which deletes them when the table is replaced.
    Reading the stored table back cuts the lineage: later steps and retries
    start from the files, not from a recomputation.
    """
    db = database_for(spark, data_dir)
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode(mode).format("parquet")
    if not managed and not (mode == "append" and spark.catalog.tableExists(f"{db}.{name}")):
        writer = writer.option("path", f"{dataset_root(spark, data_dir)}/tables/{name}/{uuid.uuid4().hex}")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(f"`{db}`.`{name}`")
    spark.catalog.refreshTable(f"`{db}`.`{name}`")
    return spark.table(f"`{db}`.`{name}`")


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast only after checking the side is small.

    Counting at most ``max_rows + 1`` rows bounds the check itself. Past the
    bound the frame is returned unhinted, so the planner falls back to a
    shuffled (sort-merge) join and adaptive execution handles skew.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
