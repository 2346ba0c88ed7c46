"""Session set-up shared by all jobs."""

from __future__ import annotations

import contextlib
import hashlib
import io
import os
import zipfile

from pyspark.sql import SparkSession

# Trip times are wall-clock times of the source, stored as UTC instants.
# Dates, hours and months must be taken in UTC so they never shift.
SESSION_TIME_ZONE = "UTC"


_SHIPPED: set[str] = set()


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on and make the package importable on executors."""
    if spark.conf.get("spark.sql.session.timeZone") != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    ship_package(spark)
    return spark


def _package_digest(root: str) -> str:
    h = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                path = os.path.join(folder, name)
                h.update(path[len(root):].encode())
                with open(path, "rb") as f:
                    h.update(f.read())
    return h.hexdigest()[:12]


def ship_package(spark: SparkSession) -> None:
    """Add this package to the Python path of executors (like ``--py-files``).

    Jobs that run Python on executors (batch scoring, per-key state) need
    the package there. The zip is written once per package version into the
    shared workspace and added once per application.
    """
    from cabflow import storage

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_root = os.path.dirname(os.path.abspath(__file__))
    target = f"{storage.workspace(spark)}/pyfiles/cabflow-{_package_digest(pkg_root)}.zip"
    if not storage.exists(spark, target):
        content = io.BytesIO()
        with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as zf:
            base = os.path.dirname(pkg_root)
            for folder, _, files in os.walk(pkg_root):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, base))
        with contextlib.suppress(FileExistsError):  # another application wrote the same version meanwhile
            storage.write_bytes(spark, target, content.getvalue())
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def build_session(
    master: str = "local[*]",
    app_name: str = "cabflow",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session for command-line runs and tests.

    On a cluster the session comes from spark-submit; there only
    :func:`configure` is needed. Adaptive execution stays on so shuffles
    coalesce and skewed joins split at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", SESSION_TIME_ZONE)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)
