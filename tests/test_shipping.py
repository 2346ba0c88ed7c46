"""Python stages on executors find the package, wherever the workspace lies."""

from __future__ import annotations

import os
import subprocess
import sys

import pyspark

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from cabflow.session import build_session
spark = build_session("local-cluster[1,1,1024]", extra_conf={{
    "spark.checkpoint.dir": "viewfs://store/shared", "spark.hadoop.fs.viewfs.mounttable.store.link./shared": "file://{folder}",
    "spark.executorEnv.PYTHONPATH": "", "spark.executor.memory": "1g", "spark.driver.host": "127.0.0.1"}})

def where(batches):
    import cabflow
    for batch in batches:
        yield batch.assign(place=cabflow.__file__)

print(spark.range(1).mapInPandas(where, "id long, place string").first()["place"])
"""


def writable_spark_home(folder):
    """Links to the installed Spark: a local cluster's worker makes its ``work`` folder there, and the installation may be read-only."""
    installed = os.environ.get("SPARK_HOME") or os.path.dirname(pyspark.__file__)
    home = folder / "spark"
    home.mkdir()
    for name in os.listdir(installed):
        if name != "work":
            (home / name).symlink_to(os.path.join(installed, name))
    return str(home)


def test_package_is_shipped_from_a_workspace_on_another_file_system(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = tmp_path / "job.py"
    script.write_text(SCRIPT.format(root=root, folder=tmp_path))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    env["SPARK_HOME"] = writable_spark_home(tmp_path)
    run = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=170)
    assert run.returncode == 0, run.stderr[-2000:]
    assert "cabflow-" in run.stdout and ".zip" in run.stdout
