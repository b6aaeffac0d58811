"""Session construction and shared-storage helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps, AQE for runtime re-planning and skew
# splitting, Arrow for the few Python stages, tables split by a column without sorting
# whole rows by it, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "capstan", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's default settings.

    On a cluster pass the master of the cluster manager and size
    ``shuffle_partitions`` to the data (about 128 MB of shuffle per partition).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    for key, value in conf.items():
        if not key.startswith("spark.ui") and key != "spark.sql.shuffle.partitions":
            try:
                spark.conf.set(key, value)
            except Exception:
                pass
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir``). Only when it is unset in local
    mode, as in tests, a fresh temporary folder is made and registered; on a cluster
    an unset folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = sc.getConf().get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage: "
                             "jobs write intermediate tables and stream checkpoints there")
        current = tempfile.mkdtemp(prefix="capstan-checkpoints-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reaches."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder at ``path``, on any storage that Spark reaches."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return storage.exists(found) and storage.getFileStatus(found).isDirectory()


def step_folder(spark: SparkSession, path: str) -> tuple[str, bool]:
    """Where a step of a job keeps its output, and whether that is complete.

    A stopped write leaves a folder without its success mark. It is left alone, and the
    next attempt goes to a folder beside it.
    """
    folder, attempt = path, 1
    while path_exists(spark, folder):
        if path_exists(spark, f"{folder}/_SUCCESS"):
            return folder, True
        attempt += 1
        folder = f"{path}-{attempt}"
    return folder, False
