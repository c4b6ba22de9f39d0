"""Spark session defaults and the scratch folder used to cut lineage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: ANSI casts fail loudly, times are UTC
# without a zone, and AQE re-plans joins and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}

#: Scratch folders that this process made and may remove.
_made: set[str] = set()


def build_session(master: str | None = None, app_name: str = "starloom",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage set by the deployment; without
    it an error is raised, since executors don't share local folders. Only
    a local master gets a fresh local folder where the setting is missing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="starloom-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(root))
    return str(root).rstrip("/")


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run.

    Spark's file system removes it when the session's JVM ends; use
    :func:`remove_scratch_dir` where it is no longer needed before.
    """
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    fs, folder = _file_system(spark, path)
    fs.mkdirs(folder)
    fs.deleteOnExit(folder)
    _made.add(path)
    return path


def remove_scratch_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`new_scratch_dir` made in this process."""
    if path in _made:
        _made.discard(path)
        fs, folder = _file_system(spark, path)
        fs.delete(folder, True)


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder
