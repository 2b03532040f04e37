"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LAKE_ROOT_KEY = "forgepulse.lake.root"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Every day, week and month boundary in this package is a UTC boundary, and
    Spark resolves time-zone-aware expressions against the session zone when a
    DataFrame is built, so jobs call this before building their plans.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, snapshots and exports.

    It is the cluster's ``spark.checkpoint.dir``; every executor must be able
    to reach it, so a machine-local folder is never chosen here.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder shared by "
            "the whole cluster before running jobs that write"
        )
    return value.rstrip("/")


def lake_root(spark: SparkSession) -> str:
    """Root folder of curated tables and exports.

    ``forgepulse.lake.root`` when set, else a ``lake`` folder under the
    shared checkpoint folder.
    """
    value = spark.conf.get(LAKE_ROOT_KEY, None)
    if value:
        return value.rstrip("/")
    return work_dir(spark) + "/lake"


def fresh_work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared work folder, for one run's own files."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that this run made with ``fresh_work_folder``.

    Goes through the Hadoop file system of the path, so it works for any
    shared store the cluster uses. Sessions without JVM access (Spark
    Connect) leave the folder for the store's own expiry rules.
    """
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        return
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop_path, True)
