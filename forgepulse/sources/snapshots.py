"""Versioned snapshot tables for upserts without a transactional table format.

A snapshot table is a folder of ``version=<n>`` subfolders; readers take the
highest version. A merge reads the current version and writes the next one
whole, so a merge that dies leaves the current version intact (Spark commits
the new folder's files only at job end), and rerunning it rewrites the same
next version. Older versions stay for time travel.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_COMMITTED = re.compile(r"/version=(\d+)/_SUCCESS$")


def current_version(spark: SparkSession, path: str) -> int | None:
    """The highest committed version, or None for a table without one.

    Only the markers that Spark writes when a version is complete are listed,
    so a version that a stopped merge left half written does not count.
    """
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers) or []
    versions = [int(m.group(1)) for f in found if (m := _COMMITTED.search(f.getPath().toString()))]
    return max(versions) if versions else None


def read_version(spark: SparkSession, path: str, version: int, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(f"{path}/version={version}")


def write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/version={version}")
