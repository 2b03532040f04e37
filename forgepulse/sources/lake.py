"""Curated tables: snapshots partitioned by run stamp, switched all at once.

Each run writes its tables to folders of their own. A commit then names the
folder of every table, so readers see all tables of one run or all of another,
never a mixture, whenever a run stops. Earlier snapshots stay readable and can be
restored by a further commit; folders that no commit names are leftovers of
stopped runs. One writer at a time may commit to a lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forgepulse.sources.snapshots import current_version, read_version, write_version

SNAPSHOT_FORMAT = "parquet"
#: What a commit holds: each table's folder, relative to the lake.
COMMIT_DDL = "table_name STRING, folder STRING"


def committed_folders(spark: SparkSession, lake: str, version: int | None = None) -> dict[str, str]:
    """Table name -> folder of the latest commit, or of an earlier ``version``; empty before the first."""
    version = current_version(spark, f"{lake}/commits") if version is None else version
    if version is None:
        return {}
    return {r.table_name: r.folder for r in read_version(spark, f"{lake}/commits", version, COMMIT_DDL).collect()}


def commit_folders(spark: SparkSession, lake: str, folders: dict[str, str]) -> int:
    """Switches the named tables to new folders at once, keeps the others, and returns the new version."""
    latest = current_version(spark, f"{lake}/commits")
    version = 0 if latest is None else latest + 1
    rows = list((committed_folders(spark, lake, latest) | folders).items())
    write_version(spark.createDataFrame(rows, COMMIT_DDL).coalesce(1), f"{lake}/commits", version)
    return version


def restore_commit(spark: SparkSession, lake: str, version: int) -> int:
    """Returns every table to an earlier commit's snapshot, without computing or copying anything."""
    return commit_folders(spark, lake, committed_folders(spark, lake, version))


def write_snapshot(df: DataFrame, path: str, stamp_col: str = "extracted_at", fmt: str = SNAPSHOT_FORMAT) -> None:
    """Replaces the whole table at ``path`` with ``df``, partitioned by ``stamp_col``.

    Static overwrite: the table holds exactly this run's snapshot.
    """
    df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(stamp_col).save(path)


def read_snapshot(spark: SparkSession, path: str, schema: StructType, fmt: str = SNAPSHOT_FORMAT) -> DataFrame:
    """Reads a snapshot with its declared schema, columns in declared order."""
    return spark.read.format(fmt).schema(schema).load(path).select(*schema.fieldNames())


def cache_tables(spark: SparkSession, paths: dict[str, str], schemas: dict[str, StructType]) -> dict[str, DataFrame]:
    """Reads curated tables, caches them for repeated queries and registers each as a view.

    Cached blocks live in executor memory, spilling to disk; a lost
    executor's blocks are recomputed from the files.
    """
    tables = {}
    for name, path in paths.items():
        df = read_snapshot(spark, path, schemas[name]).cache()
        df.createOrReplaceTempView(name)
        tables[name] = df
    return tables
