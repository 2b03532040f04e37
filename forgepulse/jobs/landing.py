"""Landing jobs: stored API responses -> raw zone; landed edges -> current-state snapshots."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from forgepulse.plans import snapshots as S
from forgepulse.session import lake_root, use_utc
from forgepulse.sources import api
from forgepulse.sources.layout import clustered_for_folders
from forgepulse.sources.snapshots import current_version, read_version, write_version
from forgepulse.sources.tables import read_api_responses, read_raw


def source_key(tables_dir: str) -> str:
    """A folder name for what is kept of one folder of tables."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def land_api_pages(spark: SparkSession, tables_dir: str, raw_zone: str | None = None) -> DataFrame:
    """Unwraps every stored response into one row per edge.

    Edges land under ``<raw_zone>/edges/repo=/entity=`` and unusable responses
    under ``<raw_zone>/quarantine``; returns the landed edges read back.
    """
    use_utc(spark)
    zone = raw_zone or f"{lake_root(spark)}/raw_zone/{source_key(tables_dir)}"
    parsed = api.parse_responses(read_api_responses(spark, tables_dir))
    edges = api.unwrap_edges(parsed)
    clustered = clustered_for_folders(edges, ["repo", "entity"], ["response_id", "edge_index"])
    clustered.write.mode("overwrite").partitionBy("repo", "entity").parquet(f"{zone}/edges")
    api.quarantined(parsed).write.mode("overwrite").parquet(f"{zone}/quarantine")
    return spark.read.schema(api.EDGES_DDL).parquet(f"{zone}/edges").select(*api.EDGE_COLUMNS)


def _upsert(spark, versions: DataFrame, columns, ddl: str, path: str) -> DataFrame:
    v = current_version(spark, path)
    current = None if v is None else read_version(spark, path, v, ddl)
    nxt = 0 if v is None else v + 1
    write_version(S.merge(current, versions, columns), path, nxt)
    return read_version(spark, path, nxt, ddl).select(*columns)


def upsert_issue_snapshot(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Merges landed issue edges into the current-state issue table; returns it."""
    use_utc(spark)
    path = snapshot_dir or f"{lake_root(spark)}/snapshots/issues/{source_key(tables_dir)}"
    versions = S.issue_versions(read_raw(spark, tables_dir, "issues"))
    return _upsert(spark, versions, S.ISSUE_COLUMNS, S.ISSUE_DDL, path)


def upsert_pull_snapshot(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Merges landed pull-request edges into the current-state pull table; returns it."""
    use_utc(spark)
    path = snapshot_dir or f"{lake_root(spark)}/snapshots/pulls/{source_key(tables_dir)}"
    versions = S.pull_versions(read_raw(spark, tables_dir, "pulls"))
    return _upsert(spark, versions, S.PULL_COLUMNS, S.PULL_DDL, path)
