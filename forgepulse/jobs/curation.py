"""Curation jobs: raw edge tables -> validated, deduplicated curated snapshots.

Curated tables live under ``<lake>/curated/<entity>/run=<id>``, where ``<lake>`` is
``lake_dir`` when given, else ``forgepulse.session.lake_root``. The latest commit
says which run's folder is current (``forgepulse.sources.lake``).
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators.dedupe import payload_digest
from forgepulse.operators.quality import EmptyTableError, count_tables, require_rows, stage_report
from forgepulse.plans.curate import CURATE, DEFAULT_STAMP, edge_keys
from forgepulse.schemas import EDGE_COLUMNS, ENTITIES
from forgepulse.session import lake_root, remove_own_folder, use_utc
from forgepulse.sources.lake import commit_folders, committed_folders, read_snapshot, write_snapshot
from forgepulse.sources.tables import check_raw_schema, read_raw


def _lake(spark: SparkSession, lake_dir: str | None) -> str:
    return (lake_dir or lake_root(spark)).rstrip("/")


def curated_path(spark: SparkSession, entity: str, lake_dir: str | None = None) -> str:
    """Folder of the entity's current snapshot."""
    lake = _lake(spark, lake_dir)
    return f"{lake}/{committed_folders(spark, lake)[entity]}"


def _curate_one(spark, tables_dir, entity, extracted_at, lake_dir):
    use_utc(spark)
    check_raw_schema(spark, tables_dir, entity)
    raw = require_rows(read_raw(spark, tables_dir, entity), entity)
    lake = _lake(spark, lake_dir)
    folders, tables = write_curated(spark, {entity: raw}, extracted_at, lake)
    commit_folders(spark, lake, folders)
    return tables[entity]


def curate_commits(spark, tables_dir, extracted_at=DEFAULT_STAMP, lake_dir=None):
    """Curates commit edges and replaces the commits snapshot; returns the written table."""
    return _curate_one(spark, tables_dir, "commits", extracted_at, lake_dir)


def curate_issues(spark, tables_dir, extracted_at=DEFAULT_STAMP, lake_dir=None):
    """Curates issue edges and replaces the issues snapshot; returns the written table."""
    return _curate_one(spark, tables_dir, "issues", extracted_at, lake_dir)


def curate_pulls(spark, tables_dir, extracted_at=DEFAULT_STAMP, lake_dir=None):
    """Curates pull-request edges and replaces the pulls snapshot; returns the written table."""
    return _curate_one(spark, tables_dir, "pulls", extracted_at, lake_dir)


def curate_forks(spark, tables_dir, extracted_at=DEFAULT_STAMP, lake_dir=None):
    """Curates fork edges and replaces the forks snapshot; returns the written table."""
    return _curate_one(spark, tables_dir, "forks", extracted_at, lake_dir)


def curate_stars(spark, tables_dir, extracted_at=DEFAULT_STAMP, lake_dir=None):
    """Curates stargazer edges and replaces the stars snapshot; returns the written table."""
    return _curate_one(spark, tables_dir, "stars", extracted_at, lake_dir)


def curate_watchers(spark, tables_dir, extracted_at=DEFAULT_STAMP, lake_dir=None):
    """Curates watcher edges and replaces the watchers snapshot; returns the written table."""
    return _curate_one(spark, tables_dir, "watchers", extracted_at, lake_dir)


def _raws(spark, tables_dir):
    use_utc(spark)
    for e in ENTITIES:
        check_raw_schema(spark, tables_dir, e)
    return {e: read_raw(spark, tables_dir, e) for e in ENTITIES}


def validate_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts each landed entity; raises ``EmptyTableError`` naming empty ones.

    The six counts run as one Spark job.
    """
    counts = count_tables(_raws(spark, tables_dir))
    report, rows, empty = stage_report(spark, None, counts, ENTITIES)
    if empty:
        raise EmptyTableError(empty, rows)
    return report


# Object identity of each entity's edges; forks have no id.
OBJECT_ID = {e: ["node.id"] for e in ENTITIES} | {"forks": ["node.owner.login", "node.name"]}


def duplicate_edges_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity: raw rows, distinct payloads, repeats and distinct object ids.

    Each raw table is scanned once. Rows collapse to one per (repo, payload
    digest) with their copy count, a partial aggregate before the shuffle;
    the object id is a field of the payload, so those rows then collapse per
    (repo, object id), and a last global sum gives the three counts. No
    shuffle carries more than a digest, an id and two counts per row.
    """
    raws = _raws(spark, tables_dir)
    parts = []
    for e in ENTITIES:
        ids = [F.col(c).alias(f"_id{i}") for i, c in enumerate(OBJECT_ID[e])]
        id_cols = [f"_id{i}" for i in range(len(ids))]
        payloads = (
            raws[e].select("repo", payload_digest(*EDGE_COLUMNS[e]).alias("_digest"), *ids)
            .groupBy("repo", "_digest", *id_cols).agg(F.count(F.lit(1)).alias("_copies"))
        )
        objects = payloads.groupBy("repo", *id_cols).agg(
            F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_payloads")
        )
        parts.append(objects.agg(
            F.sum("_rows").alias("raw_rows"), F.sum("_payloads").alias("payloads"), F.count(F.lit(1)).alias("distinct_ids"),
        ).select(F.lit(e).alias("table_name"), "*"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("raw_rows", "payloads", "distinct_ids")]
    return union.select("table_name", *counts).select(
        "table_name", "raw_rows", "payloads", (F.col("raw_rows") - F.col("payloads")).alias("repeated"), "distinct_ids"
    )


def write_curated(
    spark: SparkSession, raws: Mapping[str, DataFrame], extracted_at: str, lake: str, keys: Mapping[str, DataFrame] | None = None
) -> tuple[dict[str, str], dict[str, DataFrame]]:
    """Curates each entity of ``raws`` into a new folder; readers see none of it before it is committed.

    Returns the folders, relative to ``lake``, and the tables read back. If one
    fails, the folders written so far are removed. ``keys`` are the entities'
    saved ``edge_keys``, if the caller has them.
    """
    run, folders, tables = uuid.uuid4().hex, {}, {}
    try:
        for e in (e for e in ENTITIES if e in raws):
            folders[e] = f"curated/{e}/run={run}"
            curated = CURATE[e](raws[e], extracted_at, (keys or {}).get(e))
            write_snapshot(curated, f"{lake}/{folders[e]}")
            tables[e] = read_snapshot(spark, f"{lake}/{folders[e]}", curated.schema)
    except BaseException:
        _discard(spark, lake, folders)
        raise
    return folders, tables


def _discard(spark: SparkSession, lake: str, folders: dict[str, str]) -> None:
    for folder in folders.values():
        remove_own_folder(spark, f"{lake}/{folder}")


def curate_all(
    spark: SparkSession, raws: Mapping[str, DataFrame], extracted_at: str = DEFAULT_STAMP, lake_dir: str | None = None
) -> tuple[list[tuple], dict[str, DataFrame]]:
    """Validates, curates, validates again and switches to the new tables for each entity of ``raws``.

    Returns the validation report's rows and the written tables.

    The landed edges are counted by their saved keys, which then number them. Each
    curation runs once, straight into its place in the lake, and is counted
    from the files' footers. The files are durable, so a lost executor costs only
    its running tasks. All tables become current with one commit after every
    check has passed; until then, and if the run stops anywhere, readers keep
    the snapshot before.
    """
    lake, entities = _lake(spark, lake_dir), [e for e in ENTITIES if e in raws]
    keys = {e: edge_keys(raws[e], e) for e in entities}
    extract_counts = count_tables(keys)
    _, extract_rows, empty = stage_report(spark, "extract", extract_counts, entities)
    if empty:
        raise EmptyTableError(empty, extract_rows)
    folders, tables = write_curated(spark, raws, extracted_at, lake, keys)
    _, transform_rows, empty = stage_report(spark, "transform", count_tables(tables), entities)
    if empty:
        _discard(spark, lake, folders)
        raise EmptyTableError(empty, extract_rows + transform_rows)
    commit_folders(spark, lake, folders)
    return extract_rows + transform_rows, tables


def run_curation(spark: SparkSession, tables_dir: str, extracted_at: str = DEFAULT_STAMP, lake_dir: str | None = None) -> DataFrame:
    """The whole curation; returns the twelve-row validation report."""
    rows, _ = curate_all(spark, _raws(spark, tables_dir), extracted_at, lake_dir)
    return spark.createDataFrame(rows, "stage STRING, table_name STRING, rows BIGINT, ok BOOLEAN")


def resume_curation(spark: SparkSession, tables_dir: str, extracted_at: str = DEFAULT_STAMP, lake_dir: str | None = None) -> DataFrame:
    """Reruns the curation after a stopped or failed run, replacing every snapshot whole.

    Returns, per curated table as written, the number of stamps it holds, the
    stamp and its row count, read back from storage.
    """
    curate_all(spark, _raws(spark, tables_dir), extracted_at, lake_dir)
    parts = []
    lake = _lake(spark, lake_dir)
    for e, folder in committed_folders(spark, lake).items():
        table = spark.read.schema("extracted_at STRING").parquet(f"{lake}/{folder}")
        parts.append(
            table.agg(
                F.count_distinct("extracted_at").cast("bigint").alias("stamps"),
                F.max(F.col("extracted_at").cast("string")).alias("extracted_at"),
                F.count(F.lit(1)).cast("bigint").alias("rows"),
            ).select(F.lit(e).alias("table_name"), "stamps", "extracted_at", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
