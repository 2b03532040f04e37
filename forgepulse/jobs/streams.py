"""Streaming jobs: run every available batch, then return the maintained table.

Each job keeps its checkpoint under ``<work_dir>/streams/<job>/<layout>/<source>`` and
its output under ``<lake>/streams/<job>/<layout>/<source>``; running it again resumes
from the checkpoint, so only new input files are processed. Pass ``source``
to stream from another folder of files than the landed table, and
``max_files_per_trigger`` to bound each micro-batch.

Daily counts, daily download sums, the issue snapshot and per-pull minima
are streaming aggregations whose state is the result: a batch costs its
changed keys, not the table, and the returned table is read from (or
aggregated over) the committed state. Their changed rows also land under
``<output>/changes/batch=<id>``. Curated stars are numbered within their day,
so a batch rewrites only the days it touches. No batch rewrites a table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.plans import snapshots as S
from forgepulse.session import lake_root, use_utc, work_dir
from forgepulse.sources import api
from forgepulse.streaming import activity as SA
from forgepulse.streaming import stateful as ST
from forgepulse.operators.windows import rolling_rows
from forgepulse.streaming.numbering import number_touched_days, numbered_stars
from forgepulse.streaming.tables import (
    aggregate_state,
    read_stream,
    run_available,
    stream_path,
    write_changes,
)


# Layout version of every job's checkpoint and output. A checkpoint resumes
# only the query that wrote it, so this changes whenever a job's query
# changes shape; the new version then starts from the first input file.
LAYOUT = "v4"


def _places(spark: SparkSession, job: str, tables_dir: str, source: str | None) -> tuple[str, str]:
    key = hashlib.sha1((source or tables_dir).rstrip("/").encode()).hexdigest()[:12]
    where = f"streams/{job}/{LAYOUT}/{key}"
    return f"{work_dir(spark)}/{where}", f"{lake_root(spark)}/{where}"


def _raw_stream(spark, tables_dir, entity, source, max_files):
    path = source or stream_path(tables_dir, schemas.RAW_TABLES[entity])
    return read_stream(spark, path, schemas.raw_schema(entity), max_files)


def stream_daily_stars(spark: SparkSession, tables_dir: str, source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per repository and UTC day, distinct star payloads, late and repeated edges included."""
    use_utc(spark)
    ckpt, out = _places(spark, "daily_stars", tables_dir, source)
    stars = _raw_stream(spark, tables_dir, "stars", source, max_files_per_trigger)
    writer = SA.daily_stars(stars).writeStream.outputMode("update").foreachBatch(write_changes(f"{out}/changes"))
    run_available(writer, ckpt)
    return aggregate_state(spark, ckpt, "repo STRING, day DATE", "stars BIGINT")


def stream_daily_activity_by_repo(spark: SparkSession, tables_dir: str, sources: dict[str, str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per repository and UTC day, the five entities' distinct payload counts."""
    use_utc(spark)
    ckpt, out = _places(spark, "daily_activity", tables_dir, None if not sources else ",".join(sorted(sources.values())))
    streams = {
        e: _raw_stream(spark, tables_dir, e, (sources or {}).get(e), max_files_per_trigger)
        for e in ("stars", "forks", "issues", "pulls", "commits")
    }
    writer = SA.daily_activity(streams).writeStream.outputMode("update").foreachBatch(write_changes(f"{out}/changes"))
    run_available(writer, ckpt)
    counts = ", ".join(f"{m} BIGINT" for m in SA.DAILY_ACTIVITY_COLUMNS[2:])
    return aggregate_state(spark, ckpt, "repo STRING, day DATE", counts)


def _downloads_stream(spark, tables_dir, source, max_files):
    return read_stream(spark, source or stream_path(tables_dir, "downloads"), schemas.DOWNLOADS_DDL, max_files)


def stream_daily_downloads(spark: SparkSession, tables_dir: str, source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per package and date, summed downloads; dates already reported are updated."""
    use_utc(spark)
    ckpt, out = _places(spark, "daily_downloads", tables_dir, source)
    daily = SA.daily_downloads(_downloads_stream(spark, tables_dir, source, max_files_per_trigger))
    run_available(daily.writeStream.outputMode("update").foreachBatch(write_changes(f"{out}/changes")), ckpt)
    return aggregate_state(spark, ckpt, "project STRING, date DATE", "downloads BIGINT")


def stream_rolling_downloads(spark: SparkSession, tables_dir: str, source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per package and stored date, the 29-stored-date rolling sum, revised for late dates.

    The stream maintains daily sums per package in its state; the rolling
    sums are computed from that state when read, per package over its daily
    series (at most one row per calendar day), so a late date revises the 28
    stored dates after it without any batch rewriting them.
    """
    use_utc(spark)
    ckpt, out = _places(spark, "rolling_downloads", tables_dir, source)
    daily = SA.daily_downloads(_downloads_stream(spark, tables_dir, source, max_files_per_trigger))
    run_available(daily.writeStream.outputMode("update").foreachBatch(write_changes(f"{out}/changes")), ckpt)
    state = aggregate_state(spark, ckpt, "project STRING, date DATE", "downloads BIGINT")
    rolling = rolling_rows(state, ["project"], "date", "downloads", "rolling_downloads")
    return rolling.select("project", "date", F.col("rolling_downloads").cast("bigint").alias("rolling_downloads"))


def stream_curate_stars(spark: SparkSession, tables_dir: str, source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The curated stars table (without run stamp), kept current from a stream of star edges.

    The stream drops repeated edges across batches (its state holds one key
    per distinct payload) and lands each batch's new distinct edges under
    ``edges/batch=<id>``; a replayed batch lands the same rows again. A late
    star renumbers the stars of its day; later days shift by their stored
    offset, without being rewritten.
    """
    use_utc(spark)
    ckpt, out = _places(spark, "curate_stars", tables_dir, source)
    stars = ST.distinct_star_edges(_raw_stream(spark, tables_dir, "stars", source, max_files_per_trigger))
    run_available(stars.writeStream.outputMode("append").foreachBatch(number_touched_days(out)), ckpt)
    return numbered_stars(spark, out)


def stream_issue_snapshot(spark: SparkSession, tables_dir: str, source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The current state of each issue, upserted batch by batch; older versions never win."""
    use_utc(spark)
    ckpt, out = _places(spark, "issue_snapshot", tables_dir, source)
    issues = _raw_stream(spark, tables_dir, "issues", source, max_files_per_trigger)
    latest = S.latest(S.issue_versions(issues), S.ISSUE_COLUMNS)
    run_available(latest.writeStream.outputMode("update").foreachBatch(write_changes(f"{out}/changes")), ckpt)
    keys_ddl, value_ddl = S.latest_state_schema(S.ISSUE_COLUMNS, S.ISSUE_DDL)
    state = aggregate_state(spark, ckpt, keys_ddl, value_ddl)
    return state.select(*S.KEY, "_v.*").select(*S.ISSUE_COLUMNS)


def stream_first_pulls(spark: SparkSession, tables_dir: str, source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each author's first pull per repository, corrected when an earlier pull arrives late.

    The stream keeps one minimum per (repo, author, pull id) in its state, so
    a batch costs its changed pulls; each author's first pull and pull count
    are aggregated from that state when read.
    """
    use_utc(spark)
    ckpt, out = _places(spark, "first_pulls", tables_dir, source)
    minima = ST.first_pull_ids(_raw_stream(spark, tables_dir, "pulls", source, max_files_per_trigger))
    run_available(minima.writeStream.outputMode("update").foreachBatch(write_changes(f"{out}/changes")), ckpt)
    state = aggregate_state(spark, ckpt, ST.PULL_MINIMA_KEYS_DDL, ST.PULL_MINIMA_VALUE_DDL)
    return ST.first_pulls(state.select("repo", "login", "id", "_m.created_at", "_m.number"))


def stream_land_api_pages(spark: SparkSession, tables_dir: str, source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unwraps API responses as they arrive; edges land by repo and entity, exactly once.

    Two file-sink queries share the source, one for edges and one for
    quarantined responses; each file sink commits through its own log, so a
    restart never lands an edge twice. Each batch's edges are clustered on
    (repo, entity) and one of 16 parts of the responses, so a batch writes few
    files per folder and a hot repository is spread over several tasks.
    """
    use_utc(spark)
    ckpt, out = _places(spark, "land_api_pages", tables_dir, source)
    path = source or stream_path(tables_dir, "api_responses")
    parsed = api.parse_responses(read_stream(spark, path, schemas.API_RESPONSES_DDL, max_files_per_trigger))
    edges = api.unwrap_edges(parsed)
    run_available(
        edges.repartition("repo", "entity", F.pmod(F.xxhash64("response_id"), F.lit(16))).writeStream.format("parquet").partitionBy("repo", "entity")
        .option("path", f"{out}/edges"),
        f"{ckpt}/edges",
    )
    run_available(api.quarantined(parsed).writeStream.format("parquet").option("path", f"{out}/quarantine"), f"{ckpt}/quarantine")
    return spark.read.schema(api.EDGES_DDL).parquet(f"{out}/edges").select(*api.EDGE_COLUMNS)
