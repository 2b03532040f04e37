"""Whole-lake jobs: fetch listings from the API, refresh every curated table from them, and compute every dashboard figure."""

from __future__ import annotations

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource

from forgepulse.jobs.activity import raw_tables
from forgepulse.jobs.curation import curate_all
from forgepulse.operators.quality import EmptyTableError
from forgepulse.plans import dashboards as P
from forgepulse.plans.activity import DEFAULT_END, DEFAULT_START
from forgepulse.plans.curate import DEFAULT_STAMP, ORDER
from forgepulse.schemas import API_ENTITY, ENTITIES
from forgepulse.session import lake_root, use_utc
from forgepulse.sources.exchanges import PAGES_DDL, listing_pages, positions, read_exchanges, write_listing_pages
from forgepulse.sources.forge_api import ForgeApiDataSource, stream_api
from forgepulse.sources.pages import read_pages
from forgepulse.sources.snapshots import current_version, read_version, write_version
from forgepulse.sources.tables import read_downloads, table_path

log = logging.getLogger(__name__)


def fetch_api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing's pages in fetch order, each with the response that carried it."""
    use_utc(spark)
    exchanges = read_exchanges(spark, tables_dir)
    pages = listing_pages(exchanges).filter("page > 0")
    return pages.join(exchanges.select("exchange_id", "fetched_at", "status", "body"), "exchange_id").select(
        "listing_id", "repo", "entity", "page", "fetched_at", "status", "body"
    )


def fetch_listings(
    spark: SparkSession, tables_dir: str, repos: list[str], entities: list[str] | None = None,
    source: type[DataSource] = ForgeApiDataSource, **options: str,
) -> DataFrame:
    """Fetches whole listings of ``repos`` from the live API into ``<tables_dir>/api_exchanges.parquet``.

    ``refresh_lake`` then curates what lies there. A fetch that was stopped, or
    that failed because the API gave no usable answer, goes on after the last
    landed page when the job runs again with the same folder and repositories.
    Once every listing has ended, a further run fetches nothing; a new fetch
    takes a new folder. ``options`` are those of ``forgepulse.sources.forge_api``.
    """
    use_utc(spark)
    query = (
        stream_api(spark, repos, entities, source, **options).writeStream.format("parquet")
        .option("path", table_path(tables_dir, "api_exchanges"))
        .option("checkpointLocation", f"{tables_dir.rstrip('/')}/_fetch")
        .start()
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_exchanges(spark, tables_dir)


def _curated_summary(table: DataFrame, entity: str) -> DataFrame:
    time, person = F.col(ORDER[entity][1]), "email" if entity == "commits" else "login"
    return table.groupBy("repo").agg(
        F.count(F.lit(1)).alias("rows"), F.min(time).alias("first_at"), F.max(time).alias("last_at"),
        F.count_distinct(person).alias("people"),
    ).withColumn("table_name", F.lit(entity))


def landed_pages(spark: SparkSession, landing: str) -> DataFrame | None:
    """One row per page that earlier runs landed in ``landing``; None before the first."""
    last = current_version(spark, f"{landing}/listings")
    return None if last is None else spark.read.schema(PAGES_DDL).parquet(*(f"{landing}/listings/version={v}" for v in range(last + 1)))


def land_listings(spark: SparkSession, exchanges: DataFrame, landing: str, at_most: int | None = None) -> DataFrame:
    """Lands the pages that ``landing`` lacks as page files, and returns a row for each (``PAGES_DDL``).

    Every listing goes on after its last landed page; ``at_most`` stops each after
    so many. A run counts as landed with its last write: if it is stopped before,
    the next one lands its pages again, in the same files.
    """
    last = current_version(spark, f"{landing}/listings")
    version = 0 if last is None else last + 1
    found = listing_pages(exchanges, landed_pages(spark, landing), at_most)
    found.write.mode("overwrite").parquet(f"{landing}/found/version={version}")
    pages = read_version(spark, f"{landing}/found", version, PAGES_DDL)
    write_listing_pages(exchanges, pages, f"{landing}/files")
    write_version(pages, f"{landing}/listings", version)
    return read_version(spark, f"{landing}/listings", version, PAGES_DDL)


def refresh_lake(
    spark: SparkSession, tables_dir: str, extracted_at: str = DEFAULT_STAMP, lake_dir: str | None = None, landing_dir: str | None = None
) -> DataFrame:
    """Lands every fetched page as a page file and curates all six tables from these files.

    Each run lands its pages in a new folder, ``<lake>/pages/<run>``, which is
    kept; with ``landing_dir`` it goes on where earlier runs in that folder
    stopped. Beside the files, ``listings`` has one row per page and ``cut_short``
    names the listings that broke off; their pages count too. An entity without
    edges fails the run before any curated table is replaced. Returns, per
    repository and table, what was fetched and what the curated table holds.
    """
    use_utc(spark)
    lake = (lake_dir or lake_root(spark)).rstrip("/")
    run = (landing_dir or f"{lake}/pages/{uuid.uuid4().hex}").rstrip("/")
    new = land_listings(spark, read_exchanges(spark, tables_dir), run)
    pages = landed_pages(spark, run)

    cut_short = new.filter("cut_short").select("listing_id").distinct()
    cut_short = pages.join(cut_short, "listing_id", "left_semi").groupBy("listing_id", "repo", "entity").agg(F.max("page").alias("pages"))
    cut_short.write.mode("overwrite").parquet(f"{run}/cut_short")
    if cut := spark.read.parquet(f"{run}/cut_short").count():
        log.warning("%d listings were cut short; %s/cut_short names them", cut, run)

    names = F.create_map(*[F.lit(x) for e, connection in API_ENTITY.items() for x in (connection, e)])
    fetched = pages.filter("page > 0").groupBy("repo", names[F.col("entity")].alias("table_name")).agg(
        F.count(F.lit(1)).alias("pages"), F.sum("edges").alias("edges")
    )
    with_edges = {r.table_name for r in fetched.filter("edges > 0").select("table_name").distinct().collect()}
    if empty := [e for e in ENTITIES if e not in with_edges]:
        raise EmptyTableError(empty, [("fetch", e, e in with_edges) for e in ENTITIES])

    raws = {e: read_pages(spark, f"{run}/files/entity={API_ENTITY[e]}", e, extracted_at).drop("extracted_at") for e in ENTITIES}
    _, tables = curate_all(spark, raws, extracted_at, lake)
    curated = reduce(DataFrame.unionByName, [_curated_summary(tables[e], e) for e in ENTITIES])
    return fetched.join(curated, ["repo", "table_name"], "left").select(
        "repo", "table_name", "pages", "edges", F.coalesce("rows", F.lit(0)).alias("rows"), "first_at", "last_at",
        F.coalesce("people", F.lit(0)).alias("people"),
    )


def resume_lake_refresh(
    spark: SparkSession, tables_dir: str, stop_after: int = 2, extracted_at: str = DEFAULT_STAMP, lake_dir: str | None = None
) -> DataFrame:
    """Refreshes the lake in two runs: the first ends after ``stop_after`` pages of each listing, the second lands the rest and curates.

    Returns what each run landed of every listing, where the second went on and
    where a third would.
    """
    use_utc(spark)
    lake = (lake_dir or lake_root(spark)).rstrip("/")
    landing = f"{lake}/pages/{uuid.uuid4().hex}"
    first = land_listings(spark, read_exchanges(spark, tables_dir), landing, stop_after)
    refresh_lake(spark, tables_dir, extracted_at, lake, landing)
    stopped, ended = positions(first), positions(landed_pages(spark, landing))
    edges = landed_pages(spark, landing).groupBy("listing_id", "repo", "entity").agg(F.sum("edges").alias("edges"))
    stopped = stopped.select("listing_id", F.col("landed").alias("before"), F.col("start_cursor").alias("resumed_at"))
    return edges.join(stopped, "listing_id").join(ended, "listing_id").select(
        "listing_id", "repo", "entity", F.col("before").cast("long").alias("pages_first"),
        (F.col("landed") - F.col("before")).cast("long").alias("pages_second"), "edges", "resumed_at",
        F.col("start_cursor").alias("next_cursor"), F.col("start_cursor").isNull().alias("complete"),
    )


def build_dashboards(
    spark: SparkSession, tables_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
    extracted_at: str = DEFAULT_STAMP, lake_dir: str | None = None,
) -> DataFrame:
    """Curates the activity tables, then computes every panel of every repository and package from them."""
    _, curated = curate_all(spark, raw_tables(spark, tables_dir), extracted_at, lake_dir)
    return P.dashboards(curated, read_downloads(spark, tables_dir), start, end)
