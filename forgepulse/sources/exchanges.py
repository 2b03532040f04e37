"""Recorded API exchanges: which responses make up each listing.

A listing is one fetch of a repository's entity from its start. Its pages are
found as the fetcher found them: the first page is the first usable response
to the empty cursor, and each next one the first usable response to the cursor
that the page before named. Failed attempts, pages requested again and pages
that no cursor leads to are thereby left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from forgepulse.schemas import API_ENTITY
from forgepulse.sources.api import parse_responses
from forgepulse.sources.pages import write_page_files
from forgepulse.sources.tables import table_path

EXCHANGES_DDL = (
    "exchange_id BIGINT, listing_id BIGINT, repo STRING, entity STRING, after_cursor STRING, attempt INT, "
    "fetched_at TIMESTAMP, status INT, body STRING"
)
_STEPS_DDL = "ARRAY<STRUCT<exchange_id: BIGINT, page: INT, edges: INT, next_cursor: STRING, cut_short: BOOLEAN>>"
#: One row per landed page; ``next_cursor`` is null after a listing's last page.
PAGES_DDL = "listing_id BIGINT, repo STRING, entity STRING, exchange_id BIGINT, page INT, edges INT, next_cursor STRING, cut_short BOOLEAN"


def read_exchanges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded exchanges, one row per request and its response."""
    return spark.read.schema(EXCHANGES_DDL).parquet(table_path(tables_dir, "api_exchanges"))


def _follow(answers: list[Row], cursor: str | None, landed: int, at_most: float) -> list[tuple]:
    """One listing's next pages in order; a listing without a further page gives one row without an exchange."""
    by_cursor = {a.after_cursor: a for a in answers}
    steps = []
    while cursor in by_cursor and len(steps) < at_most:
        answer = by_cursor.pop(cursor)
        cursor = answer.end_cursor if answer.has_next_page else None
        steps.append((answer.exchange_id, landed + len(steps) + 1, answer.edges, cursor))
    cut_short = cursor is not None and len(steps) < at_most
    return [(*step, cut_short) for step in steps or [(None, 0, 0, cursor)]]


def positions(pages: DataFrame) -> DataFrame:
    """Where each listing's next page is, given its landed ones: ``start_cursor`` (null: there is none) and ``landed`` pages."""
    last = pages.groupBy("listing_id").agg(F.max(F.struct("page", "next_cursor")).alias("last"))
    return last.select("listing_id", F.col("last.next_cursor").alias("start_cursor"), F.col("last.page").alias("landed"))


def listing_pages(exchanges: DataFrame, landed: DataFrame | None = None, at_most: int | None = None) -> DataFrame:
    """Each listing's pages, numbered from 1, with the columns of ``PAGES_DDL``.

    With ``landed`` (such rows of earlier runs) a listing goes on after its last
    landed page, and complete ones are left out. ``at_most`` stops each listing
    after so many new pages.

    ``cut_short`` marks all rows of a listing that broke off before its last
    page; one that never got a first page has a single row, page 0. Only
    cursors are grouped by listing, not bodies. Pages of a listing are fetched
    one after another, so even one that took a day has few enough for a task.
    """
    answers = parse_responses(exchanges).select(
        "listing_id", "repo", "entity", "usable", F.coalesce("after_cursor", F.lit("")).alias("after_cursor"),
        F.struct(
            "fetched_at", "exchange_id", F.greatest(F.size("_conn.edges"), F.lit(0)).alias("edges"),
            F.col("_conn.pageInfo.endCursor").alias("end_cursor"),
            F.coalesce("_conn.pageInfo.hasNextPage", F.lit(False)).alias("has_next_page"),
        ).alias("answer"),
    )
    first = answers.groupBy("listing_id", "repo", "entity", "usable", "after_cursor").agg(F.min("answer").alias("answer"))
    if landed is None:
        first = first.withColumns({"start_cursor": F.lit(""), "landed": F.lit(0)})
    else:
        first = first.join(positions(landed).withColumn("known", F.lit(True)), "listing_id", "left").where("known IS NULL OR start_cursor IS NOT NULL")
        first = first.withColumns({"start_cursor": F.coalesce("start_cursor", F.lit("")), "landed": F.coalesce("landed", F.lit(0))})
    limit = float("inf") if at_most is None else at_most
    follow = F.udf(lambda answers, cursor, landed: _follow(answers, cursor, landed, limit), _STEPS_DDL)
    usable = F.when(F.col("usable"), F.struct("after_cursor", "answer.exchange_id", "answer.edges", "answer.end_cursor", "answer.has_next_page"))
    listings = first.groupBy("listing_id").agg(
        F.min("repo").alias("repo"), F.min("entity").alias("entity"), F.collect_list(usable).alias("answers"),
        F.min("start_cursor").alias("start_cursor"), F.min("landed").alias("landed"),
    )
    steps = listings.select("listing_id", "repo", "entity", follow("answers", "start_cursor", "landed").alias("steps"))
    return steps.select("listing_id", "repo", "entity", F.inline("steps"))


def write_listing_pages(exchanges: DataFrame, pages: DataFrame, pages_dir: str) -> None:
    """Lands each page's edges, word for word, as one page file under ``<pages_dir>/entity=<connection>``."""
    edges = F.lit(None).cast("string")
    for name in API_ENTITY.values():
        path = "defaultBranchRef.target.history" if name == "history" else name
        edges = F.when(F.col("entity") == name, F.get_json_object("body", f"$.data.repository.{path}.edges")).otherwise(edges)
    bodies = exchanges.select("exchange_id", edges.alias("value"))
    name = F.format_string("listing-%d-page-%d.json", "listing_id", "page")
    files = pages.filter("page > 0").join(bodies, "exchange_id")
    write_page_files(files.select("entity", "repo", name.alias("name"), F.coalesce("value", F.lit("[]")).alias("value")), ["entity", "repo"], pages_dir)
