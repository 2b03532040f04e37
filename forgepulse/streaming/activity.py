"""Streaming daily counts over landed edges and downloads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.dedupe import payload_digest
from forgepulse.plans.entities import EVENT_TIME
from forgepulse.schemas import EDGE_COLUMNS

DAILY_ACTIVITY_COLUMNS = ["repo", "day", "stars", "forks", "issues", "pulls", "commits"]


def day_events(stream: DataFrame, entity: str) -> DataFrame:
    """``repo, metric, day, _digest`` per edge; null times dropped."""
    return stream.select(
        "repo",
        F.lit(entity).alias("metric"),
        F.to_date(F.col(EVENT_TIME[entity])).alias("day"),
        payload_digest(*EDGE_COLUMNS[entity]).alias("_digest"),
    ).filter(F.col("day").isNotNull())


def daily_stars(stars: DataFrame) -> DataFrame:
    """Distinct star payloads per repository and day, as a streaming aggregate."""
    ev = day_events(stars, "stars").dropDuplicates(["repo", "_digest"])
    return ev.groupBy("repo", "day").agg(F.count(F.lit(1)).cast("bigint").alias("stars"))


def daily_activity(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct payloads per repository, day and entity, five entities side by side."""
    parts = [day_events(streams[e], e) for e in ("stars", "forks", "issues", "pulls", "commits")]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    ev = union.dropDuplicates(["repo", "metric", "_digest"])
    counts = [
        F.count(F.when(F.col("metric") == m, F.lit(1))).cast("bigint").alias(m)
        for m in ("stars", "forks", "issues", "pulls", "commits")
    ]
    return ev.groupBy("repo", "day").agg(*counts)


def daily_downloads(downloads: DataFrame) -> DataFrame:
    """Downloads per package and date as a streaming aggregate; repeated rows count each time."""
    return downloads.groupBy("project", "date").agg(F.sum("count").cast("bigint").alias("downloads"))


# Reference SQL for DuckDB over ``raw_stars``: the final daily star counts.
DAILY_STARS_SQL = """
SELECT repo, CAST(timezone('UTC', starredAt) AS DATE) AS day, CAST(count(*) AS BIGINT) AS stars
FROM (SELECT DISTINCT repo, starredAt, node FROM raw_stars)
WHERE starredAt IS NOT NULL GROUP BY 1, 2
"""
