"""Streaming steps that keep one row per distinct payload or pull in their state.

Star edges are made distinct across batches. First pulls are aggregated over
the per-pull minima that the stream keeps, when the table is read, so a
micro-batch costs only its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.dedupe import payload_digest

STAR_EDGES_DDL = (
    "repo STRING, starredAt TIMESTAMP, node STRUCT<id: STRING, login: STRING, name: STRING, bio: STRING, "
    "company: STRING, createdAt: TIMESTAMP, updatedAt: TIMESTAMP>"
)


def distinct_star_edges(stream: DataFrame) -> DataFrame:
    """Star edges made distinct on (repo, payload) across every batch ever seen."""
    digest = payload_digest("starredAt", "node").alias("_digest")
    return stream.select("repo", "starredAt", "node", digest).dropDuplicates(["repo", "_digest"]).drop("_digest")


def first_pull_ids(stream: DataFrame) -> DataFrame:
    """Per (repo, login, pull id): the earliest non-null creation time and its number.

    On a stream this is a streaming aggregation; its state is the table of
    per-pull minima, from which ``first_pulls`` derives each author's first.
    """
    n = F.col("node")
    rows = stream.select(
        "repo", n["author"]["login"].alias("login"), n["id"].alias("id"),
        n["createdAt"].alias("created_at"), n["number"].alias("number"),
    ).filter(F.col("login").isNotNull())
    best = F.min(F.struct(F.col("created_at").isNull().alias("_late"), "created_at", "number")).alias("_m")
    return rows.groupBy("repo", "login", "id").agg(best).select(
        "repo", "login", "id", "_m.created_at", "_m.number"
    )


# State kept by ``first_pull_ids`` on a stream: its keys and its running minimum.
PULL_MINIMA_KEYS_DDL = "repo STRING, login STRING, id STRING"
PULL_MINIMA_VALUE_DDL = "_m STRUCT<_late: BOOLEAN, created_at: TIMESTAMP, number: BIGINT>"


def first_pulls(pull_minima: DataFrame) -> DataFrame:
    """Per (repo, login): the first pull and the number of distinct pull ids.

    ``pull_minima`` has one row per (repo, login, pull id), as
    ``first_pull_ids`` keeps them. The first pull is the smallest
    (creation time, id, number), NULLs last; a NULL id is not a pull in the
    count. One partial aggregate per author, so a bot with a million pulls
    costs one row per task before the shuffle.
    """
    key = F.struct(
        F.col("created_at").isNull().alias("_a"), "created_at",
        F.col("id").isNull().alias("_b"), "id", "number",
    )
    agg = pull_minima.groupBy("repo", "login").agg(F.min(key).alias("_f"), F.count("id").alias("pulls"))
    return agg.select(
        "repo", "login",
        F.col("_f.created_at").alias("first_pull_at"),
        F.when(F.col("_f.created_at").isNotNull(), F.col("_f.number")).alias("first_number"),
        F.col("pulls").cast("bigint").alias("pulls"),
    )


# Reference SQL for DuckDB over ``raw_pulls``: the final first-pull table.
FIRST_PULLS_SQL = """
WITH p AS (
  SELECT repo, node.author.login AS login, node.id AS id, node.createdAt AS ca, node.number AS number
  FROM raw_pulls WHERE node.author.login IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY repo, login
                               ORDER BY ca ASC NULLS LAST, id ASC NULLS LAST, number ASC NULLS LAST) AS rn
  FROM p),
c AS (SELECT repo, login, count(DISTINCT id) AS pulls FROM p GROUP BY ALL)
SELECT r.repo, r.login, timezone('UTC', r.ca) AS first_pull_at,
       CASE WHEN r.ca IS NOT NULL THEN r.number END AS first_number, CAST(c.pulls AS BIGINT) AS pulls
FROM r JOIN c USING (repo, login) WHERE rn = 1
"""
