"""Current-state snapshots of issues and pull requests from landed versions.

Every landed edge is a version of one object, keyed by (repo, node id). The
current state keeps the version with the greatest ``updatedAt`` (NULL lowest),
then the greatest fetch time; remaining ties go to the greatest remaining
column values, so the choice is a pure function of the set of versions seen.
That makes merging associative, commutative and idempotent: applying rows
again, in any order or any batches, leaves the snapshot unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.shaping import issue_state, pull_state

KEY = ["repo", "id"]

ISSUE_COLUMNS = [
    "repo", "id", "number", "title", "login", "state", "created_at", "updated_at", "closed_at", "fetched_at",
]
PULL_COLUMNS = [
    "repo", "id", "number", "title", "login", "state", "created_at", "updated_at", "closed_at", "merged_at",
    "fetched_at",
]
ISSUE_DDL = (
    "repo STRING, id STRING, number BIGINT, title STRING, login STRING, state STRING, "
    "created_at TIMESTAMP, updated_at TIMESTAMP, closed_at TIMESTAMP, fetched_at TIMESTAMP"
)
PULL_DDL = (
    "repo STRING, id STRING, number BIGINT, title STRING, login STRING, state STRING, "
    "created_at TIMESTAMP, updated_at TIMESTAMP, closed_at TIMESTAMP, merged_at TIMESTAMP, fetched_at TIMESTAMP"
)


def issue_versions(raw_issues: DataFrame, *more: str) -> DataFrame:
    """One row per landed issue edge with a node id, in snapshot columns, and ``more`` columns of ``raw_issues``."""
    n = F.col("node")
    return raw_issues.filter(n["id"].isNotNull()).select(
        "repo", n["id"].alias("id"), n["number"].alias("number"), n["title"].alias("title"),
        n["author"]["login"].alias("login"), issue_state(n["closedAt"]).alias("state"),
        n["createdAt"].alias("created_at"), n["updatedAt"].alias("updated_at"),
        n["closedAt"].alias("closed_at"), "fetched_at", *more,
    )


def pull_versions(raw_pulls: DataFrame) -> DataFrame:
    """One row per landed pull edge with a node id, in snapshot columns."""
    n = F.col("node")
    return raw_pulls.filter(n["id"].isNotNull()).select(
        "repo", n["id"].alias("id"), n["number"].alias("number"), n["title"].alias("title"),
        n["author"]["login"].alias("login"), pull_state(n["mergedAt"], n["closedAt"]).alias("state"),
        n["createdAt"].alias("created_at"), n["updatedAt"].alias("updated_at"),
        n["closedAt"].alias("closed_at"), n["mergedAt"].alias("merged_at"), "fetched_at",
    )


def _order(columns: Sequence[str], key: Sequence[str]) -> list[str]:
    rest = [c for c in columns if c not in key and c not in ("updated_at", "fetched_at")]
    return ["updated_at", "fetched_at", *rest]


def latest(versions: DataFrame, columns: Sequence[str], key: Sequence[str] = KEY) -> DataFrame:
    """The current version per key: a max over (updated_at, fetched_at, rest).

    A partial aggregate per key, so an object fetched many times costs one
    row per task before the shuffle. On a stream it is a streaming
    aggregation whose state is the snapshot (see ``latest_state_schema``).
    """
    best = versions.groupBy(*key).agg(F.max(F.struct(*_order(columns, key))).alias("_v"))
    return best.select(*key, *[F.col(f"_v.{c}").alias(c) for c in columns if c not in key]).select(*columns)


def latest_state_schema(columns: Sequence[str], ddl: str, key: Sequence[str] = KEY) -> tuple[str, str]:
    """Key and value DDL of the state that ``latest`` keeps when run on a stream.

    The value is the running maximum, a struct of the order columns; select
    ``*key, "_v.*"`` from the state to get snapshot rows.
    """
    types = dict(part.split(" ", 1) for part in ddl.split(", "))
    keys = ", ".join(f"{c} {types[c]}" for c in key)
    value = ", ".join(f"{c}: {types[c]}" for c in _order(columns, key))
    return keys, f"_v STRUCT<{value}>"


def merge(current: DataFrame | None, batch: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The snapshot after applying ``batch`` to ``current`` (None for an empty table)."""
    both = batch if current is None else current.select(*columns).unionByName(batch.select(*columns))
    return latest(both, columns)


# Reference SQL for DuckDB over the landed tables; the test suite compares the
# snapshots with these statements.

UPSERT_ISSUE_SNAPSHOT_SQL = """
SELECT repo, id, number, title, login, state, created_at, updated_at, closed_at, fetched_at FROM (
  SELECT repo, node.id AS id, node.number AS number, node.title AS title, node.author.login AS login,
         CASE WHEN node.closedAt IS NOT NULL THEN 'closed' ELSE 'open' END AS state,
         timezone('UTC', node.createdAt) AS created_at, timezone('UTC', node.updatedAt) AS updated_at,
         timezone('UTC', node.closedAt) AS closed_at, timezone('UTC', fetched_at) AS fetched_at,
         row_number() OVER (PARTITION BY repo, node.id
                            ORDER BY node.updatedAt DESC NULLS LAST, fetched_at DESC,
                                     node.number DESC, node.title DESC, node.author.login DESC) AS rn
  FROM raw_issues WHERE node.id IS NOT NULL)
WHERE rn = 1
"""

UPSERT_PULL_SNAPSHOT_SQL = """
SELECT repo, id, number, title, login, state, created_at, updated_at, closed_at, merged_at, fetched_at FROM (
  SELECT repo, node.id AS id, node.number AS number, node.title AS title, node.author.login AS login,
         CASE WHEN node.mergedAt IS NOT NULL THEN 'merged' WHEN node.closedAt IS NOT NULL THEN 'closed'
              ELSE 'open' END AS state,
         timezone('UTC', node.createdAt) AS created_at, timezone('UTC', node.updatedAt) AS updated_at,
         timezone('UTC', node.closedAt) AS closed_at, timezone('UTC', node.mergedAt) AS merged_at,
         timezone('UTC', fetched_at) AS fetched_at,
         row_number() OVER (PARTITION BY repo, node.id
                            ORDER BY node.updatedAt DESC NULLS LAST, fetched_at DESC,
                                     node.number DESC, node.title DESC, node.author.login DESC) AS rn
  FROM raw_pulls WHERE node.id IS NOT NULL)
WHERE rn = 1
"""
