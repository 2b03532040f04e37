"""Deduplicated activity events of the landed entities.

Each entity's rows are made distinct on the repository and its edge columns
(``node``, and ``starredAt`` for stars); page and fetch time do not count, and
two edits of one object are two rows. An event is such a row reduced to its
repository and event time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.dedupe import distinct_events
from forgepulse.schemas import EDGE_COLUMNS

# Event time of each entity in the activity metrics.
EVENT_TIME = {
    "stars": "starredAt",
    "pulls": "node.createdAt",
    "issues": "node.createdAt",
    "forks": "node.createdAt",
    "commits": "node.committedDate",
    "watchers": "node.updatedAt",
}

# The five entities of the activity metrics, in report order.
ACTIVITY = ("stars", "pulls", "issues", "forks", "commits")


def events(raw: DataFrame, entity: str, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """``repo, ts`` (plus ``extra`` payload columns), one row per distinct payload."""
    keep = {"ts": F.col(EVENT_TIME[entity])}
    keep.update(extra or {})
    return distinct_events(raw, ["repo"], EDGE_COLUMNS[entity], keep)


def activity_events(raws: Mapping[str, DataFrame], entities: Sequence[str] = ACTIVITY) -> DataFrame:
    """``repo, metric, ts`` over several entities, one row per distinct payload."""
    parts = [events(raws[e], e).select("repo", F.lit(e).alias("metric"), "ts") for e in entities]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repos(raws: Mapping[str, DataFrame], entities: Sequence[str] = ACTIVITY) -> DataFrame:
    """Every repository appearing in any of the tables, once."""
    parts = [raws[e].select("repo") for e in entities]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def with_metrics(repo_df: DataFrame, metrics: Sequence[str] = ACTIVITY) -> DataFrame:
    """Every repository paired with each of a fixed list of metric names."""
    return repo_df.select("repo", F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"))
