"""Curation of landed edges into the six curated tables.

Each curation makes the rows distinct on the repository and the edge columns
(page and fetch time ignored), flattens the edge, derives flags and states,
numbers the rows per repository in event-time order and stamps the run.

Plan shape, chosen for a repository, an hour or a single timestamp holding
a third of the rows: the dedupe shuffles the whole payload by a row hash. Numbers
and first-author flags are found on slim rows (keys, times and that hash) and join
the distinct edges where they lie, so long bodies are shuffled once. Numbering range-partitions the slim rows on
(repo, event time, ties, row hash), so sampled bounds split any hot group over
many tasks. First-author flags come from a partial aggregate, so a bot account with
a million issues never lands in one task.

Every curation takes the edges' saved ``keys`` (``edge_keys``) where its caller has them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.text import fill_unknown
from forgepulse.operators.dedupe import row_hashes
from forgepulse.operators.shaping import (
    issue_state,
    pull_state,
    relocate,
    snake_case_columns,
    stamp_extraction,
    unpack,
)
from forgepulse.operators.windows import flag_first, running_number
from forgepulse.schemas import EDGE_COLUMNS

DEFAULT_STAMP = "2026-12-01T00:00:00+00:00"

# Event time that orders each entity's running number, and its tie-breakers.
ORDER = {
    "commits": ("node.committedDate", "committed_date", ["id"], "total_commits"),
    "issues": ("node.createdAt", "created_at", ["id"], "total_issues"),
    "pulls": ("node.createdAt", "created_at", ["id"], "total_pulls"),
    "forks": ("node.createdAt", "created_at", ["login", "name"], "total_forks"),
    "stars": ("starredAt", "starred_at", ["id"], "total_stars"),
    "watchers": ("node.updatedAt", "updated_at", ["id"], "total_t"),
}
# Flag on each author's first row, for the entities that have one.
FIRST = {"issues": "is_first_issue", "pulls": "is_first_pull"}


def _hashed_edges(raw: DataFrame, entity: str) -> DataFrame:
    cols = EDGE_COLUMNS[entity]
    return raw.select("repo", *cols, *row_hashes("repo", *cols))


def distinct_edges(raw: DataFrame, entity: str) -> DataFrame:
    """``repo`` + edge columns, one row per distinct payload, with two row hashes.

    Rows are dealt out by their hashes, so only copies of one edge are sure to meet
    in a task, however many edges share a repository or a time. What joins on
    the hashes later finds the payloads in place.
    """
    parts = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = _hashed_edges(raw, entity).repartition(parts, "_h1", "_h2")
    return dealt.dropDuplicates(["_h1", "_h2", "repo", *EDGE_COLUMNS[entity]])


def edge_keys(raw: DataFrame, entity: str) -> DataFrame:
    """What numbers an entity's edges: repository, time, ties and row hashes (and the author for first-row flags).

    One slim row per landed edge, repeats included, saved once, so that counting,
    numbering and flagging read ``raw`` a single time.
    """
    time, time_col, ties, _ = ORDER[entity]
    fields = {"id": "node.id", "name": "node.name", "login": "node.owner.login" if entity == "forks" else "node.author.login"}
    names = [*ties, *(["login"] if entity in FIRST else [])]
    return _hashed_edges(raw, entity).select(
        "repo", F.col(time).alias(time_col), *[F.col(fields[c]).alias(c) for c in names], "_h1", "_h2"
    ).checkpoint()


def _number(df: DataFrame, keys: DataFrame, entity: str) -> DataFrame:
    """Running number by event time and the entity's ties, then the payload's row hash; issues and pulls also get a flag on each author's first row.

    The hash only orders rows tied on time and every tie column (edited
    copies of one object), so numbering is a function of the data alone
    and a recomputed task gives every row the number it had before. It works on
    the edges' ``keys``, so numbering moves no payload.
    """
    _, time_col, ties, out = ORDER[entity]
    first = FIRST.get(entity)
    slim = running_number(keys, ["repo"], time_col, [*ties, "_h1", "_h2"], out, distinct=True)
    if first:
        slim = slim.select("*", F.col("_h1").alias("_row1"), F.col("_h2").alias("_row2"))
        slim = flag_first(slim, ["repo", "login"], [time_col, "id"], [], first, hashes=("_h1", "_h2"), among=keys)
        slim = slim.withColumnsRenamed({"_row1": "_h1", "_row2": "_h2"})
    return df.join(slim.select("_h1", "_h2", out, *([first] if first else [])), ["_h1", "_h2"])


def _finish(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns)


def curate_commits(raw: DataFrame, extracted_at: str = DEFAULT_STAMP, keys: DataFrame | None = None) -> DataFrame:
    """Commits: flattened node and author (name, email, date); committer stays a struct."""
    df = stamp_extraction(distinct_edges(raw, "commits"), extracted_at)
    df = snake_case_columns(unpack(unpack(df, "node"), "author"))
    df = _number(df, keys or edge_keys(raw, "commits"), "commits")
    return _finish(df, [
        "extracted_at", "repo", "id", "message", "name", "email", "date", "committer", "authored_date",
        "committed_date", "additions", "deletions", "message_headline", "message_body", "total_commits",
    ])


def curate_issues(raw: DataFrame, extracted_at: str = DEFAULT_STAMP, keys: DataFrame | None = None) -> DataFrame:
    """Issues: flattened, closed flag, derived state, running number, first-issue flag."""
    df = stamp_extraction(distinct_edges(raw, "issues"), extracted_at)
    df = snake_case_columns(unpack(unpack(df, "node"), "author"))
    df = df.withColumn("is_closed", F.col("closed_at").isNotNull())
    df = _number(df, keys or edge_keys(raw, "issues"), "issues")
    df = df.withColumn("state", issue_state(F.col("closed_at")))
    df = relocate(df, ["is_first_issue", "login", "created_at"])
    return _finish(df, [
        "is_first_issue", "login", "created_at", "extracted_at", "repo", "title", "number", "id", "url",
        "labels", "state", "state_reason", "closed", "body", "comments", "updated_at", "closed_at",
        "is_closed", "total_issues",
    ])


def curate_pulls(raw: DataFrame, extracted_at: str = DEFAULT_STAMP, keys: DataFrame | None = None) -> DataFrame:
    """Pull requests: flattened, merged and closed flags, state, running number, first-pull flag.

    Bot accounts stay in.
    """
    df = stamp_extraction(distinct_edges(raw, "pulls"), extracted_at)
    df = snake_case_columns(unpack(unpack(df, "node"), "author"))
    df = df.withColumn("is_merged", F.col("merged_at").isNotNull())
    df = df.withColumn("is_closed", F.col("closed_at").isNotNull())
    df = _number(df, keys or edge_keys(raw, "pulls"), "pulls")
    df = df.withColumn("state", pull_state(F.col("merged_at"), F.col("closed_at")))
    return _finish(df, [
        "is_first_pull", "login", "created_at", "extracted_at", "repo", "title", "number", "id", "url",
        "labels", "updated_at", "closed_at", "merged_at", "is_merged", "is_closed", "total_pulls", "state",
    ])


def curate_forks(raw: DataFrame, extracted_at: str = DEFAULT_STAMP, keys: DataFrame | None = None) -> DataFrame:
    """Forks: owner login, name and times; running number by creation time."""
    df = stamp_extraction(distinct_edges(raw, "forks"), extracted_at)
    df = snake_case_columns(unpack(unpack(df, "node"), "owner"))
    df = _number(df, keys or edge_keys(raw, "forks"), "forks")
    return _finish(df, ["extracted_at", "repo", "login", "name", "created_at", "updated_at", "total_forks"])


def shape_stars(edges: DataFrame) -> DataFrame:
    """Star edges (``repo, starredAt, node``) as curated columns, before numbering."""
    df = snake_case_columns(unpack(edges, "node"))
    return df.withColumn("company", fill_unknown(F.col("company")))


def curate_stars(raw: DataFrame, extracted_at: str = DEFAULT_STAMP, keys: DataFrame | None = None) -> DataFrame:
    """Stars: the user's fields, missing companies filled, running number by star time."""
    df = shape_stars(stamp_extraction(distinct_edges(raw, "stars"), extracted_at))
    df = _number(df, keys or edge_keys(raw, "stars"), "stars")
    return _finish(df, [
        "extracted_at", "repo", "starred_at", "id", "login", "name", "bio", "company", "created_at",
        "updated_at", "total_stars",
    ])


def curate_watchers(raw: DataFrame, extracted_at: str = DEFAULT_STAMP, keys: DataFrame | None = None) -> DataFrame:
    """Watchers: the user's fields; running number ``total_t`` by profile update time."""
    df = stamp_extraction(distinct_edges(raw, "watchers"), extracted_at)
    df = snake_case_columns(unpack(df, "node"))
    df = _number(df, keys or edge_keys(raw, "watchers"), "watchers")
    return _finish(df, [
        "extracted_at", "repo", "id", "login", "name", "company", "created_at", "updated_at", "total_t",
    ])


CURATE = {
    "commits": curate_commits,
    "issues": curate_issues,
    "pulls": curate_pulls,
    "forks": curate_forks,
    "stars": curate_stars,
    "watchers": curate_watchers,
}
