"""Repository activity metrics over the landed edge tables.

``raws`` maps entity names (``stars``, ``pulls``, ``issues``, ``forks``,
``commits``, ``watchers``) to landed tables. Counts are over distinct payloads
(see ``plans.entities``). Event times: ``starredAt`` for stars,
``committedDate`` for commits, ``createdAt`` otherwise. Date ranges are
``start 00:00 <= time <= end 00:00`` UTC, so the rest of the end day is out.

Scale notes: the hot repository is never a window partition over raw rows.
Events deduplicate on (repo, payload digest), which spreads every repository
over all tasks; windows run on per-day aggregates, at most one row per day.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.text import fill_unknown, shorten_label
from forgepulse.functions.time import (
    TRAILING_DAYS,
    DateLike,
    as_date,
    day_start,
    days_between,
    floor_to_unit,
    midnight_lit,
    time_in_range,
)
from forgepulse.operators.windows import cumulative, rolling_rows, running_number
from forgepulse.plans.snapshots import UPSERT_PULL_SNAPSHOT_SQL
from forgepulse.plans.entities import ACTIVITY, EVENT_TIME, activity_events, events, repos, with_metrics

DEFAULT_REPO = "lumenforge/dataloom"
DEFAULT_PROJECT = "dataloom"
DEFAULT_START = "2025-01-01"
DEFAULT_END = "2025-12-31"
DEFAULT_AS_OF = "2026-12-01"
RSD = 0.02


def _for_repo(df: DataFrame, repo: str) -> DataFrame:
    return df.filter(F.col("repo") == F.lit(repo))


def _in_range_raw(df: DataFrame, entity: str, start: DateLike, end: DateLike) -> DataFrame:
    # The event time is part of the payload, so filtering before the dedupe is exact.
    return df.filter(time_in_range(F.col(EVENT_TIME[entity]), start, end))


# -- totals ----------------------------------------------------------------------------


def activity_totals(raws: Mapping[str, DataFrame], repo: str = DEFAULT_REPO, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END) -> DataFrame:
    """Five rows: one repository's stars, pulls, issues, forks and commits in range."""
    days = days_between(start, end)
    parts = []
    for e in ACTIVITY:
        rows = events(_in_range_raw(_for_repo(raws[e], repo), e, start, end), e)
        parts.append(rows.agg(F.count(F.lit(1)).cast("bigint").alias("total")).select(F.lit(e).alias("metric"), "total"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("days", F.lit(days).cast("int"))


def activity_totals_all_repos(raws: Mapping[str, DataFrame], start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END) -> DataFrame:
    """Per repository and metric, events in range; 0 where a repository has none."""
    in_range = {e: _in_range_raw(raws[e], e, start, end) for e in ACTIVITY}
    counts = activity_events(in_range).groupBy("repo", "metric").agg(F.count(F.lit(1)).alias("total"))
    base = with_metrics(repos(raws))
    return base.join(counts, ["repo", "metric"], "left").select(
        "repo", "metric", F.coalesce("total", F.lit(0)).cast("bigint").alias("total")
    )


def trailing_window_activity(raws: Mapping[str, DataFrame], as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Per repository, metric and preset window n: events in ``[as_of - n, as_of]`` at 00:00."""
    end = as_date(as_of)
    lo = end.fromordinal(end.toordinal() - max(TRAILING_DAYS))
    in_range = {e: _in_range_raw(raws[e], e, lo, end) for e in ACTIVITY}
    ev = activity_events(in_range)
    sums = [
        F.count(F.when(F.col("ts") >= midnight_lit(end.fromordinal(end.toordinal() - n)), F.lit(1))).alias(f"_d{n}")
        for n in TRAILING_DAYS
    ]
    counts = ev.groupBy("repo", "metric").agg(*sums)
    base = with_metrics(repos(raws)).join(counts, ["repo", "metric"], "left")
    windows = F.array(
        *[F.struct(F.lit(n).cast("int").alias("days"), F.coalesce(F.col(f"_d{n}"), F.lit(0)).cast("bigint").alias("total")) for n in TRAILING_DAYS]
    )
    return base.select("repo", "metric", F.inline(windows))


# -- daily series ------------------------------------------------------------------------


def daily_counts(raws: Mapping[str, DataFrame], entities=ACTIVITY, keep_null_day: bool = False) -> DataFrame:
    """``repo, metric, day, daily``: events per UTC day (NULL times dropped unless asked)."""
    ev = activity_events(raws, entities).withColumn("day", F.to_date("ts"))
    if not keep_null_day:
        ev = ev.filter(F.col("day").isNotNull())
    return ev.groupBy("repo", "metric", "day").agg(F.count(F.lit(1)).cast("bigint").alias("daily"))


def rolling_activity_by_repo(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Per repository, metric and active day: that day's count and the 29-active-day sum."""
    return rolling_rows(daily_counts(raws), ["repo", "metric"], "day", "daily", "rolling").select(
        "repo", "metric", "day", "daily", F.col("rolling").cast("bigint").alias("rolling")
    )


def daily_activity_by_repo(raws: Mapping[str, DataFrame]) -> DataFrame:
    """One row per repository and active day, the five entities' counts side by side."""
    ev = activity_events(raws).withColumn("day", F.to_date("ts")).filter(F.col("day").isNotNull())
    return daily_activity_from_events(ev)


def daily_activity_from_events(ev: DataFrame) -> DataFrame:
    cols = [F.count(F.when(F.col("metric") == m, F.lit(1))).cast("bigint").alias(m) for m in ("stars", "forks", "issues", "pulls", "commits")]
    return ev.groupBy("repo", "day").agg(*cols)


def running_totals_by_day(raws: Mapping[str, DataFrame]) -> DataFrame:
    """Per repository, metric and active day: all-time count up to the end of that day.

    Events with a NULL time count before every day. Watchers use the user's
    ``updatedAt``, as the curated watchers table does.
    """
    entities = ("stars", "forks", "issues", "pulls", "commits", "watchers")
    counts = daily_counts(raws, entities, keep_null_day=True)
    totals = cumulative(counts, ["repo", "metric"], F.asc_nulls_first("day"), "daily", "total")
    return totals.filter(F.col("day").isNotNull()).select("repo", "metric", "day", F.col("total").cast("bigint").alias("total"))


# -- stars ---------------------------------------------------------------------------------


def _stars(raw_stars: DataFrame, extra=None) -> DataFrame:
    return events(raw_stars, "stars", extra)


def cumulative_stars(raw_stars: DataFrame, repo: str = DEFAULT_REPO, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END) -> DataFrame:
    """Each in-range star of one repository with its all-time running star number."""
    stars = _stars(_for_repo(raw_stars, repo), {"id": F.col("node.id")})
    numbered = running_number(stars, ["repo"], "ts", ["id"], "total_stars")
    return numbered.filter(time_in_range(F.col("ts"), start, end)).select(
        F.col("ts").alias("starred_at"), "total_stars"
    )


def rolling_stars(raw_stars: DataFrame, repo: str = DEFAULT_REPO) -> DataFrame:
    """One repository's stars per active UTC day, summed over 29 active days, all history."""
    stars = _stars(_for_repo(raw_stars, repo))
    daily = stars.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return rolling_rows(daily, [], "day", "n", "rolling_stars").select(
        day_start(F.col("day")).alias("timestamp"), F.col("rolling_stars").cast("bigint").alias("rolling_stars")
    )


def stars_by_period(
    raw_stars: DataFrame,
    repo: str = DEFAULT_REPO,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    unit: str = "D",
    by_company: bool = False,
) -> DataFrame:
    """One repository's in-range stars per period, optionally per company label.

    Companies are grouped whole and cut to 16 characters afterwards, so two
    companies that share a label stay two rows.
    """
    rows = _in_range_raw(_for_repo(raw_stars, repo), "stars", start, end)
    stars = _stars(rows, {"company": F.col("node.company")})
    period = floor_to_unit(F.col("ts"), unit).alias("starred_at")
    if not by_company:
        return stars.groupBy(period).agg(F.count(F.lit(1)).cast("bigint").alias("stars")).select(
            "starred_at", F.lit(None).cast("string").alias("company"), "stars"
        )
    grouped = stars.groupBy(period, fill_unknown(F.col("company")).alias("company")).agg(
        F.count(F.lit(1)).cast("bigint").alias("stars")
    )
    return grouped.select("starred_at", shorten_label(F.col("company")).alias("company"), "stars")


def stars_by_period_all_repos(raw_stars: DataFrame, unit: str = "M") -> DataFrame:
    """Stars per repository and period over all history."""
    stars = _stars(raw_stars)
    return stars.groupBy("repo", floor_to_unit(F.col("ts"), unit).alias("period")).agg(
        F.count(F.lit(1)).cast("bigint").alias("stars")
    )


def stars_by_company_all_repos(raw_stars: DataFrame) -> DataFrame:
    """Stars per repository and company (NULL as 'Unknown'), with a 16-character label."""
    stars = _stars(raw_stars, {"company": F.col("node.company")})
    grouped = stars.groupBy("repo", fill_unknown(F.col("company")).alias("company")).agg(
        F.count(F.lit(1)).cast("bigint").alias("stars")
    )
    return grouped.select("repo", "company", shorten_label(F.col("company")).alias("label"), "stars")


def approx_distinct_stargazers_by_month(raw_stars: DataFrame, rsd: float = RSD) -> DataFrame:
    """Per repository and month, a HyperLogLog++ estimate of distinct stargazer logins."""
    month = F.trunc(F.to_date("starredAt"), "month").alias("month")
    return raw_stars.groupBy("repo", month).agg(
        F.approx_count_distinct("node.login", rsd).cast("bigint").alias("users")
    )


# -- range ------------------------------------------------------------------------------------

# Time columns that bound the available range, per entity; creation times and
# watchers are not used.
RANGE_COLUMNS = {
    "commits": ("node.author.date", "node.authoredDate", "node.committedDate"),
    "issues": ("node.updatedAt", "node.closedAt"),
    "pulls": ("node.updatedAt", "node.closedAt", "node.mergedAt"),
    "forks": ("node.updatedAt",),
    "stars": ("starredAt", "node.updatedAt"),
}


def _earliest(raws: Mapping[str, DataFrame], by: list[str]) -> DataFrame:
    parts = []
    for e, cols in RANGE_COLUMNS.items():
        mins = [F.min(c) for c in cols]
        earliest = mins[0] if len(mins) == 1 else F.least(*mins)
        parts.append(raws[e].groupBy(*by).agg(earliest.alias("earliest")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def available_range(
    raws: Mapping[str, DataFrame],
    downloads: DataFrame,
    repo: str = DEFAULT_REPO,
    project: str = DEFAULT_PROJECT,
    as_of: DateLike = DEFAULT_AS_OF,
) -> DataFrame:
    """One row: the day before the earliest activity or download time, and ``as_of + 1``."""
    repo_rows = {e: _for_repo(df, repo) for e, df in raws.items()}
    dl = downloads.filter(F.col("project") == F.lit(project)).agg(F.min(day_start(F.col("date"))).alias("earliest"))
    earliest = _earliest(repo_rows, []).unionByName(dl).agg(F.min("earliest").alias("earliest"))
    end = as_date(as_of)
    return earliest.select(
        F.date_sub(F.to_date("earliest"), 1).alias("start_date"),
        F.lit(end.fromordinal(end.toordinal() + 1).isoformat()).cast("date").alias("end_date"),
    )


def available_range_all_repos(raws: Mapping[str, DataFrame], as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Per repository: the day before its earliest activity time, and ``as_of + 1``."""
    end = as_date(as_of)
    earliest = _earliest(raws, ["repo"]).groupBy("repo").agg(F.min("earliest").alias("earliest"))
    return earliest.select(
        "repo",
        F.date_sub(F.to_date("earliest"), 1).alias("start_date"),
        F.lit(end.fromordinal(end.toordinal() + 1).isoformat()).cast("date").alias("end_date"),
    )


# -- contributors ----------------------------------------------------------------------------


def contributor_first_activity(raw_issues: DataFrame, raw_pulls: DataFrame) -> DataFrame:
    """Per repository and author: first issue time, first pull time, and which came first.

    A minimum does not change with repeated rows, so no dedupe is needed; both
    sides are partial aggregates before the shuffle, then a one-to-one join.
    """
    def firsts(raw: DataFrame, name: str) -> DataFrame:
        return (
            raw.select("repo", F.col("node.author.login").alias("login"), F.col("node.createdAt").alias("t"))
            .filter(F.col("login").isNotNull())
            .groupBy("repo", "login")
            .agg(F.min("t").alias(name))
        )

    joined = firsts(raw_issues, "first_issue_at").join(firsts(raw_pulls, "first_pull_at"), ["repo", "login"], "full")
    i, p = F.col("first_issue_at"), F.col("first_pull_at")
    kind = (
        F.when(i.isNull() & p.isNull(), F.lit(None).cast("string"))
        .when(p.isNull(), F.lit("issue"))
        .when(i.isNull(), F.lit("pull"))
        .when(i < p, F.lit("issue"))
        .when(p < i, F.lit("pull"))
        .otherwise(F.lit("both"))
    )
    return joined.select("repo", "login", "first_issue_at", "first_pull_at", kind.alias("first_kind"))


def first_authors_by_month(raw: DataFrame, out: str) -> DataFrame:
    """Per repository and month, authors whose first row (earliest ``createdAt``) falls in it.

    Equals counting the curated first-author flags: each (repo, login) group,
    NULL login included, has one flagged row, whose time is the group's
    earliest non-null time (NULL when all are NULL).
    """
    firsts = (
        raw.select("repo", F.col("node.author.login").alias("login"), F.col("node.createdAt").alias("t"))
        .groupBy("repo", "login")
        .agg(F.min("t").alias("t"))
    )
    return firsts.groupBy("repo", F.trunc(F.to_date("t"), "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias(out)
    )


def first_time_contributors_by_month(raw_pulls: DataFrame) -> DataFrame:
    return first_authors_by_month(raw_pulls, "new_contributors")


def first_time_issue_authors_by_month(raw_issues: DataFrame) -> DataFrame:
    return first_authors_by_month(raw_issues, "new_authors")


def approx_distinct_contributors_by_repo(raw_issues: DataFrame, raw_pulls: DataFrame, raw_commits: DataFrame, rsd: float = RSD) -> DataFrame:
    """Per repository, a HyperLogLog++ estimate of distinct people.

    Identities are issue author logins, pull author logins and commit author
    emails, kept apart by a kind prefix. Repositories with no identity get 0.
    """
    def idents(raw: DataFrame, kind: str, col: str) -> DataFrame:
        return raw.select("repo", F.concat(F.lit(kind + ":"), F.col(col)).alias("who"))

    allid = (
        idents(raw_issues, "login", "node.author.login")
        .unionByName(idents(raw_pulls, "login", "node.author.login"))
        .unionByName(idents(raw_commits, "email", "node.author.email"))
    )
    return allid.groupBy("repo").agg(F.approx_count_distinct("who", rsd).cast("bigint").alias("contributors"))


# -- states and commits ------------------------------------------------------------------------


def pull_states_by_repo(raw_pulls: DataFrame) -> DataFrame:
    """Curated pulls per repository and derived state (merged, closed, open)."""
    pulls = events(raw_pulls, "pulls", {"merged_at": F.col("node.mergedAt"), "closed_at": F.col("node.closedAt")})
    state = (
        F.when(F.col("merged_at").isNotNull(), F.lit("merged"))
        .when(F.col("closed_at").isNotNull(), F.lit("closed"))
        .otherwise(F.lit("open"))
    )
    return pulls.groupBy("repo", state.alias("state")).agg(F.count(F.lit(1)).cast("bigint").alias("pulls"))


def issue_states_by_repo(raw_issues: DataFrame) -> DataFrame:
    """Curated issues per repository, derived state and the API's own state."""
    issues = events(raw_issues, "issues", {"closed_at": F.col("node.closedAt"), "api_state": F.col("node.state")})
    state = F.when(F.col("closed_at").isNotNull(), F.lit("closed")).otherwise(F.lit("open"))
    return issues.groupBy("repo", state.alias("state"), "api_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("issues")
    )


def commit_activity_by_week(raw_commits: DataFrame) -> DataFrame:
    """Per repository and Monday-start week: commits and summed line changes."""
    commits = events(raw_commits, "commits", {"additions": F.col("node.additions"), "deletions": F.col("node.deletions")})
    return commits.groupBy("repo", F.date_trunc("week", F.col("ts")).alias("week")).agg(
        F.count(F.lit(1)).cast("bigint").alias("commits"),
        F.coalesce(F.sum("additions"), F.lit(0)).cast("bigint").alias("additions"),
        F.coalesce(F.sum("deletions"), F.lit(0)).cast("bigint").alias("deletions"),
    )


def commit_authors_by_month(raw_commits: DataFrame) -> DataFrame:
    """Per repository and UTC month of commit time: distinct commits and exact distinct author emails.

    The exact counterpart of the estimated contributor counts. Repeated edges
    and edited copies count once, as one commit id and one email. NULL emails
    are not authors; commits with no commit time form a NULL month. Both
    distinct counts run as partial aggregates on (repo, month, value), so a
    hot repository's month spreads over as many tasks as it has values.
    """
    month = F.trunc(F.to_date(F.col("node.committedDate")), "month").alias("month")
    return raw_commits.groupBy("repo", month).agg(
        F.count_distinct(F.col("node.id")).cast("bigint").alias("commits"),
        F.count_distinct(F.col("node.author.email")).cast("bigint").alias("authors"),
    )


def stars_by_company_by_period_all_repos(raw_stars: DataFrame, unit: str = "M") -> DataFrame:
    """Stars per repository, period and company over all history, with a 16-character label.

    The company breakdown of the by-period stars for every repository at
    once. NULL companies count as 'Unknown'; labels are cut after grouping,
    so two companies sharing a label stay two rows.
    """
    stars = _stars(raw_stars, {"company": F.col("node.company")})
    grouped = stars.groupBy(
        "repo", floor_to_unit(F.col("ts"), unit).alias("period"), fill_unknown(F.col("company")).alias("company")
    ).agg(F.count(F.lit(1)).cast("bigint").alias("stars"))
    return grouped.select("repo", "period", "company", shorten_label(F.col("company")).alias("label"), "stars")


def pull_outcomes_by_month(pull_snapshot: DataFrame) -> DataFrame:
    """Per repository and UTC month of creation: pulls by current outcome and time to merge.

    ``pull_snapshot`` holds one current version per pull (see
    ``plans.snapshots.latest``), so a pull fetched before and after its merge
    counts once, as merged. ``merge_seconds`` sums each merged pull's whole
    seconds from creation to merge, exactly; ``avg_hours_to_merge`` divides
    it by the merged count (NULL when none merged). Pulls with no creation
    time form a NULL month.
    """
    merged = F.col("merged_at").isNotNull()
    closed = ~merged & F.col("closed_at").isNotNull()
    took = F.unix_seconds("merged_at") - F.unix_seconds("created_at")
    month = F.trunc(F.to_date("created_at"), "month").alias("month")
    counts = pull_snapshot.groupBy("repo", month).agg(
        F.count(F.lit(1)).cast("bigint").alias("pulls"),
        F.count(F.when(merged, F.lit(1))).cast("bigint").alias("merged"),
        F.count(F.when(closed, F.lit(1))).cast("bigint").alias("closed_unmerged"),
        F.count(F.when(~merged & ~closed, F.lit(1))).cast("bigint").alias("still_open"),
        F.coalesce(F.sum(F.when(merged, took)), F.lit(0)).cast("bigint").alias("merge_seconds"),
    )
    return counts.select(
        "repo", "month", "pulls", "merged", "closed_unmerged", "still_open", "merge_seconds",
        F.when(F.col("merged") > 0, F.col("merge_seconds").cast("double") / F.col("merged").cast("double") / F.lit(3600.0))
        .alias("avg_hours_to_merge"),
    )


# Reference SQL for DuckDB over the landed tables with the default parameters;
# the test suite compares each query with its statement. Times are taken to
# naive UTC with timezone('UTC', ...).

DEDUPED_EVENTS_SQL = """
ev AS (
  SELECT repo, 'stars' AS metric, timezone('UTC', starredAt) AS ts
    FROM (SELECT DISTINCT repo, starredAt, node FROM raw_stars)
  UNION ALL SELECT repo, 'pulls', timezone('UTC', node.createdAt) FROM (SELECT DISTINCT repo, node FROM raw_pulls)
  UNION ALL SELECT repo, 'issues', timezone('UTC', node.createdAt) FROM (SELECT DISTINCT repo, node FROM raw_issues)
  UNION ALL SELECT repo, 'forks', timezone('UTC', node.createdAt) FROM (SELECT DISTINCT repo, node FROM raw_forks)
  UNION ALL SELECT repo, 'commits', timezone('UTC', node.committedDate) FROM (SELECT DISTINCT repo, node FROM raw_commits)
),
repos AS (
  SELECT repo FROM raw_stars UNION SELECT repo FROM raw_pulls UNION SELECT repo FROM raw_issues
  UNION SELECT repo FROM raw_forks UNION SELECT repo FROM raw_commits
),
metrics AS (SELECT * FROM (VALUES ('stars'), ('pulls'), ('issues'), ('forks'), ('commits')) m(metric))
"""

ACTIVITY_TOTALS_SQL = f"""
WITH {DEDUPED_EVENTS_SQL}
SELECT m.metric, CAST(count(ev.ts) AS BIGINT) AS total, CAST(364 AS INTEGER) AS days
FROM metrics m LEFT JOIN ev ON ev.metric = m.metric AND ev.repo = 'lumenforge/dataloom'
  AND ev.ts >= TIMESTAMP '2025-01-01 00:00:00' AND ev.ts <= TIMESTAMP '2025-12-31 00:00:00'
GROUP BY m.metric
"""

ACTIVITY_TOTALS_ALL_REPOS_SQL = f"""
WITH {DEDUPED_EVENTS_SQL}
SELECT r.repo, m.metric, CAST(count(ev.ts) AS BIGINT) AS total
FROM repos r CROSS JOIN metrics m
LEFT JOIN ev ON ev.repo = r.repo AND ev.metric = m.metric
  AND ev.ts >= TIMESTAMP '2025-01-01 00:00:00' AND ev.ts <= TIMESTAMP '2025-12-31 00:00:00'
GROUP BY r.repo, m.metric
"""

TRAILING_WINDOW_ACTIVITY_SQL = f"""
WITH {DEDUPED_EVENTS_SQL},
w AS (SELECT * FROM (VALUES (7), (14), (28), (91), (182), (365), (730)) w(days))
SELECT r.repo, m.metric, CAST(w.days AS INTEGER) AS days, CAST(count(ev.ts) AS BIGINT) AS total
FROM repos r CROSS JOIN metrics m CROSS JOIN w
LEFT JOIN ev ON ev.repo = r.repo AND ev.metric = m.metric
  AND ev.ts >= CAST(DATE '2026-12-01' - w.days AS TIMESTAMP) AND ev.ts <= TIMESTAMP '2026-12-01 00:00:00'
GROUP BY r.repo, m.metric, w.days
"""

ROLLING_ACTIVITY_BY_REPO_SQL = f"""
WITH {DEDUPED_EVENTS_SQL},
d AS (SELECT repo, metric, CAST(ts AS DATE) AS day, count(*) AS daily FROM ev WHERE ts IS NOT NULL GROUP BY ALL)
SELECT repo, metric, day, CAST(daily AS BIGINT) AS daily,
       CAST(sum(daily) OVER (PARTITION BY repo, metric ORDER BY day ROWS BETWEEN 28 PRECEDING AND CURRENT ROW)
            AS BIGINT) AS rolling
FROM d
"""

DAILY_ACTIVITY_BY_REPO_SQL = f"""
WITH {DEDUPED_EVENTS_SQL}
SELECT repo, CAST(ts AS DATE) AS day,
  CAST(count(*) FILTER (WHERE metric = 'stars') AS BIGINT) AS stars,
  CAST(count(*) FILTER (WHERE metric = 'forks') AS BIGINT) AS forks,
  CAST(count(*) FILTER (WHERE metric = 'issues') AS BIGINT) AS issues,
  CAST(count(*) FILTER (WHERE metric = 'pulls') AS BIGINT) AS pulls,
  CAST(count(*) FILTER (WHERE metric = 'commits') AS BIGINT) AS commits
FROM ev WHERE ts IS NOT NULL GROUP BY 1, 2
"""

RUNNING_TOTALS_BY_DAY_SQL = f"""
WITH {DEDUPED_EVENTS_SQL},
allev AS (
  SELECT repo, metric, ts FROM ev
  UNION ALL SELECT repo, 'watchers', timezone('UTC', node.updatedAt) FROM (SELECT DISTINCT repo, node FROM raw_watchers)
),
d AS (SELECT repo, metric, CAST(ts AS DATE) AS day, count(*) AS n FROM allev GROUP BY ALL),
c AS (SELECT repo, metric, day,
        sum(n) OVER (PARTITION BY repo, metric ORDER BY day ASC NULLS FIRST
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total FROM d)
SELECT repo, metric, day, CAST(total AS BIGINT) AS total FROM c WHERE day IS NOT NULL
"""

CUMULATIVE_STARS_SQL = """
SELECT starred_at, total_stars FROM (
  SELECT timezone('UTC', starredAt) AS starred_at,
         CAST(row_number() OVER (ORDER BY starredAt, node.id NULLS FIRST) AS BIGINT) AS total_stars
  FROM (SELECT DISTINCT repo, starredAt, node FROM raw_stars WHERE repo = 'lumenforge/dataloom'))
WHERE starred_at >= TIMESTAMP '2025-01-01 00:00:00' AND starred_at <= TIMESTAMP '2025-12-31 00:00:00'
"""

ROLLING_STARS_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', starredAt) AS DATE) AS day, count(*) AS n
  FROM (SELECT DISTINCT repo, starredAt, node FROM raw_stars WHERE repo = 'lumenforge/dataloom')
  GROUP BY 1)
SELECT CAST(day AS TIMESTAMP) AS timestamp,
       CAST(sum(n) OVER (ORDER BY day ROWS BETWEEN 28 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_stars
FROM d
"""

STARS_BY_PERIOD_SQL = """
SELECT date_trunc('day', timezone('UTC', starredAt)) AS starred_at, CAST(NULL AS VARCHAR) AS company,
       CAST(count(*) AS BIGINT) AS stars
FROM (SELECT DISTINCT repo, starredAt, node FROM raw_stars WHERE repo = 'lumenforge/dataloom')
WHERE timezone('UTC', starredAt) >= TIMESTAMP '2025-01-01 00:00:00'
  AND timezone('UTC', starredAt) <= TIMESTAMP '2025-12-31 00:00:00'
GROUP BY 1
"""

STARS_BY_PERIOD_ALL_REPOS_SQL = """
SELECT repo, date_trunc('month', timezone('UTC', starredAt)) AS period, CAST(count(*) AS BIGINT) AS stars
FROM (SELECT DISTINCT repo, starredAt, node FROM raw_stars) GROUP BY 1, 2
"""

STARS_BY_COMPANY_ALL_REPOS_SQL = """
SELECT repo, company, substr(company, 1, 16) AS label, CAST(count(*) AS BIGINT) AS stars FROM (
  SELECT repo, coalesce(node.company, 'Unknown') AS company
  FROM (SELECT DISTINCT repo, starredAt, node FROM raw_stars))
GROUP BY 1, 2
"""

_RANGE_MINS_SQL = """
mins AS (
  SELECT repo, least(min(node.author.date), min(node.authoredDate), min(node.committedDate)) AS t
    FROM raw_commits GROUP BY repo
  UNION ALL SELECT repo, least(min(node.updatedAt), min(node.closedAt)) FROM raw_issues GROUP BY repo
  UNION ALL SELECT repo, least(min(node.updatedAt), min(node.closedAt), min(node.mergedAt)) FROM raw_pulls GROUP BY repo
  UNION ALL SELECT repo, min(node.updatedAt) FROM raw_forks GROUP BY repo
  UNION ALL SELECT repo, least(min(starredAt), min(node.updatedAt)) FROM raw_stars GROUP BY repo
)
"""

AVAILABLE_RANGE_SQL = f"""
WITH {_RANGE_MINS_SQL},
allmins AS (
  SELECT timezone('UTC', t) AS t FROM mins WHERE repo = 'lumenforge/dataloom'
  UNION ALL SELECT CAST(min(date) AS TIMESTAMP) FROM downloads WHERE project = 'dataloom'
)
SELECT CAST(CAST(min(t) AS DATE) - 1 AS DATE) AS start_date, DATE '2026-12-02' AS end_date FROM allmins
"""

AVAILABLE_RANGE_ALL_REPOS_SQL = f"""
WITH {_RANGE_MINS_SQL}
SELECT repo, CAST(CAST(min(timezone('UTC', t)) AS DATE) - 1 AS DATE) AS start_date, DATE '2026-12-02' AS end_date
FROM mins GROUP BY repo
"""

CONTRIBUTOR_FIRST_ACTIVITY_SQL = """
WITH i AS (SELECT repo, node.author.login AS login, min(node.createdAt) AS fi FROM raw_issues
           WHERE node.author.login IS NOT NULL GROUP BY 1, 2),
p AS (SELECT repo, node.author.login AS login, min(node.createdAt) AS fp FROM raw_pulls
      WHERE node.author.login IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(i.repo, p.repo) AS repo, coalesce(i.login, p.login) AS login,
       timezone('UTC', fi) AS first_issue_at, timezone('UTC', fp) AS first_pull_at,
       CASE WHEN fi IS NULL AND fp IS NULL THEN NULL
            WHEN fp IS NULL THEN 'issue' WHEN fi IS NULL THEN 'pull'
            WHEN fi < fp THEN 'issue' WHEN fp < fi THEN 'pull' ELSE 'both' END AS first_kind
FROM i FULL OUTER JOIN p ON i.repo = p.repo AND i.login = p.login
"""

FIRST_TIME_CONTRIBUTORS_BY_MONTH_SQL = """
SELECT repo, CAST(date_trunc('month', timezone('UTC', t)) AS DATE) AS month, CAST(count(*) AS BIGINT) AS new_contributors
FROM (SELECT repo, node.author.login, min(node.createdAt) AS t FROM raw_pulls GROUP BY 1, 2)
GROUP BY 1, 2
"""

FIRST_TIME_ISSUE_AUTHORS_BY_MONTH_SQL = """
SELECT repo, CAST(date_trunc('month', timezone('UTC', t)) AS DATE) AS month, CAST(count(*) AS BIGINT) AS new_authors
FROM (SELECT repo, node.author.login, min(node.createdAt) AS t FROM raw_issues GROUP BY 1, 2)
GROUP BY 1, 2
"""

PULL_STATES_BY_REPO_SQL = """
SELECT repo, CASE WHEN node.mergedAt IS NOT NULL THEN 'merged' WHEN node.closedAt IS NOT NULL THEN 'closed'
                  ELSE 'open' END AS state, CAST(count(*) AS BIGINT) AS pulls
FROM (SELECT DISTINCT repo, node FROM raw_pulls) GROUP BY 1, 2
"""

ISSUE_STATES_BY_REPO_SQL = """
SELECT repo, CASE WHEN node.closedAt IS NOT NULL THEN 'closed' ELSE 'open' END AS state,
       node.state AS api_state, CAST(count(*) AS BIGINT) AS issues
FROM (SELECT DISTINCT repo, node FROM raw_issues) GROUP BY 1, 2, 3
"""

COMMIT_ACTIVITY_BY_WEEK_SQL = """
SELECT repo, date_trunc('week', timezone('UTC', node.committedDate)) AS week, CAST(count(*) AS BIGINT) AS commits,
       CAST(coalesce(sum(node.additions), 0) AS BIGINT) AS additions,
       CAST(coalesce(sum(node.deletions), 0) AS BIGINT) AS deletions
FROM (SELECT DISTINCT repo, node FROM raw_commits) GROUP BY 1, 2
"""

COMMIT_AUTHORS_BY_MONTH_SQL = """
SELECT repo, CAST(date_trunc('month', timezone('UTC', node.committedDate)) AS DATE) AS month,
       CAST(count(DISTINCT node.id) AS BIGINT) AS commits,
       CAST(count(DISTINCT node.author.email) AS BIGINT) AS authors
FROM raw_commits GROUP BY 1, 2
"""

STARS_BY_COMPANY_BY_PERIOD_ALL_REPOS_SQL = """
SELECT repo, period, company, substr(company, 1, 16) AS label, CAST(count(*) AS BIGINT) AS stars FROM (
  SELECT repo, date_trunc('month', timezone('UTC', starredAt)) AS period,
         coalesce(node.company, 'Unknown') AS company
  FROM (SELECT DISTINCT repo, starredAt, node FROM raw_stars))
GROUP BY 1, 2, 3
"""

PULL_OUTCOMES_BY_MONTH_SQL = f"""
WITH snap AS ({UPSERT_PULL_SNAPSHOT_SQL}),
m AS (
  SELECT repo, CAST(date_trunc('month', created_at) AS DATE) AS month,
         merged_at IS NOT NULL AS is_merged, merged_at IS NULL AND closed_at IS NOT NULL AS is_closed,
         CASE WHEN merged_at IS NOT NULL
              THEN epoch_us(merged_at) // 1000000 - epoch_us(created_at) // 1000000 END AS took
  FROM snap),
c AS (
  SELECT repo, month, CAST(count(*) AS BIGINT) AS pulls,
         CAST(count(*) FILTER (WHERE is_merged) AS BIGINT) AS merged,
         CAST(count(*) FILTER (WHERE is_closed) AS BIGINT) AS closed_unmerged,
         CAST(count(*) FILTER (WHERE NOT is_merged AND NOT is_closed) AS BIGINT) AS still_open,
         CAST(coalesce(sum(took), 0) AS BIGINT) AS merge_seconds
  FROM m GROUP BY 1, 2)
SELECT *, CASE WHEN merged > 0 THEN CAST(merge_seconds AS DOUBLE) / CAST(merged AS DOUBLE) / 3600.0 END
          AS avg_hours_to_merge
FROM c
"""
