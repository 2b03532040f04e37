"""Repository activity jobs over the landed ``raw_*`` tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forgepulse.plans import activity as P
from forgepulse.plans import snapshots as S
from forgepulse.plans.entities import ACTIVITY
from forgepulse.session import use_utc
from forgepulse.sources.tables import read_downloads, read_raw


def raw_tables(spark: SparkSession, tables_dir: str, entities: Sequence[str] = ACTIVITY) -> dict[str, DataFrame]:
    """The landed tables of ``entities``, keyed by entity, read with declared schemas."""
    use_utc(spark)
    return {e: read_raw(spark, tables_dir, e) for e in entities}


def activity_totals(spark, tables_dir, repo=P.DEFAULT_REPO, start=P.DEFAULT_START, end=P.DEFAULT_END):
    """One repository's stars, pulls, issues, forks and commits in a date range."""
    return P.activity_totals(raw_tables(spark, tables_dir), repo, start, end)


def activity_totals_all_repos(spark, tables_dir, start=P.DEFAULT_START, end=P.DEFAULT_END):
    """Every repository's five activity counts in a date range."""
    return P.activity_totals_all_repos(raw_tables(spark, tables_dir), start, end)


def trailing_window_activity(spark, tables_dir, as_of=P.DEFAULT_AS_OF):
    """Every repository's activity counts over the seven preset trailing windows."""
    return P.trailing_window_activity(raw_tables(spark, tables_dir), as_of)


def rolling_activity_by_repo(spark, tables_dir):
    """Daily activity counts and their 29-active-day sums per repository and entity."""
    return P.rolling_activity_by_repo(raw_tables(spark, tables_dir))


def daily_activity_by_repo(spark, tables_dir):
    """Per repository and active day, the five entities' counts side by side."""
    return P.daily_activity_by_repo(raw_tables(spark, tables_dir))


def running_totals_by_day(spark, tables_dir):
    """Per repository, entity and active day, the all-time count at the end of the day."""
    entities = ("stars", "forks", "issues", "pulls", "commits", "watchers")
    return P.running_totals_by_day(raw_tables(spark, tables_dir, entities))


def cumulative_stars(spark, tables_dir, repo=P.DEFAULT_REPO, start=P.DEFAULT_START, end=P.DEFAULT_END):
    """Each in-range star of one repository with its all-time star number."""
    return P.cumulative_stars(raw_tables(spark, tables_dir, ["stars"])["stars"], repo, start, end)


def rolling_stars(spark, tables_dir, repo=P.DEFAULT_REPO):
    """One repository's 29-active-day rolling star counts over all history."""
    return P.rolling_stars(raw_tables(spark, tables_dir, ["stars"])["stars"], repo)


def stars_by_period(spark, tables_dir, repo=P.DEFAULT_REPO, start=P.DEFAULT_START, end=P.DEFAULT_END, unit="D", by_company=False):
    """One repository's stars per period in a date range, optionally per company."""
    return P.stars_by_period(raw_tables(spark, tables_dir, ["stars"])["stars"], repo, start, end, unit, by_company)


def stars_by_period_all_repos(spark, tables_dir, unit="M"):
    """Stars per repository and period over all history."""
    return P.stars_by_period_all_repos(raw_tables(spark, tables_dir, ["stars"])["stars"], unit)


def stars_by_company_all_repos(spark, tables_dir):
    """Stars per repository and company over all history."""
    return P.stars_by_company_all_repos(raw_tables(spark, tables_dir, ["stars"])["stars"])


def approx_distinct_stargazers_by_month(spark, tables_dir):
    """Estimated distinct stargazers per repository and month."""
    return P.approx_distinct_stargazers_by_month(raw_tables(spark, tables_dir, ["stars"])["stars"])


def available_range(spark, tables_dir, repo=P.DEFAULT_REPO, project=P.DEFAULT_PROJECT, as_of=P.DEFAULT_AS_OF):
    """The date range covering one repository's activity and one package's downloads."""
    raws = raw_tables(spark, tables_dir, list(P.RANGE_COLUMNS))
    return P.available_range(raws, read_downloads(spark, tables_dir), repo, project, as_of)


def available_range_all_repos(spark, tables_dir, as_of=P.DEFAULT_AS_OF):
    """Per repository, the date range covering its activity."""
    return P.available_range_all_repos(raw_tables(spark, tables_dir, list(P.RANGE_COLUMNS)), as_of)


def contributor_first_activity(spark, tables_dir):
    """Per repository and author, the first issue and first pull times."""
    raws = raw_tables(spark, tables_dir, ["issues", "pulls"])
    return P.contributor_first_activity(raws["issues"], raws["pulls"])


def first_time_contributors_by_month(spark, tables_dir):
    """Per repository and month, authors opening their first pull request."""
    return P.first_time_contributors_by_month(raw_tables(spark, tables_dir, ["pulls"])["pulls"])


def first_time_issue_authors_by_month(spark, tables_dir):
    """Per repository and month, authors opening their first issue."""
    return P.first_time_issue_authors_by_month(raw_tables(spark, tables_dir, ["issues"])["issues"])


def approx_distinct_contributors_by_repo(spark, tables_dir):
    """Estimated distinct people per repository across issues, pulls and commits."""
    raws = raw_tables(spark, tables_dir, ["issues", "pulls", "commits"])
    return P.approx_distinct_contributors_by_repo(raws["issues"], raws["pulls"], raws["commits"])


def pull_states_by_repo(spark, tables_dir):
    """Curated pulls per repository and derived state."""
    return P.pull_states_by_repo(raw_tables(spark, tables_dir, ["pulls"])["pulls"])


def issue_states_by_repo(spark, tables_dir):
    """Curated issues per repository, derived state and API state."""
    return P.issue_states_by_repo(raw_tables(spark, tables_dir, ["issues"])["issues"])


def commit_activity_by_week(spark, tables_dir):
    """Weekly commits and changed lines per repository."""
    return P.commit_activity_by_week(raw_tables(spark, tables_dir, ["commits"])["commits"])


def commit_authors_by_month(spark, tables_dir):
    """Distinct commits and exact distinct author emails per repository and month."""
    return P.commit_authors_by_month(raw_tables(spark, tables_dir, ["commits"])["commits"])


def stars_by_company_by_period_all_repos(spark, tables_dir, unit="M"):
    """Stars per repository, period and company over all history."""
    return P.stars_by_company_by_period_all_repos(raw_tables(spark, tables_dir, ["stars"])["stars"], unit)


def pull_outcomes_by_month(spark, tables_dir):
    """Per repository and creation month, pulls by current outcome and time to merge."""
    raw = raw_tables(spark, tables_dir, ["pulls"])["pulls"]
    return P.pull_outcomes_by_month(S.latest(S.pull_versions(raw), S.PULL_COLUMNS))
