import datetime as dt

import pytest
from pyspark.sql import functions as F

from forgepulse.jobs import activity as J
from forgepulse.plans import activity as P
from tests.compare import assert_same, duckdb_over

NAMES = [
    "activity_totals", "activity_totals_all_repos", "trailing_window_activity", "rolling_activity_by_repo",
    "daily_activity_by_repo", "running_totals_by_day", "cumulative_stars", "rolling_stars", "stars_by_period",
    "stars_by_period_all_repos", "stars_by_company_all_repos", "available_range", "available_range_all_repos",
    "contributor_first_activity", "first_time_contributors_by_month", "first_time_issue_authors_by_month",
    "pull_states_by_repo", "issue_states_by_repo", "commit_activity_by_week", "commit_authors_by_month",
    "stars_by_company_by_period_all_repos", "pull_outcomes_by_month",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    assert_same(getattr(J, name)(spark, tables), duckdb_over(tables), getattr(P, name.upper() + "_SQL"))


def _stars(spark, rows):
    # Made-up stargazers for the test: (repo, starredAt, id, company).
    data = [(r, t, (i, "u" + i, None, None, c, None, None)) for r, t, i, c in rows]
    return spark.createDataFrame(
        data,
        "repo STRING, starredAt TIMESTAMP, node STRUCT<id: STRING, login: STRING, name: STRING, bio: STRING, "
        "company: STRING, createdAt: TIMESTAMP, updatedAt: TIMESTAMP>",
    )


def test_rolling_frame_is_29_active_days(spark):
    start = dt.datetime(2024, 1, 1, 12)
    df = _stars(spark, [("a/b", start + dt.timedelta(days=2 * k), str(k), None) for k in range(31)])
    got = [r.rolling_stars for r in P.rolling_stars(df, "a/b").orderBy("timestamp").collect()]
    assert got == list(range(1, 30)) + [29, 29]


def test_end_day_means_midnight(spark):
    df = _stars(spark, [("a/b", dt.datetime(2025, 12, 31, 0, 0), "1", None), ("a/b", dt.datetime(2025, 12, 31, 10), "2", None)])
    got = P.cumulative_stars(df, "a/b", "2025-01-01", "2025-12-31").collect()
    assert [r.total_stars for r in got] == [1]


def test_company_labels_cut_after_grouping(spark):
    t = dt.datetime(2025, 3, 1, 9)
    df = _stars(spark, [("a/b", t, "1", "BUILDING HOLDINGS 1"), ("a/b", t, "2", "BUILDING HOLDINGS 2"), ("a/b", t, "3", None), ("a/b", t, "4", "")])
    got = sorted((r.company, r.stars) for r in P.stars_by_period(df, "a/b", by_company=True).collect())
    assert got == [("", 1), ("BUILDING HOLDING", 1), ("BUILDING HOLDING", 1), ("Unknown", 1)]


def test_weeks_start_monday(spark):
    df = _stars(spark, [("a/b", dt.datetime(2024, 1, 7, 15), "1", None)])
    got = P.stars_by_period_all_repos(df, "W").collect()
    assert got[0].period == dt.datetime(2024, 1, 1)


def test_available_range_example(spark):
    # One made-up issue created 01-01 and updated 01-10; nothing else anywhere.
    issue = spark.createDataFrame(
        [("a/b", (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 10), None))],
        "repo STRING, node STRUCT<createdAt: TIMESTAMP, updatedAt: TIMESTAMP, closedAt: TIMESTAMP>",
    )
    raws = {}
    for e, cols in P.RANGE_COLUMNS.items():
        if e == "issues":
            raws[e] = issue
            continue
        fields = sorted({c.split(".")[-1] for c in cols if c.startswith("node.")} - {"date"})
        node = ", ".join(f"{f}: TIMESTAMP" for f in fields)
        if e == "commits":
            node += ", author: STRUCT<date: TIMESTAMP>"
        ddl = "repo STRING" + (", starredAt TIMESTAMP" if e == "stars" else "") + f", node STRUCT<{node}>"
        raws[e] = spark.createDataFrame([], ddl)
    downloads = spark.createDataFrame([], "date DATE, project STRING")
    row = P.available_range(raws, downloads, "a/b", "p", "2024-02-01").collect()[0]
    assert (row.start_date, row.end_date) == (dt.date(2024, 1, 9), dt.date(2024, 2, 2))


def test_stars_by_period_sums_to_total(spark, sf001):
    total = {r.repo: r.total for r in J.activity_totals_all_repos(spark, sf001, "1900-01-01", "2100-01-01").filter("metric = 'stars'").collect()}
    by_month = {r.repo: r.s for r in J.stars_by_period_all_repos(spark, sf001).groupBy("repo").agg(F.sum("stars").alias("s")).collect()}
    assert {k: v for k, v in total.items() if v} == by_month


def test_approx_distinct_within_bounds(spark, sf001):
    approx = {(r.repo, r.month): r.users for r in J.approx_distinct_stargazers_by_month(spark, sf001).collect()}
    con = duckdb_over(sf001)
    exact = {
        (r[0], r[1]): r[2]
        for r in con.execute(
            "SELECT repo, CAST(date_trunc('month', timezone('UTC', starredAt)) AS DATE), count(DISTINCT node.login) "
            "FROM raw_stars GROUP BY 1, 2").fetchall()
    }
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - exact[k]) / max(exact[k], 1) for k in exact]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_contributors_within_bounds(spark, sf001):
    approx = {r.repo: r.contributors for r in J.approx_distinct_contributors_by_repo(spark, sf001).collect()}
    con = duckdb_over(sf001)
    exact = dict(con.execute("""
        WITH ids AS (
          SELECT repo, 'login:' || node.author.login AS who FROM raw_issues
          UNION ALL SELECT repo, 'login:' || node.author.login FROM raw_pulls
          UNION ALL SELECT repo, 'email:' || node.author.email FROM raw_commits)
        SELECT repo, count(DISTINCT who) FROM ids GROUP BY repo""").fetchall())
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - exact[k]) / max(exact[k], 1) for k in exact]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_pull_outcomes_count_each_pull_once_in_its_latest_state(spark):
    from forgepulse.plans import snapshots as S

    t = dt.datetime(2024, 3, 1, 10)
    # Made-up pull edges: pull p1 fetched open, then again after its merge two hours later;
    # p2 closed unmerged; p3 open; p4 without a creation time.
    rows = [
        ("a/b", t, "p1", 1, t, None, None, t),
        ("a/b", t, "p1", 1, t + dt.timedelta(hours=2), t + dt.timedelta(hours=2), t + dt.timedelta(hours=2),
         t + dt.timedelta(days=1)),
        ("a/b", t, "p2", 2, t, t + dt.timedelta(days=3), None, t),
        ("a/b", t + dt.timedelta(days=40), "p3", 3, t, None, None, t),
        ("a/b", None, "p4", 4, t, None, None, t),
    ]
    data = [(r, (None, n, i, None, None, c, u, cl, m, ("x",)), f) for r, c, i, n, u, cl, m, f in rows]
    raw = spark.createDataFrame(
        data,
        "repo STRING, node STRUCT<title: STRING, number: BIGINT, id: STRING, url: STRING, "
        "labels: STRUCT<edges: ARRAY<STRUCT<node: STRUCT<name: STRING>>>>, createdAt: TIMESTAMP, "
        "updatedAt: TIMESTAMP, closedAt: TIMESTAMP, mergedAt: TIMESTAMP, author: STRUCT<login: STRING>>, "
        "fetched_at TIMESTAMP",
    )
    got = {r.month: r for r in P.pull_outcomes_by_month(S.latest(S.pull_versions(raw), S.PULL_COLUMNS)).collect()}
    march = got[dt.date(2024, 3, 1)]
    assert (march.pulls, march.merged, march.closed_unmerged, march.still_open) == (2, 1, 1, 0)
    assert (march.merge_seconds, march.avg_hours_to_merge) == (7200, 2.0)
    april = got[dt.date(2024, 4, 1)]
    assert (april.pulls, april.still_open, april.merge_seconds, april.avg_hours_to_merge) == (1, 1, 0, None)
    assert got[None].pulls == 1


def test_commit_authors_count_emails_exactly_once(spark):
    t = dt.datetime(2024, 5, 2)
    # Made-up commits: c1 landed twice, c2 by the same email, c3 with no email, c4 in June.
    rows = [("c1", "a@x.org", t), ("c1", "a@x.org", t), ("c2", "a@x.org", t), ("c3", None, t),
            ("c4", "b@x.org", t + dt.timedelta(days=30))]
    raw = spark.createDataFrame(
        [("a/b", (i, (None, e, None), d)) for i, e, d in rows],
        "repo STRING, node STRUCT<id: STRING, author: STRUCT<name: STRING, email: STRING, date: TIMESTAMP>, "
        "committedDate: TIMESTAMP>",
    )
    got = {r.month: (r.commits, r.authors) for r in P.commit_authors_by_month(raw).collect()}
    assert got == {dt.date(2024, 5, 1): (3, 1), dt.date(2024, 6, 1): (1, 1)}


def test_cumulative_stars_of_a_repository_without_stars_is_empty(spark, sf001):
    df = J.cumulative_stars(spark, sf001, repo="nobody/nothing")
    assert df.columns == ["starred_at", "total_stars"] and df.count() == 0
