"""How people move through repositories: retention, conversion, shared interests.

People are compared exactly, by login or user id. Every plan first reduces
edges to one row per person, so repeated edges change nothing and a repository
holding a third of the rows, or a bot with a million issues, is combined
before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.plans.activity import DEFAULT_REPO


def _month(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


def contributor_retention(issues: DataFrame, pulls: DataFrame) -> DataFrame:
    """Per repository and cohort month, how many of its people were active so many months later.

    A person's cohort is the month of their first issue or pull there. The
    months of a person are a set no longer than the calendar, so one shuffle
    gives both the cohort and the active months.
    """
    login, created = F.col("node.author.login"), F.col("node.createdAt")
    activity = issues.select("repo", login.alias("login"), created.alias("ts")).unionAll(
        pulls.select("repo", login.alias("login"), created.alias("ts"))
    ).filter("login IS NOT NULL AND ts IS NOT NULL")
    people = activity.groupBy("repo", "login").agg(F.collect_set(_month(F.col("ts"))).alias("months"))
    active = people.select("repo", F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = active.groupBy("repo", "cohort", later.cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).cast("bigint").alias("active")
    )
    # Everyone is active in their cohort month, so its count is the cohort's size.
    size = F.max("active").over(Window.partitionBy("repo", "cohort"))
    return counts.select("repo", "cohort", "months_later", size.alias("people"), "active")


def stargazer_conversion(stars: DataFrame, issues: DataFrame, pulls: DataFrame) -> DataFrame:
    """Per repository and star month, stargazers who later opened an issue or a pull, or had one merged.

    Someone did so after their star exactly when their latest such event is
    not before it, so each person needs four times, gathered in one shuffle. A
    pull counts as merged when any fetched copy of it is.
    """
    login, created = F.col("node.author.login"), F.col("node.createdAt")
    copies = pulls.groupBy("repo", F.col("node.id").alias("id"), login.alias("login")).agg(
        F.max(created).alias("pull"), F.max(F.when(F.col("node.mergedAt").isNotNull(), created)).alias("merged_copy"),
        F.max(F.col("node.mergedAt").isNotNull()).alias("merged"),
    )
    # A copy without an id stands for itself; its login keeps such copies from sharing one window.
    one_pull = Window.partitionBy("repo", "id", F.when(F.col("id").isNull(), F.col("login")))
    merged = F.when(F.col("id").isNull(), F.col("merged_copy")).when(F.max("merged").over(one_pull), F.col("pull"))
    times = (
        stars.select("repo", F.col("node.login").alias("login"), F.col("starredAt").alias("star"))
        .unionByName(issues.select("repo", login.alias("login"), created.alias("issue")), allowMissingColumns=True)
        .unionByName(copies.select("repo", "login", "pull", merged.alias("merged")), allowMissingColumns=True)
    )
    people = times.filter(F.col("login").isNotNull()).groupBy("repo", "login").agg(
        F.min("star").alias("star"), *[F.max(c).alias(c) for c in ("issue", "pull", "merged")]
    )
    did = {"opened_issue": "issue", "opened_pull": "pull", "merged_pull": "merged"}
    return people.filter(F.col("star").isNotNull()).groupBy("repo", _month(F.col("star")).alias("month")).agg(
        F.count(F.lit(1)).alias("stargazers"), *[F.count_if(F.col(t) >= F.col("star")).alias(c) for c, t in did.items()]
    )


def also_starred(stars: DataFrame, repo: str = DEFAULT_REPO) -> DataFrame:
    """The other repositories that ``repo``'s stargazers starred, with the Jaccard similarity of their users."""
    pairs = stars.select("repo", F.col("node.id").alias("user")).filter("user IS NOT NULL").distinct()
    ours = pairs.filter(F.col("repo") == repo).select("user", F.lit(True).alias("ours"))
    counts = pairs.filter(F.col("repo") != repo).join(ours, "user", "left").groupBy("repo").agg(
        F.count("ours").alias("shared"), F.count(F.lit(1)).alias("stargazers")
    )
    either = ours.agg(F.count(F.lit(1))).scalar() + F.col("stargazers") - F.col("shared")
    return counts.filter("shared > 0").select("repo", "shared", "stargazers", (F.col("shared") / either).alias("similarity"))


# Reference SQL for DuckDB over the landed tables; the test suite compares each query with its statement.

CONTRIBUTOR_RETENTION_SQL = """
WITH a AS (
  SELECT repo, node.author.login AS login, date_trunc('month', timezone('UTC', node.createdAt)) AS m FROM raw_issues
  UNION SELECT repo, node.author.login, date_trunc('month', timezone('UTC', node.createdAt)) FROM raw_pulls),
k AS (SELECT DISTINCT * FROM a WHERE login IS NOT NULL AND m IS NOT NULL),
c AS (SELECT repo, login, min(m) AS cohort FROM k GROUP BY ALL),
s AS (SELECT repo, cohort, count(*) AS people FROM c GROUP BY ALL)
SELECT repo, CAST(cohort AS DATE) AS cohort, CAST(datediff('month', cohort, m) AS INTEGER) AS months_later,
       people, count(*) AS active
FROM k JOIN c USING (repo, login) JOIN s USING (repo, cohort) GROUP BY ALL
"""

STARGAZER_CONVERSION_SQL = """
WITH s AS (
  SELECT repo, node.login AS login, min(starredAt) AS star FROM raw_stars
  WHERE node.login IS NOT NULL AND starredAt IS NOT NULL GROUP BY ALL),
p AS (SELECT repo, node.id AS id, node.author.login AS login, node.createdAt AS t FROM raw_pulls),
m AS (SELECT DISTINCT repo, node.id AS id FROM raw_pulls WHERE node.mergedAt IS NOT NULL)
SELECT repo, CAST(date_trunc('month', timezone('UTC', star)) AS DATE) AS month, count(*) AS stargazers,
  count(*) FILTER (EXISTS (SELECT 1 FROM raw_issues i
    WHERE i.repo = s.repo AND i.node.author.login = s.login AND i.node.createdAt >= s.star)) AS opened_issue,
  count(*) FILTER (EXISTS (SELECT 1 FROM p WHERE p.repo = s.repo AND p.login = s.login AND p.t >= s.star)) AS opened_pull,
  count(*) FILTER (EXISTS (SELECT 1 FROM p JOIN m USING (repo, id)
    WHERE p.repo = s.repo AND p.login = s.login AND p.t >= s.star)) AS merged_pull
FROM s GROUP BY ALL
"""

ALSO_STARRED_SQL = f"""
WITH p AS (SELECT DISTINCT repo, node.id AS id FROM raw_stars WHERE node.id IS NOT NULL),
o AS (SELECT id FROM p WHERE repo = '{DEFAULT_REPO}')
SELECT repo, count(*) FILTER (id IN (FROM o)) AS shared, count(*) AS stargazers,
       shared / ((SELECT count(*) FROM o) + stargazers - shared) AS similarity
FROM p WHERE repo <> '{DEFAULT_REPO}' GROUP BY repo HAVING shared > 0
"""
