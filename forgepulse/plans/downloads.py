"""Download metrics over the daily download table.

Input rows: ``date, project, version, country_code, installer, type, count``,
as stored: repeated rows count each time and odd versions stay unless a metric
drops them. Every metric that covers many packages takes ``by=["project"]``;
the single-package form filters the package first (pushed into the scan) and
groups by nothing.

Scale notes: every metric aggregates to one row per (package, day[, bucket])
before any window, so windows run over calendar-bounded series (about 1,400
days per package) and the hot package costs one partial aggregate per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions import versions as V
from forgepulse.functions.time import (
    TRAILING_DAYS,
    DateLike,
    as_date,
    date_in_range,
    date_lit,
    day_start,
)
from forgepulse.operators.windows import rolling_days, rolling_rows

DEFAULT_PROJECT = "dataloom"
DEFAULT_START = "2025-01-01"
DEFAULT_END = "2025-12-31"
DEFAULT_AS_OF = "2026-11-30"
DIMENSIONS = (None, "version", "country_code", "installer", "type")
RSD = 0.02
#: Parts into which the rows of one package are dealt to find their chunks.
ANCHOR_SHARES = 16


def for_project(df: DataFrame, project: str) -> DataFrame:
    """Rows of one package, matched exactly."""
    return df.filter(F.col("project") == F.lit(project))


def in_range(df: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    return df.filter(date_in_range(F.col("date"), start, end))


def read_project_downloads(df: DataFrame, project: str = DEFAULT_PROJECT) -> DataFrame:
    """Every row of one package, all seven columns as stored."""
    return for_project(df, project).select(
        "date", "project", "version", "country_code", "installer", "type", "count"
    )


# -- headline numbers -------------------------------------------------------------


def download_totals(df: DataFrame, start: DateLike, end: DateLike, by: Sequence[str] = ("project",)) -> DataFrame:
    """Per group: summed downloads and distinct raw versions in range.

    A NULL version counts as one value: versions are counted after a distinct
    on (group, version), which keeps NULL as a value.
    """
    by = list(by)
    rows = in_range(df, start, end)
    per_version = rows.groupBy(*by, "version").agg(F.sum("count").alias("_d"))
    return per_version.groupBy(*by).agg(
        F.sum("_d").cast("bigint").alias("downloads"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
    )


def total_downloads(df: DataFrame, project: str = DEFAULT_PROJECT, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END) -> DataFrame:
    """One row: downloads of one package in range, every version included; 0 when none."""
    rows = in_range(for_project(df, project), start, end)
    return rows.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("downloads"))


def total_versions(df: DataFrame, project: str = DEFAULT_PROJECT, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END) -> DataFrame:
    """One row: distinct raw version strings of one package in range, NULL counted once."""
    rows = in_range(for_project(df, project), start, end)
    return rows.select("version").distinct().agg(F.count(F.lit(1)).cast("bigint").alias("versions"))


def download_totals_all_projects(df: DataFrame, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END) -> DataFrame:
    return download_totals(df, start, end).select("project", "downloads", "versions")


def approx_total_versions_all_projects(df: DataFrame, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END, rsd: float = RSD) -> DataFrame:
    """Per package, a HyperLogLog++ estimate of distinct non-null versions in range.

    One fixed-size sketch per package and task, merged after the shuffle: the
    state never grows with the number of rows. ``rsd=0.02`` (4,096 registers,
    about 1.7% standard error, near exact at small counts) keeps 95% of
    estimates within 3.4%.
    """
    return (
        in_range(df, start, end)
        .groupBy("project")
        .agg(F.approx_count_distinct("version", rsd).cast("bigint").alias("versions"))
    )


def download_time_bounds(df: DataFrame) -> DataFrame:
    """Per package: first and last date, rows and downloads."""
    return df.groupBy("project").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("count").cast("bigint").alias("downloads"),
    )


# -- breakdowns --------------------------------------------------------------------


def by_major(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Downloads per major version; majors that are NULL or start with 'v' drop."""
    major = V.major(F.col("version"))
    keep = major.isNotNull() & ~V.is_prefixed(major)
    return (
        df.select(*by, major.alias("version"), "count")
        .filter(keep)
        .groupBy(*by, "version")
        .agg(F.sum("count").cast("bigint").alias("downloads"))
    )


def downloads_by_major(df: DataFrame, project: str = DEFAULT_PROJECT, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END) -> DataFrame:
    """Downloads of one package in range per major version, largest first."""
    return by_major(in_range(for_project(df, project), start, end)).orderBy(
        F.desc("downloads"), F.asc("version")
    )


def downloads_by_major_all_projects(df: DataFrame, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END) -> DataFrame:
    return by_major(in_range(df, start, end), by=["project"]).select("project", "version", "downloads")


def release_adoption(df: DataFrame, days: int = 28) -> DataFrame:
    """Per package and major version: its downloads, its greatest share of ``days`` days, and when it first had most of them.

    Shares are taken on the days on which the package has downloads of any major.
    Both sums run over daily series; a major's series goes on for ``days`` days
    after its last download, when its share is zero for good.
    """
    major = V.major(F.col("version"))
    kept = df.select("project", major.alias("major"), "date", "count").where(F.col("major").isNotNull() & ~V.is_prefixed(F.col("major")))
    daily_major = kept.groupBy("project", "major", "date").agg(F.sum("count").alias("n"))
    total = rolling_days(daily_major.groupBy("project", "date").agg(F.sum("n").alias("n")), ["project"], "date", "n", "all", days).drop("n")
    majors = daily_major.groupBy("project", "major").agg(F.min("date").alias("first_date"), F.max("date").alias("last"), F.sum("n").alias("downloads"))
    series = majors.select("project", "major", F.explode(F.sequence("first_date", F.date_add("last", days - 1))).alias("date"))
    series = series.join(total.where("all > 0"), ["project", "date"], "left").join(daily_major, ["project", "major", "date"], "left")
    series = rolling_days(series, ["project", "major"], "date", "n", "own", days).where("all IS NOT NULL")
    own = F.coalesce("own", F.lit(0))
    peaks = series.groupBy("project", "major").agg(
        F.max(own / F.col("all")).alias("peak"), F.min(F.when(2 * own > F.col("all"), F.col("date"))).alias("majority_on")
    )
    # On all other days of the package the share is zero.
    any_share = total.groupBy("project").agg(F.when(F.max("all") > 0, F.lit(0.0)).alias("zero"))
    return majors.join(peaks, ["project", "major"], "left").join(any_share, "project").select(
        "project", "major", "first_date", "downloads", F.coalesce("peak", "zero").alias("peak_share"), "majority_on",
        F.datediff("majority_on", "first_date").alias("days_to_majority"),
    )


def by_dimension(df: DataFrame, dimension: str | None, by: Sequence[str] = ()) -> DataFrame:
    """Daily downloads split by major version, a stored column, or nothing.

    Rows whose version is NULL or starts with 'v' drop first, whatever the
    dimension, so totals can fall below the package's total.
    """
    if dimension not in DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}; expected one of {DIMENSIONS}")
    kept = df.filter(F.col("version").isNotNull() & ~V.is_prefixed(F.col("version")))
    if dimension is None:
        value = F.lit(None).cast("string")
    elif dimension == "version":
        value = V.major(F.col("version"))
    else:
        value = F.col(dimension)
    return (
        kept.select(*by, "date", value.alias("value"), "count")
        .groupBy(*by, "date", "value")
        .agg(F.sum("count").cast("bigint").alias("downloads"))
    )


def downloads_by_dimension(
    df: DataFrame,
    project: str = DEFAULT_PROJECT,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    dimension: str | None = "version",
) -> DataFrame:
    """Daily downloads of one package in range, split by ``dimension``."""
    return by_dimension(in_range(for_project(df, project), start, end), dimension).select(
        day_start(F.col("date")).alias("timestamp"), "value", "downloads"
    )


def downloads_by_dimension_all_projects(
    df: DataFrame, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END, dimension: str | None = "version"
) -> DataFrame:
    return by_dimension(in_range(df, start, end), dimension, by=["project"]).select(
        "project", "date", "value", "downloads"
    )


def downloads_by_country_month(df: DataFrame) -> DataFrame:
    """Monthly downloads per package and country code as stored (NULL one group)."""
    month = F.trunc(F.col("date"), "month")
    return (
        df.select("project", month.alias("month"), "country_code", "count")
        .groupBy("project", "month", "country_code")
        .agg(F.sum("count").cast("bigint").alias("downloads"))
    )


# -- daily series and rolling frames ------------------------------------------------


def daily(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Downloads per group and stored date; dates without rows give no row."""
    return df.groupBy(*by, "date").agg(F.sum("count").cast("bigint").alias("downloads"))


def daily_downloads_all_projects(df: DataFrame) -> DataFrame:
    return daily(df, ["project"]).select("project", "date", "downloads")


def rolling_daily(df: DataFrame, by: Sequence[str] = (), rows: int = 29) -> DataFrame:
    """Per group and stored date: downloads over that date and the 28 stored dates before it."""
    return rolling_rows(daily(df, by), by, "date", "downloads", "rolling_downloads", rows)


def rolling_downloads(df: DataFrame, project: str = DEFAULT_PROJECT, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END) -> DataFrame:
    """29-stored-day rolling downloads of one package, over all history, reported in range.

    The range filter stays above the window: the frame of the first reported
    day reaches back before ``start``.
    """
    rolled = rolling_daily(for_project(df, project))
    return in_range(rolled, start, end).select(
        day_start(F.col("date")).alias("timestamp"), "rolling_downloads"
    )


def rolling_downloads_all_projects(df: DataFrame) -> DataFrame:
    return rolling_daily(df, ["project"]).select("project", "date", "rolling_downloads")


def rolling_downloads_days_frame(
    df: DataFrame, project: str = DEFAULT_PROJECT, start: DateLike = DEFAULT_START, end: DateLike = DEFAULT_END, days: int = 28
) -> DataFrame:
    """Downloads over the true ``days``-calendar-day window ending on each stored date."""
    rolled = rolling_days(daily(for_project(df, project)), [], "date", "downloads", "rolling_downloads", days)
    return in_range(rolled, start, end).select(
        day_start(F.col("date")).alias("timestamp"), "rolling_downloads"
    )


def rolling_by_version(df: DataFrame, style: str = "major.minor", by: Sequence[str] = (), rows: int = 29) -> DataFrame:
    """Per group, version bucket and stored date: 29-stored-day rolling downloads.

    Bucketing runs before the filters, so ``10.0.0.dev1`` counts under ``10``
    and ``10.0`` and drops only in the full style. Buckets that are NULL, start
    with 'v' or contain 'dev' drop after the daily sums; Catalyst moves that
    filter on a grouping key below the aggregate.
    """
    bucketed = df.select(*by, "date", V.bucket(F.col("version"), style).alias("version"), "count")
    sums = bucketed.groupBy(*by, "date", "version").agg(F.sum("count").cast("bigint").alias("downloads"))
    v = F.col("version")
    kept = sums.filter(v.isNotNull() & ~V.is_prefixed(v) & ~V.is_dev(v))
    return rolling_rows(kept, [*by, "version"], "date", "downloads", "rolling_downloads", rows)


def rolling_downloads_by_version(
    df: DataFrame,
    project: str = DEFAULT_PROJECT,
    start: DateLike = DEFAULT_START,
    end: DateLike = DEFAULT_END,
    style: str = "major.minor",
) -> DataFrame:
    """Per version bucket of one package, 29-stored-day rolling downloads, reported in range."""
    rolled = rolling_by_version(for_project(df, project), style)
    return in_range(rolled, start, end).select(
        day_start(F.col("date")).alias("timestamp"), "version", "rolling_downloads"
    )


def rolling_downloads_by_version_all_projects(df: DataFrame, style: str = "major.minor") -> DataFrame:
    return rolling_by_version(df, style, by=["project"]).select("project", "date", "version", "rolling_downloads")


def trailing_windows(df: DataFrame, as_of: DateLike, by: Sequence[str] = (), days: Sequence[int] = TRAILING_DAYS) -> DataFrame:
    """Downloads over each trailing window ``[as_of - n, as_of]``, both ends included.

    One scan of the widest window computes every window as a conditional sum;
    the windows are then unpivoted to one row each.
    """
    end = as_date(as_of)
    widest = in_range(df, end.fromordinal(end.toordinal() - max(days)), end)
    sums = [
        F.coalesce(
            F.sum(F.when(F.col("date") >= date_lit(end.fromordinal(end.toordinal() - n)), F.col("count"))),
            F.lit(0),
        ).cast("bigint").alias(f"_d{n}")
        for n in days
    ]
    agg = widest.groupBy(*by).agg(*sums)
    windows = F.array(*[F.struct(F.lit(n).alias("days"), F.col(f"_d{n}").alias("downloads")) for n in days])
    return agg.select(*by, F.inline(windows))


def trailing_window_downloads(df: DataFrame, project: str = DEFAULT_PROJECT, as_of: DateLike = DEFAULT_AS_OF) -> DataFrame:
    """Seven rows: downloads of one package over 7 ... 730 days ending on ``as_of``."""
    return trailing_windows(for_project(df, project), as_of)


# -- versions ------------------------------------------------------------------------


def version_buckets(df: DataFrame) -> DataFrame:
    """Every distinct non-null version with its buckets and flags."""
    v = F.col("version")
    return (
        df.select("version")
        .filter(v.isNotNull())
        .distinct()
        .select(
            "version",
            V.major(v).alias("major"),
            V.major_minor(v).alias("major_minor"),
            V.is_prefixed(v).alias("is_prefixed"),
            V.is_dev(v).alias("is_dev"),
        )
    )


def rank_versions(df: DataFrame, project: str = DEFAULT_PROJECT) -> DataFrame:
    """One package's distinct versions, newest first; ``position`` 1 is the highest.

    Versions whose parts compare equal (``10.0`` and ``10.00``) order by text.
    The window runs over the distinct versions of one package, a list bounded
    by its release history.
    """
    distinct = for_project(df, project).select("version").filter(F.col("version").isNotNull()).distinct()
    w = Window.orderBy(V.sort_key(F.col("version")).desc(), F.col("version").asc())
    return distinct.select("version", F.row_number().over(w).cast("bigint").alias("position"))


# -- export --------------------------------------------------------------------------


def assign_week_chunks(df: DataFrame, by: Sequence[str] = ("project",)) -> DataFrame:
    """Adds ``start_date``: the start of the row's 7-day chunk anchored at its group's first date.

    The anchors are one row per group from a partial aggregate. They join back
    on the group key and a share of the dates, so a package with a third of the
    rows spreads over up to ``ANCHOR_SHARES`` tasks. With ``by`` empty all rows share
    one anchor, a scalar subquery, so no row is shuffled for it.
    """
    by = list(by)
    if not by:
        anchor = df.agg(F.min("date")).scalar()
        return df.withColumn("start_date", F.date_sub("date", F.pmod(F.datediff("date", anchor), F.lit(7))))
    anchors = df.groupBy(*by).agg(F.min("date").alias("_lo"))
    anchors = anchors.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(ANCHOR_SHARES - 1))))
    df = df.withColumn("_share", F.pmod(F.hash("date"), F.lit(ANCHOR_SHARES)))
    offset = (F.floor(F.datediff(F.col("date"), F.col("_lo")) / 7) * 7).cast("int")
    return df.join(anchors, [*by, "_share"]).withColumn("start_date", F.date_add(F.col("_lo"), offset)).drop("_lo", "_share")


def chunk_summary(chunked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return chunked.groupBy(*by, "start_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("count").cast("bigint").alias("downloads"),
    )


# Reference SQL for DuckDB, over the ``downloads`` table with the default
# parameters; the test suite compares each query with its statement.

TOTAL_DOWNLOADS_SQL = """
SELECT CAST(coalesce(sum("count"), 0) AS BIGINT) AS downloads
FROM downloads
WHERE project = 'dataloom' AND date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

TOTAL_VERSIONS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS versions FROM (
  SELECT DISTINCT version FROM downloads
  WHERE project = 'dataloom' AND date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
"""

DOWNLOADS_BY_MAJOR_SQL = """
SELECT split_part(version, '.', 1) AS version, CAST(sum("count") AS BIGINT) AS downloads
FROM downloads
WHERE project = 'dataloom' AND date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  AND version IS NOT NULL AND NOT starts_with(split_part(version, '.', 1), 'v')
GROUP BY 1
"""

ROLLING_DOWNLOADS_SQL = """
SELECT CAST(date AS TIMESTAMP) AS timestamp, rolling_downloads FROM (
  SELECT date, CAST(sum(d) OVER (ORDER BY date ROWS BETWEEN 28 PRECEDING AND CURRENT ROW) AS BIGINT)
         AS rolling_downloads
  FROM (SELECT date, sum("count") AS d FROM downloads WHERE project = 'dataloom' GROUP BY date))
WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

ROLLING_DOWNLOADS_BY_VERSION_SQL = """
WITH b AS (
  SELECT date, CASE WHEN strpos(version, '.') > 0
                    THEN split_part(version, '.', 1) || '.' || split_part(version, '.', 2) END AS version,
         "count"
  FROM downloads WHERE project = 'dataloom'),
s AS (
  SELECT date, version, sum("count") AS d FROM b GROUP BY date, version)
SELECT CAST(date AS TIMESTAMP) AS timestamp, version, rolling_downloads FROM (
  SELECT date, version,
         CAST(sum(d) OVER (PARTITION BY version ORDER BY date ROWS BETWEEN 28 PRECEDING AND CURRENT ROW)
              AS BIGINT) AS rolling_downloads
  FROM s WHERE version IS NOT NULL AND NOT starts_with(version, 'v') AND strpos(version, 'dev') = 0)
WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

DOWNLOADS_BY_DIMENSION_SQL = """
SELECT CAST(date AS TIMESTAMP) AS timestamp, split_part(version, '.', 1) AS value,
       CAST(sum("count") AS BIGINT) AS downloads
FROM downloads
WHERE project = 'dataloom' AND date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  AND version IS NOT NULL AND NOT starts_with(version, 'v')
GROUP BY 1, 2
"""

READ_PROJECT_DOWNLOADS_SQL = """
SELECT date, project, version, country_code, installer, type, "count"
FROM downloads WHERE project = 'dataloom'
"""

TRAILING_WINDOW_DOWNLOADS_SQL = """
SELECT CAST(n AS INTEGER) AS days,
       CAST(coalesce((SELECT sum("count") FROM downloads
                      WHERE project = 'dataloom'
                        AND date BETWEEN DATE '2026-11-30' - CAST(n AS INTEGER) AND DATE '2026-11-30'), 0)
            AS BIGINT) AS downloads
FROM (VALUES (7), (14), (28), (91), (182), (365), (730)) AS t(n)
"""

VERSION_BUCKETS_SQL = """
SELECT version, split_part(version, '.', 1) AS major,
       CASE WHEN strpos(version, '.') > 0
            THEN split_part(version, '.', 1) || '.' || split_part(version, '.', 2) END AS major_minor,
       starts_with(version, 'v') AS is_prefixed, strpos(version, 'dev') > 0 AS is_dev
FROM (SELECT DISTINCT version FROM downloads WHERE version IS NOT NULL)
"""

DOWNLOAD_TIME_BOUNDS_SQL = """
SELECT project, min(date) AS first_date, max(date) AS last_date,
       CAST(count(*) AS BIGINT) AS rows, CAST(sum("count") AS BIGINT) AS downloads
FROM downloads GROUP BY project
"""

DAILY_DOWNLOADS_ALL_PROJECTS_SQL = """
SELECT project, date, CAST(sum("count") AS BIGINT) AS downloads FROM downloads GROUP BY project, date
"""

ROLLING_DOWNLOADS_ALL_PROJECTS_SQL = """
SELECT project, date,
       CAST(sum(d) OVER (PARTITION BY project ORDER BY date ROWS BETWEEN 28 PRECEDING AND CURRENT ROW)
            AS BIGINT) AS rolling_downloads
FROM (SELECT project, date, sum("count") AS d FROM downloads GROUP BY project, date)
"""

ROLLING_DOWNLOADS_DAYS_FRAME_SQL = """
SELECT CAST(date AS TIMESTAMP) AS timestamp, rolling_downloads FROM (
  SELECT date, CAST(sum(d) OVER (ORDER BY date RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW)
                    AS BIGINT) AS rolling_downloads
  FROM (SELECT date, sum("count") AS d FROM downloads WHERE project = 'dataloom' GROUP BY date))
WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""

DOWNLOADS_BY_MAJOR_ALL_PROJECTS_SQL = """
SELECT project, split_part(version, '.', 1) AS version, CAST(sum("count") AS BIGINT) AS downloads
FROM downloads
WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  AND version IS NOT NULL AND NOT starts_with(split_part(version, '.', 1), 'v')
GROUP BY 1, 2
"""

DOWNLOADS_BY_COUNTRY_MONTH_SQL = """
SELECT project, CAST(date_trunc('month', date) AS DATE) AS month, country_code,
       CAST(sum("count") AS BIGINT) AS downloads
FROM downloads GROUP BY 1, 2, 3
"""

DOWNLOAD_TOTALS_ALL_PROJECTS_SQL = """
SELECT project, CAST(sum("count") AS BIGINT) AS downloads,
       CAST(count(DISTINCT version) + max(CASE WHEN version IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS versions
FROM downloads
WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY project
"""

DOWNLOADS_BY_DIMENSION_ALL_PROJECTS_SQL = """
SELECT project, date, split_part(version, '.', 1) AS value, CAST(sum("count") AS BIGINT) AS downloads
FROM downloads
WHERE date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  AND version IS NOT NULL AND NOT starts_with(version, 'v')
GROUP BY 1, 2, 3
"""

ROLLING_DOWNLOADS_BY_VERSION_ALL_PROJECTS_SQL = """
WITH b AS (
  SELECT project, date, CASE WHEN strpos(version, '.') > 0
                    THEN split_part(version, '.', 1) || '.' || split_part(version, '.', 2) END AS version,
         "count"
  FROM downloads),
s AS (SELECT project, date, version, sum("count") AS d FROM b GROUP BY ALL)
SELECT project, date, version,
       CAST(sum(d) OVER (PARTITION BY project, version ORDER BY date
                         ROWS BETWEEN 28 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_downloads
FROM s WHERE version IS NOT NULL AND NOT starts_with(version, 'v') AND strpos(version, 'dev') = 0
"""

RELEASE_ADOPTION_SQL = """
WITH k AS (
  SELECT project, split_part(version, '.', 1) AS major, date, sum(count) AS n FROM downloads
  WHERE version IS NOT NULL AND NOT starts_with(version, 'v') GROUP BY ALL),
d AS (SELECT project, date, sum(n) AS n FROM k GROUP BY ALL),
t AS (SELECT project, date, sum(n) OVER (PARTITION BY project ORDER BY date RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS total FROM d),
m AS (SELECT project, major, min(date) AS first_date, CAST(sum(n) AS BIGINT) AS downloads FROM k GROUP BY ALL),
s AS (
  SELECT m.project, m.major, t.date, total, coalesce(sum(k.n), 0) AS own
  FROM m JOIN t ON t.project = m.project AND total > 0
  LEFT JOIN k ON k.project = m.project AND k.major = m.major AND k.date BETWEEN t.date - 27 AND t.date GROUP BY ALL),
p AS (SELECT project, major, max(own / total) AS peak_share, min(date) FILTER (2 * own > total) AS majority_on FROM s GROUP BY ALL)
SELECT project, major, first_date, downloads, peak_share, majority_on, CAST(majority_on - first_date AS INTEGER) AS days_to_majority
FROM m LEFT JOIN p USING (project, major)
"""

EXPORT_DOWNLOAD_CHUNKS_SQL = """
WITH p AS (SELECT * FROM downloads WHERE project = 'dataloom'),
lo AS (SELECT min(date) AS lo FROM p)
SELECT CAST(lo + CAST(7 * floor((date - lo) / 7) AS INTEGER) AS DATE) AS start_date,
       CAST(count(*) AS BIGINT) AS rows, CAST(sum("count") AS BIGINT) AS downloads
FROM p, lo GROUP BY 1
"""

EXPORT_DOWNLOAD_CHUNKS_ALL_PROJECTS_SQL = """
WITH lo AS (SELECT project, min(date) AS lo FROM downloads GROUP BY project)
SELECT d.project, CAST(lo + CAST(7 * floor((date - lo) / 7) AS INTEGER) AS DATE) AS start_date,
       CAST(count(*) AS BIGINT) AS rows, CAST(sum("count") AS BIGINT) AS downloads
FROM downloads d JOIN lo USING (project) GROUP BY 1, 2
"""
