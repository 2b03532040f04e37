"""The dashboard's default figures of every repository and package, as rows of one table.

Each figure is a row ``subject, panel, at, series, value``. The panels hold
what the per-repository and per-package metrics of the same names return with
their default choices: stars by day, and downloads by major version. The
metrics themselves give other periods, companies and dimensions.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.time import DateLike, date_in_range, date_lit, day_start, floor_to_unit, time_in_range
from forgepulse.operators.windows import rolling_rows
from forgepulse.plans import downloads as D
from forgepulse.plans.curate import ORDER
from forgepulse.plans.entities import ACTIVITY


def _panel(df: DataFrame, subject: str, name: str, value: str | Column, at: Column | None = None, series: str | None = None) -> DataFrame:
    return df.select(
        F.col(subject).alias("subject"), F.lit(name).alias("panel"),
        (F.lit(None) if at is None else at).cast("timestamp").alias("at"),
        (F.lit(None) if series is None else F.col(series)).cast("string").alias("series"),
        (F.col(value) if isinstance(value, str) else value).cast("bigint").alias("value"),
    )


def _totals(df: DataFrame, subject: str, values: Mapping[tuple[str, str | None], Column]) -> DataFrame:
    """One row per subject and headline number; ``values`` maps (panel, series) to an aggregate."""
    rows = F.array(*[
        F.struct(F.lit(panel).alias("panel"), F.lit(series).cast("string").alias("series"), F.col(f"_v{i}").alias("value"))
        for i, (panel, series) in enumerate(values)
    ])
    totals = df.groupBy(subject).agg(*[v.cast("bigint").alias(f"_v{i}") for i, v in enumerate(values.values())])
    return totals.select(F.col(subject).alias("subject"), F.inline(rows)).select(
        "subject", "panel", F.lit(None).cast("timestamp").alias("at"), "series", "value"
    )


def activity_panels(curated: Mapping[str, DataFrame], start: DateLike, end: DateLike) -> list[DataFrame]:
    """Panels of every repository; the curated tables are distinct and numbered already, so no body is read."""
    times = reduce(DataFrame.unionAll, [
        curated[e].select("repo", F.lit(e).alias("metric"), F.col(ORDER[e][1]).alias("ts")) for e in ACTIVITY
    ])
    in_range = time_in_range(F.col("ts"), start, end)
    stars = curated["stars"].select("repo", "starred_at", "total_stars")
    recent = stars.filter(time_in_range(F.col("starred_at"), start, end))
    daily = stars.groupBy("repo", F.to_date("starred_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    by_day = recent.groupBy("repo", floor_to_unit(F.col("starred_at"), "D").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return [
        _totals(times, "repo", {("activity_totals", e): F.count_if((F.col("metric") == e) & in_range) for e in ACTIVITY}),
        _panel(recent, "repo", "cumulative_stars", "total_stars", F.col("starred_at")),
        _panel(rolling_rows(daily, ["repo"], "day", "n", "total"), "repo", "rolling_stars", "total", day_start(F.col("day"))),
        _panel(by_day, "repo", "stars_by_period", "n", F.col("day")),
    ]


def download_panels(downloads: DataFrame, start: DateLike, end: DateLike) -> list[DataFrame]:
    """Panels of every package, from sums per package, date and version that are computed once."""
    sums = downloads.groupBy("project", "date", "version").agg(F.sum("count").cast("bigint").alias("count")).checkpoint()
    inside = F.coalesce(date_in_range(F.col("date"), start, end), F.lit(False))
    # Outside the range only the package itself matters, so all its versions there make one row.
    versions = sums.groupBy("project", F.when(inside, F.col("version")).alias("version"), inside.alias("seen")).agg(
        F.sum(F.when(inside, F.col("count"))).alias("count")
    )
    # Rolling sums look back only, so nothing after the range is moved for them.
    past = sums.filter(F.col("date").isNull() | (F.col("date") <= date_lit(end)))
    at, recent = day_start(F.col("date")), D.in_range(sums, start, end)
    return [
        _totals(versions, "project", {
            ("total_downloads", None): F.coalesce(F.sum("count"), F.lit(0)), ("total_versions", None): F.count_if("seen"),
        }),
        _panel(D.by_major(recent, ["project"]), "project", "downloads_by_major", "downloads", series="version"),
        _panel(D.in_range(D.rolling_daily(past, ["project"]), start, end), "project", "rolling_downloads", "rolling_downloads", at),
        _panel(
            D.in_range(D.rolling_by_version(past, by=["project"]), start, end),
            "project", "rolling_downloads_by_version", "rolling_downloads", at, "version",
        ),
        _panel(D.by_dimension(recent, "version", ["project"]), "project", "downloads_by_dimension", "downloads", at, "value"),
    ]


def dashboards(curated: Mapping[str, DataFrame], downloads: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """All panels together."""
    return reduce(DataFrame.unionAll, activity_panels(curated, start, end) + download_panels(downloads, start, end))
