"""Download metric jobs over ``<tables_dir>/downloads.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forgepulse.functions.time import DateLike
from forgepulse.plans import downloads as P
from forgepulse.session import lake_root, use_utc
from forgepulse.sources.exports import read_chunks, write_chunks
from forgepulse.sources.tables import read_downloads


def _downloads(spark: SparkSession, tables_dir: str, project: str | None = None) -> DataFrame:
    use_utc(spark)
    return read_downloads(spark, tables_dir, project)


def read_project_downloads(spark: SparkSession, tables_dir: str, project: str = P.DEFAULT_PROJECT) -> DataFrame:
    """Every download row of one package, as the input of the per-package metrics."""
    return P.read_project_downloads(_downloads(spark, tables_dir), project)


def total_downloads(spark, tables_dir, project=P.DEFAULT_PROJECT, start=P.DEFAULT_START, end=P.DEFAULT_END):
    """Headline number: one package's downloads in a date range."""
    return P.total_downloads(_downloads(spark, tables_dir), project, start, end)


def total_versions(spark, tables_dir, project=P.DEFAULT_PROJECT, start=P.DEFAULT_START, end=P.DEFAULT_END):
    """Headline number: one package's distinct raw versions in a date range."""
    return P.total_versions(_downloads(spark, tables_dir), project, start, end)


def downloads_by_major(spark, tables_dir, project=P.DEFAULT_PROJECT, start=P.DEFAULT_START, end=P.DEFAULT_END):
    """One package's downloads per major version in a date range."""
    return P.downloads_by_major(_downloads(spark, tables_dir), project, start, end)


def rolling_downloads(spark, tables_dir, project=P.DEFAULT_PROJECT, start=P.DEFAULT_START, end=P.DEFAULT_END):
    """One package's 29-stored-day rolling downloads, reported for a date range."""
    return P.rolling_downloads(_downloads(spark, tables_dir), project, start, end)


def rolling_downloads_by_version(
    spark, tables_dir, project=P.DEFAULT_PROJECT, start=P.DEFAULT_START, end=P.DEFAULT_END, style="major.minor"
):
    """One package's rolling downloads per version bucket, reported for a date range."""
    return P.rolling_downloads_by_version(_downloads(spark, tables_dir), project, start, end, style)


def downloads_by_dimension(
    spark, tables_dir, project=P.DEFAULT_PROJECT, start=P.DEFAULT_START, end=P.DEFAULT_END, dimension="version"
):
    """One package's daily downloads split by a dimension."""
    return P.downloads_by_dimension(_downloads(spark, tables_dir), project, start, end, dimension)


def trailing_window_downloads(spark, tables_dir, project=P.DEFAULT_PROJECT, as_of: DateLike = P.DEFAULT_AS_OF):
    """One package's downloads over the seven preset trailing windows."""
    return P.trailing_window_downloads(_downloads(spark, tables_dir), project, as_of)


def rank_versions(spark, tables_dir, project=P.DEFAULT_PROJECT):
    """One package's distinct versions, newest first."""
    return P.rank_versions(_downloads(spark, tables_dir), project)


def version_buckets(spark, tables_dir):
    """Every distinct version with its bucket labels and flags."""
    return P.version_buckets(_downloads(spark, tables_dir))


def download_time_bounds(spark, tables_dir):
    """Per package: first and last date, rows and downloads."""
    return P.download_time_bounds(_downloads(spark, tables_dir))


def daily_downloads_all_projects(spark, tables_dir):
    """Daily downloads of every package."""
    return P.daily_downloads_all_projects(_downloads(spark, tables_dir))


def rolling_downloads_all_projects(spark, tables_dir):
    """29-stored-day rolling downloads of every package."""
    return P.rolling_downloads_all_projects(_downloads(spark, tables_dir))


def rolling_downloads_days_frame(spark, tables_dir, project=P.DEFAULT_PROJECT, start=P.DEFAULT_START, end=P.DEFAULT_END):
    """One package's downloads over a true 28-calendar-day window."""
    return P.rolling_downloads_days_frame(_downloads(spark, tables_dir), project, start, end)


def downloads_by_major_all_projects(spark, tables_dir, start=P.DEFAULT_START, end=P.DEFAULT_END):
    """Downloads per package and major version in a date range."""
    return P.downloads_by_major_all_projects(_downloads(spark, tables_dir), start, end)


def downloads_by_country_month(spark, tables_dir):
    """Monthly downloads per package and country code."""
    return P.downloads_by_country_month(_downloads(spark, tables_dir))


def download_totals_all_projects(spark, tables_dir, start=P.DEFAULT_START, end=P.DEFAULT_END):
    """Per package: downloads and distinct versions in a date range."""
    return P.download_totals_all_projects(_downloads(spark, tables_dir), start, end)


def downloads_by_dimension_all_projects(spark, tables_dir, start=P.DEFAULT_START, end=P.DEFAULT_END, dimension="version"):
    """Daily downloads per package split by a dimension."""
    return P.downloads_by_dimension_all_projects(_downloads(spark, tables_dir), start, end, dimension)


def rolling_downloads_by_version_all_projects(spark, tables_dir, style="major.minor"):
    """Rolling downloads per package and version bucket."""
    return P.rolling_downloads_by_version_all_projects(_downloads(spark, tables_dir), style)


def approx_total_versions_all_projects(spark, tables_dir, start=P.DEFAULT_START, end=P.DEFAULT_END):
    """Per package, an estimate of distinct versions in a date range."""
    return P.approx_total_versions_all_projects(_downloads(spark, tables_dir), start, end)


def release_adoption(spark, tables_dir):
    """How fast each major version of every package was taken up."""
    return P.release_adoption(_downloads(spark, tables_dir))


def export_download_chunks(spark, tables_dir, project=P.DEFAULT_PROJECT, out_dir: str | None = None):
    """Writes one package's rows as 7-day chunks, one folder per non-empty chunk.

    Returns one row per written chunk, read back from the written files.
    """
    out = out_dir or f"{lake_root(spark)}/exports/download_chunks/{project}"
    chunked = P.assign_week_chunks(_downloads(spark, tables_dir, project), by=()).drop("project")
    write_chunks(chunked, out)
    return P.chunk_summary(read_chunks(spark, out, ["count"]))


def export_download_chunks_all_projects(spark, tables_dir, out_dir: str | None = None):
    """Writes every package's rows as 7-day chunks under ``project=/start_date=`` folders."""
    out = out_dir or f"{lake_root(spark)}/exports/download_chunks_all"
    chunked = P.assign_week_chunks(_downloads(spark, tables_dir))
    write_chunks(chunked, out, by=["project"])
    return P.chunk_summary(read_chunks(spark, out, ["count"], by=["project"]), by=["project"])
