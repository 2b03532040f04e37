"""The download table read in place from a database over JDBC.

Download counts often live in an analytics database rather than in files. Where a
session names a catalog table in ``forgepulse.downloads.table``, every download job
reads that one (``forgepulse.sources.tables``), and the database computes the sums.
For metrics that need whole rows of a large table, the reader here splits the date range into strides read by parallel tasks, and
pushes the package filter into each task's query, so the database returns
only that package's rows and no single connection carries the whole table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse import schemas


def as_downloads(df: DataFrame) -> DataFrame:
    """Columns named and typed as the declared download schema, matched case-insensitively.

    Only a column whose type differs is cast: a filter on a cast column
    would no longer reach the database.
    """
    found = {f.name.lower(): f for f in df.schema.fields}
    fields = [part.split(" ", 1) for part in schemas.DOWNLOADS_DDL.split(", ")]
    cols = []
    for name, kind in fields:
        source = found[name]
        col = F.col(f"`{source.name}`")
        if source.dataType.simpleString() != kind.lower():
            col = col.cast(kind)
        cols.append(col.alias(name))
    return df.select(*cols)


def date_bounds(spark: SparkSession, url: str, table: str, options: Mapping[str, str] | None = None) -> tuple[dt.date, dt.date] | None:
    """First and last ``date`` of the table, computed by the database (one row back)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    date_col = next(c for c in df.columns if c.lower() == "date")
    row = df.agg(F.min(F.col(f"`{date_col}`")).alias("lo"), F.max(F.col(f"`{date_col}`")).alias("hi")).collect()[0]
    if row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def read_downloads_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    project: str | None = None,
    partitions: int = 1,
    bounds: tuple[dt.date, dt.date] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """The download table from a JDBC source, with the declared schema.

    With ``partitions`` above one, tasks read equal date strides between
    ``bounds`` (asked from the database when not given); the first and last
    strides are open-ended, so rows outside the bounds are still read, once.
    ``project`` becomes a WHERE clause in every task's query. ``options``
    carries driver settings (``user``, ``password``, ``driver``,
    ``fetchsize``, ...).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if partitions > 1:
        span = bounds or date_bounds(spark, url, table, options)
        if span is not None:
            lo, hi = span
            reader = (
                reader.option("partitionColumn", "date")
                .option("lowerBound", lo.isoformat())
                .option("upperBound", (hi + dt.timedelta(days=1)).isoformat())
                .option("numPartitions", partitions)
            )
    df = as_downloads(reader.load())
    if project is not None:
        df = df.filter(F.col("project") == F.lit(project))
    return df
