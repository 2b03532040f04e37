"""Running star numbers that a late star changes only within its day.

Each batch numbers the stars of the days it touches, day by day from 1, and
lands those days whole under ``numbered/batch=<id>`` and their counts under
``days/batch=<id>``. A day's newest version counts. A star's running number is
its number within the day plus the stars of its repository's earlier days, and
those come from the counts alone, so no batch renumbers or rewrites other days.

Counts are written last: a batch that stops midway leaves the versions before it
in force, and its replay writes the same folders again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.operators.dedupe import row_hashes
from forgepulse.operators.windows import running_number
from forgepulse.plans.curate import shape_stars
from forgepulse.streaming.stateful import STAR_EDGES_DDL
from forgepulse.streaming.tables import write_changes

CURATED_STARS_COLUMNS = [
    "repo", "starred_at", "id", "login", "name", "bio", "company", "created_at", "updated_at", "total_stars",
]
NUMBERED_DDL = (
    "repo STRING, starred_at TIMESTAMP, id STRING, login STRING, name STRING, bio STRING, company STRING, "
    "created_at TIMESTAMP, updated_at TIMESTAMP, day INT, day_number BIGINT"
)
DAYS_DDL = "repo STRING, day INT, stars BIGINT"
#: The day of stars without a time; they come before all others.
NO_DAY = -(2**31)


def _versions(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """All versions under ``path`` with their ``batch``; empty before the first."""
    ddl = f"{ddl}, batch BIGINT"
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], ddl)


def _newest(days: DataFrame) -> DataFrame:
    """Each repository's days with their newest version: ``repo, day, batch, stars``."""
    newest = days.groupBy("repo", "day").agg(F.max(F.struct("batch", "stars")).alias("newest"))
    return newest.select("repo", "day", "newest.*")


def _with_days(stars: DataFrame, days: DataFrame) -> DataFrame:
    """``stars`` of the versions that ``days`` names, with the other columns of ``days``.

    A day that holds a large share of all stars is split by Spark's skew join
    where ``days`` is too large to broadcast.
    """
    days = days.select(*(F.col(c).alias(f"_{c}") if c in ("repo", "day", "batch") else c for c in days.columns))
    match = F.col("repo").eqNullSafe(F.col("_repo")) & (F.col("day") == F.col("_day")) & (F.col("batch") == F.col("_batch"))
    return stars.join(days, match).drop("_repo", "_day", "_batch")


def number_touched_days(out: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that lands new distinct star edges and renumbers the days they fall on."""
    land = write_changes(f"{out}/edges")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        land(batch, batch_id)
        new = shape_stars(spark.read.schema(STAR_EDGES_DDL).parquet(f"{out}/edges/batch={batch_id}"))
        new = new.withColumn("day", F.coalesce(F.unix_date(F.to_date("starred_at")), F.lit(NO_DAY)))
        touched = new.select("repo", "day").distinct()
        known = _newest(_versions(spark, f"{out}/days", DAYS_DDL).where(F.col("batch") < batch_id))
        match = known["repo"].eqNullSafe(touched["repo"]) & (known["day"] == touched["day"])
        known = known.join(touched, match, "left_semi").drop("stars")
        # At most one entry for each calendar day and each batch; they keep the scan to the files and row groups in question.
        days, batches = known.agg(F.collect_set("day"), F.collect_set("batch")).first()
        stars = new
        if days:
            before = _versions(spark, f"{out}/numbered", NUMBERED_DDL).where(F.col("batch").isin(batches) & F.col("day").isin(days))
            stars = new.unionByName(_with_days(before, known).drop("batch", "day_number"))
        # The hash orders only stars tied on time and id (edited profiles), so a replay gives every star the same number.
        hashed = stars.select("*", *row_hashes(*stars.columns))
        numbered = running_number(hashed, ["repo", "day"], "starred_at", ["id", "_h1", "_h2"], "day_number").drop("_h1", "_h2")
        numbered.write.mode("overwrite").parquet(f"{out}/numbered/batch={batch_id}")
        numbered = spark.read.schema(NUMBERED_DDL).parquet(f"{out}/numbered/batch={batch_id}")
        counts = numbered.groupBy("repo", "day").agg(F.count(F.lit(1)).alias("stars"))
        counts.write.mode("overwrite").parquet(f"{out}/days/batch={batch_id}")

    return write


def numbered_stars(spark: SparkSession, out: str) -> DataFrame:
    """The curated stars table (without run stamp) from the newest version of every day.

    The offsets are a running sum over each repository's days, whose number is
    bounded by the calendar.
    """
    earlier = Window.partitionBy("repo").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = _newest(_versions(spark, f"{out}/days", DAYS_DDL))
    days = days.withColumn("before", F.coalesce(F.sum("stars").over(earlier), F.lit(0))).drop("stars")
    stars = _with_days(_versions(spark, f"{out}/numbered", NUMBERED_DDL), days)
    return stars.withColumn("total_stars", F.col("day_number") + F.col("before")).select(*CURATED_STARS_COLUMNS)
