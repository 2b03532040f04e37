"""Numbering, first-row flags and rolling frames that survive skewed keys.

A repository can hold a third of all rows, and one account (a bot) a large
share of a repository's issues, so nothing here puts a whole repository or a
whole account into one window partition:

* ``running_number`` numbers rows per key in time order over a range
  partition of the whole order key, so no key, hour or timestamp is one task.
* ``flag_first`` finds each group's first row with a map-side-combined
  minimum and joins the winners back on a well-spread row hash.
* ``rolling_rows`` / ``rolling_days`` run on aggregated daily series, whose
  length per key is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.operators.dedupe import row_hashes


def running_number(
    df: DataFrame,
    by: Sequence[str],
    time_col: str,
    ties: Sequence[str],
    out: str,
    partitions: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Numbers each ``by`` group's rows 1..N by ascending ``time_col`` then ``ties``.

    NULL times and NULL tie values sort first. Rows equal on the time and
    every tie column take consecutive numbers in an unspecified order; end
    ``ties`` with a row hash for a total order, which makes the numbering a
    function of the data alone. With ``distinct``, equal rows count once; they
    meet in a task anyway, so that needs no shuffle of its own.

    Plan: rows are range-partitioned on the whole order key (group, time,
    ties) into ``partitions`` tasks (default ``spark.sql.shuffle.partitions``)
    and sorted inside each. The range bounds come from a sample, so a group,
    an hour or even one timestamp holding a third of the rows is split over
    as many tasks as its size needs. A row's number is its position in its
    task's run of the group, plus the group's rows in earlier tasks. The
    positioned rows are checkpointed (``spark.checkpoint.dir``, a shared
    folder), so the runs table and the numbered rows come from one
    evaluation. The runs table has one row per (task, group), at most
    tasks + groups rows, so its window and the join back are small.
    """
    by = list(by)
    order = [F.asc_nulls_first(c) for c in [*by, time_col, *ties]]
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order)
    ranged = (ranged.distinct() if distinct else ranged).sortWithinPartitions(*order)
    task = F.spark_partition_id().cast("bigint")
    # The id holds the task in its upper 31 bits and the row's position in the task below.
    position = F.monotonically_increasing_id() - F.shiftleft(task, 33)
    # Positions depend on the sampled range bounds, so they are computed once
    # and saved to the shared checkpoint folder; both branches below read the
    # same saved rows, and a lost executor costs no renumbering.
    placed = ranged.select("*", task.alias("_task"), position.alias("_pos")).checkpoint(eager=True)
    runs = placed.groupBy("_task", *by).agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*by).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    keys = [f"_run_key{i}" for i in range(len(by))]
    runs = runs.select(
        F.col("_task").alias("_run_task"),
        *[F.col(c).alias(k) for c, k in zip(by, keys)],
        "_start",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
    )
    match = [F.col("_task") == F.col("_run_task")] + [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(by, keys)]
    number = (F.col("_before") + F.col("_pos") - F.col("_start") + F.lit(1)).cast("bigint")
    return (
        placed.join(runs, match)
        .withColumn(out, number)
        .drop("_task", "_pos", "_run_task", "_start", "_before", *keys)
    )


def flag_first(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str],
    out: str,
    scope: Sequence[str] = ("repo",),
    hashes: tuple[str, str] | None = None,
    among: DataFrame | None = None,
) -> DataFrame:
    """Sets ``out`` true on exactly one row per ``group``, false elsewhere.

    The chosen row has the smallest ``order`` values, NULLs last, then the
    smallest hash of its ``payload`` (rows must be distinct payloads). NULL
    group values form one group. ``hashes`` names two precomputed row-hash
    columns (see ``dedupe.row_hashes``) to use instead of hashing ``payload``;
    they are consumed. ``among`` holds the same rows with these hashes, repeats
    allowed, where they are cheaper to read than ``df``. The minimum is a partial aggregate, so a group
    holding millions of rows costs one row per task before the shuffle; the
    winners join back on ``scope`` plus the row hash, a key with no hot
    values.
    """
    if hashes:
        names = dict(zip(hashes, ("_h1", "_h2")))
        hashed = df.withColumnsRenamed(names)
        candidates = hashed if among is None else among.withColumnsRenamed(names)
    else:
        candidates = hashed = df.select("*", *row_hashes(*payload))
    keyed = F.struct(
        *[x for c in order for x in (F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(f"_v_{c}"))],
        F.col("_h1"),
        F.col("_h2"),
    )
    winners = (
        candidates.groupBy(*group)
        .agg(F.min(keyed).alias("_first"))
        .select(*[F.col(c) for c in scope if c in group], "_first._h1", "_first._h2")
        .withColumn("_is_first", F.lit(True))
    )
    keys = [c for c in scope if c in group] + ["_h1", "_h2"]
    return (
        hashed.join(winners, keys, "left")
        .withColumn(out, F.coalesce(F.col("_is_first"), F.lit(False)))
        .drop("_is_first", "_h1", "_h2")
    )


def rolling_rows(df: DataFrame, by: Sequence[str], order_col: str, value_col: str, out: str, rows: int = 29) -> DataFrame:
    """Sum of ``value_col`` over this row and the ``rows - 1`` rows before it.

    Missing days are not filled: on a daily series with gaps the frame covers
    29 stored days, whatever calendar span they cover.
    """
    w = Window.partitionBy(*by).orderBy(order_col).rowsBetween(-(rows - 1), 0)
    return df.withColumn(out, F.sum(value_col).over(w))


def rolling_days(df: DataFrame, by: Sequence[str], date_col: str, value_col: str, out: str, days: int = 28) -> DataFrame:
    """Sum of ``value_col`` over the ``days`` calendar days ending on each row's date."""
    w = Window.partitionBy(*by).orderBy(F.unix_date(F.col(date_col))).rangeBetween(-(days - 1), 0)
    return df.withColumn(out, F.sum(value_col).over(w))


def cumulative(df: DataFrame, by: Sequence[str], order_col: str, value_col: str, out: str) -> DataFrame:
    """Running sum of ``value_col`` per ``by`` in ``order_col`` order."""
    w = Window.partitionBy(*by).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.sum(value_col).over(w))
