"""Row-count validation of whole stages of tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class EmptyTableError(RuntimeError):
    """Raised when tables that must have rows are empty; names them and carries the report."""

    def __init__(self, empty: Sequence[str], report: list[tuple]):
        self.empty = list(empty)
        self.report = report
        super().__init__(f"empty tables: {', '.join(self.empty)}; report: {report}")


def require_rows(df: DataFrame, name: str) -> DataFrame:
    """Passes ``df`` through, or raises naming ``name`` when it has no row.

    Reads up to the first row, not the start of every file as ``isEmpty`` does.
    """
    if not df.take(1):
        raise EmptyTableError([name], [(name, 0, False)])
    return df


def count_tables(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables in one Spark job."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["table_name"]: int(r["rows"]) for r in union.collect()}


def stage_report(
    spark: SparkSession, stage: str | None, counts: Mapping[str, int], order: Sequence[str]
) -> tuple[DataFrame, list[tuple], list[str]]:
    """Report rows ``[stage,] table_name, rows, ok`` in ``order``, and the empty tables."""
    rows = [((stage,) if stage else ()) + (t, counts[t], counts[t] > 0) for t in order]
    ddl = ("stage STRING, " if stage else "") + "table_name STRING, rows BIGINT, ok BOOLEAN"
    empty = [t for t in order if counts[t] == 0]
    return spark.createDataFrame(rows, ddl), rows, empty
