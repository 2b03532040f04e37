"""Column shaping: stamping, struct unpacking, snake case, relocation, states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.text import snake_case


def stamp_extraction(df: DataFrame, extracted_at: str) -> DataFrame:
    """Adds the run stamp as the first column."""
    return df.select(F.lit(extracted_at).cast("string").alias("extracted_at"), "*")


def unpack(df: DataFrame, struct_col: str) -> DataFrame:
    """Replaces a struct column by its fields, in place, one level, no prefix.

    A NULL struct gives NULL fields.
    """
    fields = df.schema[struct_col].dataType.fieldNames()
    cols: list[Column] = []
    for name in df.columns:
        if name == struct_col:
            cols.extend(F.col(f"`{struct_col}`.`{f}`").alias(f) for f in fields)
        else:
            cols.append(F.col(f"`{name}`"))
    return df.select(*cols)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Renames top-level columns from camelCase to snake_case; raises on a collision."""
    names = [snake_case(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"snake-case names collide: {names}")
    return df.toDF(*names)


def relocate(df: DataFrame, front: Sequence[str]) -> DataFrame:
    """Moves the named columns to the front, in the given order."""
    rest = [c for c in df.columns if c not in front]
    return df.select(*front, *rest)


def issue_state(closed_at: Column) -> Column:
    """'closed' when a close time is set, else 'open' (a reopened issue with a close time is closed)."""
    return F.when(closed_at.isNotNull(), F.lit("closed")).otherwise(F.lit("open"))


def pull_state(merged_at: Column, closed_at: Column) -> Column:
    """'merged', else 'closed', else 'open'."""
    return (
        F.when(merged_at.isNotNull(), F.lit("merged"))
        .when(closed_at.isNotNull(), F.lit("closed"))
        .otherwise(F.lit("open"))
    )
