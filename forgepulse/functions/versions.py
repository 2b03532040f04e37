"""Version-string expressions: buckets, flags and a numeric sort key.

Versions are free text (``1.2.3``, ``v0.6.0``, ``10.0.0.dev1``, ``9.2.0rc1``,
``8``), so every expression here is total: odd text gives a defined value or
NULL, never an error, and nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STYLES = ("major", "major.minor", "major.minor.patch")


def major(version: Column) -> Column:
    """Text before the first '.', or the whole text when there is none."""
    return F.substring_index(version, ".", 1)


def major_minor(version: Column) -> Column:
    """First two '.'-separated parts joined by '.'; NULL without a second part."""
    return F.when(F.instr(version, ".") > 0, F.substring_index(version, ".", 2))


def bucket(version: Column, style: str = "major.minor") -> Column:
    """The version's bucket in one of ``STYLES``; the full style keeps the text."""
    if style == "major":
        return major(version)
    if style == "major.minor":
        return major_minor(version)
    if style == "major.minor.patch":
        return version
    raise ValueError(f"unknown version style {style!r}; expected one of {STYLES}")


def is_prefixed(version: Column) -> Column:
    """True when the text starts with a lower-case 'v'."""
    return version.startswith("v")


def is_dev(version: Column) -> Column:
    """True when the text contains 'dev' (case-sensitive)."""
    return version.contains("dev")


def sort_key(version: Column) -> Column:
    """A key whose natural order is numeric version order.

    The text splits at '.' into parts. A part of ASCII digits becomes
    ``(true, digit count without leading zeros, digits without leading zeros)``,
    which orders whole numbers by value however long they are; any other part
    becomes ``(false, 0, text)``, which ranks it below every number and orders
    such parts as text. Arrays compare part by part and a shorter prefix ranks
    lower, so ``10.0.0 > 9.2.0rc1 > 9.1.1 > 9.1``.
    """

    def part_key(p: Column) -> Column:
        # \z, not $: $ also matches before a final line break.
        numeric = p.rlike("^[0-9]+\\z")
        digits = F.regexp_replace(p, "^0+", "")
        return F.struct(
            numeric.alias("numeric"),
            F.when(numeric, F.length(digits)).otherwise(F.lit(0)).alias("width"),
            F.when(numeric, digits).otherwise(p).alias("text"),
        )

    return F.transform(F.split(version, "[.]", -1), part_key)
