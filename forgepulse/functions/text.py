"""Text expressions and column-name helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_COMPANY = "Unknown"
LABEL_WIDTH = 16


def fill_unknown(c: Column, value: str = UNKNOWN_COMPANY) -> Column:
    """A NULL becomes ``value``; empty or blank text stays as it is."""
    return F.coalesce(c, F.lit(value))


def shorten_label(c: Column, width: int = LABEL_WIDTH) -> Column:
    """The first ``width`` characters, for chart labels."""
    return F.substring(c, 1, width)


_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def snake_case(name: str) -> str:
    """``committedDate`` -> ``committed_date``; ``messageHeadline`` -> ``message_headline``."""
    return _BOUNDARY.sub("_", name).lower()
