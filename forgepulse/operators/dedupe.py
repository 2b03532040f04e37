"""Payload deduplication.

Landed edges repeat: the same edge lands again on another page or in a later
fetch. Two rows are one payload when the repository and every edge column are
equal, nested values and NULLs compared by value and text byte for byte; the
landing columns (page, fetch time) do not count. Two edits of one object are
two payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Microsecond timestamps, so that the JSON text of a payload is as precise as
# the payload itself.
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def payload_digest(*cols: str | Column) -> Column:
    """SHA-256 of the payload's JSON text, as 32 bytes.

    The JSON text of a fixed schema is injective (field order is fixed, text is
    escaped, absent NULL fields stay absent), so two payloads share a digest
    only through a SHA-256 collision. Deduplicating on the digest shuffles 32
    bytes per row instead of the whole payload, which matters when bodies run
    to kilobytes.
    """
    fields = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields), _JSON_OPTIONS), 256))


def row_hashes(*cols: str | Column) -> list[Column]:
    """Two independent 64/32-bit hashes of a row's JSON text, a cheap 96-bit identity.

    Hashing the fields themselves would skip NULLs and empty arrays, so that
    rows which differ only there would share it.

    Used only to tell apart rows that are already known to be distinct
    payloads (for a tie-break and a join key), never to decide equality.
    """
    fields = [F.col(c) if isinstance(c, str) else c for c in cols]
    text = F.to_json(F.struct(*fields), _JSON_OPTIONS)
    return [F.xxhash64(text).alias("_h1"), F.hash(text).alias("_h2")]


def distinct_events(df: DataFrame, key: list[str], payload: list[str], keep: dict[str, Column]) -> DataFrame:
    """One row per distinct ``key`` + payload, carrying only the ``keep`` columns.

    ``keep`` must be functions of the payload (such as its event time), so any
    copy gives the same values. Deduplication runs on ``key`` and the payload
    digest; the shuffle carries the key, the digest and ``keep`` only.
    """
    slim = df.select(*key, payload_digest(*payload).alias("_digest"), *[c.alias(n) for n, c in keep.items()])
    return slim.dropDuplicates([*key, "_digest"]).drop("_digest")
