"""Column expressions: version buckets and time floors, including bad arguments."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forgepulse.functions import time as T
from forgepulse.functions import versions as V


def test_bucket_styles_and_odd_versions(spark):
    df = spark.createDataFrame([("1.2.3",), ("10",), ("v0.6.0",), ("2.0.dev1",), (None,)], "v STRING")
    got = df.select(
        V.major(F.col("v")).alias("a"), V.bucket(F.col("v"), "major.minor").alias("b"), V.bucket(F.col("v"), "major.minor.patch").alias("c")
    ).collect()
    assert [tuple(r) for r in got] == [
        ("1", "1.2", "1.2.3"), ("10", None, "10"), ("v0", "v0.6", "v0.6.0"), ("2", "2.0", "2.0.dev1"), (None, None, None),
    ]


def test_unknown_style_and_unit_raise():
    with pytest.raises(ValueError):
        V.bucket(F.col("v"), "minor")
    with pytest.raises(ValueError):
        T.floor_to_unit(F.col("t"), "Q")


def test_floors_are_utc_and_weeks_start_monday(spark):
    t = dt.datetime(2025, 3, 5, 13, 30)  # a Wednesday
    df = spark.createDataFrame([(t,)], "t TIMESTAMP")
    got = df.select(*[T.floor_to_unit(F.col("t"), u).alias(u) for u in ("D", "W", "M", "Y")]).first()
    assert (got.D, got.W, got.M, got.Y) == (
        dt.datetime(2025, 3, 5), dt.datetime(2025, 3, 3), dt.datetime(2025, 3, 1), dt.datetime(2025, 1, 1),
    )
    assert T.days_between("2025-01-01", "2025-12-31") == 364
