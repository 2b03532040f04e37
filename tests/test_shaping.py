"""Column shaping: snake case, struct unpacking, stamping, relocation and states."""

import pytest
from pyspark.sql import functions as F

from forgepulse.functions.text import snake_case
from forgepulse.operators.shaping import (
    issue_state,
    pull_state,
    relocate,
    snake_case_columns,
    stamp_extraction,
    unpack,
)


@pytest.mark.parametrize("name,want", [
    ("committedDate", "committed_date"), ("messageHeadline", "message_headline"), ("stateReason", "state_reason"),
    ("id", "id"), ("repo", "repo"), ("starredAt", "starred_at"), ("HTTPStatus", "http_status"),
])
def test_snake_case(name, want):
    assert snake_case(name) == want


def test_snake_case_collision_raises(spark):
    df = spark.createDataFrame([(1, 2)], "createdAt INT, created_at INT")
    with pytest.raises(ValueError):
        snake_case_columns(df)


def test_unpack_keeps_place_and_gives_nulls_for_a_null_struct(spark):
    df = spark.createDataFrame([("r", ("a", 1)), ("s", None)], "repo STRING, node STRUCT<login: STRING, n: INT>")
    out = relocate(stamp_extraction(unpack(df, "node"), "s1"), ["login"])
    assert out.columns == ["login", "extracted_at", "repo", "n"]
    assert sorted(out.collect(), key=lambda r: r.repo) == [("a", "s1", "r", 1), (None, "s1", "s", None)]


def test_states(spark):
    t = "2024-01-01 00:00:00"
    df = spark.createDataFrame(
        [(None, None), (t, None), (None, t), (t, t)], "closed STRING, merged STRING"
    ).select(F.col("closed").cast("timestamp").alias("c"), F.col("merged").cast("timestamp").alias("m"))
    got = [(r[0], r[1]) for r in df.select(issue_state(F.col("c")), pull_state(F.col("m"), F.col("c"))).collect()]
    assert got == [("open", "open"), ("closed", "closed"), ("open", "merged"), ("closed", "merged")]
