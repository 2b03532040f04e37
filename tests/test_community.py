import datetime as dt

import pytest

from forgepulse.jobs import community as J
from forgepulse.plans import community as P
from forgepulse.schemas import raw_schema
from tests.compare import assert_same, duckdb_over


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (J.contributor_retention, P.CONTRIBUTOR_RETENTION_SQL),
    (J.stargazer_conversion, P.STARGAZER_CONVERSION_SQL),
    (J.also_starred, P.ALSO_STARRED_SQL),
])
def test_jobs_match_duckdb(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duckdb_over(tables), sql)


def day(n):
    return dt.datetime(2024, 1, n)


def test_a_pull_merged_in_another_copy_counts_for_its_author(spark):
    def pull(number, login, merged):
        return ("a/b", 1, day(9), {"id": number, "author": login and {"login": login}, "createdAt": day(5), "mergedAt": merged})

    stars = spark.createDataFrame([("a/b", 1, day(9), day(2), {"login": n}) for n in ("ann", "ben", "cy")], raw_schema("stars"))
    # The author's account is gone in the merged copy of P1; pulls without an id are told apart.
    pulls = [pull("P1", "ann", None), pull("P1", None, day(6)), pull(None, "ben", None), pull(None, "cy", day(7))]
    got = P.stargazer_conversion(stars, spark.createDataFrame([], raw_schema("issues")), spark.createDataFrame(pulls, raw_schema("pulls")))
    assert [tuple(r) for r in got.collect()] == [("a/b", dt.date(2024, 1, 1), 3, 0, 3, 2)]
