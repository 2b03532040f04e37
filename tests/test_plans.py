"""Physical plans of the metric jobs: nothing that stops scaling with the data."""

import pytest
from pyspark.sql import functions as F

from forgepulse.cli import jobs_by_name
from forgepulse.jobs import activity, downloads
from forgepulse.plans.downloads import assign_week_chunks

# Operators that either leave the JVM row by row, pair every row with every
# other, or pull a whole side into one task.
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

METRICS = sorted(
    name for name, fn in jobs_by_name().items()
    if fn.__module__ in (activity.__name__, downloads.__name__) and not name.startswith("export_")
)


@pytest.mark.parametrize("name", METRICS)
def test_metric_plan_stays_in_the_jvm_and_pairs_nothing(spark, sf001, name):
    df = jobs_by_name()[name](spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan], plan


@pytest.mark.parametrize("name", ["total_downloads", "rolling_downloads_by_version", "downloads_by_dimension"])
def test_package_filter_reaches_the_scan(spark, sf001, name):
    plan = jobs_by_name()[name](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(project,dataloom)" in plan
    assert "ReadSchema: struct<date:date,project:string" in plan


def test_scans_read_only_the_columns_they_use(spark, sf001):
    jobs = jobs_by_name()
    plan = jobs["total_downloads"](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<date:date,project:string,count:bigint>" in plan
    plan = jobs["commit_authors_by_month"](spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<repo:string,node:struct<id:string,author:struct<email:string>,committedDate:timestamp>>" in plan


def test_a_package_with_most_rows_finds_its_chunks_in_many_tasks(spark):
    # Made-up downloads: one package has 20,000 rows, twenty others have ten each.
    hot = spark.range(20_000).selectExpr("'hot' AS project", "DATE'2024-01-03' + CAST(id % 900 AS INT) AS date", "1L AS count")
    others = spark.range(200).selectExpr("concat('p', id % 20) AS project", "DATE'2025-01-01' + CAST(id AS INT) AS date", "1L AS count")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        chunked = assign_week_chunks(hot.unionAll(others))
        sizes = [r[0] for r in chunked.groupBy(F.spark_partition_id()).count().select("count").collect()]
        wrong = chunked.where("project = 'hot' AND start_date <> DATE'2024-01-03' + CAST(floor(datediff(date, DATE'2024-01-03') / 7) * 7 AS INT)").count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 20_200 and max(sizes) < 20_000 / 3 and wrong == 0
