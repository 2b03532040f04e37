"""The JDBC download reader, round-tripped through an embedded, in-process Derby database."""

import os
import tempfile

from pyspark.sql import functions as F

from forgepulse.jobs import downloads as J
from forgepulse.sources.jdbc import read_downloads_jdbc
from forgepulse.sources.tables import DOWNLOADS_TABLE_KEY, read_downloads
from tests.compare import spark_rows


def test_partitioned_read_returns_every_row_once(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    url = f"jdbc:derby:{os.path.join(folder, 'db')};create=true"
    options = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    files = read_downloads(spark, odd)
    files.write.format("jdbc").option("url", url).option("dbtable", "downloads").options(**options).save()
    # Spark stores text as CLOB in Derby, which a WHERE clause cannot compare; the reader takes any
    # table expression, so read through a query that exposes text as VARCHAR, as a download table has it.
    text = ", ".join(f'CAST("{c}" AS VARCHAR(200)) AS "{c}"' for c in ("project", "version", "country_code", "installer", "type"))
    table = f'(SELECT "date", {text}, "count" FROM downloads) d'

    whole = read_downloads_jdbc(spark, url, table, partitions=5, options=options)
    assert whole.rdd.getNumPartitions() == 5
    assert whole.schema.simpleString() == files.schema.simpleString()
    assert spark_rows(whole) == spark_rows(files)

    project = files.filter(F.col("project").isNotNull()).select("project").first()[0]
    one = read_downloads_jdbc(spark, url, table, project=project, partitions=3, options=options)
    assert "PushedFilters: [*IsNotNull(project), *EqualTo(project," in one._jdf.queryExecution().executedPlan().toString()
    assert spark_rows(one) == spark_rows(files.filter(F.col("project") == project))


def test_download_jobs_let_the_database_add_up(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    driver, url = "org.apache.derby.iapi.jdbc.AutoloadedDriver", f"jdbc:derby:{os.path.join(folder, 'db')};create=true"
    read_downloads(spark, odd).write.format("jdbc").options(url=url, driver=driver, dbtable="stored").save()
    # As above, a view exposes text as VARCHAR; it is made when the first reader connects.
    text = ", ".join(f'CAST("{c}" AS VARCHAR(200)) AS "{c}"' for c in ("project", "version", "country_code", "installer", "type"))
    view = f'CREATE VIEW downloads AS SELECT "date", {text}, "count" FROM stored'
    spark.read.format("jdbc").options(url=url, driver=driver, dbtable="stored", sessionInitStatement=view).load().count()
    jobs = (J.total_downloads, J.daily_downloads_all_projects, J.rolling_downloads, J.downloads_by_major, J.downloads_by_dimension, J.total_versions)
    files = [spark_rows(job(spark, odd)) for job in jobs]
    settings = {"": "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog", ".url": url, ".driver": driver, ".pushDownAggregate": "true"}
    for key, value in settings.items():
        spark.conf.set(f"spark.sql.catalog.downloads_db{key}", value)
    spark.conf.set(DOWNLOADS_TABLE_KEY, "downloads_db.APP.DOWNLOADS")
    try:
        assert [spark_rows(job(spark, "no such folder")) for job in jobs] == files
        for job in jobs[:3]:
            plan = job(spark, "no such folder")._jdf.queryExecution().executedPlan().toString()
            assert "PushedAggregates: [SUM(count)]" in plan and "FileScan" not in plan
    finally:
        spark.conf.unset(DOWNLOADS_TABLE_KEY)
