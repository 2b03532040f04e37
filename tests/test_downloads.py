import datetime as dt

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forgepulse.jobs import downloads as J
from forgepulse.plans import downloads as P
from tests.compare import assert_same, duckdb_over, spark_rows

PAIRS = [
    (J.read_project_downloads, P.READ_PROJECT_DOWNLOADS_SQL),
    (J.total_downloads, P.TOTAL_DOWNLOADS_SQL),
    (J.total_versions, P.TOTAL_VERSIONS_SQL),
    (J.downloads_by_major, P.DOWNLOADS_BY_MAJOR_SQL),
    (J.rolling_downloads, P.ROLLING_DOWNLOADS_SQL),
    (J.rolling_downloads_by_version, P.ROLLING_DOWNLOADS_BY_VERSION_SQL),
    (J.downloads_by_dimension, P.DOWNLOADS_BY_DIMENSION_SQL),
    (J.trailing_window_downloads, P.TRAILING_WINDOW_DOWNLOADS_SQL),
    (J.version_buckets, P.VERSION_BUCKETS_SQL),
    (J.download_time_bounds, P.DOWNLOAD_TIME_BOUNDS_SQL),
    (J.daily_downloads_all_projects, P.DAILY_DOWNLOADS_ALL_PROJECTS_SQL),
    (J.rolling_downloads_all_projects, P.ROLLING_DOWNLOADS_ALL_PROJECTS_SQL),
    (J.rolling_downloads_days_frame, P.ROLLING_DOWNLOADS_DAYS_FRAME_SQL),
    (J.downloads_by_major_all_projects, P.DOWNLOADS_BY_MAJOR_ALL_PROJECTS_SQL),
    (J.downloads_by_country_month, P.DOWNLOADS_BY_COUNTRY_MONTH_SQL),
    (J.download_totals_all_projects, P.DOWNLOAD_TOTALS_ALL_PROJECTS_SQL),
    (J.downloads_by_dimension_all_projects, P.DOWNLOADS_BY_DIMENSION_ALL_PROJECTS_SQL),
    (J.rolling_downloads_by_version_all_projects, P.ROLLING_DOWNLOADS_BY_VERSION_ALL_PROJECTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_duckdb_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duckdb_over(tables), sql)


def test_export_chunks_match_duckdb_sql(spark, sf001, tmp_path):
    con = duckdb_over(sf001)
    got = J.export_download_chunks(spark, sf001, out_dir=str(tmp_path / "one"))
    assert_same(got, con, P.EXPORT_DOWNLOAD_CHUNKS_SQL)


def test_export_chunks_all_projects_hold_every_row(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    got = J.export_download_chunks_all_projects(spark, tables, out_dir=str(tmp_path / "all"))
    assert_same(got, duckdb_over(tables), P.EXPORT_DOWNLOAD_CHUNKS_ALL_PROJECTS_SQL)


DOWNLOADS_DDL = "date DATE, project STRING, version STRING, country_code STRING, installer STRING, type STRING, count BIGINT"


def test_chunk_files_hold_the_rows_that_their_folders_name(spark, tmp_path):
    names = ["a", "b/c=%d", "é :x", "a b"]
    rows = [(dt.date(2025, 1, 1 + n % 28), p, None if n % 5 == 0 else "1.0", "US", None, "sdist", n) for p in names for n in range(40)]
    df = spark.createDataFrame(rows, DOWNLOADS_DDL)
    df.limit(9).write.parquet(str(tmp_path / "tables" / "downloads.parquet"))
    out = str(tmp_path / "out")
    J.export_download_chunks_all_projects(spark, str(tmp_path / "tables"), out_dir=out)
    df.write.mode("overwrite").parquet(str(tmp_path / "tables" / "downloads.parquet"))
    got = J.export_download_chunks_all_projects(spark, str(tmp_path / "tables"), out_dir=out)
    assert {(r.project, r.start_date.day) for r in got.collect()} == {(p, d) for p in names for d in (1, 8, 15, 22)}
    # Spark finds the same rows by itself from the folders' names.
    back = spark.read.schema(f"{DOWNLOADS_DDL}, start_date DATE").parquet(out)
    assert spark_rows(back.select(df.columns)) == spark_rows(df)
    assert back.where("datediff(date, start_date) NOT BETWEEN 0 AND 6").count() == 0
    assert (tmp_path / "out" / "_SUCCESS").exists()


def test_exported_chunks_are_read_without_listing_their_folders(spark, tmp_path):
    rows = [(dt.date(2025, 1, 1), f"p{n}", "1.0", "US", "pip", "sdist", n) for n in range(50)]
    df = spark.createDataFrame(rows, DOWNLOADS_DDL)
    df.write.parquet(str(tmp_path / "tables" / "downloads.parquet"))
    got = J.export_download_chunks_all_projects(spark, str(tmp_path / "tables"), out_dir=str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/project=*/start_date=2025-01-01/*.parquet"))) == 50
    assert len(got.inputFiles()) <= 8 and got.count() == 50


def _one_day(spark, versions):
    rows = [(dt.date(2025, 3, 1), "pkg", v, "US", "pip", "bdist_wheel", n) for v, n in versions]
    return spark.createDataFrame(rows, "date DATE, project STRING, version STRING, country_code STRING, "
                                       "installer STRING, type STRING, count BIGINT")


# One day's downloads with odd versions: prefixed, dotless, dev and rc.
SAMPLE = [("9.1.0", 10), ("9.1.1", 5), ("10.0.0", 7), ("10.0.0.dev1", 3), ("v0.6.0", 2), ("8", 4), ("9.2.0rc1", 1)]


def test_downloads_by_major_example(spark):
    got = P.downloads_by_major(_one_day(spark, SAMPLE), "pkg", "2025-01-01", "2025-12-31").collect()
    assert [(r.version, r.downloads) for r in got] == [("9", 16), ("10", 10), ("8", 4)]


@pytest.mark.parametrize("style,expected", [
    ("major", {"10": 10, "9": 16, "8": 4}),
    ("major.minor", {"10.0": 10, "9.2": 1, "9.1": 15}),
    ("major.minor.patch", {"10.0.0": 7, "9.2.0rc1": 1, "9.1.1": 5, "9.1.0": 10, "8": 4}),
])
def test_version_styles(spark, style, expected):
    got = P.rolling_downloads_by_version(_one_day(spark, SAMPLE), "pkg", "2025-01-01", "2025-12-31", style)
    assert {r.version: r.rolling_downloads for r in got.collect()} == expected


def test_totals_and_empty_range(spark):
    df = _one_day(spark, SAMPLE)
    assert P.total_downloads(df, "pkg").collect()[0].downloads == 32
    assert P.total_versions(df, "pkg").collect()[0].versions == 7
    assert P.total_downloads(df, "pkg", "2020-01-01", "2020-12-31").collect()[0].downloads == 0
    assert P.total_versions(df, "pkg", "2020-01-01", "2020-12-31").collect()[0].versions == 0


def test_null_version_counts_once(spark):
    df = _one_day(spark, [(None, 1), (None, 2), ("1.0", 3)])
    assert P.total_versions(df, "pkg").collect()[0].versions == 2
    row = P.download_totals_all_projects(df).collect()[0]
    assert (row.downloads, row.versions) == (6, 2)


def test_rank_versions_numeric_order(spark):
    df = _one_day(spark, SAMPLE + [("10.00", 1), ("10.0", 1)])
    got = [r.version for r in P.rank_versions(df, "pkg").orderBy("position").collect()]
    assert got == ["10.0.0.dev1", "10.0.0", "10.0", "10.00", "9.2.0rc1", "9.1.1", "9.1.0", "8", "v0.6.0"]


def test_rank_versions_counts_only_ascii_digit_parts_as_numbers(spark):
    # A line break or a non-ASCII digit makes a part text, which ranks below every number.
    df = _one_day(spark, [("9", 1), ("12\n", 1), ("1.0", 1), ("1.0\n", 1), ("\u0663", 1)])
    got = [r.version for r in P.rank_versions(df, "pkg").orderBy("position").collect()]
    assert got == ["9", "1.0", "1.0\n", "\u0663", "12\n"]


def test_rolling_reaches_before_start(spark):
    rows = [(dt.date(2025, 1, 1) - dt.timedelta(days=1), 5), (dt.date(2025, 1, 1), 2)]
    df = spark.createDataFrame([(d, "pkg", "1.0", None, None, None, n) for d, n in rows],
                               DOWNLOADS_DDL)
    got = P.rolling_downloads(df, "pkg", "2025-01-01", "2025-12-31").collect()
    assert [(r.timestamp.date(), r.rolling_downloads) for r in got] == [(dt.date(2025, 1, 1), 7)]


@pytest.mark.parametrize("by", [("project",), ()])
def test_week_chunks_skip_empty_weeks(spark, by):
    days = [dt.date(2024, 1, 3), dt.date(2024, 1, 9), dt.date(2024, 1, 10), dt.date(2024, 1, 25)]
    df = spark.createDataFrame([(d, "pkg", 1) for d in days], "date DATE, project STRING, count BIGINT")
    got = P.chunk_summary(P.assign_week_chunks(df, by)).orderBy("start_date").collect()
    assert [(r.start_date, r.rows) for r in got] == [
        (dt.date(2024, 1, 3), 2), (dt.date(2024, 1, 10), 1), (dt.date(2024, 1, 24), 1)
    ]


def test_trailing_windows_never_decrease(spark, sf001):
    got = J.trailing_window_downloads(spark, sf001).orderBy("days").collect()
    values = [r.downloads for r in got]
    assert [r.days for r in got] == [7, 14, 28, 91, 182, 365, 730]
    assert values == sorted(values)


def test_approx_versions_within_bounds(spark, sf001):
    approx = {r.project: r.versions for r in J.approx_total_versions_all_projects(spark, sf001).collect()}
    df = J._downloads(spark, sf001)
    exact = {
        r.project: r.n
        for r in P.in_range(df, P.DEFAULT_START, P.DEFAULT_END).groupBy("project")
        .agg(F.count_distinct("version").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    errors = [abs(approx[p] - exact[p]) / max(exact[p], 1) for p in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_no_python_udf_in_metric_plans(spark, sf001):
    for job, _ in PAIRS:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
