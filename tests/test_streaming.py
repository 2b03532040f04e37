"""Streaming jobs over inputs split into several files, in fetch order, with restarts."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forgepulse.jobs import activity as A
from forgepulse.jobs import curation as C
from forgepulse.jobs import downloads as D
from forgepulse.jobs import streams as T
from forgepulse.plans import snapshots as S
from forgepulse.sources import api
from forgepulse.streaming.numbering import number_touched_days, numbered_stars
from forgepulse.streaming.stateful import FIRST_PULLS_SQL
from tests.compare import assert_same, duckdb_over, spark_rows


def _split(spark, tables, name, out, order, parts=4):
    """Writes a landed table as ``parts`` files in ``order``, one file per slice."""
    df = spark.read.parquet(f"{tables}/{name}.parquet")
    sliced = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order)))
    for k in range(1, parts + 1):
        sliced.filter(F.col("_slice") == k).drop("_slice").coalesce(1).write.parquet(f"{out}/{name}/slice={k:03d}")
    return f"{out}/{name}"


@pytest.fixture(scope="module")
def odd_split(spark, data_root, tmp_path_factory):
    tables = f"{data_root}/odd"
    out = str(tmp_path_factory.mktemp("split"))
    paths = {}
    for name in ("raw_stars", "raw_forks", "raw_issues", "raw_pulls", "raw_commits", "api_responses"):
        paths[name] = _split(spark, tables, name, out, "fetched_at")
    paths["downloads"] = _split(spark, tables, "downloads", out, F.rand(3))
    return tables, paths


def _glob(path):
    return f"{path}/slice=*"


def test_daily_downloads_and_rolling(spark, odd_split):
    tables, paths = odd_split
    got = T.stream_daily_downloads(spark, tables, source=_glob(paths["downloads"]), max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(D.daily_downloads_all_projects(spark, tables))
    got = T.stream_rolling_downloads(spark, tables, source=_glob(paths["downloads"]), max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(D.rolling_downloads_all_projects(spark, tables))


def test_daily_stars_and_activity(spark, odd_split):
    tables, paths = odd_split
    got = T.stream_daily_stars(spark, tables, source=_glob(paths["raw_stars"]), max_files_per_trigger=1)
    want = A.daily_activity_by_repo(spark, tables).filter("stars > 0").select("repo", "day", "stars")
    assert spark_rows(got) == spark_rows(want)
    sources = {e: _glob(paths["raw_" + e]) for e in ("stars", "forks", "issues", "pulls", "commits")}
    got = T.stream_daily_activity_by_repo(spark, tables, sources=sources, max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(A.daily_activity_by_repo(spark, tables))


def test_issue_snapshot_and_first_pulls(spark, odd_split):
    tables, paths = odd_split
    con = duckdb_over(tables)
    got = T.stream_issue_snapshot(spark, tables, source=_glob(paths["raw_issues"]), max_files_per_trigger=1)
    assert_same(got, con, S.UPSERT_ISSUE_SNAPSHOT_SQL)
    got = T.stream_first_pulls(spark, tables, source=_glob(paths["raw_pulls"]), max_files_per_trigger=1)
    assert_same(got, con, FIRST_PULLS_SQL)


def test_land_api_pages_restart(spark, odd_split, tmp_path):
    tables, paths = odd_split
    staged = tmp_path / "responses"
    src = paths["api_responses"]
    # First run sees half of the files; the restart sees all of them.
    for k in (1, 2):
        spark.read.parquet(f"{src}/slice={k:03d}").write.parquet(f"{staged}/slice={k:03d}")
    T.stream_land_api_pages(spark, tables, source=f"{staged}/slice=*", max_files_per_trigger=1)
    for k in (3, 4):
        spark.read.parquet(f"{src}/slice={k:03d}").write.parquet(f"{staged}/slice={k:03d}")
    got = T.stream_land_api_pages(spark, tables, source=f"{staged}/slice=*", max_files_per_trigger=1)
    assert_same(got, duckdb_over(tables), api.LAND_API_PAGES_SQL)


def test_curate_stars_renumbers_late_edges(spark, odd_split, tmp_path):
    tables, paths = odd_split
    got = T.stream_curate_stars(spark, tables, source=_glob(paths["raw_stars"]), max_files_per_trigger=1)
    want = C.curate_stars(spark, tables, lake_dir=str(tmp_path)).drop("extracted_at")

    def groups(df):
        out = {}
        for r in df.collect():
            out.setdefault((r.repo, r.starred_at, r.id), []).append(r.total_stars)
        return {k: sorted(v) for k, v in out.items()}

    assert groups(got) == groups(want)
    assert spark_rows(got.drop("total_stars")) == spark_rows(want.drop("total_stars"))


def test_late_star_renumbers_only_its_day(spark, tmp_path):
    # Made-up stars: three days of one repository and one of another, then a late one, a copy and one without a time.
    def land(k, rows):
        node = "named_struct('id', id, 'login', id, 'name', id, 'bio', id, 'company', id, 'createdAt', at, 'updatedAt', at)"
        stars = spark.createDataFrame(rows, "repo STRING, at STRING, id STRING").withColumn("at", F.to_timestamp("at"))
        stars.selectExpr("repo", "at AS starredAt", f"{node} AS node").write.parquet(f"{tmp_path}/stars/slice={k}")
        got = T.stream_curate_stars(spark, str(tmp_path), source=f"{tmp_path}/stars/slice=*")
        return sorted((r.repo or "", r.total_stars, r.id) for r in got.collect())

    first = [("a", "2024-01-01 10:00:00", "p"), ("a", "2024-01-02 10:00:00", "q"), ("a", "2024-01-02 12:00:00", "r"), ("a", "2024-01-03 01:00:00", "s"),
             ("b", "2024-01-02 10:00:00", "q"), (None, "2024-01-02 10:00:00", "q")]
    assert land(1, first) == [("", 1, "q"), ("a", 1, "p"), ("a", 2, "q"), ("a", 3, "r"), ("a", 4, "s"), ("b", 1, "q")]
    late = [("a", "2024-01-02 11:00:00", "t"), ("a", "2024-01-01 10:00:00", "p"), ("b", None, "u")]
    assert land(2, late) == [("", 1, "q"), ("a", 1, "p"), ("a", 2, "q"), ("a", 3, "t"), ("a", 4, "r"), ("a", 5, "s"), ("b", 1, "u"), ("b", 2, "q")]
    _, out = T._places(spark, "curate_stars", str(tmp_path), f"{tmp_path}/stars/slice=*")
    rewritten = spark.read.parquet(f"{out}/numbered").where("batch = (SELECT max(batch) FROM parquet.`%s/days`)" % out)
    assert sorted(r.id for r in rewritten.collect()) == ["q", "r", "t", "u"]


def test_replayed_star_batch_changes_nothing(spark, tmp_path):
    # Made-up stars, two of them tied on time and id.
    node = "named_struct('id', 'x', 'login', login, 'name', login, 'bio', login, 'company', login, 'createdAt', at, 'updatedAt', at)"
    edges = lambda rows: spark.createDataFrame(rows, "login STRING, at STRING").withColumn("at", F.to_timestamp("at")).selectExpr("'a' AS repo", "at AS starredAt", f"{node} AS node")
    write = number_touched_days(str(tmp_path))
    write(edges([("p", "2024-01-01 10:00:00"), ("q", "2024-01-02 10:00:00")]), 0)
    late = edges([("r", "2024-01-01 10:00:00"), ("s", "2024-01-03 10:00:00")])
    write(late, 1)
    once = spark_rows(numbered_stars(spark, str(tmp_path)))
    write(late, 1)
    again = numbered_stars(spark, str(tmp_path))
    assert spark_rows(again) == once
    assert sorted(r.total_stars for r in again.collect()) == [1, 2, 3, 4]


def test_state_backed_tables_resume_after_restart(spark, odd_split, tmp_path):
    tables, paths = odd_split
    staged = tmp_path / "downloads"
    src = paths["downloads"]
    # The first run sees half of the files; the restart resumes from its state.
    for k in (1, 2):
        spark.read.parquet(f"{src}/slice={k:03d}").write.parquet(f"{staged}/slice={k:03d}")
    half = T.stream_daily_downloads(spark, tables, source=f"{staged}/slice=*", max_files_per_trigger=1)
    assert 0 < half.count()
    for k in (3, 4):
        spark.read.parquet(f"{src}/slice={k:03d}").write.parquet(f"{staged}/slice={k:03d}")
    got = T.stream_daily_downloads(spark, tables, source=f"{staged}/slice=*", max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(D.daily_downloads_all_projects(spark, tables))


def test_stream_with_no_input_yet_gives_an_empty_table(spark, data_root, tmp_path):
    empty = tmp_path / "no_files_yet"
    empty.mkdir()
    got = T.stream_daily_downloads(spark, f"{data_root}/odd", source=str(empty))
    assert got.columns == ["project", "date", "downloads"] and got.count() == 0
    got = T.stream_curate_stars(spark, f"{data_root}/odd", source=str(empty))
    assert "total_stars" in got.columns and got.count() == 0


def test_state_reader_refuses_a_buffer_of_another_shape(spark, data_root, tmp_path):
    from forgepulse import schemas
    from forgepulse.streaming.tables import aggregate_state, read_stream, run_available, write_changes

    stream = read_stream(spark, f"{data_root}/odd/downloads.parque[t]", schemas.DOWNLOADS_DDL)
    counts = stream.groupBy("project").agg(F.count(F.lit(1)).alias("rows"))
    ckpt = str(tmp_path / "ckpt")
    run_available(counts.writeStream.outputMode("update").foreachBatch(write_changes(str(tmp_path / "changes"))), ckpt)
    got = aggregate_state(spark, ckpt, "project STRING", "rows BIGINT")
    assert spark_rows(got) == spark_rows(spark.read.parquet(f"{data_root}/odd/downloads.parquet").groupBy("project").count())
    with pytest.raises(ValueError):
        aggregate_state(spark, ckpt, "project STRING", "rows BIGINT, total BIGINT")
