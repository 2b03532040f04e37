import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from forgepulse.jobs import activity as A
from forgepulse.jobs import curation as C
from forgepulse.jobs import downloads as D
from forgepulse.jobs import lake as J
from forgepulse.operators.quality import EmptyTableError
from forgepulse.plans.curate import CURATE
from forgepulse.plans.dashboards import download_panels
from forgepulse.schemas import API_ENTITY
from forgepulse.sources.exchanges import EXCHANGES_DDL, read_exchanges
from forgepulse.sources.forge_api import page_info
from forgepulse.sources.lake import restore_commit
from tests.compare import rows_of, spark_rows


def walked(tables):
    """(listing, repo, entity) -> edges of each page, by following cursors one by one."""
    listings = {}
    for listing, repo, entity, cursor, status, body in duckdb.sql(
        f"SELECT listing_id, repo, entity, after_cursor, status, body FROM '{tables}/api_exchanges.parquet' ORDER BY fetched_at, exchange_id"
    ).fetchall():
        info = page_info(body, entity) if status == 200 else None
        answers = listings.setdefault((listing, repo, entity), {})
        if info is not None:
            answers.setdefault(cursor, (info, body))
    pages = {}
    for (listing, repo, entity), answers in listings.items():
        cursor = ""
        while cursor in answers:
            info, body = answers[cursor]
            found = json.loads(body)["data"]["repository"]
            found = found["defaultBranchRef"]["target"]["history"] if entity == "history" else found[entity]
            pages.setdefault((repo, entity), []).append(found["edges"])
            cursor = info["endCursor"] if info["hasNextPage"] else None
    return pages


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_curates_what_the_listings_hold(spark, data_root, folder, tmp_path):
    tables = f"{data_root}/{folder}"
    got = {(r.repo, r.table_name): r for r in J.refresh_lake(spark, tables, lake_dir=str(tmp_path)).collect()}
    want = walked(tables)
    names = {connection: e for e, connection in API_ENTITY.items()}
    assert set(got) == {(repo, names[entity]) for repo, entity in want}
    for (repo, entity), pages in want.items():
        row, edges = got[repo, names[entity]], [e for page in pages for e in page]
        assert (row.pages, row.edges) == (len(pages), len(edges))
        assert row.rows == len({json.dumps(e, sort_keys=True) for e in edges})
        people = [e["node"] for e in edges]
        if entity == "history":
            people = {(p["author"] or {}).get("email") for p in people}
        else:
            people = {(p.get("author") or p.get("owner") or p).get("login") for p in people}
        assert row.people == len(people - {None})
    assert sorted(os.listdir(tmp_path / "curated")) == sorted(CURATE)


def exchange(n, listing, entity, cursor, body, status=200):
    return (n, listing, "a/b", entity, cursor, 1, None, status, body)


def answer(edges, cursor, more):
    return json.dumps({"data": {"repository": {"forks": {"edges": edges, "pageInfo": {"endCursor": cursor, "hasNextPage": more}}}}})


def test_an_entity_without_edges_replaces_nothing_and_cut_listings_are_named(spark, tmp_path):
    fork = {"node": {"name": "b", "owner": {"login": "ann"}}}
    rows = [
        exchange(1, 1, "forks", "", "", 502), exchange(2, 1, "forks", "", answer([fork], "x", True)), exchange(3, 1, "forks", "x", "{", 200),
        exchange(4, 2, "forks", "", answer([fork], "x", True)), exchange(5, 2, "forks", "x", answer([], None, False)),
        exchange(6, 3, "issues", "", "", 403),
    ]
    spark.createDataFrame(rows, EXCHANGES_DDL).write.parquet(str(tmp_path / "api_exchanges.parquet"))
    with pytest.raises(EmptyTableError, match="issues"):
        J.refresh_lake(spark, str(tmp_path), lake_dir=str(tmp_path / "lake"))
    assert os.listdir(tmp_path / "lake") == ["pages"]
    (run,) = (tmp_path / "lake" / "pages").iterdir()
    assert sorted((r.listing_id, r.pages) for r in spark.read.parquet(str(run / "cut_short")).collect()) == [(1, 1), (3, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dashboards_hold_the_rows_of_each_metric(spark, data_root, folder, tmp_path):
    tables = f"{data_root}/{folder}"
    all_rows = J.build_dashboards(spark, tables, lake_dir=str(tmp_path)).cache()
    repos = [r.subject for r in all_rows.filter("panel = 'activity_totals'").select("subject").distinct().orderBy("subject").collect()]
    projects = [r.subject for r in all_rows.filter("panel = 'total_downloads'").select("subject").distinct().orderBy("subject").collect()]
    columns = {
        A.activity_totals: (None, "metric", "total"), A.cumulative_stars: ("starred_at", None, "total_stars"),
        A.rolling_stars: ("timestamp", None, "rolling_stars"), A.stars_by_period: ("starred_at", None, "stars"),
        D.total_downloads: (None, None, "downloads"), D.total_versions: (None, None, "versions"),
        D.downloads_by_major: (None, "version", "downloads"), D.rolling_downloads: ("timestamp", None, "rolling_downloads"),
        D.rolling_downloads_by_version: ("timestamp", "version", "rolling_downloads"),
        D.downloads_by_dimension: ("timestamp", "value", "downloads"),
    }
    for metric, names in columns.items():
        for subject in (repos if metric.__module__ == A.__name__ else projects)[:2]:
            want = [tuple(None if n is None else r[n] for n in names) for r in metric(spark, tables, subject).collect()]
            got = all_rows.filter((all_rows.subject == subject) & (all_rows.panel == metric.__name__)).select("at", "series", "value")
            assert spark_rows(got) == rows_of(want), (metric.__name__, subject)
    all_rows.unpersist()


def test_a_stopped_refresh_goes_on_where_it_was(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    runs = [J.resume_lake_refresh(spark, tables, stop, lake_dir=str(tmp_path / str(stop))).collect() for stop in (1, 4)]
    want = {}
    for (repo, entity), pages in walked(tables).items():
        want[repo, entity] = len(pages), sum(len(p) for p in pages)
    for stop, rows in zip((1, 4), runs):
        got = {}
        for r in rows:
            pages, edges = got.get((r.repo, r.entity), (0, 0))
            got[r.repo, r.entity] = pages + r.pages_first + r.pages_second, edges + r.edges
            assert r.pages_first <= stop and (r.pages_first == stop or r.pages_second == 0)
            assert r.complete == (r.next_cursor is None) and (r.resumed_at is None) == (r.complete and r.pages_second == 0)
        assert {k: v for k, v in got.items() if v[0]} == want
    fixed = [{(r.listing_id, r.pages_first + r.pages_second, r.edges, r.next_cursor, r.complete) for r in rows} for rows in runs]
    assert fixed[0] == fixed[1] and any(r.pages_second for r in runs[0]) and any(not r.complete for r in runs[0])


def test_pages_landed_again_after_a_stop_replace_their_files(spark, data_root, tmp_path, monkeypatch):
    exchanges, landing = read_exchanges(spark, f"{data_root}/sf0.01"), str(tmp_path)
    write = J.write_version

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(J, "write_version", stop)
    with pytest.raises(KeyboardInterrupt):
        J.land_listings(spark, exchanges, landing, 2)
    monkeypatch.setattr(J, "write_version", write)
    pages = J.land_listings(spark, exchanges, landing).filter("page > 0").collect()
    files = {f.name: json.loads(f.read_text()) for f in tmp_path.glob("files/entity=*/repo=*/[!.]*")}
    assert len(list(tmp_path.glob("files/entity=*/repo=*/[!.]*"))) == len(pages)
    assert {f"listing-{p.listing_id}-page-{p.page}.json": p.edges for p in pages} == {name: len(edges) for name, edges in files.items()}


def test_a_run_stopped_between_its_tables_leaves_the_old_snapshot_whole(spark, data_root, tmp_path, monkeypatch):
    tables, lake = f"{data_root}/sf0.001", str(tmp_path)

    def stamps():
        return {e: {r.extracted_at for r in spark.read.parquet(C.curated_path(spark, e, lake)).select("extracted_at").distinct().collect()} for e in CURATE}

    C.run_curation(spark, tables, "old", lake_dir=lake)
    write, done = C.write_snapshot, []

    def stop_at_the_fourth(df, path):
        if len(done) == 3:
            raise KeyboardInterrupt
        done.append(path)
        write(df, path)

    monkeypatch.setattr(C, "write_snapshot", stop_at_the_fourth)
    with pytest.raises(KeyboardInterrupt):
        C.run_curation(spark, tables, "new", lake_dir=lake)
    assert stamps() == {e: {"old"} for e in CURATE} and not any(os.path.exists(p) for p in done)
    monkeypatch.setattr(C, "write_snapshot", write)
    C.run_curation(spark, tables, "new", lake_dir=lake)
    assert stamps() == {e: {"new"} for e in CURATE}
    C.curate_stars(spark, tables, "later", lake_dir=lake)
    assert stamps() == {e: {"later" if e == "stars" else "new"} for e in CURATE}
    restore_commit(spark, lake, 0)
    assert stamps() == {e: {"old"} for e in CURATE}


def test_download_panels_with_rows_around_the_range_and_missing_values(spark):
    # Made-up downloads: "a" has days before, in and after the range, "b" only later ones.
    rows = [
        ("2023-12-30", "a", "1.0.1", 1), ("2023-12-31", "a", None, 2), ("2024-01-01", "a", "1.0.2", 4), ("2024-01-02", "a", None, 8),
        ("2024-01-02", "a", None, 16), ("2024-01-03", "a", "1.0.1", 32), (None, "a", "1.0.1", 64), ("2024-01-03", "b", "2.0", 128),
    ]
    downloads = spark.createDataFrame(rows, "date STRING, project STRING, version STRING, count BIGINT").withColumn("date", F.col("date").cast("date"))
    panels = download_panels(downloads, "2024-01-01", "2024-01-02")
    totals, rolling, by_version = panels[0], panels[2], panels[3]
    assert sorted((r.subject, r.panel, r.value) for r in totals.collect()) == [
        ("a", "total_downloads", 28), ("a", "total_versions", 2), ("b", "total_downloads", 0), ("b", "total_versions", 0)
    ]
    assert sorted((r.subject, r["at"].day, r.value) for r in rolling.collect()) == [("a", 1, 71), ("a", 2, 95)]
    assert [(r.subject, r["at"].day, r.series, r.value) for r in by_version.collect()] == [("a", 1, "1.0", 69)]
    for panel in (rolling, by_version):
        plan = panel._jdf.queryExecution().executedPlan().toString()
        assert "<= 2024-01-02" in plan[plan.rindex("Exchange"):]
