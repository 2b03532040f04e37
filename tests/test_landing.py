import json
from datetime import datetime

import pytest

from forgepulse.jobs import landing as J
from forgepulse.operators.quality import EmptyTableError, require_rows
from forgepulse.plans import snapshots as S
from forgepulse.schemas import raw_schema
from forgepulse.sources import api, forge_api
from forgepulse.sources.tables import read_raw
from tests.compare import assert_same, duckdb_over, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_land_api_pages_matches_duckdb(spark, data_root, folder, tmp_path):
    tables = f"{data_root}/{folder}"
    assert_same(J.land_api_pages(spark, tables, raw_zone=str(tmp_path)), duckdb_over(tables), api.LAND_API_PAGES_SQL)
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert quarantine.filter("status = 200 AND reason = 'status'").count() == 0


@pytest.mark.parametrize("job,sql", [(J.upsert_issue_snapshot, S.UPSERT_ISSUE_SNAPSHOT_SQL), (J.upsert_pull_snapshot, S.UPSERT_PULL_SNAPSHOT_SQL)])
def test_upserts_match_duckdb_and_are_idempotent(spark, data_root, job, sql, tmp_path):
    tables = f"{data_root}/odd"
    con = duckdb_over(tables)
    assert_same(job(spark, tables, snapshot_dir=str(tmp_path)), con, sql)
    assert_same(job(spark, tables, snapshot_dir=str(tmp_path)), con, sql)


def test_merge_any_batches_any_order(spark, data_root):
    raw = read_raw(spark, f"{data_root}/odd", "issues")
    versions = S.issue_versions(raw)
    whole = spark_rows(S.latest(versions, S.ISSUE_COLUMNS))
    a, b, c = versions.randomSplit([0.3, 0.3, 0.4], seed=7)
    state = None
    for part in (c, a, b, a):
        state = S.merge(state, part, S.ISSUE_COLUMNS)
    assert spark_rows(state) == whole


def test_cached_curated_tables_are_views(spark, data_root, tmp_path):
    from forgepulse.jobs import curation as C
    from forgepulse.sources.lake import cache_tables

    tables = f"{data_root}/sf0.001"
    stars = C.curate_stars(spark, tables, lake_dir=str(tmp_path))
    cached = cache_tables(spark, {"gh_stars": C.curated_path(spark, "stars", str(tmp_path))}, {"gh_stars": stars.schema})
    assert spark.sql("SELECT count(*) AS n FROM gh_stars").collect()[0].n == stars.count()
    cached["gh_stars"].unpersist()


@pytest.mark.parametrize("body", ["{'data': {}}", '{"data": {"repository": {"forks": {"edges": []}}}} and more'])
def test_text_that_is_not_json_is_quarantined(spark, body):
    # Made-up response bodies.
    row = spark.createDataFrame([(1, "a/b", "forks", 1, None, 200, body)], "response_id long, repo string, entity string, page int, fetched_at timestamp, status int, body string")
    assert not api.parse_responses(row).first().usable


def test_half_written_snapshot_version_is_ignored(spark, data_root, tmp_path):
    versions = S.issue_versions(read_raw(spark, f"{data_root}/odd", "issues"))
    halves = [versions.where(f"pmod(hash(repo, number), 2) = {k}") for k in (0, 1)]
    J._upsert(spark, halves[0], S.ISSUE_COLUMNS, S.ISSUE_DDL, str(tmp_path))
    halves[1].limit(3).write.parquet(str(tmp_path / "version=1"))
    (tmp_path / "version=1" / "_SUCCESS").unlink()
    merged = J._upsert(spark, halves[1], S.ISSUE_COLUMNS, S.ISSUE_DDL, str(tmp_path))
    assert spark_rows(merged) == spark_rows(S.latest(versions, S.ISSUE_COLUMNS))


def test_paging_retries_unusable_pages_and_raises_when_they_last(monkeypatch):
    # Made-up pages: an error status and a rate-limit body come before each usable one.
    page = lambda more: (200, '{"data": {"repository": {"forks": {"edges": [], "pageInfo": {"endCursor": "c", "hasNextPage": %s}}}}}' % more)
    bad = [(502, ""), (200, '{"errors": []}')]
    answers = [*bad, page("true"), *bad, page("false")]
    monkeypatch.setattr(forge_api.time, "sleep", lambda s: None)
    monkeypatch.setattr(forge_api.HttpTransport, "fetch", lambda self, repo, entity, cursor: next(responses))
    reader = forge_api.ForgeApiReader({"repos": "a/b", "entities": "forks"})
    responses = iter(answers)
    assert len(list(reader.read(reader.partitions()[0]))) == 6
    responses = iter([page("true"), *bad, *bad])
    with pytest.raises(RuntimeError, match="a/b forks.*'c'"):
        list(reader.read(reader.partitions()[0]))


def test_paging_fetches_all_comments_of_an_issue(monkeypatch):
    # Made-up issues: one with 250 comments, one with a single comment, one without any.
    def comments(n, start=0):
        end = min(n, start + 100)
        edges = [{"node": {"body": f"comment {k}", "author": None}} for k in range(start, end)]
        return {"edges": edges, "pageInfo": {"endCursor": str(end), "hasNextPage": end < n}}

    sizes = {"i1": 250, "i2": 1, "i3": 0}
    issues = {"edges": [{"node": {"id": i, "comments": comments(n)}} for i, n in sizes.items()], "pageInfo": {"endCursor": "c", "hasNextPage": False}}
    failures = [(502, "")]
    answer = lambda self, issue, cursor: failures.pop() if failures else (200, json.dumps({"data": {"node": {"comments": comments(sizes[issue], int(cursor))}}}))
    monkeypatch.setattr(forge_api.time, "sleep", lambda s: None)
    monkeypatch.setattr(forge_api.HttpTransport, "fetch", lambda self, repo, entity, cursor: (200, json.dumps({"data": {"repository": {"issues": issues}}})))
    monkeypatch.setattr(forge_api.HttpTransport, "fetch_comments", answer, raising=False)
    reader = forge_api.ForgeApiReader({"repos": "a/b", "entities": "issues"})
    failed, page = reader.read(reader.partitions()[0])
    assert (failed[2], failed[4], page[2], page[4]) == (1, 502, 2, 200)
    found = [e["node"]["comments"]["edges"] for e in json.loads(page[5])["data"]["repository"]["issues"]["edges"]]
    assert [[c["node"]["body"] for c in edges] for edges in found] == [[f"comment {k}" for k in range(n)] for n in sizes.values()]


def test_finding_a_row_does_not_open_every_file(spark):
    spark.sparkContext.setJobGroup("first-row", "")
    try:
        require_rows(spark.range(200, numPartitions=50), "numbers")
        tracker = spark.sparkContext.statusTracker()
        stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("first-row") for s in tracker.getJobInfo(job).stageIds]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sum(s.numTasks for s in stages if s) == 1
    with pytest.raises(EmptyTableError, match="numbers"):
        require_rows(spark.range(0), "numbers")
