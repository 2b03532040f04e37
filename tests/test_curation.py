import datetime as dt
import os

import pytest

from forgepulse.jobs import curation as J
from forgepulse.operators.dedupe import row_hashes
from forgepulse.operators.quality import EmptyTableError
from forgepulse.plans import curate as P
from forgepulse.schemas import raw_schema
from forgepulse.sources.tables import MalformedTableError, check_raw_schema, read_raw
from tests.compare import duckdb_over, rows_of

# Per entity: DuckDB expression of the curated order time, tie columns and total column.
ORDER_SQL = {
    "commits": ("node.committedDate", ["node.id"], "total_commits", "committed_date", ["id"]),
    "issues": ("node.createdAt", ["node.id"], "total_issues", "created_at", ["id"]),
    "pulls": ("node.createdAt", ["node.id"], "total_pulls", "created_at", ["id"]),
    "forks": ("node.createdAt", ["node.owner.login", "node.name"], "total_forks", "created_at", ["login", "name"]),
    "stars": ("starredAt", ["node.id"], "total_stars", "starred_at", ["id"]),
    "watchers": ("node.updatedAt", ["node.id"], "total_t", "updated_at", ["id"]),
}
RAW = {"commits": "raw_commits", "issues": "raw_issues", "pulls": "raw_pulls", "forks": "raw_forks",
       "stars": "raw_stars", "watchers": "raw_watchers"}


def _tie_groups(rows):
    """(repo, time, ties...) -> sorted numbers: tied rows may take their numbers in any order."""
    out = {}
    for key, n in rows:
        out.setdefault(key, []).append(n)
    return {k: sorted(v) for k, v in out.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("entity", list(ORDER_SQL))
def test_running_numbers_match_duckdb(spark, data_root, folder, entity, tmp_path):
    tables = f"{data_root}/{folder}"
    order, ties, total, col, tie_cols = ORDER_SQL[entity]
    edge = "starredAt, node" if entity == "stars" else "node"
    sql = f"""
      SELECT repo, timezone('UTC', {order}) AS t, {', '.join(ties)},
             row_number() OVER (PARTITION BY repo ORDER BY {order} ASC NULLS FIRST,
                                {', '.join(x + ' ASC NULLS FIRST' for x in ties)}) AS n
      FROM (SELECT DISTINCT repo, {edge} FROM {RAW[entity]})"""
    want = _tie_groups((tuple(rows_of([r[:-1]])[0]), r[-1]) for r in duckdb_over(tables).execute(sql).fetchall())
    got_df = getattr(J, "curate_" + entity)(spark, tables, lake_dir=str(tmp_path))
    got = _tie_groups((tuple(rows_of([(r["repo"], r[col], *[r[c] for c in tie_cols])])[0]), r[total]) for r in got_df.collect())
    assert got == want


@pytest.mark.parametrize("entity,flag", [("issues", "is_first_issue"), ("pulls", "is_first_pull")])
def test_one_first_flag_per_author(spark, data_root, entity, flag, tmp_path):
    tables = f"{data_root}/odd"
    df = getattr(J, "curate_" + entity)(spark, tables, lake_dir=str(tmp_path)).collect()
    groups = {}
    for r in df:
        groups.setdefault((r.repo, r.login), []).append(r)
    for rows in groups.values():
        flagged = [r for r in rows if r[flag]]
        assert len(flagged) == 1
        times = [r.created_at for r in rows if r.created_at is not None]
        if times:
            assert flagged[0].created_at == min(times)
            ids = [r.id for r in rows if r.created_at == min(times) and r.id is not None]
            if ids:
                assert flagged[0].id == min(ids)


def test_pull_example(spark):
    # Made-up pull requests; days of January 2024.
    def t(day):
        return None if day is None else dt.datetime(2024, 1, day)

    pulls = [(1, "ann", 1, 2, 2), (2, "bob", 2, 3, None), (3, "ann", 2, None, None), (4, None, 4, None, None), (5, None, 5, 6, 6)]
    rows = [("a/b", 1, t(1), (f"pr {n}", n, str(n), "u", (None,), t(c), t(c), t(cl), t(m), (login,)))
            for n, login, c, cl, m in pulls]
    raw = spark.createDataFrame(rows, raw_schema("pulls"))
    got = P.curate_pulls(raw, "s").orderBy("number").collect()
    assert [r.total_pulls for r in got] == [1, 2, 3, 4, 5]
    assert [r.is_first_pull for r in got] == [True, True, False, True, False]
    assert [r.state for r in got] == ["merged", "closed", "open", "open", "merged"]


def test_dedupe_keeps_edits(spark):
    node = ("title", 1, "I_1", "u", (None,), "OPEN", None, False, "b", (None,), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), None, ("ann",))
    edited = ("new title",) + node[1:]
    rows = [("a/b", 1, dt.datetime(2024, 1, 3), node), ("a/b", 2, dt.datetime(2024, 1, 4), node), ("a/b", 1, dt.datetime(2024, 2, 1), edited)]
    raw = spark.createDataFrame(rows, raw_schema("issues"))
    got = P.curate_issues(raw, "s").collect()
    assert len(got) == 2
    assert sum(r.is_first_issue for r in got) == 1
    assert sorted(r.total_issues for r in got) == [1, 2]


def test_company_filled_only_when_null(spark):
    rows = [("a/b", 1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, h), (str(h), "u", None, None, c, None, None))
            for h, c in [(1, None), (2, ""), (3, " Acme ")]]
    got = P.curate_stars(spark.createDataFrame(rows, raw_schema("stars")), "s").orderBy("starred_at").collect()
    assert [r.company for r in got] == ["Unknown", "", " Acme "]


def test_validate_names_empty_tables(spark, data_root, tmp_path):
    tables = str(tmp_path / "tables")
    src = f"{data_root}/sf0.001"
    for entity, name in RAW.items():
        df = spark.read.parquet(f"{src}/{name}.parquet")
        (df.limit(0) if entity == "forks" else df).write.parquet(f"{tables}/{name}.parquet")
    with pytest.raises(EmptyTableError) as err:
        J.validate_raw_tables(spark, tables)
    assert err.value.empty == ["forks"]
    lake = str(tmp_path / "lake")
    with pytest.raises(EmptyTableError):
        J.run_curation(spark, tables, lake_dir=lake)
    assert not os.path.exists(f"{lake}/curated")


def test_rerun_leaves_one_snapshot(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    lake = str(tmp_path / "lake")
    J.run_curation(spark, tables, "old", lake_dir=lake)
    # A stray folder left by a stopped run.
    os.makedirs(f"{lake}/curated/stars/extracted_at=partial")
    report = {r.table_name: r for r in J.resume_curation(spark, tables, "new", lake_dir=lake).collect()}
    counts = {r.table_name: r.rows for r in J.run_curation(spark, tables, "new", lake_dir=lake).collect() if r.stage == "transform"}
    for name, r in report.items():
        assert (r.stamps, r.extracted_at, r.rows) == (1, "new", counts[name])


def test_duplicate_report_matches_duckdb(spark, data_root):
    tables = f"{data_root}/odd"
    con = duckdb_over(tables)
    got = {r.table_name: (r.raw_rows, r.payloads, r.repeated, r.distinct_ids) for r in J.duplicate_edges_report(spark, tables).collect()}
    for entity, name in RAW.items():
        edge = "starredAt, node" if entity == "stars" else "node"
        ids = "node.owner.login, node.name" if entity == "forks" else "node.id"
        raw_rows = con.execute(f"SELECT count(*) FROM {name}").fetchone()[0]
        payloads = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT repo, {edge} FROM {name})").fetchone()[0]
        distinct_ids = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT repo, {ids} FROM {name})").fetchone()[0]
        assert got[entity] == (raw_rows, payloads, raw_rows - payloads, distinct_ids)


@pytest.mark.parametrize("entity", ["issues", "pulls", "stars"])
def test_input_partitioning_does_not_change_results(spark, data_root, entity):
    from forgepulse.sources.tables import read_raw

    raw = read_raw(spark, f"{data_root}/odd", entity)
    curate = P.CURATE[entity]
    total = ORDER_SQL[entity][2]
    one = curate(raw.repartition(1), "s")
    many = curate(raw.repartition(13, "page"), "s")
    assert rows_of(one.drop(total).collect()) == rows_of(many.drop(total).collect())
    _, _, _, col, ties = ORDER_SQL[entity]

    def groups(df):
        return _tie_groups((tuple(rows_of([(r["repo"], r[col], *[r[c] for c in ties])])[0]), r[total]) for r in df.collect())

    assert groups(one) == groups(many)


@pytest.mark.parametrize("entity", list(ORDER_SQL))
def test_curation_plans_never_use_one_partition(spark, data_root, entity):
    from forgepulse.sources.tables import read_raw

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = P.CURATE[entity](read_raw(spark, f"{data_root}/sf0.01", entity), "s")
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_tied_edits_get_the_same_numbers_however_the_input_is_split(spark):
    t = dt.datetime(2024, 2, 1, 9)
    # Made-up stargazers: user u1's profile landed in four edited versions, all starred at the
    # same time, plus one earlier and one later star.
    rows = [("a/b", t, ("u1", "u1", f"name {k}", None, None, None, None)) for k in range(4)]
    rows += [("a/b", t - dt.timedelta(hours=1), ("u0", "u0", None, None, None, None, None)),
             ("a/b", t + dt.timedelta(hours=1), ("u2", "u2", None, None, None, None, None))]
    raw = spark.createDataFrame([(r, 1, t, s, n) for r, s, n in rows], raw_schema("stars"))

    def numbers(df):
        return sorted((r.name or "", r.total_stars) for r in P.curate_stars(df, "s").collect())

    first = numbers(raw.repartition(1))
    assert [n for _, n in sorted(first, key=lambda x: x[1])] == [1, 2, 3, 4, 5, 6]
    for parts in (3, 7):
        assert numbers(raw.repartition(parts)) == first


def test_one_timestamp_holding_most_rows_is_numbered_across_many_tasks(spark):
    from pyspark.sql import functions as F

    from forgepulse.operators.windows import running_number

    t = dt.datetime(2026, 12, 1)
    # Made-up rows: one repository's 5,000 rows share a single timestamp (like a placeholder
    # update time), plus a few rows before and after it.
    rows = [("a/b", t, f"u{k:05d}") for k in range(5000)]
    rows += [("a/b", t - dt.timedelta(days=1), "early"), ("a/b", None, "no-time"), ("a/b", t + dt.timedelta(days=1), "late")]
    df = spark.createDataFrame(rows, "repo STRING, ts TIMESTAMP, id STRING").repartition(5)
    ranged = df.repartitionByRange(8, F.asc_nulls_first("repo"), F.asc_nulls_first("ts"), F.asc_nulls_first("id"))
    sizes = [r[0] for r in ranged.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert len(sizes) > 4 and max(sizes) < 2500
    got = {r.id: r.n for r in running_number(df, ["repo"], "ts", ["id"], "n").collect()}
    assert got["no-time"] == 1 and got["early"] == 2 and got["late"] == 5003
    assert [got[f"u{k:05d}"] for k in range(5000)] == list(range(3, 5003))


def test_rows_that_differ_only_in_nulls_have_their_own_identity(spark):
    rows = spark.sql("SELECT array() AS a, 1 AS b, CAST(NULL AS INT) AS c UNION ALL SELECT NULL, 1, NULL UNION ALL SELECT NULL, NULL, 1")
    assert rows.select(*row_hashes("a", "b", "c")).distinct().count() == 3


def test_malformed_tables_are_named(spark, tmp_path):
    spark.sql("SELECT 'a/b' AS repo, 1 AS page, now() AS fetched_at, 'text' AS node").write.parquet(str(tmp_path / "raw_forks.parquet"))
    spark.sql("SELECT 'a/b' AS repo, 1 AS page, now() AS fetched_at").write.parquet(str(tmp_path / "raw_watchers.parquet"))
    with pytest.raises(MalformedTableError, match="raw_forks: node is string"):
        check_raw_schema(spark, str(tmp_path), "forks")
    with pytest.raises(MalformedTableError, match="raw_watchers: node is missing"):
        check_raw_schema(spark, str(tmp_path), "watchers")


def test_long_bodies_are_shuffled_once(spark, data_root, monkeypatch):
    raw, saved = read_raw(spark, f"{data_root}/odd", "stars"), []
    save = type(raw).checkpoint
    monkeypatch.setattr(type(raw), "checkpoint", lambda df, *args, **kw: saved.append(df.columns) or save(df, *args, **kw))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = P.curate_stars(raw)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert saved and not any("bio" in columns for columns in saved)
    edges = plan[plan.index("SortMergeJoin [_h1"):plan.index("FileScan")]
    assert edges.count("Exchange") == 1


def test_edges_are_read_once_to_count_and_number_them(spark, data_root, tmp_path, monkeypatch):
    counted, count = [], J.count_tables

    def counting(tables):
        counted.append("".join(df._jdf.queryExecution().executedPlan().toString() for df in tables.values()))
        return count(tables)

    monkeypatch.setattr(J, "count_tables", counting)
    report = J.run_curation(spark, f"{data_root}/odd", lake_dir=str(tmp_path)).where("stage = 'extract'").collect()
    assert "FileScan" not in counted[0]
    assert {r.table_name: r.rows for r in report} == {e: read_raw(spark, f"{data_root}/odd", e).count() for e in RAW}


def test_first_flags_with_repeated_edges_and_missing_authors_or_repositories(spark):
    # Made-up pull requests, each landed twice.
    pulls = [("a/b", "1", "ann", 2), ("a/b", "2", "ann", 1), ("a/b", "3", None, 1), ("a/b", "4", None, None), ("c/d", "5", "ann", 3), (None, "6", "ann", 1)]
    rows = []
    for repo, n, login, day in pulls:
        t = None if day is None else dt.datetime(2024, 1, day)
        rows += [(repo, page, dt.datetime(2024, 2, page), ("pr", 1, n, "u", None, t, None, None, None, (login,))) for page in (1, 2)]
    raw = spark.createDataFrame(rows, raw_schema("pulls"))
    for keys in (None, P.edge_keys(raw, "pulls")):
        got = {r.id: (r.is_first_pull, r.total_pulls) for r in P.curate_pulls(raw, "s", keys).collect()}
        assert got == {"1": (False, 4), "2": (True, 2), "3": (True, 3), "4": (False, 1), "5": (True, 1), "6": (False, 1)}
