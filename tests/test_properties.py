"""Randomised properties of curation: numbering, ordering and idempotent dedupe."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from forgepulse.plans import curate as P
from forgepulse.schemas import raw_schema
from tests.compare import rows_of

BASE = dt.datetime(2024, 1, 1)

# Made-up stargazer edges: few repositories, users, times and names, so that
# repeats, ties on (time, id), NULL times and edited profiles all occur.
edge = st.tuples(
    st.sampled_from(["a/x", "b/y"]),
    st.one_of(st.none(), st.integers(0, 3).map(lambda h: BASE + dt.timedelta(hours=h))),
    st.sampled_from(["u1", "u2", "u3", None]),
    st.sampled_from(["n1", "n2", None]),
)


def _raw(spark, edges):
    rows = [(repo, 1, BASE, t, (uid, uid, name, None, None, None, None)) for repo, t, uid, name in edges]
    return spark.createDataFrame(rows, raw_schema("stars"))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(edge, min_size=1, max_size=25))
def test_numbers_run_one_to_n_in_time_order_and_dedupe_is_idempotent(spark, edges):
    raw = _raw(spark, edges)
    got = P.curate_stars(raw, "s").collect()
    by_repo = {}
    for r in got:
        by_repo.setdefault(r.repo, []).append(r)
    for rows in by_repo.values():
        ordered = sorted(rows, key=lambda r: r.total_stars)
        assert [r.total_stars for r in ordered] == list(range(1, len(rows) + 1))
        keys = [(r.starred_at is not None, r.starred_at or BASE, r.id is not None, r.id or "") for r in ordered]
        assert keys == sorted(keys)
    assert len(got) == len({(repo, t, uid, name) for repo, t, uid, name in edges})
    twice = P.curate_stars(raw.unionByName(raw), "s").collect()
    assert rows_of(twice) == rows_of(got)


def _newer_first(a: str, b: str) -> int:
    """Brute-force comparison of two version strings: negative when ``a`` ranks first."""

    def part_cmp(x: str, y: str) -> int:
        xn = x != "" and all("0" <= c <= "9" for c in x)
        yn = y != "" and all("0" <= c <= "9" for c in y)
        if xn and yn:
            return (int(x) > int(y)) - (int(x) < int(y))
        if xn != yn:
            return 1 if xn else -1
        return (x > y) - (x < y)

    pa, pb = a.split("."), b.split(".")
    for x, y in zip(pa, pb):
        c = part_cmp(x, y)
        if c:
            return -c
    if len(pa) != len(pb):
        return -1 if len(pa) > len(pb) else 1
    return (a > b) - (a < b)


# Made-up version strings: digits with leading zeros, empty parts, letters and a non-ASCII digit.
version = st.text(alphabet="0123456789.vrc٣", min_size=1, max_size=8)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(version, min_size=1, max_size=30, unique=True))
def test_rank_versions_matches_a_brute_force_ordering(spark, versions):
    import functools

    from forgepulse.plans.downloads import rank_versions

    rows = [(BASE.date(), "pkg", v, None, None, None, 1) for v in versions]
    df = spark.createDataFrame(
        rows, "date DATE, project STRING, version STRING, country_code STRING, installer STRING, type STRING, count BIGINT"
    )
    got = [r.version for r in rank_versions(df, "pkg").orderBy("position").collect()]
    assert got == sorted(versions, key=functools.cmp_to_key(_newer_first))
