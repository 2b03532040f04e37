"""Vector search, whitening and periodic runs against plain brute-force versions on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgepulse.llm import periods, vector_search, warc, whitening

VECTORS = "vec_id long, vector array<long>, at string, row int"


def vectors(width=6, n=900):
    """Made-up vectors: two dense clusters, copies, ties, repeated ids, and null, short, empty and long ones."""
    rng = np.random.default_rng(3)
    spread = rng.integers(-900, 900, (n, width))
    spread[: n // 3] = spread[0] + rng.integers(-2, 3, (n // 3, width))
    spread[n // 3 : n // 2] = spread[n // 3]
    rows = [(k, v.tolist()) for k, v in enumerate(spread)]
    rows += [(None, [5] * width), (100, [900] * width), (100, [900] * width), (10_000, [7]), (10_100, []), (10_001, [90_000] * width)]
    return [(*r, "extra", 1) for r in rows], [(20_000, None, "extra", 1), (20_100, [None] * width, "extra", 1)]


@pytest.fixture
def small_trees(monkeypatch):
    """Pages and trees so small that every level of the index is used."""
    for name, value in {"PAGE": 16, "FAN": 4, "TREE": 150, "QUERIES": 10}.items():
        monkeypatch.setattr(vector_search, name, value)


@pytest.mark.parametrize("k", [1, 10])
def test_top_k_equals_brute_force(spark, small_trees, k):
    rows, left_out = vectors()
    got = vector_search.top_k(spark.createDataFrame(rows + left_out, VECTORS).repartition(3), F.col("vec_id") % 100 == 0, k).collect()
    wide = [np.array(r[1] + [0] * (6 - len(r[1]))) for r in rows]
    expected = []
    for a, row in enumerate(rows):
        if row[0] is not None and row[0] % 100 == 0:
            scores = sorted((-int(wide[a] @ wide[b]), r[0] is None, r[0] or 0) for b, r in enumerate(rows) if a != b)
            expected += [(row[0], rank, None if none else i, -s) for rank, (s, none, i) in enumerate(scores[:k], 1)]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_search_passes_over_most_of_a_clustered_tree():
    rng = np.random.default_rng(5)
    centres = rng.integers(-5000, 5000, (200, 8))
    x = np.concatenate([c + rng.integers(-9, 10, (100, 8)) for c in centres])
    x = np.round(x / np.linalg.norm(x, axis=1)[:, None] * 5000).astype(np.int64)
    space = vector_search.Space(8, int((x * x).sum(axis=1).max()))
    pages = vector_search.build_pages(space, x, list(range(len(x))), np.arange(len(x)), x[0])
    tree = vector_search.Tree(space, [{"child": None, "radius": None, "ids": None, "at": None} | p | ({"at": p["at"].tolist()} if "at" in p else {}) for p in pages])
    best = tree.search(x[77], 77, None, 5)
    assert [b[0] for b in best] == sorted((x @ x[77])[np.arange(len(x)) != 77].tolist(), reverse=True)[:5]
    assert tree.compared < len(x) / 5


def test_search_in_small_tables(spark):
    def found(rows):
        return vector_search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 100 == 0).collect()

    assert found([]) == [] and found([(100, [1, 2])]) == []
    assert sorted(map(tuple, found([(0, [1, 2]), (5, [3, 4]), (100, [2**30]), (200, [2**40])]))) == [
        (0, 1, 100, 2**30), (0, 2, 5, 11), (100, 1, 5, 3 * 2**30), (100, 2, 0, 2**30)]


def test_embeddings_go_to_a_grid_unless_they_hold_odd_numbers(spark):
    rows = [(1, [0.5, -0.3]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("-inf")]), (6, [])]
    got = vector_search.on_grid(spark.createDataFrame(rows, "vec_id long, e array<float>"), "e", 10).collect()
    assert [(r.vec_id, r.vector) for r in got] == [(1, [5, -4]), (6, [])]


def test_whitening_equals_an_eigen_decomposition(spark):
    rng = np.random.default_rng(9)
    x = np.round(rng.standard_normal((700, 9)) @ rng.standard_normal((9, 9)) * 40).astype(np.int64) + 1_000_000
    x[:, 4] = 1_000_000
    rows = [(k, v.tolist(), "extra", 1) for k, v in enumerate([*x, x[0], x[0]])] + [(-1, None, "extra", 1), (-2, [None] * 9, "extra", 1)]
    got = {r.row.vec_id: r for r in whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(40), 9).collect()}
    assert len(got) == 702 and got[700].whitened == got[0].whitened
    distinct = np.unique(x, axis=0)
    n, sums, mean = len(distinct), distinct.sum(axis=0), distinct.mean(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    expected = (x - mean) @ directions[:, :8] / np.sqrt(values[:8])
    white = np.array([got[k].whitened[:8] for k in range(700)], float)
    signs = np.sign((white * expected).sum(axis=0))
    assert np.abs(white - expected * signs).max() < 1e-6
    assert all(r.whitened[8] is None and r.n == n and r.identity_error < 1e-9 for r in got.values())
    assert np.allclose(got[5].explained, values / values.sum(), atol=1e-12)
    assert [got[k].deviation for k in range(50)] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[k], sums)) for k in range(50)]


@pytest.mark.parametrize("rows, components", [([], 0), ([[]], 0), ([[3, 4]], 2), ([[3], [5, 5]], 2)])
def test_whitening_of_few_rows(spark, rows, components):
    got = whitening.whiten(spark.createDataFrame([(k, v) for k, v in enumerate(rows)], "vec_id long, vector array<long>")).collect()
    assert [len(r.whitened) for r in got] == [components] * (len(rows) if components else 0)


@pytest.mark.parametrize("shape", ["graded", "multiple", "rotated", "few rows", "zero"])
def test_principal_directions_of_hard_matrices(shape):
    rng = np.random.default_rng(2)
    q, turn = np.linalg.qr(rng.standard_normal((80, 24)))[0], np.linalg.qr(rng.standard_normal((24, 24)))[0]
    m = {"graded": rng.standard_normal((80, 24)) * np.logspace(0, -9, 24), "multiple": q * np.repeat([5, 3, 2], 8),
         "rotated": (q * np.repeat([5, 3, 2], 8)) @ turn, "few rows": rng.standard_normal((5, 24)), "zero": np.zeros((80, 24))}[shape]
    r = np.linalg.qr(m, mode="r")
    values, z = whitening.principal_directions(np.concatenate([r, np.zeros((24 - len(r), 24))]), 16)
    exact = np.concatenate([np.linalg.svd(m)[1] ** 2, np.zeros(24)])[:16]
    assert np.abs(values - exact).max() <= 1e-12 * exact[0] and np.abs(z.T @ z - np.eye(16)).max() < 1e-9
    assert np.abs(m.T @ (m @ z) - z * values).max() <= 1e-9 * exact[0]


def brute_force_runs(words, min_words, min_rounds):
    found = {}
    for period in range(1, len(words) // min_rounds + 1):
        k = 0
        while k + period < len(words):
            start = k
            while k + period < len(words) and words[k] == words[k + period]:
                k += 1
            if k + period - start >= max(min_words, min_rounds * period):
                found.setdefault((start, k + period - start), period)
            k += 1
    return sorted((*run, period) for run, period in found.items())


def repeating_texts():
    """Made-up texts with rounds inside rounds, runs that overlap and touch, and null, empty, blank and very long ones."""
    rng = random.Random(8)
    word = lambda kinds: rng.choice(["a", "é", "b.", "日本", "cc"]) + str(rng.randrange(kinds))
    texts = [None, "", " \n\t ", "a", "a " * 23, " a" * 24, "x y " * 30, "a b " * 20_000]
    for _ in range(60):
        words = []
        while len(words) < rng.choice([20, 100, 500]):
            piece = [word(rng.choice([1, 40])) for _ in range(rng.randrange(1, 30))]
            words += (piece * rng.randrange(1, 12))[: rng.randrange(1, 200)]
        texts.append(rng.choice([" ", "\n ", "\x0b"]).join(words))
    return texts


@pytest.mark.parametrize("min_words, min_rounds, hits", [(24, 3, 1 << 20), (4, 2, 100)])
def test_runs_equal_brute_force(min_words, min_rounds, hits, monkeypatch):
    monkeypatch.setattr(periods, "HITS", hits)
    texts = [(t or "").split()[:2000] for t in repeating_texts()]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    words = np.array([int.from_bytes(hashlib.md5(w.encode()).digest()[:8]) for t in texts for w in t], np.uint64)
    expected = [(s + starts[k], s + starts[k] + n, p) for k, t in enumerate(texts) for s, n, p in brute_force_runs(t, min_words, min_rounds)]
    assert list(map(tuple, periods.runs_of(words, starts, min_words, min_rounds).tolist())) == expected


def test_documents_lose_repeated_rounds(spark):
    texts = repeating_texts()
    docs = spark.createDataFrame([(k, t, "extra", 5) for k, t in enumerate(texts)], "doc_id long, text string, row string, runs int")
    got = {r.doc_id: r for r in periods.run_digests(periods.find_runs(docs)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        runs = [(0, 40_000, 2)] if len(words) == 40_000 else brute_force_runs(words, 24, 3)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert tuple(got[k]) == (
            k, len(runs), *best, runs and 1000 * best[1] // best[2] or None,
            digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)), digest(kept), len(words),
        )
    assert periods.find_runs(docs.limit(0)).collect() == []


def test_archives_of_many_pages_are_the_same_every_time(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 200_000)
    # Made-up pages: many distinct ones, copies, and thousands without an id.
    pages = spark.range(50_000).selectExpr(
        "CASE WHEN id % 10 = 0 THEN NULL ELSE id END AS page_id", "concat('http://a/', id) AS url", "repeat(concat('page ', id % 20000, ' '), 1 + id % 3) AS html")
    content = []
    for name, parts in (("a", 3), ("b", 11)):
        manifest = warc.write_archives(pages.repartition(parts), str(tmp_path / name), 100_000)
        assert manifest.agg(F.sum("records")).first()[0] == 50_000 and manifest.select("part").distinct().count() > 3
        content.append({p.name: p.read_bytes() for p in (tmp_path / name).glob("*.warc.gz")})
    assert content[0] == content[1]
