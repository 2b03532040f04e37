"""Exact top-k search by inner product over M-trees.

An extra coordinate gives all vectors the same length, which turns the greatest
inner product into the smallest distance. Vectors are dealt to trees by the
nearest of a few pivots. A tree consists of pages; each entry stores its distance
to the page's own centre and, above the leaves, the radius that covers all below
it. A search takes the pages nearest first and passes over every entry that the
stored distances already rule out by the triangle inequality.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.llm import bytesops as B
from forgepulse.llm.tables import Scratch, read, save

#: Vectors are rounded down to this fraction of one, so scores are whole numbers and ties are exact.
GRID = 1024
#: Entries of a page, and subtrees of a page above the leaves.
PAGE, FAN = 512, 64
#: A tree's vectors at most, on average; there are at least a sixteenth of the root of all vectors trees.
TREE = 1 << 17
#: Pivots at most. They are the vectors with the smallest hashes, and all that the driver keeps of the vectors.
PIVOTS = 1024
#: Queries that one task takes through a tree, on average.
QUERIES = 250_000
#: Longer vectors could have inner products beyond 64 bits.
MAX_SQUARE = 2.0**62

PAGE_DDL = "page int, centre array<long>, vectors array<long>, to_centre array<double>, radius array<double>, child array<int>, ids array<long>, at array<long>"
QUERY_DDL = "query_id long, query_at long, vector array<long>, least long"
FOUND_DDL = "query_id long, query_at long, vec_id long, at long, score long"


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """One row per vector; shorter ones and nulls end in zeros."""
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(vectors.value_lengths(), 0).to_numpy(zero_copy_only=False))]).astype(np.int64)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), np.int64)
    out[B.owners(ends), np.arange(len(values)) - np.repeat(ends[:-1], np.diff(ends))] = values
    return out


class Space:
    """Distances between whole-number vectors that are all brought to the length ``sqrt(square)``."""

    def __init__(self, width: int, square: int):
        self.width, self.square = width, square
        #: Products are exact in floating point up to here, and much faster.
        self.kind = np.float64 if square < 1 << 52 else np.int64
        self.slack = 1e-9 * (1 + math.sqrt(square))

    def squares(self, x: np.ndarray) -> np.ndarray:
        return (x * x).sum(axis=-1).astype(np.float64)

    def between(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Distance of each row of ``x`` to each of ``y``."""
        a, b = self.squares(x), self.squares(y)
        up = np.sqrt(np.maximum(self.square - a, 0))[:, None] - np.sqrt(np.maximum(self.square - b, 0))
        return np.sqrt(np.maximum(a[:, None] + b - 2.0 * (x @ y.T), 0) + up * up)

    def from_query(self, square: float, score: np.ndarray | float) -> np.ndarray:
        """Distance of a query, whose extra coordinate is zero, to vectors with these inner products."""
        return np.sqrt(np.maximum(square + self.square - 2.0 * score, 0))


def build_pages(space: Space, vectors: np.ndarray, ids: list, at: np.ndarray, centre: np.ndarray) -> list[dict]:
    """The pages of one tree, its root first."""
    x, pages = vectors.astype(space.kind), []

    def node(rows: np.ndarray, centre: np.ndarray) -> tuple[int, float]:
        to_centre, page = space.between(x[rows], centre[None])[:, 0], {"page": len(pages), "centre": centre.astype(np.int64)}
        pages.append(page)
        if len(rows) <= PAGE:
            page |= {"vectors": vectors[rows].reshape(-1), "to_centre": to_centre, "ids": [ids[r] for r in rows], "at": at[rows]}
            return page["page"], to_centre.max(initial=0)
        fan = min(FAN, -(-2 * len(rows) // PAGE))
        routes = rows[np.linspace(0, len(rows) - 1, fan).astype(np.int64)]
        nearest = space.between(x[rows], x[routes]).argmin(axis=1)
        groups = [(rows[nearest == k], routes[k]) for k in range(fan) if (nearest == k).any()]
        if len(groups) == 1:  # Nothing tells them apart but the distance to the centre.
            rings = np.array_split(rows[np.argsort(to_centre, kind="stable")], fan)
            groups = [(ring, ring[len(ring) // 2]) for ring in rings]
        below = [node(group, x[route]) for group, route in groups]
        routes = np.array([route for _, route in groups])
        page |= {
            "vectors": vectors[routes].reshape(-1), "to_centre": space.between(x[routes], centre[None])[:, 0],
            "child": [b[0] for b in below], "radius": [b[1] for b in below],
        }
        return page["page"], to_centre.max()

    node(np.arange(len(x)), centre.astype(space.kind))
    return pages


class Tree:
    """Searches the pages of one tree, held in memory."""

    def __init__(self, space: Space, pages: list[dict]):
        self.space, self.pages = space, {}
        for p in pages:
            leaf = p["child"] is None
            self.pages[p["page"]] = (
                np.array(p["vectors"], np.int64).reshape(-1, space.width).astype(space.kind), np.array(p["to_centre"]),
                0.0 if leaf else np.array(p["radius"]), p["child"], p["ids"], p["at"] and np.array(p["at"]),
            )
            if p["page"] == 0:
                self.centre = np.array(p["centre"], np.int64).astype(space.kind)
        self.compared = 0

    def search(self, query: np.ndarray, own: int, least: int | None, k: int) -> list[tuple[int, float, int]]:
        """The ``k`` best entries but ``own`` as score, id and row; those below the score ``least`` may be missing."""
        space, query = self.space, query.astype(self.space.kind)
        square = float(space.squares(query))
        reach = math.inf if least is None else float(space.from_query(square, least)) + space.slack
        best: list[tuple] = []
        waiting = [(0.0, 0, float(space.from_query(square, self.centre @ query)))]
        while waiting:
            bound, number, from_centre = heapq.heappop(waiting)
            if bound > reach:
                break
            vectors, to_centre, radius, child, ids, at = self.pages[number]
            near = np.flatnonzero(np.abs(to_centre - from_centre) - radius <= reach)
            self.compared += len(near)
            score = vectors[near] @ query
            away = space.from_query(square, score)
            if child is not None:
                bounds = np.maximum(away - radius[near] - space.slack, 0)
                for j in np.flatnonzero(bounds <= reach):
                    heapq.heappush(waiting, (float(bounds[j]), child[near[j]], float(away[j])))
                continue
            close = np.flatnonzero((away <= reach) & (at[near] != own))
            if len(close) > k:  # Keep all that tie with the k-th.
                close = close[score[close] >= np.partition(score[close], -k)[-k]]
            rows = near[close]
            best += [(-int(s), math.inf if ids[r] is None else ids[r], int(at[r])) for s, r in zip(score[close], rows)]
            best = sorted(best)[:k]
            if len(best) == k:
                reach = min(reach, float(space.from_query(square, -best[-1][0])) + space.slack)
        return [(-s, i, a) for s, i, a in best]


class Index:
    """M-trees over all vectors, in saved tables, and the few numbers that tell which trees a query needs."""

    def __init__(self, vectors: DataFrame, k: int):
        """``vectors`` is a saved table of ``vec_id``, ``at`` (different in every row) and ``vector``; answers have up to ``k`` entries."""
        self.k, self.scratch = k, Scratch(vectors.sparkSession)
        # Of equal vectors only the k + 1 smallest ids can be an answer.
        copies = Window.partitionBy("vector").orderBy(F.col("vec_id").asc_nulls_last(), "at")
        entries = self.scratch.save(vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
        square = F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + x * x)
        n, width, longest = entries.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
        self.space = space = Space(width or 0, longest or 0)
        trees = max(1, math.ceil(math.sqrt(n) / 16), math.ceil(n / TREE))
        pivots = entries.select("vector", F.xxhash64("vector").alias("h")).distinct().orderBy("h", "vector").limit(min(PIVOTS, trees)).select("vector").toArrow()
        self.pivots = pivots = matrix(pivots["vector"].combine_chunks(), space.width)
        placed = self.scratch.save(self._nearest_pivot(entries), "vectors")
        found = placed.groupBy("pivot").agg(F.count("*"), F.max("away")).collect()
        self.parts, self.radius = np.zeros(len(pivots), np.int64), np.full(len(pivots), -1.0)
        for pivot, count, away in found:
            self.parts[pivot], self.radius[pivot] = math.ceil(count * trees / (2 * n)), away
        tree = self._tree_of(F.col("pivot"))

        def build(group: pa.Table) -> pa.Table:
            centre = pivots[group["tree"][0].as_py() % len(pivots)]
            pages = build_pages(space, matrix(group["vector"].combine_chunks(), space.width), group["vec_id"].to_pylist(), group["at"].to_numpy(), centre)
            return pa.Table.from_pylist([{"tree": group["tree"][0].as_py(), **p} for p in pages], schema)

        ddl = f"tree int, {PAGE_DDL}"
        lists = {"long": pa.int64(), "double": pa.float64(), "int": pa.int32()}
        schema = pa.schema([
            (name, pa.list_(lists[kind[6:-1]]) if kind.startswith("array") else lists[kind])
            for name, kind in (column.split() for column in ddl.split(", "))
        ])
        self.pages = self.scratch.save(placed.withColumn("tree", tree).groupBy("tree").applyInArrow(build, ddl), "search-pages")
        self.scratch.keep_only(self.pages)

    def _nearest_pivot(self, rows: DataFrame) -> DataFrame:
        space, pivots = self.space, self.pivots

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                away = space.between(matrix(batch["vector"], space.width).astype(space.kind), pivots.astype(space.kind))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(away.argmin(axis=1).astype(np.int32)), pa.array(away.min(axis=1, initial=np.inf))],
                    names=[*batch.schema.names, "pivot", "away"],
                )

        return rows.mapInArrow(place, rows.select("*", F.lit(0).alias("pivot"), F.lit(0.0).alias("away")).schema)

    def _tree_of(self, pivot, at: str = "at"):
        """One of the pivot's trees: a pivot near very many vectors has several."""
        parts = F.array(*(F.lit(max(1, int(p))) for p in self.parts)) if len(self.parts) else F.array(F.lit(1))
        return (pivot + F.lit(max(1, len(self.parts))) * F.pmod(F.xxhash64(at), F.get(parts, pivot))).cast("int")

    def _run(self, wanted: DataFrame, shares: int) -> DataFrame:
        """Takes each query through its ``tree``."""
        space, k = self.space, self.k
        share = F.pmod(F.hash("query_at"), F.lit(shares))
        pages = self.pages.select("tree", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), F.struct(*self.pages.columns[1:]).alias("page"))
        wanted = wanted.select("tree", share.alias("share"), F.struct("query_id", "query_at", "vector", "least").alias("query"))
        both = pages.unionByName(wanted, allowMissingColumns=True).repartition("tree", "share")
        both = both.sortWithinPartitions("tree", "share", F.col("page").isNull())

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            at, pages, tree = None, [], None
            for batch in batches:
                found = []
                queries = batch["query"]
                vectors = matrix(queries.field("vector"), space.width) if queries.null_count < len(queries) else None
                keys = zip(batch["tree"].to_pylist(), batch["share"].to_pylist())
                meta = zip(*(queries.field(c).to_pylist() for c in ("query_id", "query_at", "least")))
                for row, (key, (query_id, query_at, least)) in enumerate(zip(keys, meta)):
                    if key != at:
                        at, pages, tree = key, [], None
                    if query_at is None:
                        pages.append(batch["page"][row].as_py())
                        continue
                    if tree is None:
                        tree, pages = Tree(space, pages), []
                    found += [(query_id, query_at, None if i == math.inf else i, a, s) for s, i, a in tree.search(vectors[row], query_at, least, k)]
                columns = zip(*found) if found else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "query_at", "vec_id", "at", "score"])

        return both.mapInArrow(search, FOUND_DDL)

    def search(self, queries: DataFrame) -> DataFrame:
        """The best entries for each of ``queries`` (rows like those of the index), its own row left out.

        Each query first searches the tree around its nearest pivot. Its k-th
        score there rules out most far trees before the query is sent to the rest.
        """
        space, pivots, parts, radius, k = self.space, self.pivots, np.maximum(self.parts, 1), self.radius, self.k
        shares = max(1, math.ceil(queries.count() / QUERIES))
        queries = queries.select(F.col("vec_id").alias("query_id"), F.col("at").alias("query_at"), "vector")
        home = self._nearest_pivot(queries).select("*", self._tree_of(F.col("pivot"), "query_at").alias("tree"), F.lit(None).cast("long").alias("least"))
        first = self.scratch.save(self._run(home, shares), "found")
        kth = first.groupBy("query_at").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))
        rest = home.drop("least", "pivot", "away").join(kth, "query_at", "left").select("query_id", "query_at", "vector", "least", "tree")

        def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = matrix(batch["vector"], space.width).astype(space.kind)
                squares, scores = space.squares(vectors), vectors @ pivots.T.astype(space.kind)
                trees = []
                for square, score, least, own in zip(squares, scores, batch["least"].to_pylist(), batch["tree"].to_pylist()):
                    reach = math.inf if least is None else space.from_query(square, least) + space.slack
                    near = np.flatnonzero((space.from_query(square, score) - radius <= reach) & (radius >= 0))
                    trees.append([int(t) for p in near for t in range(p, p + parts[p] * len(pivots), len(pivots)) if t != own])
                yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(trees, pa.list_(pa.int32()))], names=[*batch.schema.names[:4], "trees"])

        more = rest.mapInArrow(others, f"{QUERY_DDL}, trees array<int>").withColumn("tree", F.explode("trees"))
        best = Window.partitionBy("query_at").orderBy(F.col("score").desc(), F.col("vec_id").asc_nulls_last(), "at")
        found = first.unionByName(self._run(more, shares)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        return found.select("query_id", "rank", "vec_id", "score")


def on_grid(vectors: DataFrame, column: str, grid: int = GRID) -> DataFrame:
    """``vec_id`` and ``vector`` in whole steps of ``1 / grid``, without vectors that are null or hold null or non-finite entries."""
    fine = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    vectors = vectors.where(F.col(column).isNotNull() & fine)
    return vectors.select("vec_id", F.transform(column, lambda x: F.floor(x.cast("double") * grid)).alias("vector"))


def top_k(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """The ``k`` greatest inner products of each row for which ``is_query`` holds with all other rows.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers). Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Ties go to the smaller
    ``vec_id``, rows without one come last. Rows that repeat an id are separate
    queries and candidates. A shorter vector counts as ending in zeros, an empty
    one scores 0 with every other. Vectors longer than ``2**31`` take no part, as
    their scores might not fit 64 bits. With fewer than ``k`` other rows, all are
    returned; with none, nothing.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    rows = vectors.where(F.forall("vector", lambda x: x.isNotNull())).where(square <= MAX_SQUARE)
    rows = save(rows.select("vec_id", "vector", F.monotonically_increasing_id().alias("at")), "vectors")
    return Index(rows, k).search(rows.where(is_query))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth embedding the ten others with the greatest inner products."""
    return top_k(on_grid(read(spark, tables_dir, "embeddings"), "embedding"), F.col("vec_id") % 100 == 0)
