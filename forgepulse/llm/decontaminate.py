"""Finds passages of evaluation sets in training documents with suffix arrays.

Every task cuts its documents into shards, sorts the shard's word suffixes and
binary-searches all test passages there. Documents never move between
machines: only the test passages do, in blocks of bounded size.

A passage is ``window`` consecutive words of a test item, or a whole item that
is shorter. Words are runs of digits, letters and non-ASCII characters, with
A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm import bytesops as B
from forgepulse.llm.tables import Scratch, read

WINDOW = 13
#: Test items are sent to the documents in blocks of about this many bytes of text.
BLOCK_BYTES = 16 << 20
#: A document is contaminated from this share of hit words.
MIN_HIT_SHARE = 0.05


class Passages:
    """The distinct passages of one block of test items, ready to be searched for."""

    def __init__(self, items: pa.Table, window: int):
        self.names = items["item"].combine_chunks()
        data, starts = B.flat(items["text"].combine_chunks())
        data = B.LOWER[data]
        first, end, of_item = B.words(data, starts, B.ALPHANUMERIC)
        hashes = B.SpanHasher(data)(first, end)
        self.vocabulary = np.unique(hashes)
        self.window = window
        self.bits = int(len(self.vocabulary) + 1).bit_length()
        self.per_key = 63 // self.bits
        ids = np.searchsorted(self.vocabulary, hashes) + 1
        n = np.diff(of_item)
        count = np.where(n == 0, 0, np.maximum(n - window + 1, 1))
        item = np.repeat(np.arange(len(n)), count)
        at = of_item[:-1][item] + np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
        length = np.minimum(n[item], window)
        rows = np.zeros((len(at), window + 1), np.int64)
        for k in range(window):
            inside = k < length
            rows[inside, k] = ids[at[inside] + k]
        rows[:, window] = length
        distinct, which = np.unique(rows, axis=0, return_inverse=True) if len(rows) else (rows, np.zeros(0, np.int64))
        self.length = distinct[:, window]
        self.low = self._pack(distinct[:, :window])
        top = np.where(np.arange(window) < self.length[:, None], distinct[:, :window], (1 << self.bits) - 1)
        self.high = self._pack(top)
        pairs = np.unique(np.stack([which.reshape(-1), item], axis=1), axis=0) if len(item) else np.zeros((0, 2), np.int64)
        self.item = pairs[:, 1]
        self.items_from = np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1))

    def _pack(self, rows: np.ndarray) -> np.ndarray:
        """Word numbers, several to an integer, in an order that compares like the words in turn."""
        keys = []
        for k in range(0, self.window, self.per_key):
            key = np.zeros(len(rows), np.int64)
            for j in range(k, k + self.per_key):
                key = key << self.bits | (rows[:, j] if j < rows.shape[1] else 0)
            keys.append(key)
        return np.stack(keys)

    def suffix_array(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the shard's suffixes in order, and their packed first words.

        Suffixes that start with a word of no test item cannot match and stay out.
        """
        at = np.flatnonzero(ids)
        padded = np.concatenate([ids, np.zeros(self.window + self.per_key, np.int64)])
        keys = []
        for k in range(0, self.window, self.per_key):
            key = np.zeros(len(at), np.int64)
            for j in range(k, k + self.per_key):
                key = key << self.bits | (padded[at + j] if j < self.window else 0)
            keys.append(key)
        order = np.argsort(keys[0], kind="stable")
        # Sort on by the next words wherever the words so far are equal.
        for depth in range(1, len(keys)):
            so_far = np.stack(keys[:depth])[:, order]
            same = (so_far[:, 1:] == so_far[:, :-1]).all(axis=0)
            tied = np.flatnonzero(np.concatenate([same, [False]]) | np.concatenate([[False], same]))
            if not len(tied):
                break
            group = np.cumsum(~np.concatenate([[False], same]))[tied]
            order[tied] = order[tied][np.lexsort((keys[depth][order[tied]], group))]
        return at[order], np.stack(keys)[:, order]

    @staticmethod
    def _rank(suffixes: np.ndarray, probes: np.ndarray, with_equal: bool) -> np.ndarray:
        """Binary search: how many suffixes come before each probe (``with_equal``: or equal it)."""
        low, high = np.zeros(probes.shape[1], np.int64), np.full(probes.shape[1], suffixes.shape[1])
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            before, equal = np.zeros(len(open_), bool), np.ones(len(open_), bool)
            for suffix, probe in zip(suffixes, probes):
                s, p = suffix[middle], probe[open_]
                before |= equal & (s < p)
                equal &= s == p
            if with_equal:
                before |= equal
            low[open_[before]] = middle[before] + 1
            high[open_[~before]] = middle[~before]
        return low

    def search(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where passages occur in the shard: positions in ``ids``, and the passage at each."""
        at, keys = self.suffix_array(ids)
        near = np.flatnonzero(np.searchsorted(keys[0], self.low[0]) < np.searchsorted(keys[0], self.high[0], "right"))
        start = self._rank(keys, self.low[:, near], False)
        count = self._rank(keys, self.high[:, near], True) - start
        passage = np.repeat(near, count)
        place = np.repeat(start, count) + np.arange(len(passage)) - np.repeat(np.cumsum(count) - count, count)
        return at[place], passage


def _runs(covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate([[0], covered.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _search_batch(batch: pa.RecordBatch, passages: Passages) -> pa.RecordBatch:
    data, starts = B.flat(batch["text"])
    data = B.LOWER[data]
    first, end, of_doc = B.words(data, starts, B.ALPHANUMERIC)
    n, docs = np.diff(of_doc), batch.num_rows
    hashes = B.SpanHasher(data)(first, end)
    # Each document's words, then a zero: no match runs on into the next document.
    base = of_doc[:-1] + np.arange(docs)
    ids = np.zeros(len(first) + docs, np.int64)
    if len(passages.vocabulary):
        found = np.minimum(np.searchsorted(passages.vocabulary, hashes), len(passages.vocabulary) - 1)
        ids[np.arange(len(first)) + B.owners(of_doc)] = np.where(passages.vocabulary[found] == hashes, found + 1, 0)
    at, passage = passages.search(ids)
    change = np.zeros(len(ids) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + passages.length[passage], -1)
    covered = np.cumsum(change)[:-1] > 0
    for k, row in enumerate(zip(batch["hit_starts"].to_pylist(), batch["hit_ends"].to_pylist())):
        for a, b in zip(*row):  # found in earlier blocks of test items
            covered[base[k] + a : base[k] + b] = True
    from_, to = _runs(covered)
    doc = np.searchsorted(base, from_, "right") - 1
    runs = np.searchsorted(doc, np.arange(docs + 1))
    each = np.diff(passages.items_from)[passage]
    item = passages.item[np.repeat(passages.items_from[passage], each) + np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)]
    pairs = np.unique(np.stack([np.repeat(np.searchsorted(base, at, "right") - 1, each), item], axis=1), axis=0)
    items = batch["items"].to_pylist()
    for k in np.unique(pairs[:, 0]):
        new = passages.names.take(pa.array(pairs[pairs[:, 0] == k, 1])).to_pylist()
        items[k] = sorted({*items[k], *(x for x in new if x is not None)})
    return pa.RecordBatch.from_arrays(
        [batch["row"], batch["text"], pa.array(n), B.list_array(from_ - base[doc], runs), B.list_array(to - base[doc], runs), pa.array(items, pa.list_(pa.string()))],
        names=["row", "text", "n_words", "hit_starts", "hit_ends", "items"],
    )


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document with the test passages found in it.

    ``docs`` needs a column ``text``, ``items`` the columns ``item_id`` and
    ``text``; further columns of any name are allowed. Returns ``row`` (the
    document's columns as a struct), ``n_words``, ``hit_starts`` and
    ``hit_ends`` (word positions of the longest verbatim matches, touching ones
    joined) and ``items`` (ids of the items found, as sorted text). A null or
    empty text has no words and no hits, a repeated row is judged like any
    other, an item without an id counts for hits but is not named, and without
    items nothing is hit.
    """
    source = items.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    found = docs.select(
        F.struct("*").alias("row"), "text", F.lit(0).cast("long").alias("n_words"),
        *(F.array().cast(t).alias(c) for c, t in (("hit_starts", "array<long>"), ("hit_ends", "array<long>"), ("items", "array<string>"))),
    )
    scratch, columns = Scratch(docs.sparkSession), found.columns
    for k in range(blocks):
        if k:  # Saving the hits so far lets go of the block before, here and in the tasks.
            saved = scratch.save(found.drop("text"), "benchmark-hits")
            scratch.keep_only(saved)
            found = saved.withColumn("text", F.col("row.text")).select(columns)
        block = source.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toArrow()
        passages = Passages(block, window)

        def search(batches: Iterator[pa.RecordBatch], passages: Passages = passages) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in B.slices(batch, "text"):
                    yield _search_batch(part, passages)

        found = found.mapInArrow(search, found.schema)
    return found.drop("text")


def _n_hit():
    return F.aggregate(F.zip_with("hit_starts", "hit_ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda s, x: s + x)


def _contaminated(min_share: float):
    return (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(min_share) * F.col("n_words"))


def remove_contaminated(docs: DataFrame, items: DataFrame, min_share: float = MIN_HIT_SHARE) -> DataFrame:
    """The documents of which less than ``min_share`` of the words lie in test passages."""
    found = find_passages(docs, items).withColumn("n_hit", _n_hit())
    return found.where(~_contaminated(min_share)).select("row.*")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats the benchmark, and which items."""
    found = find_passages(read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "benchmark"))
    return found.withColumn("n_hit", _n_hit()).select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), _contaminated(MIN_HIT_SHARE).alias("contaminated"),
        "hit_starts", "hit_ends",
    )
