"""Groups documents whose sets of word n-grams are similar by Jaccard, over any number of documents.

1. One pass turns every text into its set of shingles and keeps only a digest
   of the set and a few dozen min-hash keys. Equal sets are one from here on.
2. Sets that share a key meet in the group of the smallest set with that key.
3. Each group's texts are fetched once and joined exactly with a signature
   tree. Large groups are dealt into blocks; each block also gets the group's
   first set. What is not linked to it by then is compared with every block.
4. Links join into components.

Every comparison is exact. Two sets at the threshold miss each other only if
they share none of the keys; the number of keys is set so that this happens to
fewer than one pair in ``1 / MISS``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm import bytesops as B
from forgepulse.llm.components import connected_components
from forgepulse.llm.signature_tree import Sets, linked
from forgepulse.llm.tables import join_slim, read, save

#: Min-hashes that make up one key, and the share of pairs at the threshold that may share no key.
ROWS, MISS = 3, 1e-9
#: A task joins sets of about this many shingles in all (a set counts ``SET_WEIGHT`` more).
GROUP_WEIGHT, SET_WEIGHT = 4_000_000, 1000

_FACTORS = np.random.default_rng(77).integers(1, 2**63, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, and where each text's start.

    Words end at ASCII white space, with A-Z in lower case. A text of fewer
    than ``size`` words is one shingle; one without words has none.
    """
    data, starts = B.flat(texts)
    data = B.LOWER[data]
    first, end, of_doc = B.words(data, starts, B.NOT_SPACE)
    hashes = np.concatenate([B.SpanHasher(data)(first, end), np.zeros(size, np.uint64)])
    n = np.diff(of_doc)
    count = np.where(n == 0, 0, np.maximum(n - size + 1, 1))
    doc = np.repeat(np.arange(len(n)), count)
    at = of_doc[:-1][doc] + np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    length = np.minimum(n, size)[doc]
    shingle = length.astype(np.uint64)
    for k in range(size):
        shingle = shingle + np.where(k < length, hashes[at + k] * _FACTORS[k], np.uint64(0))
    shingle = B.mix(shingle)
    order = np.argsort(shingle)
    order = order[np.argsort(doc[order].astype(np.uint16 if len(n) < 1 << 16 else np.int64), kind="stable")]
    shingle, doc = shingle[order], doc[order]
    new = np.ones(len(doc), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (doc[1:] != doc[:-1])
    return shingle[new], np.searchsorted(doc[new], np.arange(len(n) + 1))


def _set_ids(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One number for each set that isn't empty."""
    return np.add.reduceat(B.mix(tokens ^ _FACTORS[0]), starts[:-1][np.diff(starts) > 0]).view(np.int64) if len(tokens) else np.zeros(0, np.int64)


def keys_needed(percent: int) -> int:
    """How many keys leave fewer than ``MISS`` of the pairs at the threshold without a common one."""
    common = (percent / 100) ** ROWS
    return 1 if common >= 1 else math.ceil(math.log(MISS) / math.log(1 - common))


def _sketch(docs: DataFrame, size: int, percent: int) -> DataFrame:
    n_keys = keys_needed(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in B.slices(batch, "text"):
                tokens, starts = shingle_sets(part["text"], size)
                full = np.diff(starts) > 0
                keys = np.zeros((int(full.sum()), n_keys), np.uint64)
                for k in range(n_keys * ROWS if len(tokens) else 0):
                    least = np.minimum.reduceat(tokens * _FACTORS[k + 8], starts[:-1][full])
                    keys[:, k // ROWS] = B.mix(keys[:, k // ROWS] + least + np.uint64(k))
                ids = np.zeros(len(full), np.int64)
                ids[full] = _set_ids(tokens, starts)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["at"], pa.array(np.diff(starts)), pa.array(ids, mask=~full),
                     B.list_array(keys.view(np.int64).ravel(), np.concatenate([[0], np.cumsum(full) * n_keys]))],
                    names=["doc_id", "at", "n_shingles", "set_id", "keys"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sketch, f"doc_id {kind}, at long, n_shingles long, set_id long, keys array<long>")


def _tree_join(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within each ``task`` of rows (task, set_id, text), as a star around one set of each linked group."""

    def links(tokens: list[np.ndarray], ids: list[int]) -> pa.RecordBatch:
        starts = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int64)
        sets = Sets(np.array(ids, np.int64), np.concatenate(tokens), starts)
        to = linked(sets, percent)
        own = np.flatnonzero(to != np.arange(len(to)))
        return pa.RecordBatch.from_arrays([pa.array(sets.ids[own]), pa.array(sets.ids[to[own]])], names=["a", "b"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, tokens, ids = None, [], []
        for batch in batches:
            for part in B.slices(batch, "text"):
                found, starts = shingle_sets(part["text"], size)
                own = np.zeros(part.num_rows, np.int64)
                own[np.diff(starts) > 0] = _set_ids(found, starts)
                for k, (t, i) in enumerate(zip(part["task"].to_pylist(), part["set_id"].to_pylist())):
                    if t != task:
                        if len(ids) > 1:
                            yield links(tokens, ids)
                        task, tokens, ids = t, [], []
                    if own[k] == i and (not ids or ids[-1] != i):
                        tokens.append(found[starts[k] : starts[k + 1]].copy())
                        ids.append(i)
        if len(ids) > 1:
            yield links(tokens, ids)

    return texts.repartition("task").sortWithinPartitions("task", "set_id").mapInArrow(join, "a long, b long")


def _links(docs: DataFrame, placed: DataFrame, size: int, percent: int) -> DataFrame:
    """Fetches the texts of sets placed in tasks (at, set_id, task) and joins each task's sets."""
    wanted = save(placed.groupBy("at", "set_id").agg(F.collect_set("task").alias("tasks")), "wanted")
    texts = join_slim(docs.select("at", "text"), wanted, "at", weight=F.size("tasks")).select(F.explode("tasks").alias("task"), "set_id", "text")
    return save(_tree_join(texts, size, percent), "links")


def _grouped(docs: DataFrame, size: int, percent: int, group_weight: int) -> DataFrame:
    """``doc_id``, ``at`` (digest of id and text), ``n_shingles``, ``component`` (null without words) and its smallest id."""
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("at"))
    rows = save(_sketch(docs, size, percent), "shingle-sets")
    sets = save(
        rows.where("set_id is not null").groupBy("set_id")
        .agg(F.min("doc_id").alias("first_id"), F.min("at").alias("at"), F.max("n_shingles").alias("n"), F.max("keys").alias("keys")),
        "distinct-sets",
    )
    keys = sets.select("set_id", "at", "n", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("set_id").alias("hub"), F.count("*").alias("sets")).where("sets > 1").drop("sets")
    members = save(keys.join(hubs, "key").select("hub", "set_id", "at", "n").distinct(), "members")
    blocks = F.ceil(F.sum(F.col("n") + SET_WEIGHT) / group_weight)
    members = members.join(members.groupBy("hub").agg(blocks.alias("blocks")), "hub").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = members.where("set_id <> hub").select("at", "set_id", "hub", "block").unionAll(
        members.where("set_id = hub").select("at", "set_id", "hub", every_block)
    )
    links = _links(docs, placed.select("at", "set_id", F.xxhash64("hub", "block").alias("task")), size, percent)
    components = connected_components(links)

    # In a group of several blocks, sets that the first set isn't linked with may still link across blocks.
    split = members.where("blocks > 1")
    if not split.isEmpty():
        of = lambda node: components.select(F.col("node").alias(node), F.col("component").alias(f"{node}_component"))
        split = split.join(of("set_id"), "set_id", "left").join(of("hub"), "hub", "left")
        split = save(split.withColumn("loose", F.coalesce("set_id_component", "set_id") != F.coalesce("hub_component", "hub")), "split-groups")
        parts = split.where("loose").groupBy("hub").agg(blocks.alias("parts"))
        split = split.join(parts, "hub").withColumn("part", F.pmod(F.xxhash64("set_id", F.lit(1)), "parts"))
        every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
        placed = split.where("loose").select("at", "set_id", "hub", "part", every_block.alias("block")).unionAll(
            split.select("at", "set_id", "hub", every_part.alias("part"), "block")
        )
        more = _links(docs, placed.select("at", "set_id", F.xxhash64("hub", "block", "part").alias("task")), size, percent)
        components = connected_components(links.unionAll(more))

    named = sets.select("set_id", "first_id").join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = save(named.join(smallest, "component").select("set_id", "component", "component_id"), "components")
    return rows.join(named, "set_id", "left").select("doc_id", "at", "n_shingles", "component", "component_id")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, group_weight: int = GROUP_WEIGHT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``, any others).

    ``component_id`` is the smallest ``doc_id`` that links lead to, itself
    included. A row without words or text links with nothing and keeps its own
    id. Repeated rows are equal sets, so they link; a null id stands only where
    no linked row has an id. An empty table gives an empty result.
    """
    component_id = F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return _grouped(docs, size, percent, group_weight).select("doc_id", "n_shingles", component_id.alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80, group_weight: int = GROUP_WEIGHT) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    A row without an id stays only where no row of its group has one. Of rows
    that repeat the id and text that stay, one is kept. Rows without words all stay.
    """
    groups = _grouped(docs, size, percent, group_weight).where("component is not null")
    rows = save(groups.groupBy("component", "doc_id", "at").agg(F.count("*").alias("rows")), "copies")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "at")
    # Joined by row and not by group, so a large group spreads over all tasks.
    first = rows.groupBy("component").agg(F.min(order)["at"].alias("at")).select("at", F.lit(True).alias("first"))
    decided = save(rows.join(first, "at", "left").select("at", "rows", F.col("first").isNotNull().alias("stays")), "decided")
    docs = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("at"))
    kept = join_slim(docs, decided.where("not stays").select("at"), "at", "left_anti")
    repeated = decided.where("stays and rows > 1").select("at")
    if not repeated.isEmpty():
        once = join_slim(kept, repeated, "at", "left_semi").dropDuplicates(["at"])
        kept = join_slim(kept, repeated, "at", "left_anti").unionByName(once)
    return kept.select("row.*")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(read(spark, tables_dir, "documents"), size=3, percent=90)
