"""Scores texts for toxicity with two Kneser-Ney language models, one of toxic and one of ordinary texts.

Both models spell a word from its start to its end, a few bytes at a time, and give
each step a probability after the beginning so far. So they know whole insults as well
as stems with many endings. What a model has seen too rarely to trust is
discounted, and the mass goes to a distribution that both models share: how many
different words continue that way in any text. A rare expression is thus
about as likely in either model, and only frequent differences count.

The models are a saved table with a row per beginning, so they grow with the
labelled texts. Tasks hold the most frequent beginnings; texts get the others
that occur in them by a join.

A text's features are its log-likelihood ratio per word, over the whole text
and over its most toxic stretches. A logistic curve turns them into a score.
It is fitted on labelled texts that the models have not counted; after that the
models count these as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm import bytesops as B
from forgepulse.llm.tables import Scratch, join_slim, read, save

#: Bytes from the start of a word at which the models take a step; all words share the first, empty beginning.
STEPS = np.array([0, 1, 2, 3, 4, 5, 6, 8])
#: Bytes of each further step, up to the end of the word.
LATER_STEP = 4
#: Where a script has no spaces, a word starts at every character and has this many.
UNSPACED_CHARACTERS = 4
#: What is taken off every count and left to the shared distribution.
DISCOUNT = 2.0
#: Every task holds at most about this many of the models' beginnings (16 bytes each); the others are joined.
HELD_BEGINNINGS = 1_000_000
#: Lengths in words of the stretches that are judged besides the whole text.
STRETCHES = (1, 3, 12)
#: At most about this many labelled texts fit the logistic curve.
CURVE_ROWS = 20_000


def fold(doc_id: Column) -> Column:
    """0 to 4, by a checksum of the id. Labels of fold 0 are never read."""
    return F.crc32(doc_id.cast("string")) % 5


def _ranges(sizes: np.ndarray) -> np.ndarray:
    """0 to size - 1 for each size, in a row."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each character of a script without spaces between words."""
    at = np.flatnonzero(data[:-1] >= 0xE0)
    a, b = data[at], data[at + 1]
    thai_lao = (a == 0xE0) & (b >= 0xB8) & (b <= 0xBB)
    burmese_khmer = (a == 0xE1) & np.isin(b, [0x80, 0x81, 0x82, 0x9E, 0x9F])
    chinese_japanese = ((a >= 0xE3) & (a <= 0xE9)) | ((a == 0xF0) & (b >= 0xA0) & (b <= 0xB3))
    at = at[thai_lao | burmese_khmer | chinese_japanese]
    return at, at + np.where(data[at] == 0xF0, 4, 3)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes in lower case, each word's first byte and end, and where each text's words start."""
    data, starts = B.flat(texts)
    data = B.LOWER[data]
    first, end, of_doc = B.words(data, starts, B.ALPHANUMERIC)
    character, after = _unspaced(data)
    if not len(character):
        return data, first, end, of_doc
    run_end = end[np.searchsorted(first, character, "right") - 1]
    parts = np.union1d(first, np.concatenate([character, after[after < run_end]]))
    run = np.searchsorted(first, parts, "right") - 1
    last = np.searchsorted(parts, end[run]) - 1
    part_end = np.minimum(np.append(parts[1:], len(data)), end[run])
    reach = np.where(np.isin(parts, character), UNSPACED_CHARACTERS - 1, 0)
    return data, parts, part_end[np.minimum(np.arange(len(parts)) + reach, last)], np.searchsorted(parts, starts)


def _distinct(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of one word of each kind, and the kind of every word."""
    _, one, kind = np.unique(B.SpanHasher(data)(first, end), return_index=True, return_inverse=True)
    return one, kind


def _beginnings(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word's beginning after every step, and where each word's steps start.

    The last step of a word that is over tells it from longer words.
    """
    size = end - first
    steps = np.searchsorted(STEPS, size, "right") + np.maximum(size - STEPS[-1], 0) // LATER_STEP
    all_steps = steps + 1
    k = _ranges(all_steps)
    over = k == np.repeat(steps, all_steps)
    from_ = np.repeat(first, all_steps)
    later = np.maximum(k - len(STEPS) + 1, 0) * LATER_STEP
    to = from_ + np.where(over, np.repeat(size, all_steps), STEPS[np.minimum(k, len(STEPS) - 1)] + later)
    keys = B.mix(B.SpanHasher(data)(from_, to) + np.where(over, np.uint64(1), np.uint64(2)))
    return keys.view(np.int64), np.concatenate([[0], np.cumsum(all_steps)])


def _count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in either class, over all rows of ``texts`` (``text``, ``toxic``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in B.slices(batch, "text"):
                data, first, end, of_doc = _words(part["text"])
                one, kind = _distinct(data, first, end)
                toxic = np.repeat(part["toxic"].to_numpy(zero_copy_only=False).astype(bool), np.diff(of_doc))
                size = (end - first)[one]
                letters = data[np.repeat(first[one], size) + _ranges(size)]
                offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "word": pa.Array.from_buffers(pa.binary(), len(one), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]),
                    "ordinary": np.bincount(kind[~toxic], minlength=len(one)), "toxic": np.bincount(kind[toxic], minlength=len(one)),
                })

    counted = texts.select("text", "toxic").mapInArrow(count, "word binary, ordinary long, toxic long")
    return counted.groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def _count_beginnings(words: DataFrame) -> DataFrame:
    """Each beginning of ``words`` with the one before it (``parent``), its counts, and how many words have it."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in B.slices(batch, "word"):
                data, starts = B.flat(part["word"])
                keys, of_word = _beginnings(data, starts[:-1], starts[1:])
                parent = np.concatenate([[0], keys[:-1]])
                parent[of_word[:-1]] = 0
                counts = {c: np.repeat(part[c].to_numpy(), np.diff(of_word)) for c in ("ordinary", "toxic")}
                yield pa.RecordBatch.from_pydict({"key": keys, "parent": parent, **counts})

    spelt = words.mapInArrow(spell, "key long, parent long, ordinary long, toxic long")
    return spelt.groupBy("key", "parent").agg(
        F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("words")
    )


def train(texts: DataFrame) -> DataFrame:
    """The models as a saved table, from all rows of ``texts``.

    For each beginning (``key``), ``known`` is the log of the toxic over the
    ordinary probability of the step to it, ``new`` that of a step from it that
    no row has, and ``seen`` how often it occurred. Beginnings that the discount
    takes away in both classes have no row, as their steps are new ones then.
    """
    scratch, classes = Scratch(texts.sparkSession), ("ordinary", "toxic")
    steps = scratch.save(_count_beginnings(_count_words(texts)), "toxicity-counts")
    after = steps.groupBy("parent").agg(
        F.sum("words").alias("all_words"), *(F.sum(c).alias(f"all_{c}") for c in classes),
        *(F.sum(F.least(F.col(c), F.lit(DISCOUNT))).alias(f"left_{c}") for c in classes),
    )
    backoff = {c: F.when(F.col(f"all_{c}") > 0, F.col(f"left_{c}") / F.col(f"all_{c}")).otherwise(1.0) for c in classes}
    after = after.select("parent", "all_words", *(f"all_{c}" for c in classes), *(b.alias(f"backoff_{c}") for c, b in backoff.items()))
    likely = {
        c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"all_{c}"), F.lit(1))
        + F.col(f"backoff_{c}") * F.col("words") / F.col("all_words") for c in classes
    }
    new = after.select(F.col("parent").alias("key"), F.log(F.col("backoff_toxic") / F.col("backoff_ordinary")).alias("new"))
    known = steps.where(F.greatest(*classes) > DISCOUNT).join(after, "parent").select(
        "key", F.log(likely["toxic"] / likely["ordinary"]).cast("float").alias("known"), (F.col("ordinary") + F.col("toxic")).alias("seen")
    )
    models = save(known.join(new, "key", "left").select("key", "known", F.coalesce("new", F.lit(0.0)).cast("float").alias("new"), "seen"), "toxicity-models")
    scratch.drop(steps)
    return models


class Beginnings:
    """Rows of the models' table, in order of their keys."""

    def __init__(self, key: np.ndarray, known: np.ndarray, new: np.ndarray):
        self.key, one = np.unique(key, return_index=True)
        self.known, self.new = known[one], new[one]

    @classmethod
    def of(cls, table: pa.Table | pa.StructArray) -> Beginnings:
        columns = (table.field(c) if isinstance(table, pa.StructArray) else table[c] for c in ("key", "known", "new"))
        return cls(*(c.to_numpy(zero_copy_only=False) if isinstance(c, pa.Array) else c.to_numpy() for c in columns))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key is, and whether it is there at all."""
        if not len(self.key):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.key, keys), len(self.key) - 1)
        return at, self.key[at] == keys


def _ratios(keys: np.ndarray, of_word: np.ndarray, tables: list[Beginnings]) -> np.ndarray:
    """The log-likelihood ratio of each word: its known steps and the first new one."""
    known, new, there = np.zeros(len(keys)), np.zeros(len(keys)), np.zeros(len(keys), bool)
    for table in tables:
        at, found = table.find(keys)
        known[found], new[found] = table.known[at[found]], table.new[at[found]]
        there |= found
    first_new = np.flatnonzero(~there[1:] & there[:-1]) + 1
    first_new = first_new[~np.isin(first_new, of_word)]
    known[first_new] = new[first_new - 1]
    total = np.concatenate([[0], np.cumsum(known)])
    return total[of_word[1:]] - total[of_word[:-1]]


def _features(texts: pa.Array, tables: list[Beginnings]) -> np.ndarray:
    data, first, end, of_doc = _words(texts)
    one, kind = _distinct(data, first, end)
    total = np.concatenate([[0], np.cumsum(_ratios(*_beginnings(data, first[one], end[one]), tables)[kind])])
    out = np.zeros((len(texts), len(STRETCHES) + 2))
    for k, (a, b) in enumerate(zip(of_doc[:-1], of_doc[1:])):
        if b > a:
            whole = (total[b] - total[a]) / (b - a)
            out[k] = whole, *((total[a + n : b + 1] - total[a : b + 1 - n]).max() / n if b - a >= n else whole for n in STRETCHES), np.log(b - a)
    return out


def _rarer(docs: DataFrame, rest: DataFrame, held: Beginnings) -> DataFrame:
    """For each text hash ``at``, the rows of ``rest`` that its text needs, as a saved table."""

    def missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in B.slices(batch, "text"):
                data, first, end, of_doc = _words(part["text"])
                one, kind = _distinct(data, first, end)
                keys, of_word = _beginnings(data, first[one], end[one])
                lacks = np.add.reduceat(~held.find(keys)[1], of_word[:-1], dtype=np.int64) if len(one) else np.zeros(0, np.int64)
                # What a word lacks are its last steps, as no beginning is rarer than a longer one.
                n = lacks[kind]
                key = keys[np.repeat(of_word[1:][kind] - n, n) + _ranges(n)]
                at = np.repeat(part["at"].to_numpy()[B.owners(of_doc)], n)
                yield pa.RecordBatch.from_pydict({"at": at, "key": key})

    wanted = docs.select("at", "text").where("text is not null").mapInArrow(missing, "at long, key long").distinct()
    return save(wanted.join(rest, "key").groupBy("at").agg(F.collect_list(F.struct("key", "known", "new")).alias("rarer")), "toxicity-rarer")


class Curve:
    """Logistic regression on standardised features."""

    def __init__(self, features: np.ndarray, toxic: np.ndarray):
        self.mean, self.spread = (features.mean(axis=0), features.std(axis=0) + 1e-6) if len(features) else (0.0, 1.0)
        width = features.shape[1] + 1
        x, self.weights = self._inputs(features), np.zeros(width)
        for _ in range(50 if len(features) else 0):  # Newton's method with a slight pull to zero
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(width), x.T @ (toxic - p) - self.weights)
            self.weights = self.weights + step
            if np.abs(step).max() < 1e-6:
                break

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(features)), (features - self.mean) / self.spread])

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._inputs(features) @ self.weights, -30, 30)))


def _with_features(docs: DataFrame, models: DataFrame, curve: Curve | None, held_beginnings: int) -> DataFrame:
    rows = models.count()
    least = 0
    if rows > held_beginnings:
        least = models.agg(F.percentile_approx("seen", 1 - held_beginnings / rows)).first()[0]
    held = Beginnings.of(models.where(F.col("seen") > least).select("key", "known", "new").toArrow())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in B.slices(batch, "text"):
                tables = [held, Beginnings.of(part["rarer"].flatten())] if least else [held]
                found = _features(part["text"], tables)
                out = B.list_array(found.ravel(), np.arange(len(found) + 1) * found.shape[1]) if curve is None else pa.array(curve(found))
                yield pa.RecordBatch.from_arrays([part["row"], out], names=["row", "score"])

    kept = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), "text")
    result = kept.select("row", F.lit(None).cast("array<double>" if curve is None else "double").alias("score"))
    if least:
        kept = kept.withColumn("at", F.xxhash64("text"))
        kept = kept.join(_rarer(kept, models.where(F.col("seen") <= least), held), "at", "left")
    return kept.mapInArrow(run, result.schema)


def score(docs: DataFrame, labels: DataFrame, held_beginnings: int = HELD_BEGINNINGS) -> DataFrame:
    """``row`` (the columns of ``docs`` but ``text``) and ``score`` for every row.

    ``labels`` (``doc_id``, ``toxic``) teach the models, but for fold 0. Rows
    without a label or id teach nothing; a document labelled twice counts as
    toxic if either label says so. A null or empty text gets the score of a text
    that says nothing either way. Without any usable label every score is 0.5.
    """
    labels = labels.where((fold(F.col("doc_id")) != 0) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels, may_fit = save(labels, "toxicity-labels"), fold(F.col("doc_id")) == 1
    share = CURVE_ROWS / max(1, labels.where(may_fit).count())
    labels = save(labels.withColumn("fits", may_fit & (F.rand(11) < share)), "curve-labels")
    labelled = join_slim(docs.select("doc_id", "text"), labels, "doc_id")
    fit = _with_features(labelled.where("fits").select("toxic", "text"), train(labelled.where("not fits")), None, held_beginnings)
    fit = fit.select("row.toxic", "score").toArrow()
    features = np.array(fit["score"].to_pylist(), np.float64).reshape(-1, len(STRETCHES) + 2)
    curve = Curve(features, fit["toxic"].to_numpy().astype(np.float64))
    return _with_features(docs, train(labelled), curve, held_beginnings)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, from 0 to 1."""
    scored = score(read(spark, tables_dir, "documents").select("doc_id", "text"), read(spark, tables_dir, "labels"))
    return scored.select("row.doc_id", (fold(F.col("row.doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
