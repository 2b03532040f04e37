"""Finds passages that repeat themselves over and over, word for word, and cuts them down to one round.

A run is a stretch of words that equals itself moved on by its period. For every
possible period, texts are probed on a grid so wide that no run slips through;
each hit is extended to both sides by the longest common extension of two places.
That extension compares a few words until both places are in a difference cover,
whose suffixes are sorted, and then reads the rest from a range-minimum table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm import bytesops as B

#: A run is at least this many words long, and at least this many times its period.
MIN_WORDS, MIN_ROUNDS = 24, 3

COVER = 16
#: Any two places are both in the cover after the same number of steps, fewer than COVER.
IN_COVER = np.array([0, 1, 2, 5, 8])
_SAMPLED = np.isin(np.arange(COVER), IN_COVER)
_SLOT = np.cumsum(_SAMPLED) - 1
_BOTH = np.array([[[_SAMPLED[(a + s) % COVER] and _SAMPLED[(b + s) % COVER] for s in range(COVER)] for b in range(COVER)] for a in range(COVER)])
_STEPS = _BOTH.argmax(axis=2)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Grid hits that are extended at once, which bounds a task's memory.
HITS = 1 << 20

RUNS = "array<struct<start:long,length:long,period:long>>"


def _windows(words: np.ndarray, at: np.ndarray | slice, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` words from each place on."""
    out = np.zeros(len(words) - size + 1 if isinstance(at, slice) else len(at), np.uint64)
    for k in range(size):
        out = out * _FACTOR + (words[k : len(words) - size + 1 + k] if isinstance(at, slice) else words[at + k])
    return B.mix(out)


class Extensions:
    """How many words two places of ``words`` have in common from there on."""

    def __init__(self, words: np.ndarray):
        # Different words at the end make all suffixes different.
        self.words = np.concatenate([words, np.arange(1, 2 * COVER + 1 + -len(words) % COVER, dtype=np.uint64)])
        self.rank = None

    def _sort_cover(self) -> None:
        """Sorts the suffixes that start in the cover, as strings of blocks of COVER words, by prefix doubling."""
        width = len(IN_COVER)
        at = (np.arange(0, len(self.words) - COVER, COVER)[:, None] + IN_COVER).reshape(-1)
        names = np.unique(_windows(self.words, at, COVER), return_inverse=True)[1]
        levels = [names]
        while names.max() + 1 < len(names):
            later = np.zeros(len(names), np.int64)
            ahead = width << (len(levels) - 1)
            later[: len(names) - ahead] = names[ahead:] + 1
            names = np.unique(names * (len(names) + 1) + later, return_inverse=True)[1]
            levels.append(names)
        self.rank = levels.pop()
        order = np.empty(len(names), np.int64)
        order[self.rank] = np.arange(len(names))
        a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(len(order) - 1, np.int32)
        for k in reversed(range(len(levels))):
            same = levels[k][a] == levels[k][b]
            common += same.astype(np.int32) << k
            a[same] += width << k
            b[same] += width << k
        self.least = [common]
        while len(self.least[-1]) > 1 << (len(self.least) - 1):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _blocks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common whole blocks of two places in the cover: the least of all neighbours between them in sorted order."""
        if self.rank is None:
            self._sort_cover()
        a, b = (self.rank[x // COVER * len(IN_COVER) + _SLOT[x % COVER]] for x in (a, b))
        a, b = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((b - a).astype(np.float64))[1] - 1
        out = np.zeros(len(a), np.int64)
        for k in np.unique(level):
            of = np.flatnonzero(level == k)
            out[of] = np.minimum(self.least[k][a[of]], self.least[k][b[of] - (1 << int(k))])
        return out

    def _compare(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Common words from two places on, counted up to ``limit``, word by word."""
        common, going = np.zeros(len(a), np.int64), np.flatnonzero(limit > 0)
        while len(going):
            going = going[self.words[a[going] + common[going]] == self.words[b[going] + common[going]]]
            common[going] += 1
            going = going[common[going] < limit[going]]
        return common

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        steps = _STEPS[a % COVER, b % COVER]
        common = self._compare(a, b, steps)
        met = np.flatnonzero(common == steps)
        if len(met):
            common[met] += COVER * self._blocks(a[met] + steps[met], b[met] + steps[met])
            common[met] += self._compare(a[met] + common[met], b[met] + common[met], np.full(len(met), COVER))
        return common


def _distinct(runs: np.ndarray) -> np.ndarray:
    """One row per stretch (start, end, period), with its smallest period."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])] if len(runs) else runs


def runs_of(words: np.ndarray, starts: np.ndarray, min_words: int = MIN_WORDS, min_rounds: int = MIN_ROUNDS) -> np.ndarray:
    """Start, end and period of every run, by start and period.

    ``words`` holds a number per word, text after text, and ``starts`` where
    each text begins (one more entry than texts).
    """
    n = np.diff(starts)
    order = np.argsort(-n, kind="stable")
    order = order[: np.count_nonzero(n >= min_words)]
    if not len(order):
        return np.zeros((0, 3), np.int64)
    # Long texts first, so those long enough for a period are a beginning; a word of its own ends each text.
    n = n[order]
    base = np.concatenate([[0], np.cumsum(n + 1)])
    joined = np.empty(base[-1], np.uint64)
    source = starts[order]
    for k in range(len(order)):
        joined[base[k] : base[k + 1] - 1] = words[source[k] : source[k] + n[k]]
        joined[base[k + 1] - 1] = (1 << 40) + k
    # Of the words that a run shares with itself one period on, a grid place has at least ``probe`` ahead.
    probe = max(1, min(8, (min_words - min_words // min_rounds) // 2))
    ahead = _windows(joined, slice(None), probe)
    found, hits, count, extend = [np.zeros((0, 3), np.int64)], [], 0, {}

    def resolve() -> None:
        at, period = np.concatenate([h[0] for h in hits]), np.concatenate([np.full(len(h[0]), h[1]) for h in hits])
        text = np.searchsorted(base, at, "right") - 1
        inside = at + period < base[text + 1]
        at, period, text = at[inside], period[inside], text[inside]
        hits.clear()
        if not len(at):
            return
        some = np.unique(text)
        # Only texts with hits are sorted.
        if some.tobytes() not in extend:
            extend.clear()
            part = np.concatenate([joined[base[k] : base[k + 1]] for k in some])
            extend[some.tobytes()] = Extensions(part), Extensions(part[::-1]), len(part)
        forward, backward, size = extend[some.tobytes()]
        moved = np.cumsum(n[some] + 1) - n[some] - 1 - base[some]
        a = at + moved[np.searchsorted(some, text)]
        start = at - backward(size - a, size - a - period)
        end = at + period + forward(a, a + period)
        whole = end - start >= np.maximum(min_words, min_rounds * period)
        found.append(_distinct(np.stack([start, end, period], axis=1)[whole]))

    for period in range(1, int(n[0]) // min_rounds + 1):
        needed = max(min_words, min_rounds * period)
        stop = min(int(base[np.searchsorted(-n, -needed, "right")]), len(ahead))
        step = needed - period - probe + 1
        at = np.flatnonzero(ahead[: max(0, stop - period) : step] == ahead[period:stop:step]) * step
        if len(at):
            hits.append((at, period))
            count += len(at)
            if count >= HITS:
                resolve()
                count = 0
    if hits:
        resolve()
    runs = _distinct(np.concatenate(found))
    text = np.searchsorted(base, runs[:, 0], "right") - 1
    runs[:, :2] += (source[text] - base[text])[:, None]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(data: np.ndarray, first: np.ndarray, end: np.ndarray, texts: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text with one space between them."""
    at = np.flatnonzero(kept)
    starts = np.searchsorted(at, texts)
    change = np.zeros(len(data) + 1, np.int8)
    change[first[at]] = 1
    change[end[at]] -= 1
    inside = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    more = np.ones(len(at), bool)
    more[starts[1:][np.diff(starts) > 0] - 1] = False
    space = end[at[more]]
    data = data.copy()
    data[space] = 0x20
    inside[space] = True
    sizes = np.concatenate([[0], np.cumsum(end[at] - first[at] + more)])
    return pa.StringArray.from_buffers(len(texts) - 1, pa.py_buffer(sizes[starts].astype(np.int32)), pa.py_buffer(data[inside]))


def _find_batch(batch: pa.RecordBatch, min_words: int, min_rounds: int) -> pa.RecordBatch:
    data, starts = B.flat(batch["text"])
    first, end, texts = B.words(data, starts, B.NOT_SPACE)
    runs = runs_of(B.SpanHasher(data)(first, end), texts, min_words, min_rounds)
    start, stop, period = runs.T
    change = np.zeros(len(first) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, stop, -1)
    of = np.searchsorted(texts, start, "right") - 1
    fields = [pa.array(x) for x in (start - texts[of], stop - start, period)]
    return pa.RecordBatch.from_arrays(
        [batch["row"], pa.array(np.diff(texts)),
         B.list_array(pa.StructArray.from_arrays(fields, names=["start", "length", "period"]), np.searchsorted(of, np.arange(len(texts)))),
         _collapsed(data, first, end, texts, np.cumsum(change)[:-1] == 0)],
        names=["row", "n_words", "runs", "collapsed"],
    )


def find_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_rounds: int = MIN_ROUNDS) -> DataFrame:
    """Every document with the runs in its text.

    ``docs`` needs a column ``text``; further columns of any name are allowed.
    Words are separated by ASCII white space. Returns ``row`` (the document's
    columns without the text, as a struct), ``n_words``, ``runs`` (``start`` as a
    word number from 0, ``length`` and smallest ``period`` in words, by start and
    period) and ``collapsed``: the words outside runs and the first round of each
    run, with single spaces. Runs may overlap; a word goes if any run repeats it.
    A null, empty or blank text has no words, no runs and an empty ``collapsed``.
    Repeated rows are judged one by one.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    rows = docs.select((F.struct(*rest) if rest else F.struct(F.lit(None).alias("none"))).alias("row"), "text")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in B.slices(batch, "text"):
                yield _find_batch(part, min_words, min_rounds)

    schema = rows.select("row", F.lit(0).cast("long").alias("n_words"), F.array().cast(RUNS).alias("runs"), F.lit("").alias("collapsed")).schema
    return rows.mapInArrow(find, schema)


def run_digests(found: DataFrame) -> DataFrame:
    """Per document (``doc_id``) the number of runs, the one with most rounds, and digests of all runs and of the collapsed text.

    The run with the greatest exact ratio of length to period counts, then the
    earliest, then the one with the smaller period.
    """
    best = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))), F.get("runs", F.lit(0)),
        lambda top, run: F.when(run["length"] * top["period"] > top["length"] * run["period"], run).otherwise(top),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words",
    )
