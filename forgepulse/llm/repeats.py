"""Removes long passages that occur more than once in a corpus, with a growing family of suffix indexes.

Only suffixes at chosen positions are indexed. Among the ``GRAM``-byte strings
inside any ``min_bytes`` bytes of text, the one with the smallest hash names the
suffix that stands for those bytes, so equal strings always choose the same
place. About one position in a hundred is chosen.

New documents come in batches. A batch gets its own sorted suffix index, which
is merge-joined with every index the family already has; two indexes of equal
size merge into one of twice the size. So a document is rewritten only a
logarithmic number of times however many batches follow.

Suffixes found twice are then compared over their whole surroundings: as one
piece, where those differ in blocks of a few strings, and where blocks share
their core and still differ string by string. The result is exact to the byte
(two different strings count as equal with a chance of 2**-64).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from forgepulse.llm import bytesops as B
from forgepulse.llm.tables import TURNS, Scratch, join_slim, read, save

MIN_BYTES = 200
GRAM = 48
BATCHES = 4
#: Neighbouring strings compared as one, ever fewer.
BLOCKS = (8, 1)
#: Low bits that hold a position while the smallest hash of a window is sought.
_PLACE = np.uint64((1 << 28) - 1)
PLACE = "place int, first int, last int"


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def chosen_suffixes(texts: pa.Array, min_bytes: int) -> dict[str, np.ndarray]:
    """The indexed suffixes of a few texts.

    ``doc`` is the text, ``place`` the suffix's start, ``first`` to ``last`` are the
    starts of the strings it stands for, ``suffix`` is the hash it is sorted by
    and ``context`` the hash of everything those strings cover.
    """
    data, starts = B.flat(texts)
    none = np.zeros(0, np.int64)
    if len(data) < min_bytes:
        return dict.fromkeys(("doc", "place", "first", "last", "suffix", "context"), none)
    spans = B.SpanHasher(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = spans(at, at + GRAM)
    least = _window_minimum((grams & ~_PLACE) | at.astype(np.uint64), min_bytes - GRAM + 1)
    room = np.repeat(starts[1:], np.diff(starts))[: len(least)] - np.arange(len(least)) >= min_bytes
    start = np.flatnonzero(room)
    if not len(start):
        return dict.fromkeys(("doc", "place", "first", "last", "suffix", "context"), none)
    owner = (least[start] & _PLACE).astype(np.int64)
    doc = np.searchsorted(starts, start, "right") - 1
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (doc[1:] != doc[:-1])]))
    first, last, doc = start[new], start[np.concatenate([new[1:] - 1, [len(start) - 1]])], doc[new]
    return {
        "doc": doc, "place": owner[new] - starts[doc], "first": first - starts[doc], "last": last - starts[doc],
        "suffix": grams[owner[new]].view(np.int64), "context": spans(first, last + min_bytes).view(np.int64),
    }


def _index(docs: DataFrame, min_bytes: int) -> DataFrame:
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in B.slices(batch, "text"):
                found = chosen_suffixes(part["text"], min_bytes)
                at = part["at"].to_numpy(zero_copy_only=False)[found.pop("doc").astype(np.int64)]
                yield pa.RecordBatch.from_pydict({"at": at} | {k: pa.array(v.astype(np.int32 if k in ("place", "first", "last") else np.int64)) for k, v in found.items()})

    return docs.mapInArrow(choose, f"at long, {PLACE}, suffix long, context long")


def _repeated_suffixes(entries: DataFrame, batches: int, scratch: Scratch) -> DataFrame:
    """Suffixes that occur at two places at least, found batch by batch against the family of indexes."""
    found, family = [], []
    for k in range(batches):
        index = entries.where(F.col("batch") == k).groupBy("suffix").agg((F.count("*") > 1).alias("again"))
        index = scratch.save(index.sortWithinPartitions("suffix"), "suffix-index")
        found.append(index.where("again").select("suffix"))
        found += [index.join(older, "suffix").select("suffix") for _, older in family]
        family.append((1, index.select("suffix")))
        while len(family) > 1 and family[-1][0] == family[-2][0] and k < batches - 1:
            (size, a), (_, b) = family.pop(), family.pop()
            family.append((2 * size, scratch.save(a.unionAll(b).distinct().sortWithinPartitions("suffix"), "suffix-index")))
    every = found[0]
    for more in found[1:]:
        every = every.unionAll(more)
    return scratch.save(every.distinct(), "repeated-suffixes")


def _blocks(docs: DataFrame, places: DataFrame, min_bytes: int, size: int, scratch: Scratch) -> DataFrame:
    """Cuts ``places`` into blocks of up to ``size`` strings, counted from the suffix so that equal strings share a block.

    ``suffix`` is now the hash of what all strings of a full block have in common.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in B.slices(batch, "text", B.SLICE_BYTES // 4):
                data, starts = B.flat(part["text"])
                rows = part["places"]
                row = np.repeat(np.arange(len(rows)), np.diff(rows.offsets.to_numpy()))
                place, first, last = (rows.flatten().field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("place", "first", "last"))
                nearest = (place - last) // size
                n = (place - first) // size - nearest + 1
                block = np.repeat(nearest, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                row, place, first, last = (np.repeat(x, n) for x in (row, place, first, last))
                end = place - block * size
                first, last, base = np.maximum(first, end - size + 1), np.minimum(last, end), starts[row]
                spans = B.SpanHasher(data)
                core = spans(base + end, base + end - size + 1 + min_bytes) + block.astype(np.uint64)
                yield pa.RecordBatch.from_pydict({
                    "at": part["at"].to_numpy(zero_copy_only=False)[row], "place": place.astype(np.int32), "first": first.astype(np.int32),
                    "last": last.astype(np.int32), "suffix": core.view(np.int64), "context": spans(base + first, base + last + min_bytes).view(np.int64),
                })

    blocks = lambda found: found.select("text", "at", "places").mapInArrow(cut, f"at long, {PLACE}, suffix long, context long")
    return scratch.save_joined(docs, places, "at", blocks, "blocks", F.size("places"))


def _compare(entries: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Places whose whole context occurs twice, and by text one place of each context that shares its suffix with another.

    Suffixes are taken in turns, so only a part of them is shuffled at a time.
    ``entries`` is deleted afterwards.
    """
    one = F.min(F.struct("at", "place", "first", "last"))
    same, places = [], []
    for turn in range(TURNS):
        some = entries.where(F.pmod("suffix", F.lit(TURNS)) == turn)
        contexts = scratch.save(some.groupBy("suffix", "context").agg(F.count("*").alias("n"), one.alias("one")), "contexts")
        again = some.join(contexts.where("n > 1").select("suffix", "context"), ["suffix", "context"], "left_semi")
        same.append(scratch.save(again.select("at", "first", "last"), "removed-places"))
        differing = contexts.groupBy("suffix").agg(F.count("*").alias("contexts")).where("contexts > 1")
        places.append(scratch.save(contexts.join(differing, "suffix", "left_semi").select("one.*"), "places"))
        scratch.drop(contexts)
    scratch.drop(entries)
    by_text = reduce(DataFrame.unionAll, places).groupBy("at").agg(F.collect_set(F.struct("place", "first", "last")).alias("places"))
    by_text = scratch.save(by_text, "places")
    scratch.drop(*places)
    return reduce(DataFrame.unionAll, same), by_text


def _joined(batch: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Joins places whose strings overlap or touch, so a text has one for each passage that goes."""
    places = batch["places"]
    row = B.owners(places.offsets.to_numpy().astype(np.int64))
    first, last = (places.flatten().field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in ("first", "last"))
    order = np.lexsort((first, row))
    # Texts are put in a row, further apart than any text is long.
    base = row[order] << 32
    first, reach = first[order] + base, np.maximum.accumulate(last[order] + base)
    new = np.flatnonzero(np.concatenate([[True], first[1:] > reach[:-1] + min_bytes])) if len(first) else order
    ends = reach[np.concatenate([new[1:] - 1, [len(reach) - 1]])] if len(first) else reach
    base = base[new]
    joined = pa.StructArray.from_arrays([pa.array((x - base).astype(np.int32)) for x in (first[new], ends)], names=["first", "last"])
    return pa.RecordBatch.from_arrays([batch["at"], B.list_array(joined, np.searchsorted(base >> 32, np.arange(batch.num_rows + 1)))], names=["at", "places"])


def _cut(docs: DataFrame, min_bytes: int, whole_characters: bool) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in B.slices(batch, "text"):
                data, starts = B.flat(part["text"])
                kept, removed, spans = [], [], []
                for k, places in enumerate(part["places"]):
                    text = data[starts[k] : starts[k + 1]]
                    if places.is_valid:
                        change = np.zeros(len(text) + 1, np.int64)
                        inner = places.values
                        np.add.at(change, inner.field("first").to_numpy(), 1)
                        np.add.at(change, inner.field("last").to_numpy() + min_bytes, -1)
                        gone = np.cumsum(change)[:-1] > 0
                        if whole_characters and len(text):
                            leads = np.flatnonzero((text & 0xC0) != 0x80)
                            gone = np.repeat(np.logical_or.reduceat(gone, leads), np.diff(np.append(leads, len(text))))
                        removed.append(int(gone.sum()))
                        spans.append(int((np.diff(np.concatenate([[0], gone.astype(np.int8)])) == 1).sum()))
                        text = text[~gone]
                    else:
                        removed.append(0)
                        spans.append(0)
                    kept.append(text.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array(np.diff(starts)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                    names=["row", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    schema = StructType([docs.schema["row"]])
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, LongType())
    return docs.mapInArrow(cut, schema.add("kept", BinaryType()))


def cut_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES, batches: int = BATCHES, whole_characters: bool = False) -> DataFrame:
    """Every row of ``docs`` (``text`` and any other columns) without the passages that occur elsewhere too.

    A byte goes if a string of ``min_bytes`` bytes that covers it starts at
    another place as well, in the same text or another; strings are judged on
    the input, so all occurrences go. Returns ``row`` (the document's columns),
    ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes that stay).
    With ``whole_characters`` a character that would be cut goes as a whole. A
    null text is empty; texts below ``min_bytes`` stay as they are; repeated
    rows are copies of each other.
    """
    docs = docs.select(F.struct("*").alias("row"), "text", F.xxhash64(F.struct("*")).alias("at"))
    texts = docs.select("at", "text").where(F.octet_length("text") >= min_bytes)
    scratch = Scratch(docs.sparkSession)
    suffixes = scratch.save(_index(texts, min_bytes).withColumn("batch", F.pmod("at", F.lit(batches))), "suffixes")
    repeated = _repeated_suffixes(suffixes, batches, scratch)
    scratch.keep_only(suffixes, repeated)
    entries = scratch.save_joined(suffixes.drop("batch"), repeated, "suffix", lambda found: found, "repeated-entries")
    scratch.keep_only(entries)
    gone, places = _compare(entries, scratch)
    for size in BLOCKS:
        more, places = _compare(_blocks(texts, places, min_bytes, size, scratch), scratch)
        gone = gone.unionAll(more)
    gone = gone.groupBy("at").agg(F.collect_set(F.struct("first", "last")).alias("places"))
    gone = save(gone.mapInArrow(lambda batches: (_joined(b, min_bytes) for b in batches), gone.schema), "removed-places")
    scratch.keep_only()
    return _cut(join_slim(docs, gone, "at", "left", F.size("places")).select("row", "text", "places"), min_bytes, whole_characters)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; documents of which no word is left go.

    Documents that had no word before stay. ``n_chars``, if there is one, follows the new text.
    """
    cut = cut_repeats(docs, whole_characters=True).withColumn("new_text", F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("row.text")))
    cut = cut.where((F.col("n_removed") == 0) | F.col("new_text").rlike("[^\\x09-\\x0D ]"))
    new = {"text": F.col("new_text"), "n_chars": F.when(F.col("n_removed") > 0, F.char_length("new_text")).otherwise(F.col("row.n_chars")) if "n_chars" in docs.columns else None}
    return cut.select(*(new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once every passage of 200 bytes that occurs twice is gone."""
    cut = cut_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
