"""Packs tokenised examples into training sequences under several limits at once.

Each example asks for tokens, for one segment and for tokens that bear loss. The
next example for a sequence is the one whose demands point the same way as the
room that is left (the largest dot product of the two, each as a share of the
limits). When nothing in reach fits any more, an example is cut to fill the gap.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from forgepulse.llm import bytesops as B
from forgepulse.llm.tables import read
from forgepulse.llm.tokens import definition, encoder

SEQUENCE, SEGMENTS = 4096, 256
#: Examples that a task has in reach when it picks the next one.
REACH = 512
END = 2


class Packer:
    """Fills one sequence after another. An example is (key, start, ids, loss) with loss marking ids that bear loss."""

    def __init__(self, limits: tuple[int, int, int]):
        self.limits = np.array(limits, np.float64)
        self.demand = np.zeros((REACH, 3))
        self.waiting: list[tuple | None] = [None] * REACH
        self.free = list(range(REACH))
        self.room = self.limits.copy()
        self.sequence = self.offset = 0

    def add(self, key: int, ids: np.ndarray, loss: np.ndarray) -> Iterator[tuple]:
        """Takes an example in; yields placed pieces (key, start, ids, sequence, offset)."""
        while not self.free:
            yield self._place()
        self._wait((key, 0, ids, loss))

    def finish(self) -> Iterator[tuple]:
        while len(self.free) < REACH:
            yield self._place()

    def _wait(self, example: tuple) -> None:
        slot = self.free.pop()
        self.waiting[slot] = example
        self.demand[slot] = len(example[2]), 1, example[3].sum()

    def _place(self) -> tuple:
        taken = self.demand[:, 1] > 0
        fits = taken & (self.demand <= self.room).all(axis=1)
        score = np.where(fits, (self.demand / self.limits) @ (self.room / self.limits), -1)
        slot = int(score.argmax())
        if not fits[slot]:
            if self.room.min() < 1:
                self._next()
                return self._place()
            # Cut the longest one: of all, it loses least by it.
            slot = int(self.demand[:, 0].argmax())
        key, start, ids, loss = self.waiting[slot]
        self.waiting[slot] = None
        self.demand[slot] = 0
        self.free.append(slot)
        n = min(len(ids), int(self.room[0]), int(np.searchsorted(np.cumsum(loss), self.room[2], "right")))
        if n == 0:
            self._wait((key, start, ids, loss))
            self._next()
            return self._place()
        if n < len(ids):
            self._wait((key, start + n, ids[n:], loss[n:]))
        placed = key, start, ids[:n], self.sequence, self.offset
        self.offset += n
        self.room -= n, 1, loss[:n].sum()
        if self.room[0] < 1:
            self._next()
        return placed

    def _next(self) -> None:
        self.room = self.limits.copy()
        self.sequence, self.offset = self.sequence + 1, 0


def pack(
    docs: DataFrame, tokenizer_path: str, sequence: int = SEQUENCE, segments: int = SEGMENTS,
    loss_tokens: int | None = None, end: int = END, with_ids: bool = True,
) -> DataFrame:
    """One row per piece of an example in a sequence of at most ``sequence`` tokens.

    ``docs`` needs ``text``; its tokens and the ``end`` id after them bear
    loss. A column ``prompt``, if there is one, comes before it without loss.
    Returns ``row`` (the other columns), ``start`` (tokens of the example before
    the piece), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``. A null or
    empty text is its end id alone; repeated rows are packed as often as they
    occur. Every task packs its own rows, so each leaves one sequence that may
    not be full.
    """
    tokenizer = definition(tokenizer_path)
    texts = [c for c in ("prompt", "text") if c in docs.columns]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in texts)).alias("row"), *texts)
    limits = sequence, segments, loss_tokens or sequence

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(limits)
        base = TaskContext.get().partitionId() << 40
        meta: dict[int, list] = {}
        count = 0

        def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
            owner = [meta[p[0]] for p in pieces]
            ids = [p[2] for p in pieces]
            out = [
                pa.array([o[0] for o in owner], row_type), *(pa.array(x, pa.int64()) for x in (
                    [p[1] for p in pieces], [len(i) for i in ids], [zlib.crc32(i.astype("<u4").tobytes()) for i in ids],
                    [o[1] for o in owner], [base + p[3] for p in pieces], [p[4] for p in pieces])),
            ]
            for p, o in zip(pieces, owner):
                o[2] -= len(p[2])
                if not o[2]:
                    del meta[p[0]]
            if with_ids:
                out.append(B.list_array(np.concatenate(ids).astype(np.int32), np.concatenate([[0], np.cumsum([len(i) for i in ids])])))
            return pa.RecordBatch.from_arrays(out, names=names)

        row_type = None
        for batch in batches:
            for part in B.slices(batch, "text"):
                row_type = part["row"].type
                encoded = [encoder(tokenizer).encode(part[c]) for c in texts]
                pieces = []
                for k, row in enumerate(part["row"].to_pylist()):
                    own = [ids[starts[k] : starts[k + 1]] for ids, starts in encoded]
                    ids = np.concatenate([*own, [end]]).astype(np.uint32)
                    loss = np.ones(len(ids), bool)
                    loss[: len(own[0]) if len(own) > 1 else 0] = False
                    meta[count] = [row, len(ids), len(ids)]
                    pieces += packer.add(count, ids, loss)
                    count += 1
                if pieces:
                    yield batch_of(pieces)
        if pieces := list(packer.finish()):
            for k in range(0, len(pieces), 4096):
                yield batch_of(pieces[k : k + 4096])

    schema = StructType([rows.schema["row"]])
    for name in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"):
        schema = schema.add(name, LongType())
    if with_ids:
        schema = schema.add("ids", ArrayType(IntegerType()))
    names = schema.names
    return rows.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read(spark, tables_dir, "documents").select("doc_id", "text"), path, with_ids=False).select("row.doc_id", "*").drop("row")
