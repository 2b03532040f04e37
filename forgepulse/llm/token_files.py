"""Token ids in Arrow files of equal-length sequences that can be mapped into memory.

Every row of a file is one sequence: ``ids`` and ``mask`` are fixed-size lists,
so sequence ``i`` lies at a known place and is read without a copy. ``mask`` is
false for padding, which only a file's last row has. ``doc_ends`` and ``doc_ids``
name the documents that end in the row. A manifest lists the complete files
in order.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.llm import bytesops as B
from forgepulse.llm.files import committed, locate
from forgepulse.llm.tables import read
from forgepulse.llm.tokens import definition, encoder
from forgepulse.session import fresh_work_folder

LENGTH, END = 2048, 2
#: Sequences in a batch, and tokens after which the next document starts a new file.
BATCH, FILE_TOKENS = 256, 32_000_000
MANIFEST = "part int, number int, file string, n_docs long, n_tokens long"


class _Writer:
    """Fills one file with documents, whole batches at a time."""

    def __init__(self, out: pa.NativeFile, length: int, width: pa.DataType, doc_id: pa.DataType):
        self.length, self.width, self.doc_id = length, width, doc_id
        self.schema = pa.schema({
            "ids": pa.list_(width, length), "mask": pa.list_(pa.bool_(), length), "doc_ends": pa.list_(pa.int32()), "doc_ids": pa.list_(doc_id),
        })
        self.file = pa.ipc.new_file(out, self.schema)
        self.ids: list[np.ndarray] = []
        self.ends: list[int] = []
        self.docs: list = []
        self.held = self.n_docs = self.n_tokens = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.ids.append(ids)
        self.held += len(ids)
        self.ends.append(self.held)
        self.docs.append(doc_id)
        self.n_docs, self.n_tokens = self.n_docs + 1, self.n_tokens + len(ids)
        if self.held >= BATCH * self.length:
            self._write(self.held // self.length)

    def _write(self, rows: int) -> None:
        ids = np.concatenate(self.ids)
        size = rows * self.length
        full = np.zeros(size, ids.dtype)
        full[: min(size, len(ids))] = ids[:size]
        ends = np.array(self.ends, np.int64)
        done = int(np.searchsorted(ends, size, "right"))
        row = (ends[:done] - 1) // self.length
        starts = np.searchsorted(row, np.arange(rows + 1))
        self.file.write_batch(pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(full, self.width), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(size) < len(ids)), self.length),
            B.list_array((ends[:done] - row * self.length).astype(np.int32), starts),
            B.list_array(pa.array(self.docs[:done], self.doc_id), starts),
        ], schema=self.schema))
        self.ids, self.held = [ids[size:]], max(0, len(ids) - size)
        self.ends, self.docs = (ends[done:] - size).tolist(), self.docs[done:]

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // self.length))
        self.file.close()


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, length: int = LENGTH, end: int = END, file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Writes the ids of every text, each followed by ``end``, in the order of ``doc_id``; returns the manifest.

    ``docs`` needs ``doc_id`` and ``text``. A null or empty text is its end id
    alone, a null id comes first, repeated rows are written as often as they
    occur, and an empty table gives an empty manifest.
    """
    tokenizer = definition(tokenizer_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        rows = ((batch, k, ids, starts) for whole in batches for batch in B.slices(whole, "text")
                for ids, starts in [encoder(tokenizer).encode(batch["text"])] for k in range(batch.num_rows))
        width = pa.uint16() if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else pa.uint32()
        row = next(rows, None)
        while row:
            name = f"part-{part:06d}-{number:04d}.arrow"
            with committed(folder, name) as out:
                writer = _Writer(out, length, width, row[0]["doc_id"].type)
                while row and writer.n_tokens < file_tokens:
                    batch, k, ids, starts = row
                    writer.add(batch["doc_id"][k].as_py(), np.append(ids[starts[k] : starts[k + 1]], end).astype(width.to_pandas_dtype()))
                    row = next(rows, None)
                writer.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()), "file": [name],
                "n_docs": [writer.n_docs], "n_tokens": [writer.n_tokens],
            })
            number += 1

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str, doc_id: str = "long") -> DataFrame:
    """Every document in the files: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # One slim row per file, of tens of megabytes each.
    before = F.sum("n_tokens").over(Window.orderBy("part", "number")) - F.col("n_tokens")
    files = manifest.select("file", before.alias("base")).repartition(max(1, manifest.count()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = locate(folder)
        for batch in batches:
            for name, base in zip(batch["file"].to_pylist(), batch["base"].to_pylist()):
                with system.open_input_file(f"{path}/{name}") as source:
                    file = pa.ipc.open_file(source)
                    open_ = np.zeros(0, np.uint32)
                    for k in range(file.num_record_batches):
                        rows = file.get_batch(k)
                        length = rows["ids"].type.list_size
                        ids = np.concatenate([open_, rows["ids"].flatten().to_numpy().astype("<u4")])
                        each = rows["doc_ends"].value_lengths().to_numpy()
                        ends = rows["doc_ends"].flatten().to_numpy().astype(np.int64) + np.repeat(np.arange(len(each)) * length, each) + len(open_)
                        starts = np.concatenate([[0], ends])
                        yield pa.RecordBatch.from_arrays([
                            rows["doc_ids"].flatten(), pa.array(base + starts[:-1]), pa.array(np.diff(starts)),
                            pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts[:-1], ends)], pa.int64()),
                        ], names=["doc_id", "start", "n_tokens", "ids_crc32"])
                        base += int(starts[-1])
                        open_ = ids[starts[-1] :]

    return files.mapInArrow(scan, f"doc_id {doc_id}, start long, n_tokens long, ids_crc32 long")


def token_file_documents(spark: SparkSession, tables_dir: str, folder: str | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as token files and returns what the files hold of each."""
    folder = folder or fresh_work_folder(spark, "token-files")
    docs = read(spark, tables_dir, "documents")
    write_token_files(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return read_token_files(spark, folder, docs.schema["doc_id"].dataType.simpleString())
