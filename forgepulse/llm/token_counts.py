"""Counts tokens once per distinct text and tokenizer, and remembers the counts.

The cache is a folder of Parquet files, one subfolder per tokenizer version,
with a digest of the text and its count. A run looks up all its texts by digest,
encodes one copy of each that is missing, appends those counts and joins.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm import bytesops as B
from forgepulse.llm.tables import join_slim, read, save
from forgepulse.llm.tokens import definition, encoder
from forgepulse.session import fresh_work_folder

CACHE_DDL = "digest binary, n_tokens long"
CONTEXT = 2048


def tokenizer_version(tokenizer: str) -> str:
    """A digest of the tokenizer's file and of the library's version."""
    return hashlib.sha256(f"{tokenizers.__version__}\n{tokenizer}".encode()).hexdigest()[:32]


def _normalised(text: Column, tokenizer: str) -> Column:
    """The text without differences that the tokenizer ignores: runs of white space, where it makes them one space."""
    text = F.coalesce(text, F.lit(""))
    steps = (json.loads(tokenizer).get("normalizer") or {}).get("normalizers", [])
    if any(s.get("pattern") == {"Regex": "\\s+"} and s.get("content") == " " for s in steps):
        text = F.regexp_replace(text, "[ \\t\\n\\x0B\\f\\r]+", " ")
    return text


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """``docs`` (``text`` and any other columns) as ``row``, with ``n_bytes`` and ``n_tokens``.

    Counts are those of the tokenizers library for the whole text without
    added special tokens. A null text is empty and has no token. Copies and
    repeated rows are encoded once. Two runs may fill the same cache at once;
    a count that both append is read once.
    """
    spark, tokenizer = docs.sparkSession, definition(tokenizer_path)
    folder = f"{cache_dir.rstrip('/')}/tokenizer={tokenizer_version(tokenizer)}"
    spark.createDataFrame([], CACHE_DDL).coalesce(1).write.mode("append").parquet(folder)

    def cached() -> DataFrame:
        return spark.read.schema(CACHE_DDL).parquet(folder).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    rest = [c for c in docs.columns if c != "text"]
    docs = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in rest)).alias("row"), "text", F.unhex(F.sha2(_normalised(F.col("text"), tokenizer), 256)).alias("digest")
    ).withColumn("at", F.xxhash64("row"))
    slim = save(docs.select("row", "digest", "at", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")), "text-digests")
    missing = save(slim.groupBy("digest").agg(F.min("at").alias("at")).join(cached(), "digest", "left_anti"), "uncounted")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in B.slices(batch, "text"):
                ids, starts = encoder(tokenizer).encode(part["text"])
                yield pa.RecordBatch.from_arrays([part["digest"], pa.array(starts[1:] - starts[:-1])], names=["digest", "n_tokens"])

    new = join_slim(docs.select("text", "digest", "at"), missing, ["digest", "at"]).select("text", "digest")
    new.mapInArrow(count, CACHE_DDL).write.mode("append").parquet(folder)
    return slim.join(cached(), "digest").select("row", "n_bytes", "n_tokens")


def token_counts(spark: SparkSession, tables_dir: str, cache_dir: str | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it is longer than the context.

    Give ``cache_dir`` to reuse the counts of earlier runs; by default the run starts a cache of its own.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_tokens(read(spark, tables_dir, "documents").select("doc_id", "text"), path, cache_dir or fresh_work_folder(spark, "token-counts"))
    return counted.select("row.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT).alias("over_limit"))
