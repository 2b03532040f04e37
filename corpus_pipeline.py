"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes everything the stage before kept, and its output is written
before the next one starts. Run it with ``run(spark, tables_dir)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from forgepulse.llm.decontaminate import remove_contaminated
from forgepulse.llm.near_duplicates import keep_one_of_each_group
from forgepulse.llm.packing import pack
from forgepulse.llm.quality import keep_good
from forgepulse.llm.repeats import without_repeats
from forgepulse.llm.tables import read, save


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a quality rule rejects go."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, one stays."""
    return keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages of 200 bytes that occur twice or more are cut out of the texts."""
    return without_repeats(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which a twentieth or more repeats the benchmark go."""
    return remove_contaminated(docs, read(spark, tables_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The rest becomes token sequences of equal length."""
    return pack(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).select("row.doc_id", "*").drop("row")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), "corpus")
    return docs
