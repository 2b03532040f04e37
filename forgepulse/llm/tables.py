"""Reading, saving and joining tables in the training-data jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.session import fresh_work_folder, remove_own_folder

#: A join side of at most this many slim rows (a few numbers each) is copied to every executor.
BROADCAST_ROWS = 500_000
#: Parts in which large tables are joined or compared, one after the other, which bounds the disk that shuffles take.
TURNS = 4
#: Makes Spark delete a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _write(df: DataFrame, path: str) -> None:
    """Writes ``df`` and frees the disk its shuffles took, as later steps read only what was written."""
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def save(df: DataFrame, purpose: str) -> DataFrame:
    """Writes ``df`` to a new folder of the shared work folder and reads it back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs only its running tasks.
    """
    spark = df.sparkSession
    path = fresh_work_folder(spark, purpose)
    _write(df, path)
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Saved tables of one run that are deleted as soon as later ones replace them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: dict[int, tuple[DataFrame, str]] = {}

    def save(self, df: DataFrame, purpose: str) -> DataFrame:
        path = fresh_work_folder(self.spark, purpose)
        _write(df, path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self.folders[id(saved)] = saved, path
        return saved

    def save_joined(self, wide: DataFrame, slim: DataFrame, on: str, then: Callable[[DataFrame], DataFrame], purpose: str, weight: Column | None = None) -> DataFrame:
        """Saves what ``then`` makes of ``wide`` joined with ``slim`` (see ``join_slim``).

        If ``slim`` is too large to broadcast, keys are taken in turns, so only a
        part of ``wide`` is shuffled at a time.
        """
        total = slim.agg(F.sum(F.lit(1) if weight is None else 1 + weight)).first()[0] or 0
        turns = 1 if total <= BROADCAST_ROWS else TURNS
        path, turn = fresh_work_folder(self.spark, purpose), F.pmod(F.hash(on), F.lit(turns))
        for k in range(turns):
            part = then(join_slim(wide.where(turn == k), slim.where(turn == k), on, weight=weight))
            _write(part, f"{path}/{k}")
        saved = self.spark.read.schema(part.schema).parquet(*(f"{path}/{k}" for k in range(turns)))
        self.folders[id(saved)] = saved, path
        return saved

    def drop(self, *tables: DataFrame) -> None:
        """Deletes what ``save`` wrote for ``tables``; nothing may read them any more."""
        for table in tables:
            remove_own_folder(self.spark, self.folders.pop(id(table))[1])

    def keep_only(self, *tables: DataFrame) -> None:
        """Deletes all that ``save`` wrote but ``tables``."""
        self.drop(*(table for table, _ in list(self.folders.values()) if all(table is not kept for kept in tables)))


def join_slim(wide: DataFrame, slim: DataFrame, on: list[str] | str, how: str = "inner", weight: Column | None = None) -> DataFrame:
    """Joins a saved table of slim rows to one with texts.

    The slim side is broadcast only after adding it up: at most
    ``BROADCAST_ROWS`` rows, or as many list entries where ``weight`` counts
    them. Beyond that both sides are shuffled.
    """
    total = slim.agg(F.sum(F.lit(1) if weight is None else 1 + weight)).first()[0] or 0
    if total <= BROADCAST_ROWS:
        slim = F.broadcast(slim)
    return wide.join(slim, on, how)
