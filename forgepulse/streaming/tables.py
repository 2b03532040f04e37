"""Stream sources, result tables and the run-to-completion helper.

Keyed results (daily counts, current-state snapshots) live in the state
store of their streaming aggregation: Structured Streaming writes only each
batch's changed keys to it, checkpointed under the query's checkpoint, and a
replayed batch restores the same state version. ``aggregate_state`` reads
that state back as a table. Each batch's changed rows are also landed under
``changes/batch=<id>`` for incremental consumers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def stream_path(tables_dir: str, name: str) -> str:
    """Stream path of a landed table ``<name>.parquet`` (a file or a folder of files).

    A glob that matches the name itself: the file source treats a plain path
    as a folder, and the glob accepts both a single file and a folder.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, ddl: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_changes(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function landing each batch's changed rows under ``<path>/batch=<id>``.

    A replayed batch overwrites its own folder with the same rows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")

    return write


def aggregate_state(spark: SparkSession, checkpoint: str, keys_ddl: str, values_ddl: str) -> DataFrame:
    """The current result of a streaming aggregation, read from its state store.

    The state holds one row per group key with the aggregation buffer, which
    for count, sum, min and max is the result itself. ``values_ddl`` names
    and types the buffer's fields in aggregate order (a struct cast is by
    position), so a buffer with another number of fields raises instead of
    being misread. Reads the last committed batch's state; a query that has
    committed no batch yet gives an empty table. One streaming aggregation
    per checkpoint is expected.
    """
    empty = spark.createDataFrame([], f"{keys_ddl}, {values_ddl}")
    try:
        meta = spark.read.format("state-metadata").load(checkpoint)
        ops = [r["operatorId"] for r in meta.filter(F.col("operatorName") == "stateStoreSave").collect()]
    except AnalysisException:
        return empty
    if not ops:
        return empty
    if len(ops) > 1:
        raise ValueError(f"{checkpoint} holds {len(ops)} aggregations; expected one")
    state = spark.read.format("statestore").option("operatorId", ops[0]).load(checkpoint)
    found = state.schema["value"].dataType.fieldNames()
    expected = len(empty.columns) - len(spark.createDataFrame([], keys_ddl).columns)
    if len(found) != expected:
        raise ValueError(
            f"state of {checkpoint} holds {found}, expected fields for {values_ddl}; "
            "the aggregation or its buffer layout differs from this job's"
        )
    values = F.col("value").cast(f"struct<{values_ddl}>").alias("_state_value")
    return state.select("key.*", values).select("*", "_state_value.*").select(*empty.columns)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Processes everything available now, in as many batches as the source gives, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
