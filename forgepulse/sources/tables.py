"""Readers of the landed parquet tables, always with a declared schema.

``tables_dir`` is a folder (local path or any Hadoop URI) that holds one
``<name>.parquet`` per table. Column pruning and filters reach the parquet
scan, so a metric that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from forgepulse import schemas
from forgepulse.sources.jdbc import as_downloads

#: Names a catalog table that holds the downloads, such as one in a database.
DOWNLOADS_TABLE_KEY = "forgepulse.downloads.table"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    """One landed entity table (``stars``, ``issues``, ...) with its declared schema."""
    return (
        spark.read.schema(schemas.raw_schema(entity))
        .parquet(table_path(tables_dir, schemas.RAW_TABLES[entity]))
    )


class MalformedTableError(RuntimeError):
    """Raised when a landed table lacks a declared column or holds another type in it."""


def _mismatches(declared: DataType, actual: DataType, name: str) -> list[str]:
    if isinstance(declared, StructType) and isinstance(actual, StructType):
        fields = {f.name: f.dataType for f in actual}
        return [
            problem for f in declared for at in [f"{name}.{f.name}".lstrip(".")]
            for problem in (_mismatches(f.dataType, fields[f.name], at) if f.name in fields else [f"{at} is missing"])
        ]
    if isinstance(declared, ArrayType) and isinstance(actual, ArrayType):
        return _mismatches(declared.elementType, actual.elementType, name)
    same = declared.typeName().removesuffix("_ntz") == actual.typeName().removesuffix("_ntz")
    return [] if same else [f"{name} is {actual.simpleString()}, not {declared.simpleString()}"]


def check_raw_schema(spark: SparkSession, tables_dir: str, entity: str) -> None:
    """Compares the files' own schema with the declared one, which a read would fill up with nulls."""
    name = schemas.RAW_TABLES[entity]
    declared = read_raw(spark, tables_dir, entity).schema
    if problems := _mismatches(declared, spark.read.parquet(table_path(tables_dir, name)).schema, ""):
        raise MalformedTableError(f"{name}: {'; '.join(problems)}")


def read_downloads(spark: SparkSession, tables_dir: str, project: str | None = None) -> DataFrame:
    """The daily download table; with ``project``, only that package's rows.

    A session that sets ``forgepulse.downloads.table`` reads that catalog table
    instead of a file. In a JDBC catalog with ``pushDownAggregate``, filters and sums
    then run in the database and only results travel. The project filter is
    pushed into the scan either way.
    """
    if table := spark.conf.get(DOWNLOADS_TABLE_KEY, None):
        df = as_downloads(spark.table(table))
    else:
        df = spark.read.schema(schemas.DOWNLOADS_DDL).parquet(table_path(tables_dir, "downloads"))
    if project is not None:
        df = df.filter(F.col("project") == F.lit(project))
    return df


def read_api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored API responses, one row per response."""
    return spark.read.schema(schemas.API_RESPONSES_DDL).parquet(
        table_path(tables_dir, "api_responses")
    )
