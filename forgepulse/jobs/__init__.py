"""Entry points: each job takes ``(spark, tables_dir)`` plus keyword parameters.

``tables_dir`` holds the landed tables as ``<name>.parquet``. Jobs pin the
session to UTC, read only what they need with declared schemas and return a
lazy DataFrame; jobs that write read their output back from the written files.
"""
