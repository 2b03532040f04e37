"""Command line: run any job by name on a cluster.

    spark-submit --py-files forgepulse.zip forgepulse/__main__.py run_curation \\
        --tables s3a://bucket/landed --param extracted_at=2026-12-01T00:00:00Z
    python -m forgepulse rolling_downloads_by_version --tables /data/landed \\
        --param project=dataloom --param style=major --out /data/reports/rolling

Every job in ``forgepulse.jobs`` takes the landed tables folder and keyword
parameters. ``--param`` values are read as JSON when they parse (numbers,
``true``, lists, objects) and as text otherwise. With ``--out`` the result is
written there as parquet, replacing what was there; without it, the first
rows are shown, so nothing large comes back to the driver. Session settings
(master, ``spark.checkpoint.dir``, shuffle partitions) come from
``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from forgepulse.jobs import activity, community, curation, downloads, lake, landing, streams, trackers

_MODULES = (downloads, activity, community, curation, lake, landing, streams, trackers)


def jobs_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Every public job: functions whose parameters start with ``(spark, tables_dir)``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and name != "raw_tables":
                found[name] = fn
    return found


def parse_params(pairs: Sequence[str]) -> dict[str, object]:
    """``key=value`` pairs as keyword arguments, values as JSON where they parse."""
    params = {}
    for pair in pairs:
        key, sep, text = pair.partition("=")
        if not sep or not key:
            raise ValueError(f"expected key=value, got {pair!r}")
        try:
            params[key] = json.loads(text)
        except ValueError:
            params[key] = text
    return params


def main(argv: Sequence[str] | None = None) -> None:
    jobs = jobs_by_name()
    parser = argparse.ArgumentParser(prog="forgepulse", description="Run a forgepulse job.")
    parser.add_argument("job", choices=sorted(jobs), metavar="JOB", help="job name: " + ", ".join(sorted(jobs)))
    parser.add_argument("--tables", required=True, help="folder holding the landed <name>.parquet tables")
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value; repeatable")
    parser.add_argument("--out", help="write the result here as parquet instead of showing its first rows")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"forgepulse-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables, **parse_params(args.param))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
