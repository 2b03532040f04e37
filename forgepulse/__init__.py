"""forgepulse: Spark jobs for open-source project activity.

The package curates landed forge API edges (stars, watchers, forks, issues,
pull requests and commits) into deduplicated tables and answers time-series
questions over them and over daily package-download counts.

Layout:

* ``schemas``    declared Spark schemas of every input table
* ``functions``  column expressions (version buckets, time floors, labels)
* ``operators``  DataFrame -> DataFrame building blocks (dedupe, numbering,
                 rolling frames, validation)
* ``sources``    readers and writers (parquet tables, JSON page files, API
                 responses, curated snapshots)
* ``plans``      the metric and curation queries as DataFrame functions
* ``streaming``  Structured Streaming forms of the incremental jobs
* ``jobs``       entry points taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
