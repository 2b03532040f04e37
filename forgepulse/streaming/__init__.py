"""Structured Streaming forms of the incremental jobs.

Sources are file streams over landed tables. Keyed results (daily counts,
daily download sums, the issue snapshot) are the state of their streaming
aggregation: a micro-batch writes only its changed keys to the state store,
the checkpoint makes a restart resume where it stopped, and a replayed
batch restores the same state version. Their tables are read back from the
committed state, and each batch's changed rows also land as a change log.
Derived results are computed from that state when read: rolling sums from
daily sums and first pulls from per-pull minima. Curated stars are numbered
within their day and get the stars of earlier days as an offset, so a
micro-batch rewrites only the days it touches.

No edge is dropped for lateness: deduplication and aggregation state is
kept without a watermark, bounded by the number of distinct payloads
(dedupe) or of groups (aggregates). On a cluster the RocksDB state store
provider keeps that state off the JVM heap and checkpoints only changes.
"""
