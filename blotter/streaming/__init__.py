"""Structured Streaming jobs that incrementally update tables in a store.

Records can arrive years late and be corrected at any time, so no job uses a watermark to drop late data.
Monotonic counts use Spark's keyed state, backed by RocksDB. State that is subject to corrections is held in
keyed store tables, where a micro-batch reads and rewrites only the files that cover its keys.
Results are independent of delivery order, micro-batch boundaries and restarts.

Each ``keep_*`` function starts a job on any stream. The corresponding ``stream_*`` function backfills a
temporary store by replaying a table through that job.
"""
