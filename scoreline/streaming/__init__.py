"""Structured Streaming versions of the report and ingest jobs.

Every stream reads its table as a file stream, keeps its progress and state
in a checkpoint folder, and writes to a sink that tolerates replays: the
Parquet file sink (exactly once through its log), or ``foreachBatch`` writes
that overwrite exactly the partitions a batch owns. A job stopped at any point
and restarted with the same checkpoint and output ends with the same result.

For each job, ``start_<job>`` starts a continuous query and returns the
``StreamingQuery``; ``<job>`` processes everything available, stops, and
returns the result table.
"""
