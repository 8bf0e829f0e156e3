"""Shared pieces of the streaming jobs: sources, runs, locations and keyed upserts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scoreline import schemas
from scoreline.session import checkpoint_dir, scratch_path

BATCH = "batch_id"


def stream_table(
    spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read stored table ``name`` of ``source`` as a file stream with its declared schema.

    The table may be one Parquet file or a folder of part files. The path is
    given as a glob that matches exactly that name, because a plain file path
    would be taken as the stream's base folder.
    """
    path = f"{source.rstrip('/')}/{name}.parq[u]et"
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def locations(spark: SparkSession, job: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Output and checkpoint folders; fresh ones under the checkpoint root when not given."""
    checkpoint_dir(spark)
    return (
        output or scratch_path(spark, f"{job}-output"),
        checkpoint or scratch_path(spark, f"{job}-checkpoint"),
    )


def run_available(writer: DataStreamWriter) -> None:
    """Process everything available now, then stop; raise if the query failed."""
    query: StreamingQuery = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table with at least one committed file is at ``path``."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def overwrite_partition(df: DataFrame, path: str, column: str, value) -> None:
    """Write ``df`` as partition ``column=value`` of ``path``, replacing only that partition."""
    (
        df.withColumn(column, F.lit(value))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def write_batch(updates: DataFrame, table: str, batch_id: int) -> None:
    """Store one micro-batch's rows as its own partition of ``table``.

    Only a replay of the same batch replaces that partition, so a write cut
    short loses nothing: the restarted stream repeats the batch. Readers merge
    the batches, which every keyed table here can do in any order.
    """
    overwrite_partition(updates, table, BATCH, batch_id)


def compact(spark: SparkSession, table: str, target: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write the merged batches of ``table`` as a single batch of the new table ``target``.

    For a stopped stream. ``table`` stays as it is; restart the stream with ``target`` once this returns.
    """
    batches = spark.read.parquet(table)
    last = batches.agg(F.max(BATCH)).first()[0]
    write_batch(merge(batches.drop(BATCH)), target, last)
