"""Structured Streaming helpers for reading file sources and processing all available input."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ledgersift.sources import filesystem

# Limits the intermediate data held per micro-batch and the work to redo after an interruption.
BYTES_PER_CORE = 512 * 1024 * 1024


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that limits micro-batches by file count if given, otherwise by bytes.

    Late-arriving files are included; by default Spark skips files over a week older than the newest.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger", BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )


def to_streaming_path(spark: SparkSession, path: str) -> str:
    """Return a path the streaming file source accepts, converting a single-file path to a glob pattern."""
    parent_dir, _, name = path.rpartition("/")
    return f"{parent_dir}/{{{name}}}" if filesystem.is_file(spark, path) else path


def drain(
    df: DataFrame, checkpoint_dir: str, handler: Callable[[DataFrame, int], object]
) -> None:
    """Call ``handler(batch_df, batch_id)`` for each micro-batch of unprocessed input, then stop.

    Progress is checkpointed in ``checkpoint_dir``. On restart, an unfinished micro-batch is replayed
    with the same rows and ID, so ``handler`` must be idempotent.
    """
    writer = df.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint_dir
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
