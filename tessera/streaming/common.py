"""Shared pieces of the streaming jobs.

Sources are folders where files land; each micro-batch takes the next files in
arrival order, up to a size, so that a backlog of many files takes few batches.
Progress lives in a checkpoint folder, so a stopped job resumes where it left off.

Exactly-once aggregates without unbounded state: each micro-batch reduces
its own rows to partial aggregates and writes them under its batch id,
replacing whatever an interrupted attempt of the same batch left.  The
published result folds all partials with a batch aggregation, so rows that
arrive late still count in their own window and nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"


def stream_files(
    spark: SparkSession, landing: str, schema: StructType | str, files_per_batch: int | None = None, bytes_per_batch: int = 1 << 30
) -> DataFrame:
    """A streaming frame over parquet files landing in ``landing`` (one folder per delivery).

    Every micro-batch has a fixed cost, so it takes files up to ``bytes_per_batch``.
    ``files_per_batch`` sets their number instead, for results that depend on
    where batches end.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": bytes_per_batch}
    return spark.readStream.schema(schema).options(**limit).parquet(f"{landing.rstrip('/')}/*")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that has landed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def partials_writer(out: str, reduce: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function writing ``reduce(batch)`` under the batch id, replacing a previous attempt."""

    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{out}/{BATCH_COLUMN}={batch_id:012d}")

    return write


def run_batches(stream: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None]) -> None:
    """Pass everything that has landed to ``write``, with the id of each micro-batch."""
    query = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_until_caught_up(query)


def run_partials(stream: DataFrame, out: str, checkpoint: str, reduce: Callable[[DataFrame], DataFrame]) -> None:
    """Process everything that has landed, appending per-batch partial aggregates."""
    run_batches(stream, checkpoint, partials_writer(out, reduce))


def run_append(stream: DataFrame, out: str, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything that has landed into a parquet table (exactly once through the sink's log).

    Streaming state is cut into ``spark.sql.shuffle.partitions`` parts when a
    query first starts, and its checkpoint keeps that number: choose it for
    the cluster that the job will grow to.
    """
    query = (
        stream.writeStream.format("parquet")
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out)
    )
    run_until_caught_up(query)


def read_partials(spark: SparkSession, out: str, schema: StructType | str) -> DataFrame:
    """All partial aggregates written so far (empty before the first batch)."""
    return spark.read.schema(schema).parquet(out)
