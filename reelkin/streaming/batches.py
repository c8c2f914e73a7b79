"""Helpers for processing a stream in micro-batches with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelkin.storage.folders import materialize, scratch_scope

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Each micro-batch reads at most ``files_per_batch`` files.

    The query stops after processing all available data, unless ``poll_seconds`` sets an interval.
    """

    files_per_batch: int = 1000
    poll_seconds: int | None = None


def run_batches(
    stream_df: DataFrame, job_dir: str, pace: Pace, handler: BatchHandler
) -> None:
    """Call ``handler(batch_df, label)`` for each micro-batch, checkpointing under ``job_dir``.

    After a failure Spark replays the last batch with the same rows and label, so a handler that
    writes under that label takes effect exactly once. Scratch data is cleaned up after each batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, f"batch_{batch_id}")

    writer = stream_df.writeStream.option("checkpointLocation", f"{job_dir}/progress")
    if pace.poll_seconds:
        writer = writer.trigger(processingTime=f"{pace.poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.foreachBatch(process_batch).start(outputMode="update")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_stateful_batches(
    stream_df: DataFrame, job_dir: str, pace: Pace, handler: BatchHandler
) -> None:
    """Call ``run_batches`` on a streaming aggregation, whose batches hold the updated groups.

    Spark commits state only when a batch is evaluated, so each batch is materialized exactly once,
    whether the handler reads it twice or, on a replay, not at all.
    """
    run_batches(
        stream_df,
        job_dir,
        pace,
        lambda batch_df, label: handler(materialize(batch_df), label),
    )
