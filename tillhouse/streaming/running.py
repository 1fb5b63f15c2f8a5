"""Start streaming queries on the raw tables and await their termination.

A query started without an `interval` processes the available data and terminates; with one, such as `"5 minutes"`,
it keeps running on a processing-time trigger. No query uses a watermark, because late rows must never be dropped.
State is persisted in tables rather than held in executor memory.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.sources.scratch import computed_once
from tillhouse.sources.table import Progress, Table

_MICRO_BATCH = "micro_batch"
_POLL_SECONDS = 5


def build_stream_writer(
    stream_df: DataFrame, checkpoint_path: str, interval: str | None
) -> DataStreamWriter:
    """Build a checkpointed stream writer that triggers every `interval`, or uses `availableNow` if none is given."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_path)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, the others are stopped."""
    try:
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def make_append_handler(table: Table) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` handler that appends each micro-batch to a table exactly once."""
    return _make_exactly_once_handler(
        table, lambda batch_df, progress: table.append(batch_df, progress=progress)
    )


def make_aggregate_handler(
    table: Table, aggregate: Callable[[DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` handler that merges each micro-batch into a table of running aggregates exactly once.

    `aggregate` reduces rows in the table's schema to one per key, and must be associative and commutative. That
    makes the merge an upsert: a key's existing row is combined with its new rows, and other keys are unchanged.
    """

    def upsert_aggregates(batch_df: DataFrame, progress: Progress) -> None:
        with computed_once(aggregate(batch_df)) as updates_df:
            table.revise(
                lambda existing_df: aggregate(existing_df.unionByName(updates_df)),
                progress=progress,
                touched=updates_df,
            )

    return _make_exactly_once_handler(table, upsert_aggregates)


def _make_exactly_once_handler(
    table: Table, write_batch: Callable[[DataFrame, Progress], None]
) -> Callable[[DataFrame, int], None]:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.snapshot().progress.get(_MICRO_BATCH, -1):
            write_batch(batch_df, {_MICRO_BATCH: batch_id})

    return process_batch
