"""Helpers for running micro-batch streaming queries from a durable checkpoint."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Set a processing-time trigger such as ``"1 hour"``, or ``availableNow`` if none is given."""
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. Stop them all if one fails or the wait is interrupted."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def process_pending_batches(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each pending micro-batch and its ID, then return.

    The checkpoint advances only when ``process_batch`` succeeds. On failure, the original exception
    is re-raised and the next call replays the same rows with the same batch ID.
    """
    errors: list[Exception] = []

    def process_and_capture_error(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch_df, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    writer = stream_df.writeStream.foreachBatch(process_and_capture_error)
    try:
        await_queries(with_trigger(writer, None).start(checkpointLocation=checkpoint))
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
