"""Run streaming queries that update tables through a ``foreachBatch`` handler."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]


def start(
    stream: DataFrame,
    batch_handler: BatchHandler,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``batch_handler``.

    Triggers at ``interval`` (e.g. '1 minute') if given, and otherwise uses ``availableNow``.
    Checkpoints are stored under ``folder``; a query started on the same folder resumes from them.
    """
    writer = stream.writeStream.foreachBatch(batch_handler)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def run_available_now(
    stream: DataFrame, batch_handler: BatchHandler, folder: str
) -> None:
    """Process all available data and block until the query terminates."""
    start(stream, batch_handler, folder).awaitTermination()
