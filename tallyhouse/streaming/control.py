"""Helpers to start streaming queries and await their termination."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_POLL_SECONDS = 1


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    every: str | None,
    path: str | None = None,
) -> StreamingQuery:
    """Start a query with a processing-time trigger if ``every`` is set, or an available-now trigger otherwise."""
    configured_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", checkpoint).start(path)


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()
