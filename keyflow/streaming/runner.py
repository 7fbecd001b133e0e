"""Running stream queries over stored and live feeds.

``drain`` runs a query until everything available has been processed
(``availableNow``), so a stored feed replays through the same plan as a live one.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def drain(writer: DataStreamWriter) -> StreamingQuery:
    """Start ``writer`` on everything available now and wait until it stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def run(writer: DataStreamWriter, every: str | None = None) -> StreamingQuery:
    """Drain everything available (``every=None``), or start a live query triggered every ``every``.

    A live query keeps running; the caller stops it.  Its checkpoint lets a
    later start resume where it stopped.
    """
    if every is None:
        return drain(writer)
    return writer.trigger(processingTime=every).start()
