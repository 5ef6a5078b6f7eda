"""Starting streaming queries the same way everywhere."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Refresh interval of the live dashboard when the jobs run continuously.
DASHBOARD_REFRESH = {"processingTime": "30 seconds"}


def checkpointed_query(writer: DataStreamWriter, name: str, checkpoint: str, trigger: dict | None = None,
                       wait: bool = False) -> StreamingQuery:
    """Start ``writer`` as a named query that resumes from ``checkpoint``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default processes
    everything available and stops.  With ``wait`` the call blocks until the
    query ends and re-raises its failure.
    """
    q = (writer.queryName(name).option("checkpointLocation", checkpoint)
         .trigger(**(trigger or {"availableNow": True})).start())
    if wait:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q
