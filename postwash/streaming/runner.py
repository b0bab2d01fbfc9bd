"""Start streaming queries, run them over the data present, and count deliveries."""

from __future__ import annotations

import threading
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener


def run_stream(writer: DataStreamWriter, checkpoint: str | None = None, trigger: str = "available_now",
               name: str | None = None, wait: bool = True) -> StreamingQuery:
    """Start an append-mode query with its own checkpoint.

    ``trigger`` is 'available_now' (process what is there, then stop: bounded
    runs and back-fills), 'once', or a processing-time interval such as
    '30 seconds' for a continuously running query.  With ``wait`` the call
    returns when a bounded run has finished and raises the query's failure.
    """
    if checkpoint is not None:
        writer = writer.option("checkpointLocation", checkpoint)
    if name is not None:
        writer = writer.queryName(name)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    elif trigger == "once":
        writer = writer.trigger(once=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    query = writer.start()
    if wait and trigger in ("available_now", "once"):
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
    return query


class DeliveryCounter(StreamingQueryListener):
    """Adds up the rows each query reports through ``observe`` metrics.

    Metrics arrive with the progress of committed micro-batches only, so a
    batch that failed to write is never counted; its failure surfaces from
    :func:`run_stream` instead.
    """

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._done = threading.Condition(self._lock)
        self._terminated: set[str] = set()
        self.totals: dict[str, int] = defaultdict(int)

    def wait_for(self, run_ids, timeout: float = 120.0) -> None:
        """Block until the listener has seen every listed run terminate, so
        every progress event of those runs has been counted."""
        wanted = {str(r) for r in run_ids}
        with self._done:
            if not self._done.wait_for(lambda: wanted <= self._terminated, timeout):
                raise TimeoutError("query events did not arrive in time")

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        metrics = event.progress.observedMetrics
        with self._lock:
            for name, row in metrics.items():
                for key, value in row.asDict().items():
                    self.totals[f"{name}.{key}"] += int(value or 0)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self._done:
            self._terminated.add(str(event.runId))
            self._done.notify_all()


def observe_deliveries(df: DataFrame, name: str, by: str | None = None,
                       values: tuple[str, ...] = ()) -> DataFrame:
    """Attach a ``delivered`` row count (optionally one per value of ``by``)."""
    if by is None:
        return df.observe(name, F.count(F.lit(1)).alias("delivered"))
    return df.observe(name, *[F.count_if(F.col(by) == F.lit(v)).alias(v) for v in values])
