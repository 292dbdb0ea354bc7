"""Counting the rows that streams drop because they arrive behind the watermark."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


class LateDropCounter(StreamingQueryListener):
    """Adds up every progress report; a query's own list of recent reports forgets the older ones.

    The engine counts rows after partial aggregation: late ticks of one batch, symbol and window can be one row.
    """

    def __init__(self):
        self.dropped: Counter[str] = Counter()
        self.ended: set[str] = set()
        self.news = threading.Condition()

    def onQueryStarted(self, event):
        pass

    def onQueryIdle(self, event):
        pass

    def onQueryProgress(self, event):
        with self.news:
            self.dropped[str(event.progress.runId)] += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryTerminated(self, event):
        with self.news:
            self.ended.add(str(event.runId))
            self.news.notify_all()

    def total(self, stopped: Iterable[StreamingQuery], timeout: float = 60) -> int:
        """Rows that the given stopped queries dropped, once all their reports are in."""
        runs = {str(q.runId) for q in stopped}
        with self.news:
            if not self.news.wait_for(lambda: runs <= self.ended, timeout):
                raise TimeoutError("no report of the end of a streaming query")
            return sum(self.dropped[run] for run in runs)


@contextmanager
def late_drops(spark: SparkSession) -> Iterator[LateDropCounter]:
    """Count late drops of the session's streams within a ``with`` block."""
    counter = LateDropCounter()
    spark.streams.addListener(counter)
    try:
        yield counter
    finally:
        spark.streams.removeListener(counter)
