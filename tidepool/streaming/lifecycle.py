"""A streaming-query listener that records lifecycle events as rows."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

EVENT_SCHEMA = ("event string, query_id string, run_id string, name string, batch_id long, "
                "num_input_rows long, at string, error string")


class LifecycleRecorder(StreamingQueryListener):
    """Keeps one row per start, progress and termination event (small metadata)."""

    def __init__(self):
        self.rows: list[dict] = []

    def onQueryStarted(self, event):
        self.rows.append({"event": "started", "query_id": str(event.id), "run_id": str(event.runId),
                          "name": event.name, "batch_id": None, "num_input_rows": None,
                          "at": event.timestamp, "error": None})

    def onQueryProgress(self, event):
        p = event.progress
        self.rows.append({"event": "progress", "query_id": str(p.id), "run_id": str(p.runId),
                          "name": p.name, "batch_id": int(p.batchId), "num_input_rows": int(p.numInputRows),
                          "at": p.timestamp, "error": None})

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        self.rows.append({"event": "terminated", "query_id": str(event.id), "run_id": str(event.runId),
                          "name": None, "batch_id": None, "num_input_rows": None,
                          "at": None, "error": event.exception})

    def wait_for_termination(self, timeout_s: float = 600.0) -> None:
        """Wait until every query that started has also reported its end. Events come after
        the queries themselves have ended; a report without them would be short."""
        deadline = time.time() + timeout_s
        ended = lambda kind: {row["run_id"] for row in self.rows if row["event"] == kind}
        while not ended("started") or ended("started") - ended("terminated"):
            if time.time() > deadline:
                raise TimeoutError("a streaming query has not reported its end")
            time.sleep(0.05)

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.rows), EVENT_SCHEMA)
