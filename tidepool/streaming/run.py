"""Starting, draining and stopping streaming queries."""

from __future__ import annotations

import os
import threading
import time
from collections.abc import Callable, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidepool.streaming.lifecycle import LifecycleRecorder


def drain(writer, checkpoint: str, name: str | None = None, timeout_s: float | None = None) -> StreamingQuery:
    """Process everything available now (in capped micro-batches) and stop.

    Progress is kept in ``checkpoint``: a second run continues after the last
    committed batch, so nothing is repeated or lost."""
    if name:
        writer = writer.queryName(name)
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    exc = q.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return q


def side_by_side(streams: DataFrame | Sequence[DataFrame]) -> list[DataFrame]:
    """One stream, or several that share a topic's records like the consumers of one group."""
    return [streams] if isinstance(streams, DataFrame) else list(streams)


def drain_batches(streams: DataFrame | Sequence[DataFrame], per_batch: Callable[[DataFrame, int], None], checkpoint: str,
                  mode: str = "append") -> None:
    """Hand every micro-batch of all streams to ``per_batch`` and stop.

    Streams run at the same time, each with its own progress in ``checkpoint``. Batch ``b``
    of stream ``i`` of ``n`` is numbered ``b * n + i``, so no two share a number, and a
    repeated one keeps its own. If one stream fails, the others are stopped and go on from
    their checkpoints in the next run.
    """
    streams = side_by_side(streams)
    queries = []
    try:
        for place, stream in enumerate(streams):
            def numbered(batch: DataFrame, batch_id: int, place: int = place) -> None:
                per_batch(batch, batch_id * len(streams) + place)

            own = os.path.join(checkpoint, f"stream-{place}") if len(streams) > 1 else checkpoint
            queries.append(stream.writeStream.outputMode(mode).foreachBatch(numbered)
                           .option("checkpointLocation", own).trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def on_all_cores(batch: DataFrame, streams: int = 1) -> DataFrame:
    """A micro-batch dealt out to its share of the cores, for work that costs much for each row.
    Its one file would otherwise be one task."""
    share = batch.sparkSession.sparkContext.defaultParallelism // streams
    return batch.repartition(share) if share > 1 else batch


def batch_folder(root: str, batch_id: int) -> str:
    """Output folder of one micro-batch; replays of the batch overwrite it."""
    return os.path.join(root, f"batch_id={batch_id}")


def stop_between_batches(q: StreamingQuery, poll_s: float = 0.05, limit_s: float = 60.0) -> None:
    """Stop a query once no trigger is running, so no batch is cut off half-way."""
    waited = 0.0
    while q.isActive and q.status.get("isTriggerActive") and waited < limit_s:
        time.sleep(poll_s)
        waited += poll_s
    q.stop()


def run_group(spark: SparkSession, starters: Sequence[tuple[str, Callable[[], StreamingQuery], float]]) -> list[dict]:
    """Run several queries side by side and report how each ended.

    Each is stopped at its own deadline (seconds after start) if it still runs then. One
    that fails, or does not start, leaves the others running. Returns when none is active.
    """
    recorder = LifecycleRecorder()
    spark.streams.addListener(recorder)
    started, timers, report = [], [], []
    try:
        for name, start, deadline in starters:
            try:
                query = start()
            except Exception as exc:  # the others run on; the report says why this one did not
                report.append({"name": name, "query_id": None, "run_id": None, "deadline_s": float(deadline),
                               "batches": 0, "input_rows": 0, "active": False, "failed": True, "error": str(exc)})
                continue
            started.append((name, query, deadline))
            timers.append(threading.Timer(deadline, stop_between_batches, args=(query,)))
            timers[-1].start()
        for _, query, _ in started:
            try:
                query.awaitTermination()
            except StreamingQueryException:
                pass  # in the report
        if started:
            recorder.wait_for_termination()
    finally:
        for timer in timers:
            timer.cancel()
        spark.streams.removeListener(recorder)
    for name, query, deadline in started:
        rows = [row["num_input_rows"] for row in recorder.rows if row["event"] == "progress" and row["run_id"] == str(query.runId)]
        exc = query.exception()
        report.append({"name": name, "query_id": str(query.id), "run_id": str(query.runId), "deadline_s": float(deadline),
                       "batches": len(rows), "input_rows": sum(rows), "active": query.isActive,
                       "failed": exc is not None, "error": str(exc) if exc else None})
    return report


def latest_batch(spark: SparkSession, root: str, streams: int = 1) -> DataFrame:
    """The output of the highest committed micro-batch of each stream under ``root``."""
    from pyspark.sql import functions as F
    all_batches = spark.read.parquet(root)
    last = [row.last for row in all_batches.groupBy(F.col("batch_id") % streams).agg(F.max("batch_id").alias("last")).collect()]
    return all_batches.where(F.col("batch_id").isin(last)).drop("batch_id")


def read_batches(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(root)
