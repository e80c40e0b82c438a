"""Run trends and cluster usage from the records of many applications."""

from __future__ import annotations

from bisect import insort

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
TREND_SCHEMA = ("app_id string, app_name string, app_start_time string, app_duration int, "
                "earlier_runs long, typical_duration double, ratio double")


def _trend(runs: pa.Table) -> pa.Table:
    runs = runs.sort_by([("app_start_time", "ascending"), ("app_id", "ascending")])
    seen, counts, medians = [], [], []
    for duration in runs["app_duration"].to_pylist():
        half = len(seen) // 2
        counts.append(len(seen))
        medians.append((seen[half] + seen[~half]) / 2 if seen else None)
        insort(seen, duration)
    ratios = [duration / median if median else None for duration, median in zip(runs["app_duration"].to_pylist(), medians)]
    return (runs.append_column("earlier_runs", pa.array(counts, pa.int64()))
            .append_column("typical_duration", pa.array(medians, pa.float64()))
            .append_column("ratio", pa.array(ratios, pa.float64())))


def run_trend(final_records: DataFrame) -> DataFrame:
    """Each finished run against the exact median duration of earlier runs of the same name.

    Runs are ordered by start time, then id, so a later run changes no other row. Spark's
    windows would sort all earlier runs again for each row; here a task keeps one sorted
    list of durations for each application name, a few bytes for each run.
    """
    runs = final_records.select("app_id", "app_name", "app_start_time", "app_duration")
    return runs.groupBy("app_name").applyInArrow(lambda group: _trend(group), TREND_SCHEMA)


def hourly_usage(attempts: DataFrame) -> DataFrame:
    """Task time, peak of tasks running at once and active applications by hour and queue.

    ``attempts`` has a row for each task attempt: app_id, queue_name, launch_ms, finish_ms
    (exclusive). Rows without both times or positive length don't count. Launches and
    finishes are first summed by millisecond, so the running sum for the peak sees at most
    3.6 million rows for an hour and queue, however many tasks ran.
    """
    ran = attempts.where(F.col("finish_ms") > F.col("launch_ms"))
    first, last = (F.floor(ms / HOUR_MS) for ms in (F.col("launch_ms"), F.col("finish_ms") - 1))
    parts = (ran.withColumn("slot", F.explode(F.sequence(first, last)))
             .withColumn("start", F.greatest("launch_ms", F.col("slot") * HOUR_MS))
             .withColumn("end", F.least("finish_ms", (F.col("slot") + 1) * HOUR_MS)))
    key = ["slot", "queue_name"]
    totals = parts.groupBy(*key).agg(F.sum(F.col("end") - F.col("start")).alias("busy_ms"),
                                     F.count_distinct("app_id").alias("apps"))
    steps = (parts.select(*key, F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
                                                  F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("e"))
             .groupBy(*key, "e.at").agg(F.sum("e.step").alias("step")))
    running = F.sum("step").over(Window.partitionBy(*key).orderBy("at"))
    peaks = steps.withColumn("running", running).groupBy(*key).agg(F.max("running").alias("peak_tasks"))
    return totals.join(peaks, key).select(F.timestamp_millis(F.col("slot") * HOUR_MS).alias("hour"),
                                          "queue_name", "busy_ms", "peak_tasks", "apps")
