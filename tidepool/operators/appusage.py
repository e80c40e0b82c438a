"""Where the time and the cores of applications went, and what changed between their runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators import jobmetrics as jm
from tidepool.sources import eventlogs as el

HOUR_MS = 3_600_000
EXECUTOR_ADDED, EXECUTOR_REMOVED = "SparkListenerExecutorAdded", "SparkListenerExecutorRemoved"
EXECUTOR_SCHEMA = "Timestamp bigint, `Executor ID` string, `Executor Info` struct<`Total Cores`: int>"


def task_attempts(events: DataFrame) -> DataFrame:
    """Task attempts with a positive length: ``app_id, start, end, lost`` (failed or killed)."""
    lost = F.coalesce("failed", F.lit(False)) | F.coalesce("killed", F.lit(False))
    first = F.min(F.struct("pos", F.col("launch_ms").alias("start"), F.col("finish_ms").alias("end"), lost.alias("lost")))
    return (jm.task_ends(events).groupBy("app_id", "task_id").agg(first.alias("t"))
            .select("app_id", "t.start", "t.end", "t.lost").where(F.col("end") > F.col("start")))


def _jobs(events: DataFrame) -> DataFrame:
    ends = jm.job_ends(events).select("app_id", "job_id", F.col("complete_ms").alias("end"))
    return jm.job_starts(events).select("app_id", "job_id", F.col("submit_ms").alias("start")).join(ends, ["app_id", "job_id"], "left")


def app_spans(events: DataFrame) -> DataFrame:
    """``app_id, from_ms, to_ms`` of started applications. One without an end lasts to the last time known of it."""
    times = _jobs(events).select("app_id", F.greatest("start", "end").alias("ms")).union(task_attempts(events).select("app_id", "end"))
    seen = times.groupBy("app_id").agg(F.max("ms").alias("seen"))
    start = F.col("start_ms")
    return (jm.app_starts(events).join(jm.app_ends(events), "app_id", "left").join(seen, "app_id", "left")
            .select("app_id", start.alias("from_ms"), F.greatest(start, F.coalesce("end_ms", F.greatest(start, "seen"))).alias("to_ms")))


def time_breakdown(events: DataFrame) -> DataFrame:
    """Time of each application with a task running, with a job but no task, and with neither.

    Spans are cut at full hours and their edges summed by millisecond first, so however
    many tasks an application runs, a running sum sees a bounded number of rows.
    """
    apps = app_spans(events)
    work = _jobs(events).select("app_id", "start", "end", F.lit(0).alias("task"), F.lit(1).alias("job")).union(
        task_attempts(events).select("app_id", "start", "end", F.lit(1), F.lit(0)))
    inside = (work.join(apps, "app_id").withColumns({
        "start": F.greatest("start", "from_ms"), "end": F.least(F.coalesce("end", "to_ms"), "to_ms")}).where(F.col("end") > F.col("start")))
    hour = F.explode(F.sequence(F.floor(F.col("start") / HOUR_MS), F.floor((F.col("end") - 1) / HOUR_MS)))
    edges = F.inline(F.array(
        F.struct(F.greatest("start", F.col("hour") * HOUR_MS).alias("at"), F.col("task").alias("tasks"), F.col("job").alias("jobs")),
        F.struct(F.least("end", (F.col("hour") + 1) * HOUR_MS).alias("at"), (-F.col("task")).alias("tasks"), (-F.col("job")).alias("jobs"))))
    steps = (inside.withColumn("hour", hour).select("app_id", "hour", edges)
             .groupBy("app_id", "hour", "at").agg(F.sum("tasks").alias("tasks"), F.sum("jobs").alias("jobs")))
    order = Window.partitionBy("app_id", "hour").orderBy("at")
    running = steps.select("app_id", F.sum("tasks").over(order).alias("tasks"), F.sum("jobs").over(order).alias("jobs"),
                           (F.lead("at").over(order) - F.col("at")).alias("ms"))
    task, waiting = F.col("tasks") > 0, (F.col("tasks") == 0) & (F.col("jobs") > 0)
    sums = running.groupBy("app_id").agg(F.sum(F.when(task, F.col("ms"))).alias("task_ms"), F.sum(F.when(waiting, F.col("ms"))).alias("waiting_ms"))
    out = apps.join(sums, "app_id", "left").fillna(0, ["task_ms", "waiting_ms"]).withColumn("total_ms", F.col("to_ms") - F.col("from_ms"))
    return out.select("app_id", "total_ms", "task_ms", "waiting_ms", (F.col("total_ms") - F.col("task_ms") - F.col("waiting_ms")).alias("driver_ms"))


def core_usage(events: DataFrame) -> DataFrame:
    """Core time that each application's executors held, that its tasks used, and that failed or killed tasks lost."""
    changes = el.parse(el.events_of(events, [EXECUTOR_ADDED, EXECUTOR_REMOVED]), EXECUTOR_SCHEMA)
    added, at = F.col("event") == EXECUTOR_ADDED, F.col("e.Timestamp")
    executors = changes.groupBy("app_id", F.col("e.`Executor ID`").alias("executor")).agg(
        F.min_by(F.when(added, F.struct(at.alias("ms"), F.col("e.`Executor Info`.`Total Cores`").alias("cores"))), F.when(added, F.col("pos"))).alias("added"),
        F.max(F.when(~added, at)).alias("removed")).where(F.col("added").isNotNull())
    apps = app_spans(events)
    length = F.greatest(F.lit(0), F.least("removed", "to_ms") - F.col("added.ms"))
    held = executors.join(apps, "app_id").groupBy("app_id").agg(F.count("*").alias("executors"), F.sum(length * F.col("added.cores")).alias("held_ms"))
    ms = F.col("end") - F.col("start")
    used = task_attempts(events).groupBy("app_id").agg(F.sum(ms).alias("used_ms"), F.sum(F.when(F.col("lost"), ms)).alias("lost_ms"))
    out = apps.join(held, "app_id", "left").join(used, "app_id", "left").fillna(0, ["executors", "held_ms", "used_ms", "lost_ms"])
    return out.select("app_id", "executors", "held_ms", "used_ms", "lost_ms",
                      F.when(F.col("held_ms") != 0, F.col("used_ms") / F.col("held_ms")).alias("used_share"))


def settings_changes(events: DataFrame, hidden: Sequence[str]) -> DataFrame:
    """Settings that a run changed against the run of the same application name before it.

    A first run has a row for every setting. Left out are keys that describe the run itself
    and those that hold one of the ``hidden`` words.
    """
    shown = F.map_filter(F.coalesce("props", F.create_map().cast("map<string,string>")),
                         lambda key, value: ~key.startswith("spark.app.") & ~F.lower(key).rlike("|".join(hidden)))
    settings = jm.environment(events).select("app_id", shown.alias("new"))
    before = F.lag("app_id").over(Window.partitionBy("app_name").orderBy("start_ms", "app_id"))
    runs = jm.app_starts(events).join(settings.select("app_id"), "app_id").select("app_id", before.alias("previous_app_id"))
    both = runs.join(settings, "app_id").join(settings.toDF("previous_app_id", "old"), "previous_app_id", "left")
    old = F.coalesce("old", F.create_map().cast("map<string,string>"))
    rows = both.withColumn("old", old).withColumn("setting", F.explode(F.array_union(F.map_keys("new"), F.map_keys("old"))))
    value = {name: F.try_element_at(name, F.col("setting")) for name in ("old", "new")}
    kept = F.map_contains_key("old", F.col("setting")) & F.map_contains_key("new", F.col("setting")) & value["old"].eqNullSafe(value["new"])
    return rows.where(~kept).select("app_id", "previous_app_id", "setting", value["old"].alias("old_value"), value["new"].alias("new_value"))
