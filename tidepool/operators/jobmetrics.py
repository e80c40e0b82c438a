"""Task, stage, job and application metrics computed from scheduler event lines.

All functions take the raw line table (log_path, line_no, value) of any number of
applications and return DataFrames; applications are told apart by ``app_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.times import format_millis, int_div
from tidepool.operators.asof import with_latest
from tidepool.operators.cumulative import sums_at_markers
from tidepool.sources import eventlogs as el

# Task locality names and their codes.
LOCALITY_CODES = {"PROCESS_LOCAL": 0, "NODE_LOCAL": 1, "RACK_LOCAL": 2, "NO_PREF": 3, "ANY": 4}

# Stage measures: output column and accumulator name (after 'internal.metrics.').
STAGE_MEASURES = [
    ("executor_run_time", "executorRunTime"),
    ("executor_cpu_ns", "executorCpuTime"),
    ("jvm_gc_time", "jvmGCTime"),
    ("peak_execution_memory", "peakExecutionMemory"),
    ("bytes_read", "input.bytesRead"),
    ("records_read", "input.recordsRead"),
    ("bytes_written", "output.bytesWritten"),
    ("records_written", "output.recordsWritten"),
    ("shuffle_records_written", "shuffle.write.recordsWritten"),
]

# Stage names that mark file I/O (case-sensitive substrings).
IO_STAGE_PATTERN = "csv|orc|parquet|save|insert"
# Stage names whose 'number of output rows' gives the written record count.
WRITE_STAGE_PATTERN = "save|text"
OUTPUT_ROWS = "number of output rows"

# Application settings: output column, Spark property, default when absent.
APP_SETTINGS = [
    ("groups", "spark.group", ""),
    ("sub_groups", "spark.subGroup", ""),
    ("job_type", "spark.jobtype", ""),
    ("num_executors", "spark.executor.instances", "1"),
    ("executor_cores", "spark.executor.cores", "1"),
    ("executor_memory", "spark.executor.memory", "1"),
    ("queue_name", "spark.yarn.queue", "default_queue"),
]

WHOLE_NUMBER = r"^-?[0-9]+$"

RECORD_COLUMNS = [
    ("app_id", "string"), ("app_name", "string"), ("groups", "string"), ("sub_groups", "string"),
    ("job_type", "string"), ("app_start_time", "string"), ("app_end_time", "string"),
    ("app_duration", "int"), ("cpu_time", "int"), ("run_time", "int"), ("memory_usage", "int"),
    ("app_status", "string"), ("app_result", "string"), ("failure_reason", "string"),
    ("record_count", "string"), ("num_executors", "string"), ("executor_cores", "string"),
    ("executor_memory", "string"), ("queue_name", "string"), ("spark_user_name", "string"),
    ("number_of_tasks", "int"), ("number_of_stages", "int"), ("number_of_jobs", "int"),
    ("bytes_read", "bigint"), ("bytes_written", "bigint"), ("records_read", "bigint"),
    ("records_written", "bigint"),
]


def memoized(build):
    """Build a table from the event source once per source DataFrame.

    The same intermediate (stage attempts, owners, job ends, ...) feeds many tables of
    one job; reusing one DataFrame object keeps the sub-plans identical, so Spark
    reuses their shuffles instead of recomputing them for every table."""
    import functools

    @functools.wraps(build)
    def wrapper(lines: DataFrame) -> DataFrame:
        cache = getattr(lines, "_tidepool_memo", None)
        if cache is None:
            cache = {}
            try:
                lines._tidepool_memo = cache
            except AttributeError:
                return build(lines)
        if build.__name__ not in cache:
            cache[build.__name__] = build(lines)
        return cache[build.__name__]

    return wrapper


def whole_number(text: Column) -> Column:
    """Text of an optional minus sign and digits within bigint range, as a long."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


# ---------------------------------------------------------------------------
# Applications
# ---------------------------------------------------------------------------

@memoized
def apps_with_events(lines: DataFrame) -> DataFrame:
    """Distinct app_id of applications with at least one good event line.

    Validated events from ``materialize`` hold only some kinds, so the raw lines they
    came from are used when known: one parsing pass whose distinct app ids are
    combined map-side, so no line is shuffled."""
    raw = getattr(lines, "_tidepool_lines", None)
    if el.is_event_table(lines) and raw is None:
        return lines.select("app_id").distinct()
    source = raw if raw is not None else lines
    return el._checked(source).where(F.col("reason").isNull()).select("app_id").distinct()


@memoized
def app_starts(lines: DataFrame) -> DataFrame:
    """One row per application with a start event: name, start time, user, line position."""
    ev = el.parse(el.events_of(lines, [el.APP_START]), el.APP_START_SCHEMA)
    first = F.min_by(F.struct(F.col("e.`App Name`").alias("app_name"),
                              F.col("e.Timestamp").alias("start_ms"),
                              F.col("e.User").alias("user"),
                              F.col("pos").alias("start_pos")), F.col("pos"))
    return ev.groupBy("app_id").agg(first.alias("s")).select("app_id", "s.*")


@memoized
def app_ends(lines: DataFrame) -> DataFrame:
    """Each application's end time and line position (the last end event)."""
    ev = el.parse(el.events_of(lines, [el.APP_END]), el.APP_END_SCHEMA)
    last = F.max_by(F.struct(F.col("e.Timestamp").alias("end_ms"), F.col("pos").alias("end_pos")),
                    F.col("pos"))
    return ev.groupBy("app_id").agg(last.alias("x")).select("app_id", "x.*")


@memoized
def environment(lines: DataFrame) -> DataFrame:
    """The Spark properties of each application's last environment event."""
    ev = el.parse(el.events_of(lines, [el.ENV_UPDATE]), el.ENV_SCHEMA)
    return ev.groupBy("app_id").agg(
        F.max_by(F.col("e.`Spark Properties`"), F.col("pos")).alias("props"))


def settings_columns(props: Column) -> list[Column]:
    """Setting columns taken from a Spark properties map, with their defaults."""
    return [F.coalesce(F.try_element_at(props, F.lit(key)), F.lit(default)).alias(name)
            for name, key, default in APP_SETTINGS]


@memoized
def app_settings(lines: DataFrame) -> DataFrame:
    """Grouping labels, executor sizing and queue from the last environment event."""
    env = environment(lines)
    starts = app_starts(lines).select("app_id", F.col("user").alias("spark_user"))
    return env.join(starts, "app_id", "left").select(
        "app_id", *settings_columns(F.col("props")), "spark_user")


# ---------------------------------------------------------------------------
# Jobs and stage ownership
# ---------------------------------------------------------------------------

@memoized
def job_starts(lines: DataFrame) -> DataFrame:
    """Job start events: job id, submission time, listed stage ids, line position."""
    ev = el.parse(el.events_of(lines, [el.JOB_START]), el.JOB_START_SCHEMA)
    return ev.select("app_id", F.col("e.`Job ID`").alias("job_id"),
                     F.col("e.`Submission Time`").alias("submit_ms"),
                     F.col("e.`Stage IDs`").alias("stage_ids"), "pos")


@memoized
def job_ends(lines: DataFrame) -> DataFrame:
    """Job end events: job id, completion time, result and failure message."""
    ev = el.parse(el.events_of(lines, [el.JOB_END]), el.JOB_END_SCHEMA)
    return ev.select("app_id", F.col("e.`Job ID`").alias("job_id"),
                     F.col("e.`Completion Time`").alias("complete_ms"),
                     F.col("e.`Job Result`.Result").alias("job_result"),
                     F.col("e.`Job Result`.Exception.Message").alias("failure_message"), "pos")


@memoized
def stage_listings(lines: DataFrame) -> DataFrame:
    """One row for each stage that a job start lists, at the position of that start."""
    return job_starts(lines).select("app_id", "job_id", "pos", F.explode("stage_ids").alias("stage_id"))


def with_owner(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``job_id``: the job whose start, last in log order before the row's line,
    lists the row's stage (null when none). A stage shared by a later job passes to
    that job only for events after its start."""
    return with_latest(rows, listings, ["app_id", "stage_id"], "pos", "job_id")


@memoized
def job_metrics(lines: DataFrame) -> DataFrame:
    """One row per job with both a start and an end event."""
    s = job_starts(lines).select("app_id", "job_id", "submit_ms")
    e = job_ends(lines).select("app_id", "job_id", "complete_ms", "job_result", "failure_message")
    j = s.join(e, ["app_id", "job_id"])
    return j.select("app_id", "job_id",
                    format_millis(F.col("submit_ms")).alias("job_start_time"),
                    format_millis(F.col("complete_ms")).alias("job_end_time"),
                    int_div(F.col("complete_ms") - F.col("submit_ms"), 1000).alias("job_duration"),
                    "job_result", "failure_message")


# ---------------------------------------------------------------------------
# Stages
# ---------------------------------------------------------------------------

@memoized
def stage_completions(lines: DataFrame) -> DataFrame:
    """Raw completed stage attempts: ids, name, times in ms, parents, accumulables."""
    ev = el.parse(el.events_of(lines, [el.STAGE_COMPLETED]), el.STAGE_SCHEMA)
    i = "e.`Stage Info`"
    return ev.select(
        "app_id", "pos",
        F.col(f"{i}.`Stage ID`").alias("stage_id"),
        F.col(f"{i}.`Stage Attempt ID`").alias("stage_attempt"),
        F.col(f"{i}.`Stage Name`").alias("name"),
        F.col(f"{i}.`Number of Tasks`").alias("num_tasks"),
        F.col(f"{i}.`Submission Time`").alias("submit_ms"),
        F.col(f"{i}.`Completion Time`").alias("complete_ms"),
        F.col(f"{i}.`Failure Reason`").alias("failure_reason"),
        F.col(f"{i}.`Parent IDs`").alias("parent_ids"),
        F.col(f"{i}.Accumulables").alias("accs"))


def accumulator_value(accs: Column, name: str) -> Column:
    """Whole-number value of the first accumulable called ``name``; 0 when absent."""
    hits = F.filter(accs, lambda a: (a["Name"] == F.lit(name)) & a["Value"].rlike(WHOLE_NUMBER))
    return F.coalesce(whole_number(F.try_element_at(hits, F.lit(1))["Value"]), F.lit(0).cast("long"))


@memoized
def stage_attempts(lines: DataFrame) -> DataFrame:
    """Completed stage attempts with owning job and measures (internal columns kept)."""
    sc = with_owner(stage_completions(lines), stage_listings(lines))
    measures = [accumulator_value(F.col("accs"), f"internal.metrics.{acc}").alias(col)
                for col, acc in STAGE_MEASURES]
    return sc.select("*", *measures).withColumn(
        "executor_cpu_time", int_div(F.col("executor_cpu_ns"), 1_000_000))


@memoized
def stage_metrics(lines: DataFrame) -> DataFrame:
    """One row per completed stage attempt, failed ones included."""
    st = stage_attempts(lines)
    dur = F.when(F.col("submit_ms").isNotNull() & F.col("complete_ms").isNotNull(),
                 int_div(F.col("complete_ms") - F.col("submit_ms"), 1000))
    return st.select(
        "app_id", "job_id", "stage_id", "stage_attempt", "name",
        format_millis(F.col("submit_ms")).alias("submission_time"),
        format_millis(F.col("complete_ms")).alias("completion_time"),
        dur.alias("stage_duration"), "num_tasks",
        F.col("failure_reason").isNotNull().alias("failed"),
        "executor_run_time", "executor_cpu_time", "jvm_gc_time", "peak_execution_memory",
        "bytes_read", "bytes_written", "records_read", "records_written", "shuffle_records_written")


@memoized
def stage_accumulators(lines: DataFrame) -> DataFrame:
    """Accumulators of completed stage attempts that hold whole numbers."""
    sc = stage_completions(lines).select("app_id", "stage_id", "stage_attempt", "complete_ms",
                                         F.explode("accs").alias("a"))
    return sc.select("app_id", "stage_id", "stage_attempt", F.col("a.ID").alias("acc_id"),
                     F.col("a.Name").alias("name"), whole_number(F.col("a.Value")).alias("value"),
                     "complete_ms").where(F.col("value").isNotNull())


@memoized
def stage_owner(lines: DataFrame) -> DataFrame:
    """The owning job of each completed stage attempt."""
    return with_owner(stage_completions(lines), stage_listings(lines)).select(
        "app_id", "stage_id", "stage_attempt", "job_id")


# ---------------------------------------------------------------------------
# Tasks
# ---------------------------------------------------------------------------

@memoized
def task_ends(lines: DataFrame) -> DataFrame:
    """Task end events with stage, times, placement, flags and end reason."""
    ev = el.parse(el.events_of(lines, [el.TASK_END]), el.TASK_END_SCHEMA)
    ti, r = "e.`Task Info`", "e.`Task End Reason`"
    return ev.select(
        "app_id", "pos",
        F.col("e.`Stage ID`").alias("stage_id"),
        F.col("e.`Stage Attempt ID`").alias("stage_attempt"),
        F.col(f"{ti}.`Task ID`").alias("task_id"),
        F.col(f"{ti}.`Launch Time`").alias("launch_ms"),
        F.col(f"{ti}.`Finish Time`").alias("finish_ms"),
        F.col(f"{ti}.`Executor ID`").alias("executor_id"),
        F.col(f"{ti}.Host").alias("host"),
        F.col(f"{ti}.Locality").alias("locality"),
        F.col(f"{ti}.Speculative").alias("speculative"),
        F.col(f"{ti}.`Getting Result Time`").alias("getting_result_ms"),
        F.col(f"{ti}.Failed").alias("failed"),
        F.col(f"{ti}.Killed").alias("killed"),
        F.col(f"{r}.Reason").alias("reason"),
        F.col(f"{r}.`Class Name`").alias("reason_class"),
        F.col(f"{r}.Description").alias("reason_description"))


def locality_code(name: Column) -> Column:
    """Task locality name as its code (PROCESS_LOCAL 0 ... ANY 4), null for others."""
    codes = F.create_map(*[x for k, v in LOCALITY_CODES.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(codes, name)


@memoized
def task_metrics(lines: DataFrame) -> DataFrame:
    """One row per finished task attempt."""
    t = with_owner(task_ends(lines), stage_listings(lines))
    ok = ~F.coalesce(F.col("failed"), F.lit(False)) & ~F.coalesce(F.col("killed"), F.lit(False))
    reason = F.col("reason")
    end_class = F.when(reason == "ExceptionFailure", F.col("reason_class"))
    end_desc = (F.when(reason == "Success", F.lit("Success"))
                .when(reason == "TaskKilled", F.lit("Task Killed"))
                .when(reason == "ExceptionFailure", F.col("reason_description"))
                .otherwise(reason))
    grt = F.col("getting_result_ms")
    return t.select(
        "app_id", "job_id", "stage_id", "stage_attempt", "task_id",
        format_millis(F.col("launch_ms")).alias("launch_time"),
        format_millis(F.col("finish_ms")).alias("finish_time"),
        int_div(F.col("finish_ms") - F.col("launch_ms"), 1000).alias("duration"),
        "executor_id", "host", locality_code(F.col("locality")).alias("task_locality"),
        "speculative",
        F.when(grt == 0, F.lit(0).cast("long")).otherwise(F.col("finish_ms") - grt).alias("getting_result_ms"),
        ok.alias("successful"), end_class.alias("end_class"), end_desc.alias("end_description"))


# ---------------------------------------------------------------------------
# Application roll-ups
# ---------------------------------------------------------------------------

@memoized
def app_resources(lines: DataFrame) -> DataFrame:
    """CPU and run seconds, GC ms and summed peak memory (KiB) over stage attempts."""
    st = stage_attempts(lines)
    agg = st.groupBy("app_id").agg(F.sum("executor_cpu_time").alias("cpu_ms"),
                                   F.sum("executor_run_time").alias("run_ms"),
                                   F.sum("jvm_gc_time").alias("gc_time_ms"),
                                   F.sum("peak_execution_memory").alias("peak_bytes"))
    return agg.select("app_id", int_div(F.col("cpu_ms"), 1000).alias("cpu_time"),
                      int_div(F.col("run_ms"), 1000).alias("run_time"), "gc_time_ms",
                      int_div(F.col("peak_bytes"), 1024).alias("memory_usage"))


@memoized
def app_distinct_counts(lines: DataFrame) -> DataFrame:
    """Distinct task ids, completed stage ids and owning job ids per application (0 when none)."""
    tasks = task_ends(lines).groupBy("app_id").agg(F.countDistinct("task_id").alias("number_of_tasks"))
    owned = stage_owner(lines)
    stages = owned.groupBy("app_id").agg(F.countDistinct("stage_id").alias("number_of_stages"),
                                         F.countDistinct("job_id").alias("number_of_jobs"))
    out = apps_with_events(lines).join(tasks, "app_id", "left").join(stages, "app_id", "left")
    return out.select("app_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                  for c in ("number_of_tasks", "number_of_stages", "number_of_jobs")])


@memoized
def job_io(lines: DataFrame) -> DataFrame:
    """Reads and writes per job over all of its completed stage attempts."""
    st = stage_attempts(lines).where(F.col("job_id").isNotNull())
    return st.groupBy("app_id", "job_id").agg(
        *[F.sum(c).alias(c) for c in ("records_read", "bytes_read", "records_written", "bytes_written")])


IO_COLUMNS = ["bytes_read", "bytes_written", "records_read", "records_written", "shuffle_records_written"]


def is_io_stage(name: Column) -> Column:
    """True when a stage name marks file I/O."""
    return F.coalesce(name.rlike(IO_STAGE_PATTERN), F.lit(False))


@memoized
def app_io(lines: DataFrame) -> DataFrame:
    """Reads, writes and shuffle records written per application over file-I/O stages."""
    st = stage_attempts(lines).where(is_io_stage(F.col("name")))
    sums = st.groupBy("app_id").agg(*[F.sum(c).alias(c) for c in IO_COLUMNS])
    out = apps_with_events(lines).join(sums, "app_id", "left")
    return out.select("app_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in IO_COLUMNS])


@memoized
def app_record_count(lines: DataFrame) -> DataFrame:
    """Output rows of the last write stage; app_io's records written when none or 0."""
    accs = stage_accumulators(lines).where(F.col("name") == OUTPUT_ROWS)
    writes = stage_completions(lines).where(F.coalesce(F.col("name").rlike(WRITE_STAGE_PATTERN), F.lit(False))) \
        .select("app_id", "stage_id", "stage_attempt")
    cand = accs.join(writes, ["app_id", "stage_id", "stage_attempt"])
    order = F.struct(F.coalesce(F.col("complete_ms"), F.lit(-(2 ** 62))), F.col("acc_id"))
    last = cand.groupBy("app_id").agg(F.max_by("value", order).alias("n"))
    io = app_io(lines).select("app_id", "records_written")
    out = io.join(last, "app_id", "left")
    rc = F.when(F.col("n").isNull() | (F.col("n") == 0), F.col("records_written")).otherwise(F.col("n"))
    return out.select("app_id", rc.cast("string").alias("record_count"))


@memoized
def app_outcome(lines: DataFrame) -> DataFrame:
    """Any failed job, the first failure in (completion time, job id) order, and the result."""
    je = job_ends(lines)
    failed = F.col("job_result") == "JobFailed"
    agg = je.groupBy("app_id").agg(
        F.bool_or(F.coalesce(failed, F.lit(False))).alias("any_failed"),
        F.min_by(F.when(failed, F.coalesce(F.col("failure_message"), F.lit(""))),
                 F.when(failed, F.struct("complete_ms", "job_id"))).alias("msg"))
    out = apps_with_events(lines).join(agg, "app_id", "left")
    any_failed = F.coalesce(F.col("any_failed"), F.lit(False))
    return out.select("app_id", any_failed.alias("any_failed"),
                      F.coalesce(F.col("msg"), F.lit("")).alias("failure_reason"),
                      F.when(any_failed, F.lit("Failed")).otherwise(F.lit("Success")).alias("app_result"))


# ---------------------------------------------------------------------------
# Application records (27 fields)
# ---------------------------------------------------------------------------

INT_RANGE = (-(2 ** 31), 2 ** 31 - 1)


def checked_int(col: Column, name: str) -> Column:
    """Cast to int, raising instead of wrapping when the value does not fit (whatever
    the session's ANSI setting)."""
    fits = col.isNull() | col.cast("long").between(*INT_RANGE)
    return F.when(fits, col.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} does not fit an int: "), col.cast("string")))).cast("int")


def _record(cols: dict[str, Column]) -> list[Column]:
    return [(checked_int(cols[name], name) if t == "int" else cols[name].cast(t)).alias(name)
            for name, t in RECORD_COLUMNS]


@memoized
def _identity(lines: DataFrame) -> DataFrame:
    """Start event joined with the last environment event's settings."""
    starts = app_starts(lines)
    env = environment(lines)
    return starts.join(env, "app_id", "left").select(
        "app_id", "app_name", "start_ms", "start_pos", "user", *settings_columns(F.col("props")))


def record_columns(extra: dict[str, Column]) -> list[Column]:
    """The fields of an application record: identity and settings from the row, the others as given."""
    start_txt = format_millis(F.col("start_ms"))
    base = {"app_id": F.col("app_id"), "app_name": F.col("app_name"),
            "app_start_time": start_txt, "spark_user_name": F.col("user")}
    for name, _, _ in APP_SETTINGS:
        base[name] = F.col(name)
    base.update(extra)
    return _record(base)


@memoized
def app_start_record(lines: DataFrame) -> DataFrame:
    """The record published when an application starts: identity, settings, zeros."""
    zero = F.lit(0)
    return _identity(lines).select(*record_columns({
        "app_end_time": format_millis(F.col("start_ms")), "app_duration": zero, "cpu_time": zero,
        "run_time": zero, "memory_usage": zero, "app_status": F.lit("Running"),
        "app_result": F.lit(""), "failure_reason": F.lit(""), "record_count": F.lit("0"),
        "number_of_tasks": zero, "number_of_stages": zero, "number_of_jobs": zero,
        "bytes_read": zero, "bytes_written": zero, "records_read": zero, "records_written": zero}),
        F.col("start_pos").alias("record_pos"))


PROGRESS_MEASURES = ["cpu_ms", "run_ms", "peak_bytes", "tasks", "stages", "jobs",
                     "bytes_read", "bytes_written", "records_read", "records_written"]


def _first_seen(rows: DataFrame, id_col: str, measure: str) -> DataFrame:
    """+1 at the first line (in log order) where each id of an application appears."""
    first = rows.where(F.col(id_col).isNotNull()).groupBy("app_id", id_col).agg(F.min("pos").alias("pos"))
    return first.select("app_id", "pos", F.lit(1).cast("long").alias(measure))


@memoized
def _contributions(lines: DataFrame) -> DataFrame:
    st = stage_attempts(lines)
    io = is_io_stage(F.col("name"))
    zero = F.lit(0).cast("long")
    stage_rows = st.select("app_id", "pos",
                           F.col("executor_cpu_time").alias("cpu_ms"),
                           F.col("executor_run_time").alias("run_ms"),
                           F.col("peak_execution_memory").alias("peak_bytes"),
                           *[F.when(io, F.col(c)).otherwise(zero).alias(c)
                             for c in ("bytes_read", "bytes_written", "records_read", "records_written")])
    parts = [stage_rows,
             _first_seen(task_ends(lines), "task_id", "tasks"),
             _first_seen(st, "stage_id", "stages"),
             _first_seen(st, "job_id", "jobs")]
    out = None
    for p in parts:
        p = p.select("app_id", "pos", *[F.col(m) if m in p.columns else zero.alias(m)
                                        for m in PROGRESS_MEASURES])
        out = p if out is None else out.unionByName(p)
    return out


@memoized
def app_progress(lines: DataFrame) -> DataFrame:
    """A cumulative running record at each job end of applications with a start event.

    Totals up to each job end come from ``sums_at_markers``: chunked prefix sums over
    log positions, so a long-running application is never summed in a single task.
    """
    ident = _identity(lines)
    markers = job_ends(lines).select("app_id", "pos", "job_id", "complete_ms") \
        .join(ident.select("app_id"), "app_id", "left_semi")
    sums = sums_at_markers(_contributions(lines), markers, ["app_id"], "pos", PROGRESS_MEASURES)
    rec = sums.join(ident, "app_id")
    zero = F.lit(0)
    out = rec.select(*record_columns({
        "app_end_time": format_millis(F.col("start_ms")),
        "app_duration": int_div(F.col("complete_ms") - F.col("start_ms"), 1000),
        "cpu_time": int_div(F.col("cpu_ms"), 1000), "run_time": int_div(F.col("run_ms"), 1000),
        "memory_usage": int_div(F.col("peak_bytes"), 1024),
        "app_status": F.lit("Running"), "app_result": F.lit("InProgress"),
        "failure_reason": F.lit(""), "record_count": F.lit("0"),
        "number_of_tasks": F.coalesce(F.col("tasks"), zero),
        "number_of_stages": F.coalesce(F.col("stages"), zero),
        "number_of_jobs": F.coalesce(F.col("jobs"), zero),
        **{c: F.coalesce(F.col(c), zero) for c in ("bytes_read", "bytes_written", "records_read",
                                                   "records_written")}}),
        F.col("job_id").cast("int").alias("job_id"), F.col("pos").alias("record_pos"))
    return out


@memoized
def app_final_record(lines: DataFrame) -> DataFrame:
    """The 'Complete' record of each application with both a start and an end event."""
    ident = _identity(lines).join(app_ends(lines), "app_id")
    res = app_resources(lines).select("app_id", "cpu_time", "run_time", "memory_usage")
    rec = (ident.join(res, "app_id", "left")
           .join(app_outcome(lines).select("app_id", "app_result", "failure_reason"), "app_id", "left")
           .join(app_record_count(lines), "app_id", "left")
           .join(app_distinct_counts(lines), "app_id", "left")
           .join(app_io(lines).drop("shuffle_records_written"), "app_id", "left"))
    zero = F.lit(0)
    return rec.select(*record_columns({
        "app_end_time": format_millis(F.col("end_ms")),
        "app_duration": int_div(F.col("end_ms") - F.col("start_ms"), 1000),
        "cpu_time": F.coalesce(F.col("cpu_time"), zero),
        "run_time": F.coalesce(F.col("run_time"), zero),
        "memory_usage": F.coalesce(F.col("memory_usage"), zero),
        "app_status": F.lit("Complete"),
        "app_result": F.coalesce(F.col("app_result"), F.lit("Success")),
        "failure_reason": F.coalesce(F.col("failure_reason"), F.lit("")),
        "record_count": F.coalesce(F.col("record_count"), F.lit("0")),
        **{c: F.coalesce(F.col(c), zero) for c in ("number_of_tasks", "number_of_stages", "number_of_jobs",
                                                   "bytes_read", "bytes_written", "records_read",
                                                   "records_written")}}),
        F.col("end_pos").alias("record_pos"))


@memoized
def current_records(lines: DataFrame) -> DataFrame:
    """Latest record per application: final if it ended, else its last progress
    record, else its start record (``record_pos`` orders them)."""
    recs = (app_start_record(lines)
            .unionByName(app_progress(lines).drop("job_id"))
            .unionByName(app_final_record(lines)))
    stage = F.when(F.col("app_status") == "Complete", 2).when(F.col("app_result") == "InProgress", 1).otherwise(0)
    latest = recs.groupBy("app_id").agg(
        F.max_by(F.struct(*[c for c, _ in RECORD_COLUMNS], "record_pos"),
                 F.struct(stage, F.col("record_pos"))).alias("r"))
    return latest.select("r.*")


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

def app_activity(lines: DataFrame) -> DataFrame:
    """Id, name, user, duration and raw stage-completed and task-end line counts."""
    starts = app_starts(lines)
    env = environment(lines)
    ends = app_ends(lines)
    counts = el.events_of(lines, [el.STAGE_COMPLETED, el.TASK_END]).groupBy("app_id").agg(
        F.count_if(F.col("event") == el.STAGE_COMPLETED).alias("number_of_stages"),
        F.count_if(F.col("event") == el.TASK_END).alias("number_of_tasks"))
    out = starts.join(env, "app_id", "left").join(ends, "app_id", "left").join(counts, "app_id", "left")
    return out.select(
        "app_id",
        F.coalesce(F.try_element_at(F.col("props"), F.lit("spark.app.name")),
                   F.lit("default_app_name")).alias("app_name"),
        "user", int_div(F.col("end_ms") - F.col("start_ms"), 1000).alias("app_duration"),
        F.coalesce(F.col("number_of_stages"), F.lit(0)).cast("int").alias("number_of_stages"),
        F.coalesce(F.col("number_of_tasks"), F.lit(0)).cast("int").alias("number_of_tasks"))


TIMELINE_SCHEMA = ("Timestamp bigint, `Job ID` bigint, `Submission Time` bigint, `Completion Time` bigint, "
                   "`Stage ID` bigint, `Stage Attempt ID` int, "
                   "`Stage Info` struct<`Stage ID`: bigint, `Stage Attempt ID`: int, "
                   "`Submission Time`: bigint, `Completion Time`: bigint>, "
                   "`Task Info` struct<`Task ID`: bigint, `Launch Time`: bigint, `Finish Time`: bigint>")

# Event name -> (level, phase).
TIMELINE_EVENTS = {
    el.APP_START: ("application", "start"), el.APP_END: ("application", "end"),
    el.JOB_START: ("job", "start"), el.JOB_END: ("job", "end"),
    el.STAGE_SUBMITTED: ("stage", "start"), el.STAGE_COMPLETED: ("stage", "end"),
    el.TASK_START: ("task", "start"), el.TASK_END: ("task", "end"),
}


def event_timeline(lines: DataFrame) -> DataFrame:
    """One row per start or end event with its level, phase, own time, id and attempt."""
    ev = el.parse(el.events_of(lines, list(TIMELINE_EVENTS)), TIMELINE_SCHEMA)
    def e(field: str) -> Column:
        return F.col(f"e.{field}")
    level = F.create_map(*[x for k, (lv, _) in TIMELINE_EVENTS.items() for x in (F.lit(k), F.lit(lv))])
    phase = F.create_map(*[x for k, (_, ph) in TIMELINE_EVENTS.items() for x in (F.lit(k), F.lit(ph))])
    ev_name = F.col("event")
    ms = (F.when(ev_name.isin(el.APP_START, el.APP_END), e("Timestamp"))
          .when(ev_name == el.JOB_START, e("`Submission Time`"))
          .when(ev_name == el.JOB_END, e("`Completion Time`"))
          .when(ev_name == el.STAGE_SUBMITTED, e("`Stage Info`.`Submission Time`"))
          .when(ev_name == el.STAGE_COMPLETED, e("`Stage Info`.`Completion Time`"))
          .when(ev_name == el.TASK_START, e("`Task Info`.`Launch Time`"))
          .when(ev_name == el.TASK_END, e("`Task Info`.`Finish Time`")))
    ident = (F.when(ev_name.isin(el.JOB_START, el.JOB_END), e("`Job ID`"))
             .when(ev_name.isin(el.STAGE_SUBMITTED, el.STAGE_COMPLETED), e("`Stage Info`.`Stage ID`"))
             .when(ev_name.isin(el.TASK_START, el.TASK_END), e("`Task Info`.`Task ID`")))
    attempt = (F.when(ev_name.isin(el.STAGE_SUBMITTED, el.STAGE_COMPLETED), e("`Stage Info`.`Stage Attempt ID`"))
               .when(ev_name.isin(el.TASK_START, el.TASK_END), e("`Stage Attempt ID`")))
    return ev.select("app_id", "log_path", "line_no", level[ev_name].alias("level"),
                     phase[ev_name].alias("phase"), F.timestamp_millis(ms).alias("time"),
                     ident.cast("long").alias("id"), attempt.cast("int").alias("attempt"))


def job_tree(lines: DataFrame) -> DataFrame:
    """Each finished job with its stage attempts, each holding its sorted task ids."""
    jobs = job_metrics(lines).select("app_id", "job_id")
    tasks = task_metrics(lines).groupBy("app_id", "job_id", "stage_id", "stage_attempt").agg(
        F.sort_array(F.collect_list("task_id")).alias("tasks"))
    stages = stage_metrics(lines).select("app_id", "job_id", "stage_id", "stage_attempt", "name") \
        .join(tasks, ["app_id", "job_id", "stage_id", "stage_attempt"], "left")
    nested = stages.groupBy("app_id", "job_id").agg(F.sort_array(F.collect_list(F.struct(
        "stage_id", "stage_attempt", "name",
        F.coalesce(F.col("tasks"), F.array().cast("array<bigint>")).alias("tasks")))).alias("stages"))
    empty = F.array().cast("array<struct<stage_id:int,stage_attempt:int,name:string,tasks:array<bigint>>>")
    return jobs.join(nested, ["app_id", "job_id"], "left").select(
        "app_id", "job_id", F.coalesce(F.col("stages"), empty).alias("stages"))


def task_failure_reasons(tasks: DataFrame) -> DataFrame:
    """Failed task rows per application and reason, with distinct stages."""
    failed = tasks.where(~F.col("successful"))
    reason = F.coalesce(F.col("end_class"), F.col("end_description"))
    return failed.groupBy("app_id", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("n_tasks"), F.countDistinct("stage_id").alias("n_stages"))


def executor_host_load(tasks: DataFrame) -> DataFrame:
    """Task counts, failures, durations and data-local share per application and host."""
    local = F.col("task_locality").isin(0, 1)
    return tasks.groupBy("app_id", "host").agg(
        F.count(F.lit(1)).alias("n_tasks"),
        F.count_if(~F.col("successful")).alias("n_failed"),
        F.sum("duration").alias("sum_duration"),
        F.max("duration").alias("max_duration"),
        (F.count_if(F.coalesce(local, F.lit(False))) / F.count(F.lit(1))).alias("local_share"))


def slowest_stages(stages: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` stage attempts per application by duration. The rank filter lets Spark
    keep only k rows per group inside each map task before the shuffle."""
    w = Window.partitionBy("app_id").orderBy(F.col("stage_duration").desc(), "stage_id", "stage_attempt")
    ranked = stages.where(F.col("stage_duration").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "app_id", F.col("rank").cast("int").alias("rank"), "stage_id", "stage_attempt", "name", "stage_duration")


def speculative_tasks(tasks: DataFrame) -> DataFrame:
    """Speculative task rows per stage: total, killed and successful."""
    spec = tasks.where(F.col("speculative"))
    return spec.groupBy("app_id", "stage_id").agg(
        F.count(F.lit(1)).alias("n_speculative"),
        F.count_if(F.col("end_description") == "Task Killed").alias("n_killed"),
        F.count_if(F.col("successful")).alias("n_successful"))


def task_duration_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per stage: successful task count and approximate duration quantiles in ms."""
    t = task_ends(lines).where(~F.coalesce(F.col("failed"), F.lit(False))
                               & ~F.coalesce(F.col("killed"), F.lit(False)))
    d = (F.col("finish_ms") - F.col("launch_ms")).alias("d")
    agg = t.select("app_id", "stage_id", d).where(F.col("d").isNotNull()).groupBy("app_id", "stage_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("d", [0.5, 0.95], accuracy).alias("q"))
    return agg.select("app_id", "stage_id", "n", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"))


DEPTH_SCHEMA = "app_id string, job_id int, n_stages int, depth int"


def _longest_chain(pdf):
    """Longest stage -> parent chain among the stages one job lists (pandas, one job)."""
    import pandas as pd

    listed = set(int(s) for s in pdf["stage_id"].dropna())
    parents: dict[int, set[int]] = {s: set() for s in listed}
    for s, ps in zip(pdf["stage_id"], pdf["parents"]):
        if s is None or ps is None or (isinstance(s, float) and s != s):
            continue
        parents[int(s)].update(int(p) for p in ps if p is not None and int(p) in listed)
    memo: dict[int, int] = {}

    def depth(s: int, seen: frozenset) -> int:
        if s in memo:
            return memo[s]
        best = 1
        for p in parents.get(s, ()):
            if p not in seen:
                best = max(best, 1 + depth(p, seen | {s}))
        memo[s] = best
        return best

    d = max((depth(s, frozenset()) for s in listed), default=0)
    return pd.DataFrame({"app_id": [pdf["app_id"].iloc[0]], "job_id": [int(pdf["job_id"].iloc[0])],
                         "n_stages": [int(pdf["n_stages"].iloc[0])], "depth": [d]})


def stage_dependency_depth(lines: DataFrame) -> DataFrame:
    """Per job start: listed stage count and the longest parent chain among them.

    Each job's stages form a small graph, so the chain is solved per job with a
    grouped pandas function; the grouping shuffle spreads jobs over all tasks.
    """
    from tidepool.session import ship_package
    ship_package(lines.sparkSession)
    js = job_starts(lines)
    info = el.parse(el.events_of(lines, [el.STAGE_SUBMITTED, el.STAGE_COMPLETED]),
                    "`Stage Info` struct<`Stage ID`: int, `Parent IDs`: array<int>>")
    parents = info.select("app_id", F.col("e.`Stage Info`.`Stage ID`").alias("stage_id"),
                          F.explode("e.`Stage Info`.`Parent IDs`").alias("parent")) \
        .groupBy("app_id", "stage_id").agg(F.collect_set("parent").alias("parents"))
    listed = js.select("app_id", "job_id", F.size(F.coalesce("stage_ids", F.array())).alias("n_stages"),
                       F.explode_outer("stage_ids").alias("stage_id"))
    edges = listed.join(parents, ["app_id", "stage_id"], "left")
    return edges.groupBy("app_id", "job_id").applyInPandas(_longest_chain, DEPTH_SCHEMA)


def stage_task_skew(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per stage attempt: successful tasks, approximate median and exact longest task
    time in ms, and their ratio, to find stages held up by a few slow tasks."""
    t = task_ends(lines).where(~F.coalesce(F.col("failed"), F.lit(False))
                               & ~F.coalesce(F.col("killed"), F.lit(False)))
    d = (F.col("finish_ms") - F.col("launch_ms")).alias("d")
    agg = t.select("app_id", "stage_id", "stage_attempt", d).where(F.col("d").isNotNull()) \
        .groupBy("app_id", "stage_id", "stage_attempt").agg(
            F.count(F.lit(1)).alias("n_tasks"), F.percentile_approx("d", 0.5, accuracy).alias("median_ms"),
            F.max("d").alias("max_ms"))
    ratio = F.when(F.col("median_ms") > 0, F.col("max_ms") / F.col("median_ms"))
    return agg.withColumn("skew", ratio)
