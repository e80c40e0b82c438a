"""Scheduler event logs: one JSON event per line, many applications per folder.

Lines arrive as (log_path, line_no, value). The application id comes from the path:
rolled logs live in ``eventlog_v2_<app>/events_<n>_<app>`` (n orders the files),
single-file logs are named ``<app>`` or ``<app>.inprogress``. Log order within an
application is (file_seq, line_no), packed into one sortable ``pos``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.jsontext import is_one_object, sealed_object
from tidepool.sources.files import read_text_lines
from tidepool.sources.tables import read_table

ROLLED_LOG = r"(^|/)eventlog_v2_([^/]+)/events_([0-9]+)_[^/]*$"
LINE_BITS = 40  # pos = file_seq << 40 | line_no; a file holds fewer than 2^40 lines

APP_START = "SparkListenerApplicationStart"
APP_END = "SparkListenerApplicationEnd"
ENV_UPDATE = "SparkListenerEnvironmentUpdate"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
STAGE_SUBMITTED = "SparkListenerStageSubmitted"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_START = "SparkListenerTaskStart"
TASK_END = "SparkListenerTaskEnd"

APP_START_SCHEMA = "`App Name` string, `App ID` string, Timestamp bigint, User string"
APP_END_SCHEMA = "Timestamp bigint"
ENV_SCHEMA = "`Spark Properties` map<string,string>"
JOB_START_SCHEMA = "`Job ID` int, `Submission Time` bigint, `Stage IDs` array<int>"
JOB_END_SCHEMA = ("`Job ID` int, `Completion Time` bigint, "
                  "`Job Result` struct<Result: string, Exception: struct<Message: string>>")
STAGE_INFO = ("`Stage ID` int, `Stage Attempt ID` int, `Stage Name` string, `Number of Tasks` int, "
              "`Parent IDs` array<int>, `Submission Time` bigint, `Completion Time` bigint, "
              "`Failure Reason` string, Accumulables array<struct<ID: bigint, Name: string, Value: string>>")
STAGE_SCHEMA = f"`Stage Info` struct<{STAGE_INFO}>"
TASK_INFO = ("`Task ID` bigint, `Launch Time` bigint, `Finish Time` bigint, `Executor ID` string, "
             "Host string, Locality string, Speculative boolean, `Getting Result Time` bigint, "
             "Failed boolean, Killed boolean")
TASK_END_SCHEMA = ("`Stage ID` int, `Stage Attempt ID` int, "
                   "`Task End Reason` struct<Reason: string, `Class Name`: string, Description: string>, "
                   f"`Task Info` struct<{TASK_INFO}>")
TASK_START_SCHEMA = f"`Stage ID` int, `Stage Attempt ID` int, `Task Info` struct<{TASK_INFO}>"


def app_id_of(path: Column) -> Column:
    """Application id named by an event-log path."""
    rolled = F.regexp_extract(path, ROLLED_LOG, 2)
    single = F.regexp_replace(F.element_at(F.split(path, "/"), -1), r"\.inprogress$", "")
    return F.when(rolled != "", rolled).otherwise(single)


def file_seq_of(path: Column) -> Column:
    """Position of a rolled log file within its application (1 for single files)."""
    seq = F.regexp_extract(path, ROLLED_LOG, 3)
    return F.when(seq != "", seq.cast("int")).otherwise(F.lit(1))


def log_pos(file_seq: Column, line_no: Column) -> Column:
    """One long that sorts lines of an application in log order."""
    return F.shiftleft(file_seq.cast("long"), LINE_BITS) + line_no.cast("long")


def _checked(lines: DataFrame) -> DataFrame:
    """Add app_id, file_seq, the event name and, for bad lines, the reason.

    Built as two projections (rather than a chain of ``withColumn``) to keep the
    plan small for the many jobs that start from it."""
    parsed = lines.select("*", sealed_object(F.col("value"), "Event variant").alias("_v"))
    ok, name = is_one_object(F.col("_v"), F.col("value")), F.col("_v.v.Event")
    event = F.when(ok & (F.schema_of_variant(name) == "STRING"), F.variant_get(name, "$", "string"))
    reason = F.when(~ok, F.lit("not_json")).when(event.isNull(), F.lit("no_event"))
    keep = [c for c in lines.columns]
    return parsed.select(*keep, event.alias("event"), reason.alias("reason"),
                         app_id_of(F.col("log_path")).alias("app_id"),
                         file_seq_of(F.col("log_path")).alias("file_seq"))


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into good events and a quarantine.

    A line is good when it is one JSON object whose 'Event' is a string. Repeated
    copies of a line (same log_path and line_no, identical text) count once; they
    are removed with ``distinct()``, a hash aggregation over whole rows. Returns
    (events[app_id, log_path, file_seq, line_no, event, json],
     quarantine[app_id, log_path, line_no, text, reason]).
    """
    checked = _checked(lines.select("log_path", "line_no", "value").distinct())
    good = checked.where(F.col("reason").isNull()).select(
        "app_id", "log_path", "file_seq", "line_no", "event", F.col("value").alias("json"))
    bad = checked.where(F.col("reason").isNotNull()).select(
        "app_id", "log_path", "line_no", F.col("value").alias("text"), "reason")
    return good, bad


def is_event_table(source: DataFrame) -> bool:
    """True for already-validated events (from ``materialize``), False for raw lines."""
    return "event" in source.columns and "pos" in source.columns


def events_of(source: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Good events of the given kinds with their log position ``pos``.

    ``source`` is either raw lines or the validated events of ``materialize``. Raw
    lines are first narrowed by a plain substring test on the text (an event named
    X always contains the text X), so parsing and de-duplication only touch the
    lines a job needs.
    """
    if is_event_table(source):
        return source.where(F.col("event").isin(list(kinds)))
    cond = None
    for k in kinds:
        c = F.col("value").contains(k)
        cond = c if cond is None else cond | c
    good, _ = ingest(source.where(cond))
    return (good.where(F.col("event").isin(list(kinds)))
            .withColumn("pos", log_pos(F.col("file_seq"), F.col("line_no"))))


METRIC_EVENTS = [APP_START, APP_END, ENV_UPDATE, JOB_START, JOB_END, STAGE_COMPLETED, TASK_END]


def materialize(lines: DataFrame, kinds: Sequence[str] | None = METRIC_EVENTS) -> DataFrame:
    """Validated events of ``kinds`` (all kinds when None; one per distinct line, with
    ``pos``), checkpointed to the shared checkpoint folder. Jobs that derive several
    tables from the same logs pass this instead of raw lines, so lines are read,
    de-duplicated and checked once; each table then only selects its event kind and
    parses its fields.

    The copy is a Parquet table in a fresh folder under ``spark.checkpoint.dir``: it
    is computed once, survives lost executors, and cuts the lineage back to the logs."""
    from tidepool.session import scratch_path
    spark = lines.sparkSession
    if kinds is None:
        good, _ = ingest(lines)
        events = good.withColumn("pos", log_pos(F.col("file_seq"), F.col("line_no")))
    else:
        events = events_of(lines, kinds)
    path = scratch_path(spark, "events")
    events.write.parquet(path)
    out = spark.read.parquet(path)
    try:
        out._tidepool_lines = lines  # the raw lines, for facts about all event kinds
    except AttributeError:
        pass
    return out


def parse(events: DataFrame, schema: str) -> DataFrame:
    """Event rows plus the fields of ``schema`` taken from their JSON text."""
    return events.withColumn("e", F.from_json("json", schema, {"mode": "PERMISSIVE"}))


def read_event_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event-line table (log_path, line_no, value) of a data folder."""
    return read_table(spark, base_dir, "spark_event_lines")


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Event-log files (plain JSON lines) as (log_path, line_no, value)."""
    return read_text_lines(spark, path, "log_path")
