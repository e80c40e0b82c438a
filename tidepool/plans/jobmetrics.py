"""Job-metrics jobs over a data folder holding spark_event_lines.parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators import appusage, capacity
from tidepool.operators import jobmetrics as jm
from tidepool.operators import payloads as pl
from tidepool.session import run_folder, scratch_path, stored
from tidepool.sinks.tables import KeyedTable
from tidepool.sinks.topics import publish
from tidepool.sources import eventlogs as el
from tidepool.sources.tables import read_table


def _lines(spark, base_dir: str) -> DataFrame:
    return el.read_event_lines(spark, base_dir)


def _events(spark, base_dir: str) -> DataFrame:
    """Validated metric events, read and checked once, for jobs that combine several
    event kinds."""
    return el.materialize(_lines(spark, base_dir), el.METRIC_EVENTS)


def scheduler_event_ingest(lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Good events of every application; with ``out_dir`` the typed event table
    (partitioned by event) and the quarantine of bad lines are written into a new
    run folder there."""
    good, bad = el.ingest(lines)
    if out_dir:
        run = run_folder(out_dir)
        good.write.partitionBy("event").parquet(os.path.join(run, "events"))
        bad.write.parquet(os.path.join(run, "quarantine"))
        return good.sparkSession.read.parquet(os.path.join(run, "events")).select(
            "app_id", "log_path", "file_seq", "line_no", "event", "json")
    return good


def scheduler_event_ingest_job(spark, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Event lines attached to their application, parsed and checked; bad lines set aside."""
    return scheduler_event_ingest(_lines(spark, base_dir), out_dir or scratch_path(spark, "event_ingest"))


def stage_job_owner_job(spark, base_dir: str) -> DataFrame:
    """The job owning each completed stage attempt when it completed."""
    return jm.stage_owner(_lines(spark, base_dir))


def task_metrics_job(spark, base_dir: str) -> DataFrame:
    """One row per finished task attempt."""
    return jm.task_metrics(_lines(spark, base_dir))


def stage_metrics_job(spark, base_dir: str) -> DataFrame:
    """One row per completed stage attempt."""
    return jm.stage_metrics(_lines(spark, base_dir))


def job_metrics_job(spark, base_dir: str) -> DataFrame:
    """One row per finished job."""
    return jm.job_metrics(_lines(spark, base_dir))


def stage_accumulators_job(spark, base_dir: str) -> DataFrame:
    """Whole-number accumulators of completed stage attempts."""
    return jm.stage_accumulators(_lines(spark, base_dir)).drop("complete_ms")


def app_settings_job(spark, base_dir: str) -> DataFrame:
    """Grouping labels, executor sizing, queue and user per application, with defaults."""
    return jm.app_settings(_lines(spark, base_dir))


def app_resources_job(spark, base_dir: str) -> DataFrame:
    """CPU and run seconds, GC time and summed peak memory (KiB) per application."""
    return jm.app_resources(_events(spark, base_dir))


def app_distinct_counts_job(spark, base_dir: str) -> DataFrame:
    """Distinct finished tasks, completed stages and owning jobs per application."""
    return jm.app_distinct_counts(_events(spark, base_dir))


def job_io_job(spark, base_dir: str) -> DataFrame:
    """Records and bytes read and written per job, over all its completed stage attempts."""
    return jm.job_io(_events(spark, base_dir))


def app_io_job(spark, base_dir: str) -> DataFrame:
    """Bytes and records read and written per application over file-I/O stages."""
    return jm.app_io(_events(spark, base_dir))


def app_record_count_job(spark, base_dir: str) -> DataFrame:
    """Record count of each application's last write, with a fallback to records written."""
    return jm.app_record_count(_events(spark, base_dir))


def app_outcome_job(spark, base_dir: str) -> DataFrame:
    """Whether any job failed, the first failure message and the overall result per application."""
    return jm.app_outcome(_events(spark, base_dir))


def app_start_record_job(spark, base_dir: str) -> DataFrame:
    """The 27-field record published when an application starts."""
    return jm.app_start_record(_lines(spark, base_dir)).drop("record_pos")


def app_progress_job(spark, base_dir: str) -> DataFrame:
    """Cumulative running records of each application at each of its job ends."""
    return jm.app_progress(_events(spark, base_dir)).drop("record_pos")


def app_activity_report_job(spark, base_dir: str) -> DataFrame:
    """Id, name, user, duration and raw stage and task event counts per application."""
    return jm.app_activity(_events(spark, base_dir))


def event_timeline_job(spark, base_dir: str) -> DataFrame:
    """Start and end of applications, jobs, stages and tasks, one row per event line."""
    return jm.event_timeline(_lines(spark, base_dir))


def job_tree_job(spark, base_dir: str) -> DataFrame:
    """Each finished job with its stage attempts and their sorted task ids."""
    return jm.job_tree(_events(spark, base_dir))


def task_failure_reasons_job(spark, base_dir: str) -> DataFrame:
    """Failed task attempts per application and reason, with the stages they hit."""
    return jm.task_failure_reasons(jm.task_metrics(_lines(spark, base_dir)))


def executor_host_load_job(spark, base_dir: str) -> DataFrame:
    """Tasks, failures, durations and data-local share per application and host."""
    return jm.executor_host_load(jm.task_metrics(_lines(spark, base_dir)))


def slowest_stages_top_job(spark, base_dir: str) -> DataFrame:
    """The three longest completed stage attempts of each application."""
    return jm.slowest_stages(jm.stage_metrics(_lines(spark, base_dir)), 3)


def speculative_task_report_job(spark, base_dir: str) -> DataFrame:
    """Speculative attempts per stage: how many ran, were killed and succeeded."""
    return jm.speculative_tasks(jm.task_metrics(_lines(spark, base_dir)))


def stage_dependency_depth_job(spark, base_dir: str) -> DataFrame:
    """Per job: listed stages and the longest chain of parent stages among them."""
    return jm.stage_dependency_depth(_lines(spark, base_dir))


def task_duration_quantiles_job(spark, base_dir: str) -> DataFrame:
    """Exact count and approximate median and 95th percentile of task time per stage."""
    return jm.task_duration_quantiles(_lines(spark, base_dir))


# ---------------------------------------------------------------------------
# The same tables in DuckDB SQL over the line table, used to cross-check the jobs.
# ---------------------------------------------------------------------------

EVENTS_SQL = r"""
WITH l AS (SELECT DISTINCT log_path, line_no, value FROM spark_event_lines),
p AS (
  SELECT log_path, line_no, value,
         regexp_extract(log_path, '(^|/)eventlog_v2_([^/]+)/events_([0-9]+)_[^/]*$', 2) AS rolled_app,
         regexp_extract(log_path, '(^|/)eventlog_v2_([^/]+)/events_([0-9]+)_[^/]*$', 3) AS rolled_seq
  FROM l
),
ev AS (
  SELECT CASE WHEN rolled_app <> '' THEN rolled_app
              ELSE regexp_replace(regexp_extract(log_path, '[^/]*$'), '\.inprogress$', '') END AS app_id,
         log_path,
         CASE WHEN rolled_seq <> '' THEN CAST(rolled_seq AS INT) ELSE 1 END AS file_seq,
         line_no, value AS json,
         value->>'$.Event' AS event
  FROM p
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.Event') = 'VARCHAR'
),
e AS (SELECT *, (CAST(file_seq AS BIGINT) << 40) + line_no AS pos FROM ev),
js AS (
  SELECT app_id, CAST(json->>'$."Job ID"' AS INT) AS job_id, pos AS js_pos,
         CAST(json->>'$."Submission Time"' AS BIGINT) AS submit_ms,
         unnest(CAST(json->'$."Stage IDs"' AS INT[])) AS stage_id
  FROM e WHERE event = 'SparkListenerJobStart'
),
sc AS (
  SELECT app_id, pos,
         CAST(json->>'$."Stage Info"."Stage ID"' AS INT) AS stage_id,
         CAST(json->>'$."Stage Info"."Stage Attempt ID"' AS INT) AS stage_attempt,
         json->>'$."Stage Info"."Stage Name"' AS name,
         CAST(json->>'$."Stage Info"."Submission Time"' AS BIGINT) AS submit_ms,
         CAST(json->>'$."Stage Info"."Completion Time"' AS BIGINT) AS complete_ms,
         json->'$."Stage Info".Accumulables' AS accs
  FROM e WHERE event = 'SparkListenerStageCompleted'
),
owner AS (
  SELECT sc.app_id, sc.stage_id, sc.stage_attempt, sc.pos,
         arg_max(js.job_id, js.js_pos) AS job_id
  FROM sc LEFT JOIN js ON sc.app_id = js.app_id AND sc.stage_id = js.stage_id AND js.js_pos < sc.pos
  GROUP BY ALL
),
acc AS (
  SELECT app_id, stage_id, stage_attempt, CAST(a->>'$.ID' AS BIGINT) AS acc_id, a->>'$.Name' AS name,
         a->>'$.Value' AS value_text, json_type(a, '$.Value') AS value_type, complete_ms
  FROM (SELECT app_id, stage_id, stage_attempt, complete_ms, unnest(CAST(accs AS JSON[])) AS a FROM sc)
),
accn AS (
  SELECT *, CASE WHEN value_type IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND regexp_full_match(value_text, '-?[0-9]+')
                 THEN TRY_CAST(value_text AS BIGINT) END AS value
  FROM acc
)
"""

STAGE_JOB_OWNER_SQL = EVENTS_SQL + "SELECT app_id, stage_id, stage_attempt, job_id FROM owner"

STAGE_ACCUMULATORS_SQL = EVENTS_SQL + """
SELECT app_id, stage_id, stage_attempt, acc_id, name, value FROM accn WHERE value IS NOT NULL
"""

JOB_METRICS_SQL = EVENTS_SQL + """,
je AS (
  SELECT app_id, CAST(json->>'$."Job ID"' AS INT) AS job_id,
         CAST(json->>'$."Completion Time"' AS BIGINT) AS complete_ms,
         json->>'$."Job Result".Result' AS job_result,
         json->>'$."Job Result".Exception.Message' AS failure_message
  FROM e WHERE event = 'SparkListenerJobEnd'
),
jst AS (SELECT DISTINCT app_id, job_id, submit_ms FROM (
  SELECT app_id, CAST(json->>'$."Job ID"' AS INT) AS job_id,
         CAST(json->>'$."Submission Time"' AS BIGINT) AS submit_ms
  FROM e WHERE event = 'SparkListenerJobStart'))
SELECT s.app_id, s.job_id,
       strftime(make_timestamp(s.submit_ms * 1000), '%Y-%m-%dT%H:%M:%S.%g') AS job_start_time,
       strftime(make_timestamp(je.complete_ms * 1000), '%Y-%m-%dT%H:%M:%S.%g') AS job_end_time,
       CAST(trunc((je.complete_ms - s.submit_ms) / 1000) AS BIGINT) AS job_duration,
       je.job_result, je.failure_message
FROM jst s JOIN je USING (app_id, job_id)
"""

APP_RESOURCES_SQL = EVENTS_SQL + """,
m AS (
  SELECT app_id, stage_id, stage_attempt,
         coalesce(max(value) FILTER (WHERE name = 'internal.metrics.executorCpuTime'), 0) // 1000000 AS cpu_ms,
         coalesce(max(value) FILTER (WHERE name = 'internal.metrics.executorRunTime'), 0) AS run_ms,
         coalesce(max(value) FILTER (WHERE name = 'internal.metrics.jvmGCTime'), 0) AS gc_ms,
         coalesce(max(value) FILTER (WHERE name = 'internal.metrics.peakExecutionMemory'), 0) AS peak
  FROM (SELECT sc.app_id, sc.stage_id, sc.stage_attempt, a.name, a.value
        FROM sc LEFT JOIN accn a USING (app_id, stage_id, stage_attempt)) x
  GROUP BY ALL
)
SELECT app_id, CAST(sum(cpu_ms) // 1000 AS BIGINT) AS cpu_time, CAST(sum(run_ms) // 1000 AS BIGINT) AS run_time,
       CAST(sum(gc_ms) AS BIGINT) AS gc_time_ms, CAST(sum(peak) // 1024 AS BIGINT) AS memory_usage
FROM m GROUP BY app_id
"""

APP_OUTCOME_SQL = EVENTS_SQL + """,
je AS (
  SELECT app_id, CAST(json->>'$."Job ID"' AS INT) AS job_id,
         CAST(json->>'$."Completion Time"' AS BIGINT) AS complete_ms,
         json->>'$."Job Result".Result' AS job_result,
         json->>'$."Job Result".Exception.Message' AS msg
  FROM e WHERE event = 'SparkListenerJobEnd'
),
f AS (
  SELECT app_id, arg_min(coalesce(msg, ''), (complete_ms, job_id)) AS failure_reason
  FROM je WHERE job_result = 'JobFailed' GROUP BY app_id
),
a AS (SELECT DISTINCT app_id FROM e)
SELECT a.app_id, f.app_id IS NOT NULL AS any_failed, coalesce(f.failure_reason, '') AS failure_reason,
       CASE WHEN f.app_id IS NOT NULL THEN 'Failed' ELSE 'Success' END AS app_result
FROM a LEFT JOIN f USING (app_id)
"""


# ---------------------------------------------------------------------------
# Publishing, round trip, keyed status table and document fan-out
# ---------------------------------------------------------------------------

METRICS_SUBJECT = "app-metrics-value"
METRICS_TOPIC = "job-metrics"
METRICS_KEY = "jobmetrics"
RECORD_NAMES = [c for c, _ in jm.RECORD_COLUMNS]
# Property keys containing any of these words (in any case) are never published.
SECRET_WORDS = ["password", "secret", "token", "credential"]


def encode_records(records: DataFrame, schemas: DataFrame) -> DataFrame:
    """Records as (key 'jobmetrics', framed Avro value under the latest metrics schema)."""
    sid, schema_json = pl.latest_schema(schemas, METRICS_SUBJECT)
    enc = pl.framed_encoder(records.sparkSession, sid, schema_json)
    return records.select(F.lit(METRICS_KEY).cast("binary").alias("key"),
                          enc(F.struct(*RECORD_NAMES)).alias("value"))


def app_metrics_publish(lines: DataFrame, schemas: DataFrame, bootstrap_servers: str | None = None,
                        stand_in: str | None = None) -> DataFrame:
    """Start, progress and final records, encoded as framed Avro and published under
    the key 'jobmetrics'; a failed send fails the job. Returns the final records.

    Records are stored before they are sent, so those returned are those sent."""
    start = jm.app_start_record(lines)
    progress = jm.app_progress(lines).drop("job_id")
    records = stored(start.unionByName(progress).unionByName(jm.app_final_record(lines)), "records")
    messages = encode_records(records, schemas).withColumn("topic", F.lit(METRICS_TOPIC))
    publish(messages, bootstrap_servers, stand_in_path=stand_in)
    return records.where(F.col("app_status") == "Complete").drop("record_pos")


def app_metrics_publish_job(spark, base_dir: str, stand_in: str | None = None) -> DataFrame:
    """Whole job-metrics run: final records per finished application, published as Avro."""
    return app_metrics_publish(_events(spark, base_dir), read_table(spark, base_dir, "schema_versions"),
                               stand_in=stand_in or scratch_path(spark, "topic-job-metrics"))


def app_metrics_avro_roundtrip_job(spark, base_dir: str) -> DataFrame:
    """Final records encoded as framed Avro and decoded back; ``same`` checks every field."""
    schemas = read_table(spark, base_dir, "schema_versions")
    sid, schema_json = pl.latest_schema(schemas, METRICS_SUBJECT)
    final = jm.app_final_record(_events(spark, base_dir)).drop("record_pos")
    enc = pl.framed_encoder(spark, sid, schema_json)
    dec = pl.framed_decoder(spark, {sid: schema_json}, schema_json)
    wire = avro_fields(schema_json)
    encoded = final.withColumn("payload", enc(F.struct(*RECORD_NAMES)))
    decoded = encoded.withColumn("_d", dec(F.col("payload")))
    lookup = {c.replace("_", "").lower(): c for c in RECORD_NAMES}
    same = F.lit(True)
    for w in wire:
        same = same & F.col(f"_d.record.`{w}`").eqNullSafe(F.col(lookup[w.replace("_", "").lower()]))
    return decoded.select("app_id", "payload", (F.col("_d.reason").isNull() & same).alias("same"))


def avro_fields(schema_json: str) -> list[str]:
    """Field names of an Avro record schema, in wire order."""
    from tidepool.functions.avro import parse_schema, record_fields
    return record_fields(parse_schema(schema_json))


def app_status_upsert(lines: DataFrame, table_path: str) -> DataFrame:
    """Keep one current record per application in a keyed table: merged first with
    start records, then progress records, then final records. Ordering by (kind, log
    position) means an older record never replaces a newer one, and merging the same
    logs again leaves the table as it is."""
    kind = F.when(F.col("app_status") == "Complete", 2).when(F.col("app_result") == "InProgress", 1).otherwise(0)
    fields = ", ".join(f"{name} {type_}" for name, type_ in jm.RECORD_COLUMNS)
    table = KeyedTable(lines.sparkSession, table_path, f"{fields}, place struct<kind: int, at: bigint>", ["app_id"], "place")
    for records in (jm.app_start_record(lines), jm.app_progress(lines), jm.app_final_record(lines)):
        table.merge(records.select(*RECORD_NAMES, F.struct(kind.alias("kind"), F.col("record_pos").alias("at")).alias("place")))
    return table.rows().select(*RECORD_NAMES)


def app_status_upsert_job(spark, base_dir: str, table_path: str | None = None) -> DataFrame:
    """The keyed application status table after merging start, progress and final records."""
    return app_status_upsert(_events(spark, base_dir), table_path or scratch_path(spark, "app_status"))


def app_documents(lines: DataFrame) -> DataFrame:
    """One JSON document per finished application: its final record plus every Spark
    property whose key holds none of the secret words."""
    final = jm.app_final_record(lines).drop("record_pos")
    env = jm.environment(lines)
    secret = "|".join(SECRET_WORDS)
    props = F.map_filter(F.coalesce(F.col("props"), F.create_map().cast("map<string,string>")),
                         lambda k, v: ~F.lower(k).rlike(secret))
    doc = F.to_json(F.struct(*[F.col(c) for c in RECORD_NAMES], props.alias("properties")),
                    {"ignoreNullFields": "false"})
    return final.join(env, "app_id", "left").select("app_id", doc.alias("document"))


def fan_out_documents(docs: DataFrame, batch_id: int, folder: str, bootstrap_servers: str | None = None,
                      topic_stand_in: str | None = None, topic: str = "app-documents") -> None:
    """Send documents to a topic, then, only after the sends were acknowledged, write
    the batch's documents as JSON lines into the batch's own folder; a replay of the
    same batch overwrites that folder (at-least-once to the topic, exactly once in files)."""
    docs = docs.persist()
    try:
        records = docs.select(F.col("app_id").cast("binary").alias("key"),
                              F.col("document").cast("binary").alias("value"), F.lit(topic).alias("topic"))
        publish(records, bootstrap_servers, stand_in_path=topic_stand_in)
        docs.select("document").write.mode("overwrite").text(os.path.join(folder, f"batch_id={batch_id}"))
    finally:
        docs.unpersist()


def app_document_fanout_job(spark, base_dir: str, folder: str | None = None) -> DataFrame:
    """JSON documents of finished applications, sent to a topic and then to files."""
    out = folder or scratch_path(spark, "app_documents")
    docs = app_documents(_events(spark, base_dir))
    fan_out_documents(docs, 0, os.path.join(out, "files"), topic_stand_in=os.path.join(out, "topic"))
    return docs

TASK_ROWS_SQL = EVENTS_SQL + """,
te AS (
  SELECT app_id, pos,
         CAST(json->>'$."Stage ID"' AS INT) AS stage_id,
         CAST(json->>'$."Stage Attempt ID"' AS INT) AS stage_attempt,
         CAST(json->>'$."Task Info"."Task ID"' AS BIGINT) AS task_id,
         CAST(json->>'$."Task Info"."Launch Time"' AS BIGINT) AS launch_ms,
         CAST(json->>'$."Task Info"."Finish Time"' AS BIGINT) AS finish_ms,
         json->>'$."Task Info"."Executor ID"' AS executor_id,
         json->>'$."Task Info".Host' AS host,
         json->>'$."Task Info".Locality' AS locality,
         CAST(json->>'$."Task Info".Speculative' AS BOOLEAN) AS speculative,
         CAST(json->>'$."Task Info"."Getting Result Time"' AS BIGINT) AS grt,
         CAST(json->>'$."Task Info".Failed' AS BOOLEAN) AS failed,
         CAST(json->>'$."Task Info".Killed' AS BOOLEAN) AS killed,
         json->>'$."Task End Reason".Reason' AS reason,
         json->>'$."Task End Reason"."Class Name"' AS reason_class,
         json->>'$."Task End Reason".Description' AS reason_description
  FROM e WHERE event = 'SparkListenerTaskEnd'
),
town AS (
  SELECT te.app_id, te.pos, arg_max(js.job_id, js.js_pos) AS job_id
  FROM te LEFT JOIN js ON te.app_id = js.app_id AND te.stage_id = js.stage_id AND js.js_pos < te.pos
  GROUP BY ALL
),
tm AS (
  SELECT te.app_id, town.job_id, stage_id, stage_attempt, task_id,
         strftime(make_timestamp(launch_ms * 1000), '%Y-%m-%dT%H:%M:%S.%g') AS launch_time,
         strftime(make_timestamp(finish_ms * 1000), '%Y-%m-%dT%H:%M:%S.%g') AS finish_time,
         CAST(trunc((finish_ms - launch_ms) / 1000) AS BIGINT) AS duration,
         executor_id, host,
         CASE locality WHEN 'PROCESS_LOCAL' THEN 0 WHEN 'NODE_LOCAL' THEN 1 WHEN 'RACK_LOCAL' THEN 2
                       WHEN 'NO_PREF' THEN 3 WHEN 'ANY' THEN 4 END AS task_locality,
         speculative,
         CASE WHEN grt = 0 THEN 0 ELSE finish_ms - grt END AS getting_result_ms,
         NOT coalesce(failed, false) AND NOT coalesce(killed, false) AS successful,
         CASE WHEN reason = 'ExceptionFailure' THEN reason_class END AS end_class,
         CASE WHEN reason = 'Success' THEN 'Success' WHEN reason = 'TaskKilled' THEN 'Task Killed'
              WHEN reason = 'ExceptionFailure' THEN reason_description ELSE reason END AS end_description
  FROM te JOIN town USING (app_id, pos)
)
"""

TASK_METRICS_SQL = TASK_ROWS_SQL + "SELECT * FROM tm"

TASK_FAILURE_REASONS_SQL = TASK_ROWS_SQL + """
SELECT app_id, coalesce(end_class, end_description) AS reason, count(*) AS n_tasks, count(DISTINCT stage_id) AS n_stages
FROM tm WHERE NOT successful GROUP BY ALL
"""

EXECUTOR_HOST_LOAD_SQL = TASK_ROWS_SQL + """
SELECT app_id, host, count(*) AS n_tasks, count(*) FILTER (WHERE NOT successful) AS n_failed,
       CAST(sum(duration) AS BIGINT) AS sum_duration, max(duration) AS max_duration,
       count(*) FILTER (WHERE task_locality IN (0, 1)) / count(*) AS local_share
FROM tm GROUP BY ALL
"""

SPECULATIVE_TASKS_SQL = TASK_ROWS_SQL + """
SELECT app_id, stage_id, count(*) AS n_speculative,
       count(*) FILTER (WHERE end_description = 'Task Killed') AS n_killed,
       count(*) FILTER (WHERE successful) AS n_successful
FROM tm WHERE speculative GROUP BY ALL
"""

STAGE_ROWS_SQL = EVENTS_SQL + """,
sm AS (
  SELECT sc.app_id, o.job_id, sc.stage_id, sc.stage_attempt, sc.name,
         strftime(make_timestamp(sc.submit_ms * 1000), '%Y-%m-%dT%H:%M:%S.%g') AS submission_time,
         strftime(make_timestamp(sc.complete_ms * 1000), '%Y-%m-%dT%H:%M:%S.%g') AS completion_time,
         CAST(trunc((sc.complete_ms - sc.submit_ms) / 1000) AS BIGINT) AS stage_duration,
         CAST(sc.num_tasks AS INT) AS num_tasks, sc.failure IS NOT NULL AS failed,
         coalesce(max(a.value) FILTER (WHERE a.name = 'internal.metrics.executorRunTime'), 0) AS executor_run_time,
         coalesce(max(a.value) FILTER (WHERE a.name = 'internal.metrics.executorCpuTime'), 0) // 1000000 AS executor_cpu_time,
         coalesce(max(a.value) FILTER (WHERE a.name = 'internal.metrics.jvmGCTime'), 0) AS jvm_gc_time,
         coalesce(max(a.value) FILTER (WHERE a.name = 'internal.metrics.peakExecutionMemory'), 0) AS peak_execution_memory,
         coalesce(max(a.value) FILTER (WHERE a.name = 'internal.metrics.input.bytesRead'), 0) AS bytes_read,
         coalesce(max(a.value) FILTER (WHERE a.name = 'internal.metrics.output.bytesWritten'), 0) AS bytes_written,
         coalesce(max(a.value) FILTER (WHERE a.name = 'internal.metrics.input.recordsRead'), 0) AS records_read,
         coalesce(max(a.value) FILTER (WHERE a.name = 'internal.metrics.output.recordsWritten'), 0) AS records_written,
         coalesce(max(a.value) FILTER (WHERE a.name = 'internal.metrics.shuffle.write.recordsWritten'), 0) AS shuffle_records_written
  FROM (SELECT *, CAST(json_extract(accs, '$') AS VARCHAR) AS _a FROM (
          SELECT s.*, e.json->>'$."Stage Info"."Number of Tasks"' AS num_tasks,
                 e.json->>'$."Stage Info"."Failure Reason"' AS failure
          FROM sc s JOIN e ON s.app_id = e.app_id AND s.pos = e.pos)) sc
  JOIN owner o USING (app_id, stage_id, stage_attempt, pos)
  LEFT JOIN accn a USING (app_id, stage_id, stage_attempt)
  GROUP BY sc.app_id, o.job_id, sc.stage_id, sc.stage_attempt, sc.name, sc.submit_ms, sc.complete_ms,
           sc.num_tasks, sc.failure
)
"""

STAGE_METRICS_SQL = STAGE_ROWS_SQL + "SELECT * FROM sm"

APPS_SQL = "a AS (SELECT DISTINCT app_id FROM e)"

APP_IO_SQL = STAGE_ROWS_SQL + ", " + APPS_SQL + """
SELECT a.app_id,
       CAST(coalesce(sum(bytes_read), 0) AS BIGINT) AS bytes_read, CAST(coalesce(sum(bytes_written), 0) AS BIGINT) AS bytes_written,
       CAST(coalesce(sum(records_read), 0) AS BIGINT) AS records_read, CAST(coalesce(sum(records_written), 0) AS BIGINT) AS records_written,
       CAST(coalesce(sum(shuffle_records_written), 0) AS BIGINT) AS shuffle_records_written
FROM a LEFT JOIN (SELECT * FROM sm WHERE regexp_matches(name, 'csv|orc|parquet|save|insert')) s USING (app_id)
GROUP BY a.app_id
"""

JOB_IO_SQL = STAGE_ROWS_SQL + """
SELECT app_id, job_id, CAST(sum(records_read) AS BIGINT) AS records_read, CAST(sum(bytes_read) AS BIGINT) AS bytes_read,
       CAST(sum(records_written) AS BIGINT) AS records_written, CAST(sum(bytes_written) AS BIGINT) AS bytes_written
FROM sm WHERE job_id IS NOT NULL GROUP BY ALL
"""

SLOWEST_STAGES_SQL = STAGE_ROWS_SQL + """
SELECT app_id, CAST(rk AS INT) AS rank, stage_id, stage_attempt, name, stage_duration FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY stage_duration DESC, stage_id, stage_attempt) AS rk
  FROM sm WHERE stage_duration IS NOT NULL) WHERE rk <= 3
"""

APP_DISTINCT_COUNTS_SQL = EVENTS_SQL + ", " + APPS_SQL + """,
t AS (SELECT app_id, count(DISTINCT CAST(json->>'$."Task Info"."Task ID"' AS BIGINT)) AS n FROM e
      WHERE event = 'SparkListenerTaskEnd' GROUP BY app_id),
s AS (SELECT app_id, count(DISTINCT stage_id) AS n, count(DISTINCT job_id) AS j FROM owner GROUP BY app_id)
SELECT a.app_id, coalesce(t.n, 0) AS number_of_tasks, coalesce(s.n, 0) AS number_of_stages, coalesce(s.j, 0) AS number_of_jobs
FROM a LEFT JOIN t USING (app_id) LEFT JOIN s USING (app_id)
"""

APP_RECORD_COUNT_SQL = STAGE_ROWS_SQL + ", " + APPS_SQL + """,
io AS (SELECT a.app_id, coalesce(sum(records_written), 0) AS rw
       FROM a LEFT JOIN (SELECT * FROM sm WHERE regexp_matches(name, 'csv|orc|parquet|save|insert')) s USING (app_id)
       GROUP BY a.app_id),
cand AS (
  SELECT x.app_id, arg_max(x.value, (coalesce(x.complete_ms, -4611686018427387904), x.acc_id)) AS n
  FROM accn x JOIN sc USING (app_id, stage_id, stage_attempt)
  WHERE x.name = 'number of output rows' AND x.value IS NOT NULL AND regexp_matches(sc.name, 'save|text')
  GROUP BY x.app_id
)
SELECT io.app_id, CAST(CASE WHEN cand.n IS NULL OR cand.n = 0 THEN io.rw ELSE cand.n END AS VARCHAR) AS record_count
FROM io LEFT JOIN cand USING (app_id)
"""

APP_SETTINGS_SQL = EVENTS_SQL + """,
env AS (SELECT app_id, arg_max(json->'$."Spark Properties"', pos) AS p FROM e
        WHERE event = 'SparkListenerEnvironmentUpdate' GROUP BY app_id),
st AS (SELECT app_id, arg_min(json->>'$.User', pos) AS u FROM e
       WHERE event = 'SparkListenerApplicationStart' GROUP BY app_id)
SELECT env.app_id,
       coalesce(p->>'$."spark.group"', '') AS groups, coalesce(p->>'$."spark.subGroup"', '') AS sub_groups,
       coalesce(p->>'$."spark.jobtype"', '') AS job_type,
       coalesce(p->>'$."spark.executor.instances"', '1') AS num_executors,
       coalesce(p->>'$."spark.executor.cores"', '1') AS executor_cores,
       coalesce(p->>'$."spark.executor.memory"', '1') AS executor_memory,
       coalesce(p->>'$."spark.yarn.queue"', 'default_queue') AS queue_name, st.u AS spark_user
FROM env LEFT JOIN st USING (app_id)
"""

APP_ACTIVITY_SQL = EVENTS_SQL + """,
st AS (SELECT app_id, arg_min(json->>'$.User', pos) AS u, arg_min(CAST(json->>'$.Timestamp' AS BIGINT), pos) AS t0
       FROM e WHERE event = 'SparkListenerApplicationStart' GROUP BY app_id),
en AS (SELECT app_id, arg_max(CAST(json->>'$.Timestamp' AS BIGINT), pos) AS t1
       FROM e WHERE event = 'SparkListenerApplicationEnd' GROUP BY app_id),
env AS (SELECT app_id, arg_max(json->'$."Spark Properties"'->>'$."spark.app.name"', pos) AS name
        FROM e WHERE event = 'SparkListenerEnvironmentUpdate' GROUP BY app_id),
c AS (SELECT app_id, count(*) FILTER (WHERE event = 'SparkListenerStageCompleted') AS ns,
             count(*) FILTER (WHERE event = 'SparkListenerTaskEnd') AS nt FROM e GROUP BY app_id)
SELECT st.app_id, coalesce(env.name, 'default_app_name') AS app_name, st.u AS user,
       CAST(trunc((en.t1 - st.t0) / 1000) AS BIGINT) AS app_duration,
       CAST(coalesce(c.ns, 0) AS INT) AS number_of_stages, CAST(coalesce(c.nt, 0) AS INT) AS number_of_tasks
FROM st LEFT JOIN en USING (app_id) LEFT JOIN env USING (app_id) LEFT JOIN c USING (app_id)
"""

EVENT_TIMELINE_SQL = EVENTS_SQL + """
SELECT app_id, log_path, line_no,
       CASE WHEN event LIKE '%Application%' THEN 'application' WHEN event LIKE '%Job%' THEN 'job'
            WHEN event LIKE '%Stage%' THEN 'stage' ELSE 'task' END AS level,
       CASE WHEN event LIKE '%End' OR event LIKE '%Completed' THEN 'end' ELSE 'start' END AS phase,
       make_timestamp(1000 * CAST(CASE
         WHEN event IN ('SparkListenerApplicationStart', 'SparkListenerApplicationEnd') THEN json->>'$.Timestamp'
         WHEN event = 'SparkListenerJobStart' THEN json->>'$."Submission Time"'
         WHEN event = 'SparkListenerJobEnd' THEN json->>'$."Completion Time"'
         WHEN event = 'SparkListenerStageSubmitted' THEN json->>'$."Stage Info"."Submission Time"'
         WHEN event = 'SparkListenerStageCompleted' THEN json->>'$."Stage Info"."Completion Time"'
         WHEN event = 'SparkListenerTaskStart' THEN json->>'$."Task Info"."Launch Time"'
         ELSE json->>'$."Task Info"."Finish Time"' END AS BIGINT)) AS time,
       CAST(CASE WHEN event LIKE '%Job%' THEN json->>'$."Job ID"'
                 WHEN event LIKE '%Stage%' THEN json->>'$."Stage Info"."Stage ID"'
                 WHEN event LIKE '%Task%' THEN json->>'$."Task Info"."Task ID"' END AS BIGINT) AS id,
       CAST(CASE WHEN event LIKE '%Stage%' THEN json->>'$."Stage Info"."Stage Attempt ID"'
                 WHEN event LIKE '%Task%' THEN json->>'$."Stage Attempt ID"' END AS INT) AS attempt
FROM e
WHERE event IN ('SparkListenerApplicationStart', 'SparkListenerApplicationEnd', 'SparkListenerJobStart',
                'SparkListenerJobEnd', 'SparkListenerStageSubmitted', 'SparkListenerStageCompleted',
                'SparkListenerTaskStart', 'SparkListenerTaskEnd')
"""


def stage_task_skew_job(spark, base_dir: str) -> DataFrame:
    """Per stage attempt: longest versus median successful task time."""
    return jm.stage_task_skew(_lines(spark, base_dir))

RECORD_PARTS_SQL = STAGE_ROWS_SQL + r""",
st AS (SELECT app_id, arg_min(json->>'$."App Name"', pos) AS app_name,
              arg_min(CAST(json->>'$.Timestamp' AS BIGINT), pos) AS start_ms,
              arg_min(json->>'$.User', pos) AS usr
       FROM e WHERE event = 'SparkListenerApplicationStart' GROUP BY app_id),
en AS (SELECT app_id, arg_max(CAST(json->>'$.Timestamp' AS BIGINT), pos) AS end_ms
       FROM e WHERE event = 'SparkListenerApplicationEnd' GROUP BY app_id),
env AS (SELECT app_id, arg_max(json->'$."Spark Properties"', pos) AS p FROM e
        WHERE event = 'SparkListenerEnvironmentUpdate' GROUP BY app_id),
ident AS (
  SELECT st.*, strftime(make_timestamp(start_ms * 1000), '%Y-%m-%dT%H:%M:%S.%g') AS start_txt,
         coalesce(p->>'$."spark.group"', '') AS groups, coalesce(p->>'$."spark.subGroup"', '') AS sub_groups,
         coalesce(p->>'$."spark.jobtype"', '') AS job_type,
         coalesce(p->>'$."spark.executor.instances"', '1') AS num_executors,
         coalesce(p->>'$."spark.executor.cores"', '1') AS executor_cores,
         coalesce(p->>'$."spark.executor.memory"', '1') AS executor_memory,
         coalesce(p->>'$."spark.yarn.queue"', 'default_queue') AS queue_name
  FROM st LEFT JOIN env USING (app_id)
),
smp AS (
  SELECT sc.app_id, sc.pos, sc.stage_id, o.job_id,
         regexp_matches(sc.name, 'csv|orc|parquet|save|insert') AS io,
         coalesce(max(a.value) FILTER (WHERE a.name = 'internal.metrics.executorCpuTime'), 0) // 1000000 AS cpu_ms,
         coalesce(max(a.value) FILTER (WHERE a.name = 'internal.metrics.executorRunTime'), 0) AS run_ms,
         coalesce(max(a.value) FILTER (WHERE a.name = 'internal.metrics.peakExecutionMemory'), 0) AS peak,
         coalesce(max(a.value) FILTER (WHERE a.name = 'internal.metrics.input.bytesRead'), 0) AS br,
         coalesce(max(a.value) FILTER (WHERE a.name = 'internal.metrics.output.bytesWritten'), 0) AS bw,
         coalesce(max(a.value) FILTER (WHERE a.name = 'internal.metrics.input.recordsRead'), 0) AS rr,
         coalesce(max(a.value) FILTER (WHERE a.name = 'internal.metrics.output.recordsWritten'), 0) AS rw
  FROM sc JOIN owner o USING (app_id, stage_id, stage_attempt, pos)
  LEFT JOIN accn a USING (app_id, stage_id, stage_attempt)
  GROUP BY sc.app_id, sc.pos, sc.stage_id, o.job_id, sc.name
),
contrib AS (
  SELECT app_id, pos, cpu_ms, run_ms, peak, CASE WHEN io THEN br ELSE 0 END AS br,
         CASE WHEN io THEN bw ELSE 0 END AS bw, CASE WHEN io THEN rr ELSE 0 END AS rr,
         CASE WHEN io THEN rw ELSE 0 END AS rw, 0 AS nt, 0 AS ns, 0 AS nj FROM smp
  UNION ALL
  SELECT app_id, min(pos), 0, 0, 0, 0, 0, 0, 0, 1, 0, 0 FROM e WHERE event = 'SparkListenerTaskEnd'
  GROUP BY app_id, CAST(json->>'$."Task Info"."Task ID"' AS BIGINT)
  UNION ALL
  SELECT app_id, min(pos), 0, 0, 0, 0, 0, 0, 0, 0, 1, 0 FROM smp GROUP BY app_id, stage_id
  UNION ALL
  SELECT app_id, min(pos), 0, 0, 0, 0, 0, 0, 0, 0, 0, 1 FROM smp WHERE job_id IS NOT NULL GROUP BY app_id, job_id
),
je AS (
  SELECT app_id, pos, CAST(json->>'$."Job ID"' AS INT) AS job_id,
         CAST(json->>'$."Completion Time"' AS BIGINT) AS complete_ms,
         json->>'$."Job Result".Result' AS job_result, json->>'$."Job Result".Exception.Message' AS msg
  FROM e WHERE event = 'SparkListenerJobEnd'
)
"""

APP_START_RECORD_SQL = RECORD_PARTS_SQL + """
SELECT app_id, app_name, groups, sub_groups, job_type, start_txt AS app_start_time, start_txt AS app_end_time,
       0 AS app_duration, 0 AS cpu_time, 0 AS run_time, 0 AS memory_usage, 'Running' AS app_status,
       '' AS app_result, '' AS failure_reason, '0' AS record_count, num_executors, executor_cores,
       executor_memory, queue_name, usr AS spark_user_name, 0 AS number_of_tasks, 0 AS number_of_stages,
       0 AS number_of_jobs, 0 AS bytes_read, 0 AS bytes_written, 0 AS records_read, 0 AS records_written
FROM ident
"""

APP_PROGRESS_ROWS_SQL = RECORD_PARTS_SQL + """,
cum AS (
  SELECT je.app_id, je.pos, je.job_id, je.complete_ms,
         coalesce(sum(c.cpu_ms), 0) AS cpu_ms, coalesce(sum(c.run_ms), 0) AS run_ms, coalesce(sum(c.peak), 0) AS peak,
         coalesce(sum(c.br), 0) AS br, coalesce(sum(c.bw), 0) AS bw, coalesce(sum(c.rr), 0) AS rr,
         coalesce(sum(c.rw), 0) AS rw, coalesce(sum(c.nt), 0) AS nt, coalesce(sum(c.ns), 0) AS ns,
         coalesce(sum(c.nj), 0) AS nj
  FROM je LEFT JOIN contrib c ON c.app_id = je.app_id AND c.pos <= je.pos
  GROUP BY je.app_id, je.pos, je.job_id, je.complete_ms
)
SELECT i.app_id, app_name, groups, sub_groups, job_type, start_txt AS app_start_time, start_txt AS app_end_time,
       CAST(trunc((complete_ms - start_ms) / 1000) AS INT) AS app_duration,
       CAST(cpu_ms // 1000 AS INT) AS cpu_time, CAST(run_ms // 1000 AS INT) AS run_time,
       CAST(peak // 1024 AS INT) AS memory_usage, 'Running' AS app_status, 'InProgress' AS app_result,
       '' AS failure_reason, '0' AS record_count, num_executors, executor_cores, executor_memory, queue_name,
       usr AS spark_user_name, CAST(nt AS INT) AS number_of_tasks, CAST(ns AS INT) AS number_of_stages,
       CAST(nj AS INT) AS number_of_jobs, CAST(br AS BIGINT) AS bytes_read, CAST(bw AS BIGINT) AS bytes_written,
       CAST(rr AS BIGINT) AS records_read, CAST(rw AS BIGINT) AS records_written, job_id, pos AS _pos
FROM cum JOIN ident i USING (app_id)
"""

APP_PROGRESS_SQL = "SELECT * EXCLUDE (_pos) FROM (" + APP_PROGRESS_ROWS_SQL + ") p"

APP_FINAL_RECORD_SQL = RECORD_PARTS_SQL + """,
tot AS (
  SELECT app_id, sum(cpu_ms) AS cpu_ms, sum(run_ms) AS run_ms, sum(peak) AS peak, sum(br) AS br, sum(bw) AS bw,
         sum(rr) AS rr, sum(rw) AS rw, sum(nt) AS nt, sum(ns) AS ns, sum(nj) AS nj
  FROM contrib GROUP BY app_id
),
f AS (SELECT app_id, arg_min(coalesce(msg, ''), (complete_ms, job_id)) AS failure_reason
      FROM je WHERE job_result = 'JobFailed' GROUP BY app_id),
cand AS (
  SELECT x.app_id, arg_max(x.value, (coalesce(x.complete_ms, -4611686018427387904), x.acc_id)) AS n
  FROM accn x JOIN sc USING (app_id, stage_id, stage_attempt)
  WHERE x.name = 'number of output rows' AND x.value IS NOT NULL AND regexp_matches(sc.name, 'save|text')
  GROUP BY x.app_id
)
SELECT i.app_id, app_name, groups, sub_groups, job_type, start_txt AS app_start_time,
       strftime(make_timestamp(end_ms * 1000), '%Y-%m-%dT%H:%M:%S.%g') AS app_end_time,
       CAST(trunc((end_ms - start_ms) / 1000) AS INT) AS app_duration,
       CAST(coalesce(cpu_ms, 0) // 1000 AS INT) AS cpu_time, CAST(coalesce(run_ms, 0) // 1000 AS INT) AS run_time,
       CAST(coalesce(peak, 0) // 1024 AS INT) AS memory_usage, 'Complete' AS app_status,
       CASE WHEN f.app_id IS NULL THEN 'Success' ELSE 'Failed' END AS app_result,
       coalesce(f.failure_reason, '') AS failure_reason,
       CAST(CASE WHEN cand.n IS NULL OR cand.n = 0 THEN coalesce(rw, 0) ELSE cand.n END AS VARCHAR) AS record_count,
       num_executors, executor_cores, executor_memory, queue_name, usr AS spark_user_name,
       CAST(coalesce(nt, 0) AS INT) AS number_of_tasks, CAST(coalesce(ns, 0) AS INT) AS number_of_stages,
       CAST(coalesce(nj, 0) AS INT) AS number_of_jobs, CAST(coalesce(br, 0) AS BIGINT) AS bytes_read,
       CAST(coalesce(bw, 0) AS BIGINT) AS bytes_written, CAST(coalesce(rr, 0) AS BIGINT) AS records_read,
       CAST(coalesce(rw, 0) AS BIGINT) AS records_written
FROM ident i JOIN en USING (app_id) LEFT JOIN tot USING (app_id) LEFT JOIN f USING (app_id)
LEFT JOIN cand USING (app_id)
"""

APP_STATUS_SQL = ("WITH fin AS (" + APP_FINAL_RECORD_SQL + "), prog AS (" + APP_PROGRESS_ROWS_SQL
                  + "), st AS (" + APP_START_RECORD_SQL + """),
lastp AS (SELECT * EXCLUDE (job_id, _pos, rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY app_id ORDER BY _pos DESC) AS rn FROM prog) WHERE rn = 1)
SELECT * FROM fin
UNION ALL
SELECT * FROM lastp WHERE app_id NOT IN (SELECT app_id FROM fin)
UNION ALL
SELECT * FROM st WHERE app_id NOT IN (SELECT app_id FROM fin) AND app_id NOT IN (SELECT app_id FROM lastp)
""")

STAGE_DEPTH_SQL = "WITH RECURSIVE " + EVENTS_SQL.strip()[len("WITH "):] + """,
jobs AS (SELECT app_id, CAST(json->>'$."Job ID"' AS INT) AS job_id,
                CAST(json->'$."Stage IDs"' AS INT[]) AS ids FROM e WHERE event = 'SparkListenerJobStart'),
listed AS (SELECT app_id, job_id, unnest(ids) AS stage_id FROM jobs),
par AS (SELECT DISTINCT app_id, stage_id, parent FROM (
          SELECT app_id, CAST(json->>'$."Stage Info"."Stage ID"' AS INT) AS stage_id,
                 unnest(CAST(json->'$."Stage Info"."Parent IDs"' AS INT[])) AS parent
          FROM e WHERE event IN ('SparkListenerStageSubmitted', 'SparkListenerStageCompleted'))),
edges AS (SELECT DISTINCT l.app_id, l.job_id, l.stage_id, p.parent
          FROM listed l JOIN par p ON p.app_id = l.app_id AND p.stage_id = l.stage_id
          JOIN listed l2 ON l2.app_id = l.app_id AND l2.job_id = l.job_id AND l2.stage_id = p.parent),
chain(app_id, job_id, stage_id, depth) AS (
  SELECT DISTINCT app_id, job_id, stage_id, 1 FROM listed
  UNION
  SELECT e2.app_id, e2.job_id, e2.stage_id, c.depth + 1 FROM edges e2
  JOIN chain c ON c.app_id = e2.app_id AND c.job_id = e2.job_id AND c.stage_id = e2.parent
  WHERE c.depth < 10000)
SELECT j.app_id, j.job_id, CAST(len(coalesce(j.ids, [])) AS INT) AS n_stages,
       CAST(coalesce(max(c.depth), 0) AS INT) AS depth
FROM jobs j LEFT JOIN chain c USING (app_id, job_id)
GROUP BY j.app_id, j.job_id, j.ids
"""


def app_run_trend_job(spark, base_dir: str) -> DataFrame:
    """Each finished application run against the median of earlier runs of the same name."""
    return capacity.run_trend(jm.app_final_record(_events(spark, base_dir)))


def cluster_hourly_usage_job(spark, base_dir: str) -> DataFrame:
    """Task time, peak of running tasks and active applications per hour and queue."""
    events = _events(spark, base_dir)
    times = F.min(F.struct("pos", "launch_ms", "finish_ms")).alias("t")
    attempts = jm.task_ends(events).groupBy("app_id", "task_id").agg(times).select("app_id", "t.launch_ms", "t.finish_ms")
    queues = jm.app_settings(events).select("app_id", "queue_name")
    return capacity.hourly_usage(attempts.join(queues, "app_id", "left").fillna("default_queue", ["queue_name"]))


def app_time_breakdown_job(spark, base_dir: str) -> DataFrame:
    """How long tasks ran, jobs waited and only the driver worked, per application."""
    return appusage.time_breakdown(_events(spark, base_dir))


def app_core_usage_job(spark, base_dir: str) -> DataFrame:
    """Core time held by executors, used by tasks and lost to failed ones, per application."""
    kinds = [*el.METRIC_EVENTS, appusage.EXECUTOR_ADDED, appusage.EXECUTOR_REMOVED]
    return appusage.core_usage(el.materialize(_lines(spark, base_dir), kinds))


def app_settings_changes_job(spark, base_dir: str) -> DataFrame:
    """What each run of an application changed in its settings, without secret-like keys."""
    return appusage.settings_changes(_events(spark, base_dir), SECRET_WORDS)
