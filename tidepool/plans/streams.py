"""Streaming jobs over a data folder: the topic archive and the event-log lines are
replayed as streams, processed in capped micro-batches with checkpoints, and the
final output is read back. Calling a job again with the same ``workdir`` resumes
from its checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators import payloads as pl
from tidepool.operators.auctions import bidder_report
from tidepool.operators.sessions import visitor_sessions
from tidepool.plans import jobmetrics as jm_plans
from tidepool.plans.payloads import REQUEST_SUBJECT, REQUEST_TOPIC, decoded_rows, quarantined
from tidepool.session import scratch_path
from tidepool.sinks.commits import exists
from tidepool.sources.eventlogs import read_event_lines
from tidepool.sources.tables import read_table, table_path
from tidepool.sources.topics import read_archive
from tidepool.streaming import topics as st
from tidepool.streaming.eventlogs import status_stream
from tidepool.streaming.run import batch_folder, drain_batches, on_all_cores, run_group, side_by_side
from tidepool.streaming.sources import file_stream, file_streams, stage_line_replay, stage_topic_replay

AUCTION_SUBJECT = "ad-auctions-value"

# Records per micro-batch when replaying an archive. Results do not depend on it.
REPLAY_BATCH = 20000

DEDUP_SQL = """
WITH r AS (SELECT DISTINCT * FROM topic_messages),
w AS (SELECT *, lag("timestamp") OVER (PARTITION BY topic, key, value ORDER BY "timestamp", partition, "offset") AS prev
      FROM r WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT topic, partition, "offset", decode(key) AS key, "timestamp" FROM w
WHERE prev IS NULL OR prev < "timestamp" - INTERVAL 15 MINUTE
UNION ALL
SELECT topic, partition, "offset", decode(key) AS key, "timestamp" FROM r WHERE key IS NULL OR value IS NULL
"""

RUNNING_COUNT_SQL = """
SELECT topic, count(*) AS n FROM (SELECT DISTINCT topic, partition, "offset" FROM topic_messages) r GROUP BY topic
"""

ARCHIVE_INGEST_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", "timestamp", timestampType,
       CAST(timezone('UTC', "timestamp") AS DATE) AS dt
FROM topic_messages
"""
LINE_SCHEMA = "log_path string, line_no bigint, value string"


def _workdir(spark: SparkSession, name: str, workdir: str | None) -> str:
    return workdir or scratch_path(spark, name)


def _replay(spark: SparkSession, base_dir: str, workdir: str, records_per_batch: int, topics: list[str] | None, table: str) -> str:
    archive = read_archive(spark, table_path(base_dir, table))
    if topics:
        archive = archive.where(F.col("topic").isin(topics))
    return stage_topic_replay(archive, os.path.join(workdir, "replay"), records_per_batch)


def topic_stream(spark: SparkSession, base_dir: str, workdir: str, records_per_batch: int,
                 topics: list[str] | None = None, table: str = "topic_messages") -> DataFrame:
    """A stream of the archive's records (optionally some topics) in capped micro-batches."""
    return file_stream(spark, _replay(spark, base_dir, workdir, records_per_batch, topics, table))


def topic_streams(spark: SparkSession, base_dir: str, workdir: str, records_per_batch: int,
                  topics: list[str] | None = None, table: str = "topic_messages") -> list[DataFrame]:
    """The same records and micro-batches shared by several streams, to be drained side by side."""
    return file_streams(spark, _replay(spark, base_dir, workdir, records_per_batch, topics, table))


def topic_string_stream_drain_job(spark, base_dir: str, max_offsets: int = REPLAY_BATCH,
                                  workdir: str | None = None) -> DataFrame:
    """All topics from earliest, key and value as text, drained in capped micro-batches."""
    w = _workdir(spark, "string_drain", workdir)
    s = topic_streams(spark, base_dir, w, max_offsets)
    return st.drain_strings(s, os.path.join(w, "out"), os.path.join(w, "checkpoint"))


def topic_offset_ranges_stream_job(spark, base_dir: str, max_offsets: int = REPLAY_BATCH,
                                   workdir: str | None = None) -> DataFrame:
    """Per micro-batch offset ranges of each topic partition; every record is emitted too."""
    w = _workdir(spark, "offset_ranges", workdir)
    s = topic_streams(spark, base_dir, w, max_offsets)
    return st.records_with_ranges(s, os.path.join(w, "out"), os.path.join(w, "checkpoint"))


def topic_running_count_job(spark, base_dir: str, workdir: str | None = None) -> DataFrame:
    """Running count of consumed records per topic, kept as streaming state."""
    w = _workdir(spark, "running_count", workdir)
    s = topic_streams(spark, base_dir, w, REPLAY_BATCH)
    return st.running_counts(s, os.path.join(w, "counts"), os.path.join(w, "checkpoint"))


def topic_archive_ingest_stream_job(spark, base_dir: str, workdir: str | None = None) -> DataFrame:
    """Every topic archived as Parquet partitioned by topic and UTC day."""
    w = _workdir(spark, "archive_ingest", workdir)
    s = topic_streams(spark, base_dir, w, REPLAY_BATCH)
    return st.archive_by_day(s, os.path.join(w, "archive"), os.path.join(w, "checkpoint"))


def stream_message_dedup_job(spark, base_dir: str, workdir: str | None = None) -> DataFrame:
    """Records of all topics without redeliveries seen within the previous 15 minutes."""
    w = _workdir(spark, "message_dedup", workdir)
    s = topic_streams(spark, base_dir, w, REPLAY_BATCH)
    return st.dedup_stream(s, os.path.join(w, "out"), os.path.join(w, "checkpoint"))


def decode_stream(stream: st.Streams, decoder, workdir: str) -> DataFrame:
    """Drain a stream of framed Avro values: the decoded rows. Undecodable values go to
    ``workdir/quarantine`` with the reason. A restart goes on from the checkpoint, and a
    repeated micro-batch replaces its own folder."""
    out, bad = os.path.join(workdir, "decoded"), os.path.join(workdir, "quarantine")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        d = on_all_cores(batch, len(side_by_side(stream))).withColumn("_d", decoder(F.col("value"))).persist()
        try:
            decoded_rows(d).write.mode("overwrite").parquet(batch_folder(out, batch_id))
            quarantined(d).write.mode("overwrite").parquet(batch_folder(bad, batch_id))
        finally:
            d.unpersist()

    drain_batches(stream, per_batch, os.path.join(workdir, "checkpoint"))
    return side_by_side(stream)[0].sparkSession.read.parquet(out).drop("batch_id")


def avro_topic_stream_decode_job(spark, base_dir: str, workdir: str | None = None) -> DataFrame:
    """The request-log topic decoded per message with its writer schema into the latest
    schema's columns; undecodable values go to a quarantine folder with the reason."""
    w = _workdir(spark, "avro_stream", workdir)
    schemas = read_table(spark, base_dir, "schema_versions")
    _, latest = pl.latest_schema(schemas, REQUEST_SUBJECT)
    decoder = pl.framed_decoder(spark, pl.registry(schemas), latest)
    return decode_stream(topic_streams(spark, base_dir, w, REPLAY_BATCH, [REQUEST_TOPIC]), decoder, w)


def visitor_sessions_stream_job(spark, base_dir: str, workdir: str | None = None) -> DataFrame:
    """The request log streamed and grouped into visits that end after 30 quiet minutes.

    Decoded requests are landed exactly once; sessions are then found over all of them, so
    late requests extend or join sessions as if they had come on time."""
    return visitor_sessions(avro_topic_stream_decode_job(spark, base_dir, _workdir(spark, "sessions", workdir)))


def auction_topic_flatten_job(spark, base_dir: str, workdir: str | None = None) -> DataFrame:
    """The auctions topic streamed and decoded, one row per bid (bid_no 0 where there is none)."""
    w = _workdir(spark, "auctions", workdir)
    schemas = read_table(spark, base_dir, "auction_schemas")
    _, latest = pl.latest_schema(schemas, AUCTION_SUBJECT)
    decoder = pl.framed_decoder(spark, pl.registry(schemas), latest)
    auctions = decode_stream(topic_streams(spark, base_dir, w, REPLAY_BATCH, table="auction_messages"), decoder, w)
    bids = auctions.where(F.col("auction_id").isNotNull()).select("*", F.posexplode_outer("bids").alias("place", "bid"))
    return bids.select(
        "partition", "offset", (F.coalesce("place", F.lit(-1)) + 1).alias("bid_no"), "auction_id", "closed_at", "outcome",
        "floor_cents", F.array_sort(F.map_entries("labels")).alias("labels"), "bid.bidder", "bid.amount_cents",
        "bid.deal_id", "bid.categories", "bid.latency_ms")


def event_log_stream_summary_job(spark, base_dir: str, workdir: str | None = None,
                                 files_per_trigger: int = 4) -> DataFrame:
    """Event-log files streamed as they land; each application's record kept current,
    and final records published as framed Avro. Larger triggers amortize the
    per-batch recomputation of touched applications."""
    w = _workdir(spark, "eventlog_stream", workdir)
    folder = stage_line_replay(read_event_lines(spark, base_dir), os.path.join(w, "replay"), files=4)
    s = file_stream(spark, folder, LINE_SCHEMA, files_per_trigger=files_per_trigger)
    schemas = read_table(spark, base_dir, "schema_versions")
    topic = os.path.join(w, "topic")

    def publish_final(records: DataFrame, batch_id: int) -> None:
        msgs = jm_plans.encode_records(records, schemas).withColumn("topic", F.lit(jm_plans.METRICS_TOPIC))
        msgs.write.mode("overwrite").parquet(batch_folder(topic, batch_id))

    return status_stream(s, os.path.join(w, "out"), os.path.join(w, "checkpoint"), publish_final)


def rate_query_group_demo_job(spark, base_dir: str, workdir: str | None = None,
                              deadlines: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Several streaming queries over the replayed topics run together; each is stopped
    at its own deadline, all are awaited, and how each ended is reported."""
    w = _workdir(spark, "query_group", workdir)
    folder = stage_topic_replay(read_archive(spark, table_path(base_dir, "topic_messages")),
                                os.path.join(w, "replay"), REPLAY_BATCH)

    def starter(i: int):
        def tally(batch: DataFrame, batch_id: int) -> None:
            batch.groupBy("topic").count().write.mode("overwrite").parquet(
                batch_folder(os.path.join(w, f"q{i}"), batch_id))

        def start():
            s = file_stream(spark, folder)
            return (s.writeStream.queryName(f"topic_tally_{i}").foreachBatch(tally)
                    .option("checkpointLocation", os.path.join(w, f"checkpoint_{i}"))
                    .trigger(processingTime="1 second").start())
        return start

    report = run_group(spark, [(f"topic_tally_{i}", starter(i), d) for i, d in enumerate(deadlines)])
    return spark.createDataFrame(report, "name string, query_id string, run_id string, deadline_s double, "
                                         "batches int, input_rows long, active boolean, failed boolean, "
                                         "error string")


def stream_lifecycle_report_job(spark, base_dir: str, workdir: str | None = None) -> DataFrame:
    """Start, progress and termination events of a streaming query as a table."""
    from tidepool.streaming.lifecycle import LifecycleRecorder
    w = _workdir(spark, "lifecycle", workdir)
    recorder = LifecycleRecorder()
    spark.streams.addListener(recorder)
    try:
        s = topic_stream(spark, base_dir, w, REPLAY_BATCH)
        q = st.running_counts(s, os.path.join(w, "counts"), os.path.join(w, "checkpoint"))
        q.count()
        recorder.wait_for_termination()
    finally:
        spark.streams.removeListener(recorder)
    return recorder.table(spark)


def topic_compacted_table_job(spark, base_dir: str, workdir: str | None = None) -> DataFrame:
    """Latest value per key, kept as a table merged micro-batch by micro-batch."""
    w = _workdir(spark, "compacted", workdir)
    s = topic_stream(spark, base_dir, w, REPLAY_BATCH)
    return st.compact_stream(s, os.path.join(w, "table"), os.path.join(w, "checkpoint"))


def relay_requests(archive: DataFrame, schemas: DataFrame, workdir: str, run: int,
                   records_per_batch: int = REPLAY_BATCH) -> DataFrame:
    """Relay the new records of a growing request-log archive under the latest schema.

    Call it again with the same ``workdir`` whenever the archive has grown. Returns the
    messages of all runs: ``run, topic, key, value, reason, source_partition, source_offset``.
    """
    spark = archive.sparkSession
    schema_id, latest = pl.latest_schema(schemas, REQUEST_SUBJECT)
    folder = stage_topic_replay(archive.where(F.col("topic") == REQUEST_TOPIC), os.path.join(workdir, "replay"), records_per_batch)
    return st.relay(file_streams(spark, folder), pl.framed_decoder(spark, pl.registry(schemas), latest),
                    pl.framed_encoder(spark, schema_id, latest), os.path.join(workdir, "out"), os.path.join(workdir, "checkpoint"),
                    f"{REQUEST_TOPIC}-latest", f"{REQUEST_TOPIC}-dead", run)


def topic_stream_group_job(spark, base_dir: str, workdir: str | None = None, deadline_s: float = 3600.0) -> DataFrame:
    """One streaming query per topic, side by side; a bad request-log message fails only its own.

    Returns ``topic, state, records, error``: how each query ended and, unless it failed,
    how many records it read by its deadline."""
    w = _workdir(spark, "topic_group", workdir)
    schemas = read_table(spark, base_dir, "schema_versions")
    _, latest = pl.latest_schema(schemas, REQUEST_SUBJECT)
    decoder = pl.framed_decoder(spark, pl.registry(schemas), latest)
    topics = sorted(row.topic for row in read_archive(spark, table_path(base_dir, "topic_messages")).select("topic").distinct().collect())

    def starter(topic: str):
        def per_batch(batch: DataFrame, batch_id: int) -> None:
            if topic == REQUEST_TOPIC:
                reason = F.col("_d.reason")
                message = F.concat(F.lit("offset "), "offset", F.lit(" of partition "), "partition", F.lit(": "), reason)
                batch = batch.withColumn("_d", decoder(F.col("value"))).where(reason.isNull() | F.raise_error(message).isNotNull())
            batch.agg(F.count("*").alias("records")).write.mode("overwrite").parquet(batch_folder(os.path.join(w, topic, "counts"), batch_id))

        def start():
            s = topic_stream(spark, base_dir, os.path.join(w, topic), REPLAY_BATCH, [topic])
            return (s.writeStream.queryName(topic).foreachBatch(per_batch).trigger(availableNow=True)
                    .option("checkpointLocation", os.path.join(w, topic, "checkpoint")).start())
        return start

    rows = []
    for end in run_group(spark, [(topic, starter(topic), deadline_s) for topic in topics]):
        counts = None if end["failed"] else os.path.join(w, end["name"], "counts")
        read = spark.read.parquet(counts).agg(F.sum("records")).first()[0] if counts and exists(spark, counts) else 0
        rows.append((end["name"], "failed" if end["failed"] else "finished", None if end["failed"] else read, end["error"]))
    return spark.createDataFrame(rows, "topic string, state string, records long, error string")


def auction_bidder_report_job(spark, base_dir: str, workdir: str | None = None) -> DataFrame:
    """Daily report per bidder over the decoded auctions topic."""
    return bidder_report(auction_topic_flatten_job(spark, base_dir, workdir))
