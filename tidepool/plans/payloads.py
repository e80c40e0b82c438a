"""Request-log payload jobs over topic_messages.parquet and schema_versions.parquet."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.times import utc_date_of_millis
from tidepool.operators import payloads as pl
from tidepool.sources.tables import read_table, table_path
from tidepool.sources.topics import as_text, distinct_records, read_archive

REQUEST_TOPIC = "content-requests"
REQUEST_SUBJECT = "content-requests-value"
JSON_FUNCTION = "avro_to_json"

LATEST_SCHEMA_SQL = """
SELECT subject, version, schema_id, schema_json FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY version DESC) AS rn FROM schema_versions) s
WHERE rn = 1
"""


def _schemas(spark, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "schema_versions")


def request_records(spark, base_dir: str) -> DataFrame:
    """Distinct records of the request-log topic."""
    archive = read_archive(spark, table_path(base_dir, "topic_messages"))
    return distinct_records(archive.where(F.col("topic") == REQUEST_TOPIC))


def decode_framed(envelope: DataFrame, schemas: DataFrame, subject: str = REQUEST_SUBJECT) -> DataFrame:
    """Envelope plus ``_d``: struct(schema_id, reason, record) decoded with each
    message's writer schema and shown in the subject's latest schema."""
    spark = envelope.sparkSession
    _, latest = pl.latest_schema(schemas, subject)
    decoder = pl.framed_decoder(spark, pl.registry(schemas), latest)
    return envelope.withColumn("_d", decoder(F.col("value")))


def decoded_rows(decoded: DataFrame) -> DataFrame:
    """Records whose value decodes or is null, as key, payload fields and metadata."""
    ok = decoded.where(F.col("value").isNull() | F.col("_d.reason").isNull())
    return ok.select(as_text(F.col("key")).alias("key"), "_d.record.*", "topic", "partition",
                     "offset", "timestamp", "timestampType")


def quarantined(decoded: DataFrame) -> DataFrame:
    """Records whose non-null value does not decode, with the first failing reason."""
    bad = decoded.where(F.col("value").isNotNull() & F.col("_d.reason").isNotNull())
    return bad.select("topic", "partition", "offset", F.col("_d.schema_id").alias("schema_id"),
                      F.col("_d.reason").alias("reason"))


def latest_schema_per_subject_job(spark, base_dir: str) -> DataFrame:
    """The latest registered schema of each subject."""
    return pl.latest_versions(_schemas(spark, base_dir))


def avro_payload_quarantine_job(spark, base_dir: str) -> DataFrame:
    """Request-log messages whose framed Avro value cannot be decoded, with the reason."""
    return quarantined(decode_framed(request_records(spark, base_dir), _schemas(spark, base_dir)))


def request_log_decoded_job(spark, base_dir: str) -> DataFrame:
    """Request-log records decoded into the latest schema's columns (batch form)."""
    return decoded_rows(decode_framed(request_records(spark, base_dir), _schemas(spark, base_dir)))


def avro_body_decode_job(spark, base_dir: str, version: int = 2) -> DataFrame:
    """Unframed bodies of frames written with version ``version`` of the request log,
    decoded with that one known schema; bodies that are not one valid record drop out."""
    schemas = _schemas(spark, base_dir)
    sid, schema_json = pl.version_schema(schemas, REQUEST_SUBJECT, version)
    recs = request_records(spark, base_dir)
    ok, frame_id = pl.frame_parts(F.col("value"))
    bodies = recs.where(ok & (frame_id == sid)).select(
        "partition", "offset", F.expr("substring(value, 6)").alias("body"))
    decoder = pl.body_decoder(spark, schema_json)
    out = bodies.select("partition", "offset", decoder(F.col("body")).alias("r"))
    return out.where(F.col("r").isNotNull()).select("partition", "offset", "r.*")


def register_json_function(spark, schemas: DataFrame, name: str = JSON_FUNCTION) -> str:
    """Register ``name(value)`` for SQL: framed Avro -> JSON text of the writer record."""
    spark.udf.register(name, pl.json_decoder(spark, pl.registry(schemas)))
    return name


def sql_deserialize_job(spark, base_dir: str) -> DataFrame:
    """SQL over the request-log records using the registered JSON function."""
    fn = register_json_function(spark, _schemas(spark, base_dir))
    view = f"content_requests_{uuid.uuid4().hex[:8]}"
    request_records(spark, base_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT `partition`, `offset`, {fn}(value) AS json FROM {view}")


def request_log_avro_encode_job(spark, base_dir: str) -> DataFrame:
    """Decoded request-log records re-encoded as framed Avro under the latest schema."""
    schemas = _schemas(spark, base_dir)
    sid, latest = pl.latest_schema(schemas, REQUEST_SUBJECT)
    decoded = decode_framed(request_records(spark, base_dir), schemas)
    ok = decoded.where(F.col("value").isNotNull() & F.col("_d.reason").isNull())
    encoder = pl.framed_encoder(spark, sid, latest)
    return ok.select("partition", "offset", encoder(F.col("_d.record")).alias("payload"))


def daily_summary(decoded: DataFrame) -> DataFrame:
    """Requests, distinct visitors and flag counts per UTC day, country, request type.
    Redelivered records (same transaction_id) count once."""
    cols = ["transaction_id", "logged_at", "country", "request_type", "visitor_id", "is_blocked", "is_fraud", "is_bid"]
    # Redeliveries carry equal fields, so whole-row distinct() keeps one per transaction
    # and plans as a hash aggregation.
    rows = decoded.where(F.col("visitor_id").isNotNull()).select(*cols).distinct()
    return rows.groupBy(utc_date_of_millis(F.col("logged_at")).alias("day"), "country", "request_type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("visitor_id").alias("visitors"),
        F.count_if(F.coalesce(F.col("is_blocked"), F.lit(False))).alias("blocked"),
        F.count_if(F.coalesce(F.col("is_fraud"), F.lit(False))).alias("fraud"),
        F.count_if(F.coalesce(F.col("is_bid"), F.lit(False))).alias("bids"))


def request_log_daily_summary_job(spark, base_dir: str) -> DataFrame:
    """Daily requests, visitors and flag counts per country and request type."""
    return daily_summary(request_log_decoded_job(spark, base_dir))


def request_fraud_model_job(spark, base_dir: str) -> DataFrame:
    """Fraud scores of held-out request-log records from a model trained on the rest;
    the held-out area under the ROC curve is attached to every row."""
    from tidepool.operators.fraud import train_and_score
    scored, auc = train_and_score(request_log_decoded_job(spark, base_dir))
    return scored.withColumn("heldout_auc", F.lit(auc))
