"""Jobs run on the smallest table set; results must agree with each other."""

import os

import pytest
from pyspark.sql import functions as F

from tidepool.plans import jobmetrics, payloads, streams, text


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.001")


def test_word_totals_agree(spark, d):
    counts = text.word_counts_job(spark, d)
    narrow_total = counts.where("rule = 'narrow'").agg(F.sum("n")).first()[0]
    top = text.word_count_top_narrow_job(spark, d).collect()
    assert top and top[0].n <= narrow_total
    tokens = text.line_tokens_job(spark, d).count()
    assert narrow_total <= tokens


def test_request_log_split(spark, d):
    decoded = payloads.request_log_decoded_job(spark, d).count()
    bad = payloads.avro_payload_quarantine_job(spark, d).count()
    records = payloads.request_records(spark, d).count()
    assert decoded + bad == records


def test_application_records_agree(spark, d):
    starts = jobmetrics.app_start_record_job(spark, d).count()
    status = jobmetrics.app_status_upsert_job(spark, d)
    assert status.count() == starts
    finished = jobmetrics.app_metrics_publish_job(spark, d).count()
    assert status.where("app_status = 'Complete'").count() == finished
    ingest = jobmetrics.scheduler_event_ingest_job(spark, d).count()
    lines = spark.read.parquet(os.path.join(d, "spark_event_lines.parquet")).select("log_path", "line_no").distinct().count()
    assert ingest <= lines
