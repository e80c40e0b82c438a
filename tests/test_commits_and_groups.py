"""Writes that appear whole, query groups, and the relay of a growing topic."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F
from tidepool.sinks.commits import committed, write_once
from tidepool.sources.topics import ENVELOPE_SCHEMA
from tidepool.streaming.run import run_group
from tidepool.streaming.sources import file_stream, stage_topic_replay

SCHEMAS = [("content-requests-value", 1, 11, '{"type": "record", "name": "r", "fields": [{"name": "a", "type": "long"}]}'),
           ("content-requests-value", 2, 12, '{"type": "record", "name": "r", "fields": [{"name": "a", "type": "long"}, '
                                             '{"name": "b", "type": ["null", "string"], "default": null}]}')]
TIME = dt.datetime(2026, 3, 2)


def test_write_appears_whole_or_not_at_all(spark, tmp_path):
    root, rows = str(tmp_path / "topic"), spark.range(100)
    # Made up for the test: the last rows cannot be written.
    broken = rows.where((F.col("id") < 90) | F.raise_error(F.lit("no")).isNotNull())
    with pytest.raises(Exception):
        write_once(broken, root, "batch-0")
    assert committed(spark, root) == []
    assert write_once(rows, root, "batch-0") and not write_once(rows, root, "batch-0")
    assert spark.read.option("recursiveFileLookup", "true").parquet(root).count() == 100


def test_a_failed_query_leaves_the_others_running(spark, tmp_path):
    records = spark.createDataFrame([(b"k", b"v", "t", 0, i, TIME, 0) for i in range(9)], ENVELOPE_SCHEMA)
    folder = stage_topic_replay(records, str(tmp_path / "replay"), 3)

    def starter(name, fails):
        def per_batch(batch, batch_id):
            if fails:
                raise ValueError("made up for the test")
            batch.count()
        return lambda: (file_stream(spark, folder).writeStream.foreachBatch(per_batch).trigger(processingTime="200 milliseconds")
                        .option("checkpointLocation", str(tmp_path / name)).start())

    def never():
        raise RuntimeError("does not start")

    began = time.time()
    report = {row["name"]: row for row in run_group(spark, [("bad", starter("bad", True), 60), ("good", starter("good", False), 6), ("never", never, 1)])}
    assert time.time() - began < 50
    assert report["bad"]["failed"] and "made up for the test" in report["bad"]["error"]
    assert report["never"]["failed"] and report["never"]["error"] == "does not start"
    assert not report["good"]["failed"] and report["good"]["input_rows"] == 9
    assert not any(row["active"] for row in report.values())
