import datetime as dt
import os

from pyspark.sql import functions as F

from tidepool.plans.streams import decode_stream
from tidepool.sinks.commits import committed
from tidepool.sources.topics import ENVELOPE_SCHEMA
from tidepool.streaming.sources import file_stream, stage_line_replay, stage_topic_replay

T = dt.datetime(2026, 3, 2, 12, 0)


def archive(spark, n=40, copies=(3, 7)):
    rows = [(f"k{i % 6}".encode(), f"v{i % 4}".encode(), "t", i % 2, i // 2,
             T + dt.timedelta(minutes=i), 0) for i in range(n)]
    rows += [rows[c] for c in copies]  # archive copies of two records
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_new_partition_and_lines_of_a_growing_log(spark, tmp_path):
    lines = spark.createDataFrame([(log, i, f"{log}{i}") for log in "ab" for i in range(1, 6)], "log_path string, line_no long, value string")
    folder = str(tmp_path / "lines")
    stage_line_replay(lines.where("log_path = 'a' and line_no < 4"), folder)
    stage_line_replay(lines, folder)
    stage_line_replay(lines, folder)
    assert sorted(map(tuple, spark.read.parquet(folder + "/slice-*").collect())) == sorted(map(tuple, lines.collect()))
    assert committed(spark, folder) == ["slice-000000", "slice-000001"]


def test_decoding_of_a_micro_batch_is_shared_by_the_cores(spark, tmp_path):
    stage_topic_replay(archive(spark).where("partition = 0"), str(tmp_path / "replay"), records_per_file=100)
    (tmp_path / "one").mkdir()
    spark.read.parquet(str(tmp_path / "replay/slice-000000")).coalesce(1).write.parquet(str(tmp_path / "one/file"))
    task = lambda value: F.struct(F.lit(None).cast("string").alias("reason"), F.lit(0).alias("schema_id"),
                                  F.struct(F.spark_partition_id().alias("task")).alias("record"))
    rows = decode_stream(file_stream(spark, str(tmp_path / "one")), task, str(tmp_path / "work"))
    assert rows.count() == 20 and rows.select("task").distinct().count() > 1


def test_rate_stream_batches_are_repeatable(spark, tmp_path):
    from tidepool.streaming.sources import rate_stream
    out = str(tmp_path / "rate")
    q = (rate_stream(spark, rows_per_batch=7).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", str(tmp_path / "ckpt")).trigger(once=True).start())
    q.awaitTermination(60)
    vals = sorted(r.value for r in spark.read.parquet(out).collect())
    assert vals == list(range(7))
