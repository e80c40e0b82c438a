"""Streaming inputs: a live Kafka topic, or an archive that keeps growing, as a stream.

The new records of an archive are laid out in slices: files of at most
``records_per_file`` records, ordered by (topic, partition, offset). A file stream
reading one file per trigger then delivers micro-batches of at most that many records,
each a contiguous offset range of its topic partitions. Before each run, records beyond
the highest offset laid out so far make the next slice, so a stream with its checkpoint
goes on with what is new. Against a broker the same jobs use the Kafka source and
``maxOffsetsPerTrigger``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sinks.commits import committed, write_once
from tidepool.sources.topics import ENVELOPE_SCHEMA, RECORD_KEY, distinct_records


def _beyond(rows: DataFrame, folder: str, log: Sequence[str], place: str) -> DataFrame:
    """Rows whose ``place`` lies beyond the highest that the slices in ``folder`` hold of their log."""
    laid = rows.sparkSession.read.schema(rows.schema).option("recursiveFileLookup", "true").parquet(folder)
    marks = laid.groupBy(*log).agg(F.max(place).alias("_mark"))
    return rows.join(marks, list(log), "left").where(F.col("_mark").isNull() | (F.col(place) > F.col("_mark"))).select(*rows.columns)


def _next_slice(rows: DataFrame, folder: str, log: Sequence[str], place: str, lay_out, records_per_file: int = 0) -> str:
    done = committed(rows.sparkSession, folder)
    if done:
        rows = _beyond(rows, folder, log, place)
        if rows.isEmpty():
            return folder
    write_once(lay_out(rows), folder, f"slice-{len(done):06d}", records_per_file)
    return folder


def stage_topic_replay(envelope: DataFrame, folder: str, records_per_file: int) -> str:
    """Lay out the archive's records that are not in ``folder`` yet. Offsets only grow
    within a topic partition, so those beyond its highest one there are the new ones. A run
    that fails midway leaves no part of a slice."""
    n_parts = max(1, envelope.sparkSession.sparkContext.defaultParallelism)
    return _next_slice(envelope, folder, ["topic", "partition"], "offset",
                       lambda new: distinct_records(new).repartitionByRange(n_parts, *RECORD_KEY).sortWithinPartitions(*RECORD_KEY),
                       records_per_file)


def stage_line_replay(lines: DataFrame, folder: str, files: int | None = None) -> str:
    """Lay out new event-log lines so that each file holds all new lines of its logs."""
    n = files or max(1, lines.sparkSession.sparkContext.defaultParallelism)
    return _next_slice(lines, folder, ["log_path"], "line_no",
                       lambda new: new.repartition(n, "log_path").sortWithinPartitions("log_path", "line_no"))


def file_stream(spark: SparkSession, folder: str, schema: str = ENVELOPE_SCHEMA,
                files_per_trigger: int = 1, name: str = "*") -> DataFrame:
    """A file stream of Parquet files called ``name`` reading ``files_per_trigger`` files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).option("pathGlobFilter", name)
            .option("recursiveFileLookup", "true").parquet(folder))


def file_streams(spark: SparkSession, folder: str) -> list[DataFrame]:
    """The records laid out in ``folder`` as ten streams that share its files by the last
    digit of their number, so that micro-batches of one file each keep more than one core
    busy. Which stream reads a file never changes, so each can go on from its checkpoint."""
    return [file_stream(spark, folder, name=f"part-????{digit}-*") for digit in range(10)]


def kafka_stream(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Live topic stream (needs the Kafka connector); pass ``kafka_options(...)``."""
    cols = [c.split(" ")[0] for c in ENVELOPE_SCHEMA.split(", ")]
    return spark.readStream.format("kafka").options(**options).load().select(*cols)


def rate_stream(spark: SparkSession, rows_per_batch: int = 10, start_seconds: int = 0) -> DataFrame:
    """Generated (timestamp, value) rows with a rising counter; ``rate-micro-batch`` gives
    the same rows for the same batch ids, so runs are repeatable."""
    return (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
            .option("startTimestamp", start_seconds * 1000).load())
