"""Plain file and in-memory inputs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.session import stored


def read_text_lines(spark: SparkSession, path: str, name: str = "file_name") -> DataFrame:
    """One row per line of the text files under ``path``: (``name``, line_no, value).

    A line ends at a line feed, a carriage return or both. Files are read in blocks, many
    tasks to a large file, into a table in the shared folder. The lines of each block are
    counted; the counts of the blocks before it are where a block's own lines start. Only
    those counts are sorted, one row for each block.
    """
    # Read once: a second reading could cut the files into other blocks.
    lines = stored(spark.read.text(path).select(
        F.col("_metadata.file_path").alias(name), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"), "value"), "lines")
    before = Window.partitionBy(name).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # A block is read by one task, in order, so its lines have successive numbers there.
    blocks = (lines.groupBy(name, "_block").agg(F.min("_seq").alias("_first"), F.count("*").alias("_lines"))
              .select(name, "_block", "_first", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before")))
    return lines.join(blocks, [name, "_block"]).select(
        name, (F.col("_before") + F.col("_seq") - F.col("_first") + 1).alias("line_no"), "value")


def pairs_table(spark: SparkSession, pairs: Iterable[tuple[str | None, str | None]]) -> DataFrame:
    """A small key/value text table from literal pairs (for example messages to publish)."""
    return spark.createDataFrame(list(pairs), "key string, value string")


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name columns by position, as for a headerless file."""
    return df.toDF(*names)
