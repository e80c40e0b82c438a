"""Looking at a table without collecting it: schema, first rows, partition sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, n: int = 20) -> tuple[str, DataFrame, DataFrame]:
    """(schema as a tree string, the first ``n`` rows, row count per non-empty partition)."""
    sizes = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))
    return df.schema.treeString(), df.limit(n), sizes


def console_stream(stream: DataFrame, truncate: bool = True, trigger: dict | None = None):
    """Print each micro-batch in append mode (for watching a stream by eye)."""
    writer = stream.writeStream.format("console").outputMode("append").option("truncate", str(truncate).lower())
    return writer.trigger(**trigger).start() if trigger else writer.start()
