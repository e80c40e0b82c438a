"""Publishing key/value records to a topic.

With broker settings the records go through Spark's Kafka sink, which pools
producers per executor and fails the job when a send is not acknowledged. Without
them the same columns are appended to a Parquet folder that stands in for the topic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Producer defaults: wait for all in-sync replicas and retry a failed send three times.
PRODUCER_DEFAULTS = {"acks": "all", "retries": "3"}


def as_records(df: DataFrame, topic: str, key_col: str | None = "key",
               value_col: str = "value") -> DataFrame:
    """Project ``key, value, topic`` with text encoded as UTF-8 bytes (null stays null)."""
    def to_bytes(c):
        return F.col(c).cast("binary") if c else F.lit(None).cast("binary")
    return df.select(to_bytes(key_col).alias("key"), to_bytes(value_col).alias("value"),
                     F.lit(topic).alias("topic"))


def publish(records: DataFrame, bootstrap_servers: str | None = None,
            producer: Mapping[str, str] | None = None, stand_in_path: str | None = None) -> None:
    """Write ``key, value, topic`` records to Kafka, or append them to ``stand_in_path``."""
    if bootstrap_servers:
        opts = {f"kafka.{k}": str(v) for k, v in {**PRODUCER_DEFAULTS, **(producer or {})}.items()}
        (records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .options(**opts).save())
        return
    if not stand_in_path:
        raise ValueError("either bootstrap_servers or stand_in_path is required")
    records.write.mode("append").parquet(stand_in_path)


def read_properties(spark: SparkSession, path: str) -> dict[str, str]:
    """Read a Java-style ``.properties`` file (``key=value`` lines, ``#`` comments).

    Settings are tiny; they are read through Spark so the file may live on any file
    system the session can reach.
    """
    props: dict[str, str] = {}
    for row in spark.read.text(path).collect():
        line = row.value.strip()
        if not line or line[0] in "#!":
            continue
        sep = min([i for i in (line.find("="), line.find(":")) if i >= 0], default=-1)
        if sep < 0:
            props[line] = ""
        else:
            props[line[:sep].strip()] = line[sep + 1:].strip()
    return props
