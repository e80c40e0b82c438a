"""Message topics: Kafka's record envelope, read either from a broker through Spark's
Kafka source or from an archive of the same columns stored as Parquet.

Every downstream operator works on the envelope columns only, so the same code runs
on a live topic and on an archive.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                   "timestamp timestamp, timestampType int")
RECORD_KEY = ["topic", "partition", "offset"]
EARLIEST, LATEST = -2, -1


def kafka_options(bootstrap_servers: str, topics: Sequence[str] | None = None,
                  starting: Mapping | str = "earliest", ending: Mapping | str | None = "latest",
                  extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options for ``spark.read/readStream.format('kafka')``.

    ``starting``/``ending`` are 'earliest'/'latest' or ``{topic: {partition: offset}}``
    with -2 for earliest and -1 for latest; start is inclusive, end exclusive.
    Consumer settings in ``extra`` must carry their ``kafka.`` prefix to reach the
    consumer, so unprefixed ones are prefixed here.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "failOnDataLoss": "false"}
    if topics:
        opts["subscribe"] = ",".join(topics)
    for name, spec in (("startingOffsets", starting), ("endingOffsets", ending)):
        if spec is None:
            continue
        opts[name] = spec if isinstance(spec, str) else json.dumps(
            {t: {str(p): int(o) for p, o in parts.items()} for t, parts in spec.items()})
    for k, v in (extra or {}).items():
        opts[k if k.startswith("kafka.") or k in _SOURCE_OPTIONS else f"kafka.{k}"] = str(v)
    return opts


def max_offsets_per_trigger(per_partition_per_second: float, interval_s: float, partitions: int) -> int:
    """Kafka's ``maxOffsetsPerTrigger`` (a total over all partitions) equivalent to a
    per-partition rate, e.g. 2 records/s/partition with 2-second batches on 15
    partitions gives 60."""
    return max(1, int(per_partition_per_second * interval_s * partitions))


def live_stream_options(bootstrap_servers: str, topics: Sequence[str], per_partition_per_second: float,
                        interval_s: float, partitions: int, group_prefix: str = "tidepool") -> dict[str, str]:
    """Options for a throttled live stream that starts from the earliest offsets under a
    fresh consumer group (a new group id prefix per run)."""
    import uuid
    return kafka_options(bootstrap_servers, topics, starting="earliest", ending=None, extra={
        "maxOffsetsPerTrigger": max_offsets_per_trigger(per_partition_per_second, interval_s, partitions),
        "groupIdPrefix": f"{group_prefix}-{uuid.uuid4().hex[:8]}",
        "kafkaConsumer.pollTimeoutMs": 512, "fetchOffset.numRetries": 3, "fetchOffset.retryIntervalMs": 10})


_SOURCE_OPTIONS = {"maxOffsetsPerTrigger", "minOffsetsPerTrigger", "failOnDataLoss",
                   "kafkaConsumer.pollTimeoutMs", "fetchOffset.numRetries",
                   "fetchOffset.retryIntervalMs", "includeHeaders", "groupIdPrefix",
                   "startingOffsets", "endingOffsets", "subscribe", "subscribePattern", "assign"}


def read_kafka(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Bounded read of a live topic (needs the Kafka connector on the classpath)."""
    return spark.read.format("kafka").options(**options).load().select(
        *[c.split(" ")[0] for c in ENVELOPE_SCHEMA.split(", ")])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """A topic archive: Parquet files with the envelope columns."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def distinct_records(envelope: DataFrame, columns: Sequence[str] | None = None,
                     identical_copies: bool = True) -> DataFrame:
    """One row per record (topic, partition, offset); redeliveries have their own
    offsets and stay.

    An archive holds a record at most as identical copies, so ``distinct()`` is
    exact and plans as a hash aggregation over whole rows. With
    ``identical_copies=False`` any one row per record key is kept instead
    (``dropDuplicates``), which plans as a sort-based aggregation. ``columns`` keeps
    only the columns a job needs (plus the record key) before de-duplicating, so the
    scan reads nothing else."""
    if columns:
        envelope = envelope.select(*dict.fromkeys(list(RECORD_KEY) + list(columns)))
    return envelope.distinct() if identical_copies else envelope.dropDuplicates(RECORD_KEY)


def as_text(col: Column) -> Column:
    """Bytes read as UTF-8 text; each invalid sequence becomes U+FFFD; null stays null."""
    return F.make_valid_utf8(col.cast("string"))


def envelope_strings(envelope: DataFrame, with_metadata: bool = True) -> DataFrame:
    """Key and value as text, plus topic (and the other metadata columns)."""
    cols = [as_text(F.col("key")).alias("key"), as_text(F.col("value")).alias("value"), F.col("topic")]
    if with_metadata:
        cols += [F.col("partition"), F.col("offset"), F.col("timestamp"), F.col("timestampType")]
    return envelope.select(*cols)


def _offset_bound(spec: Mapping[str, Mapping], default: int, is_start: bool) -> Column:
    """CASE over (topic, partition) giving the bound offset; -2/-1 mean open ends."""
    expr = None
    for topic, parts in spec.items():
        named = {str(p): int(o) for p, o in parts.items() if str(p) != "*"}
        other = int(parts.get("*", default)) if isinstance(parts, Mapping) else default
        for p, o in named.items():
            cond = (F.col("topic") == topic) & (F.col("partition") == int(p))
            expr = F.when(cond, F.lit(o)) if expr is None else expr.when(cond, F.lit(o))
        cond = F.col("topic") == topic
        expr = F.when(cond, F.lit(other)) if expr is None else expr.when(cond, F.lit(other))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def offset_range_filter(envelope: DataFrame, starting: Mapping[str, Mapping],
                        ending: Mapping[str, Mapping]) -> DataFrame:
    """Records of the named topics with start <= offset < end per partition.

    Offsets follow Kafka's JSON form ``{topic: {partition: offset}}``; -2 means no
    lower bound, -1 no upper bound, and ``"*"`` gives the value for partitions not
    named. Topics named in neither map are not read; the topic predicate reaches the
    Parquet scan (and prunes folders of an archive partitioned by topic).
    """
    topics = sorted(set(starting) | set(ending))
    start = _offset_bound(starting, EARLIEST, True)
    end = _offset_bound(ending, LATEST, False)
    scoped = envelope.where(F.col("topic").isin(topics))
    return scoped.where(((start == EARLIEST) | (F.col("offset") >= start))
                        & ((end == LATEST) | (F.col("offset") < end)))
