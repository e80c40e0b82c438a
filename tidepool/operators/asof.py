"""As-of joins: each row takes the value that was current at its position.

Rows and updates are sorted together and the last update is carried forward, so a key
may have any number of updates. Positions are cut into fixed-width chunks, each sorted on
its own; what a chunk starts with comes from a small table of the last update of each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(rows: DataFrame, updates: DataFrame, keys: Sequence[str], at: str, value: str,
                chunk_bits: int = 20) -> DataFrame:
    """``rows`` plus ``value`` of the last of ``updates`` with the same keys and a smaller ``at``.

    It is null for rows without such an update, or with a null key. Of updates at one
    position the largest value counts. Positions are non-negative longs.
    """
    keys = list(keys)
    chunk = F.shiftright(at, chunk_bits).alias("_chunk")
    known = updates.dropna(subset=[*keys, at, value]).select(*keys, at, F.col(value).alias("_new"), chunk)

    # Rows come before updates at their own position, as these are not earlier.
    in_order = (Window.partitionBy(*keys, "_chunk").orderBy(at, F.col("_new").asc_nulls_first())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = rows.select("*", F.lit(True).alias("_row"), chunk).unionByName(known, allowMissingColumns=True)
    within = both.withColumn("_within", F.last("_new", ignorenulls=True).over(in_order)).where("_row").drop("_row", "_new")

    next_chunk = F.lead("_chunk").over(Window.partitionBy(*keys).orderBy("_chunk"))
    ends = (known.groupBy(*keys, "_chunk").agg(F.max(F.struct(at, "_new")).alias("_end"))
            .select(*keys, F.col("_chunk").alias("_since"), next_chunk.alias("_until"), F.col("_end._new").alias("_before")))
    rows_, ends_ = within.alias("r"), ends.alias("e")
    same = [F.col(f"r.{key}") == F.col(f"e.{key}") for key in keys]
    carried = (F.col("_chunk") > F.col("_since")) & (F.col("_until").isNull() | (F.col("_chunk") <= F.col("_until")))
    return rows_.join(ends_, [*same, carried], "left").select(
        *[F.col(f"r.{name}") for name in rows.columns], F.coalesce("_within", "_before").alias(value))
