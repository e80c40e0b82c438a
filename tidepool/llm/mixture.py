"""Mixing sources to target weights along a training run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.texts import free_name

WORD = r"[^\x20\x09-\x0D]+"


def _cycled(values: Sequence[float]) -> Column:
    """The value whose turn it is at the row's ``place``."""
    return F.element_at(F.array(*(F.lit(float(v)) for v in values)), (F.col("place") % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float], slopes: Sequence[float], share: float,
                   repeats: float) -> DataFrame:
    """Words to take from each source: ``source, source_size, target, slope``.

    ``sizes`` holds ``source, size``. Sources in code point order, null last, get ``weights``
    and ``slopes`` in turn, and share ``share`` times all words by weight. No source gives
    more than ``repeats`` times its size; the excess goes to the others by weight. Taken in
    the order of cap by weight, a source is at its cap if it is below what its weight would
    bring from what the sources before it leave, so one pass finds the level.

    The windows run over one row for each source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    ranked = (totals.withColumn("place", F.row_number().over(by_name) - 1)
              .withColumn("weight", _cycled(weights)).withColumn("slope", _cycled(slopes))
              .withColumn("cap", F.col("source_size") * float(repeats)))
    rising = Window.orderBy(F.col("cap") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    rest = (F.sum("source_size").over(everything) * float(share)
            - F.coalesce(F.sum("cap").over(rising), F.lit(0.0)))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(rising), F.lit(0.0))
    level = ranked.withColumn("level", F.greatest(rest, F.lit(0.0)) / weight_left)
    full = F.col("cap") <= F.col("level") * F.col("weight")
    # The first source that is not full sets the level for all that are not.
    return (level.withColumn("common", F.min(F.when(~full, F.struct(F.col("cap") / F.col("weight"), F.col("level"))))
                             .over(everything)["level"])
            .select("source", "source_size",
                    F.when(full, F.col("cap")).otherwise(F.col("common") * F.col("weight")).alias("target"), "slope"))


def training_time(part: Column, slope: Column) -> Column:
    """When a source has given the share ``part`` of its target, from 0 to 1.

    Its rate is ``1 + slope * (2t - 1)`` at time t. The integral, the demand so far, is
    ``slope * t^2 + (1 - slope) * t``; this is its inverse for slopes from -1 to 1.
    """
    start = 1 - slope
    return F.when(part <= 0, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), 2 * part / (start + F.sqrt(F.greatest(F.lit(0.0), start * start + 4 * slope * part)))))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), slopes: Sequence[float] = (-0.5, 0.5, 0.0),
                share: float = 1.5, repeats: int = 2, buckets: int = 1024, key: str = "doc_id",
                text: str = "text", source: str = "source", carry: str | None = None) -> DataFrame:
    """How often and when each document is trained on, in a mix with given weights by source.

    A source's documents stand in a fixed random order, ``repeats`` times in a row. Those
    whose middle word comes before the source's target (see ``source_targets``) are taken
    whole, so a source gives its target to within half a document. Its weight rises or falls
    along the run by its slope; a document's positions from 0 to 1 are the times at which
    the demand reaches it. ``slopes`` may lie from -1 (fades out) to 1 (starts from none).

    Word counts are summed in ``buckets`` slices of each source's order, so no task has to
    run through a whole source. Null texts and texts without words have size 0 and are not
    taken. Reruns give the same mix. Every row is a document of its own, also if its key is
    null or repeated. Other columns of ``docs`` are ignored.

    Returns ``key, size, source_size, target, taken`` (words, repeats counted) and
    ``positions`` (an array, one for each time it is taken); with ``carry``, also a column of
    that name with the document's whole row.
    """
    carried = [F.struct("*").alias(carry)] if carry else []
    # A document's random place comes from the hash of its key, or of its text if it has none.
    sized = docs.select(F.col(key).alias("id"), F.struct(F.col(source).alias("name")).alias("from"), F.col(source).alias("source"),
                        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.when(F.col(key).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key)).alias("drawn"),
                        F.xxhash64(text).alias("tie"), *carried)
    sized = sized.withColumn("bucket", F.pmod(F.shiftright("drawn", 32), F.lit(buckets)))
    targets = source_targets(sized, weights, slopes, share, repeats)
    slices = sized.groupBy("source", "bucket").agg(F.sum("size").alias("slice"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(F.col("source").alias("s"), "bucket", F.coalesce(F.sum("slice").over(earlier), F.lit(0)).alias("start"))
    # Within a struct, null equals null, so the join and the window deal rows out alike and move them once.
    starts = (starts.join(targets, F.col("s").eqNullSafe(F.col("source")))
              .withColumn("from", F.struct(F.col("s").alias("name"))).drop("source", "s"))
    placed = sized.join(starts, ["from", "bucket"])
    within = Window.partitionBy("from", "bucket").orderBy("drawn", "id", "size", "tie").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2
    times = F.filter(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda turn: F.col("middle") + turn * F.col("source_size")),
                     lambda at: (at <= F.col("target")) & (F.col("size") > 0))
    return (placed.withColumn("middle", middle).withColumn("times", times)
            .select(F.col("id").alias(key), "size", "source_size", "target",
                    (F.size("times") * F.col("size")).alias("taken"),
                    F.transform("times", lambda at: training_time(at / F.col("target"), F.col("slope"))).alias("positions"),
                    *([carry] if carry else [])))


def by_position(mix: DataFrame) -> DataFrame:
    """The mix range-sorted by first position; documents that are not taken come last, by key."""
    return mix.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), *mix.columns[:1])


def training_order(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` as the training run reads them: a row for each time a document is taken.

    ``settings`` are those of ``mix_sources``. Adds ``position`` (with underscores at the end
    if ``docs`` has such a column), by which the rows are range-sorted.
    """
    position = free_name(docs, "position")
    mix = mix_sources(docs, carry="_row", **settings)
    return mix.select("_row.*", F.explode("positions").alias(position)).orderBy(position)
