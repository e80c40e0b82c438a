"""Near-duplicate documents by SimHash fingerprints."""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.components import connected_components
from tidepool.llm.texts import per_text
from tidepool.session import checkpoint_root

BITS = 64


def fingerprint(text: str | None, width: int = 3) -> int:
    """The signed 64-bit SimHash of a text's shingles of ``width`` words, repeats included.

    Words are split at ASCII white space, with A-Z in lower case. A bit is 1 if it is set in
    over half of the shingles' XXH64 hashes (seed 42). Fewer words than ``width`` make one
    shingle; a text without words has the fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter((xxh64_intdigest(shingle, 42) for shingle in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprints(width: int):
    return lambda texts: [fingerprint(text, width) for text in texts]


def close_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a, b`` of the distinct fingerprints in column ``bits`` at most ``distance`` bits apart.

    The 64 bits are cut into ``distance // 2 + 1`` segments, so two such fingerprints differ
    by at most one bit in some segment. Each fingerprint is entered in the table of every
    segment, and looked up there under its own value and under each value with one more bit
    set; of two values one bit apart, one has that bit to set. All bits are then compared.
    """
    segments = distance // 2 + 1
    cuts = [BITS * i // segments for i in range(segments + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(cuts, cuts[1:])]
    signed = lambda bits: bits - (1 << BITS) if bits >> (BITS - 1) else bits
    parts = F.explode(F.array(*(F.struct(F.lit(i).alias("segment"), F.lit(signed(mask)).alias("mask"))
                                for i, mask in enumerate(masks))))
    placed = fingerprints.select("bits", parts.alias("part"))
    entered = placed.select(F.col("bits").alias("b"), "part.segment",
                            F.col("bits").bitwiseAND(F.col("part.mask")).alias("value"))
    flips = F.explode(F.array(*(F.lit(signed(flip)) for flip in [0, *(1 << i for i in range(BITS))])))
    looked_up = (placed.select("bits", "part", flips.alias("flip"))
                 .where((F.col("flip").bitwiseAND(F.col("part.mask")) == F.col("flip"))
                        & (F.col("bits").bitwiseAND(F.col("flip")) == 0))
                 .select(F.col("bits").alias("a"), "part.segment",
                         F.col("bits").bitwiseAND(F.col("part.mask")).bitwiseOR(F.col("flip")).alias("value"),
                         (F.col("flip") == 0).alias("same")))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    # Spark's size estimates leave out the rows that explode adds. Without the hint it would broadcast dozens
    # of rows for each fingerprint, which fill the memory of the driver.
    return (looked_up.hint("merge").join(entered, ["segment", "value"])
            .where((F.col("a") != F.col("b")) & (~F.col("same") | (F.col("a") < F.col("b"))) & near)
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def simhash_groups(docs: DataFrame, width: int = 3, distance: int = 3, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Groups of documents whose fingerprints are linked at ``distance`` bits or fewer.

    Documents with one fingerprint are links of length 0; the search runs over distinct
    fingerprints, so thousands of copies cost as much as one. Null and empty texts share the
    fingerprint 0. Other columns of ``docs`` are ignored.

    Returns ``key, fingerprint`` (16 hexadecimal digits) and ``component_id`` (the smallest
    key that links reach, its own included).
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    hashed = per_text(spark, functools.partial(_fingerprints, width), pa.int64())
    prints = docs.select(F.col(key).alias("id"), hashed(F.col(text)).alias("bits")).checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("id").alias("first"))
    joined = connected_components(close_fingerprints(distinct.select("bits"), distance))
    named = (distinct.join(joined, F.col("bits") == F.col("id"), "left")
             .select("bits", "first", F.coalesce("component", "bits").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = named.join(smallest, "component").select("bits", "component_id")
    return prints.join(groups, "bits").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
