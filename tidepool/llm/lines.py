"""Dropping lines that many documents share."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import free_name
from tidepool.session import stored

WHITE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def shared_lines(docs: DataFrame, documents: int = 3, shortest: int = 20, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Lines to drop from each document: ``key, twin, places`` (from 0), where there are any.

    Lines are alike if they are equal without white space at both ends and with A-Z in lower
    case. Those of at least ``shortest`` characters that are found in at least ``documents``
    documents are dropped everywhere but in the document with the largest key. ``twin``, a
    hash of the text, tells rows with one key apart. Rows without a key lose nothing.

    Lines meet by 128 bits of hash. Documents are counted per hash after partial sums. The
    hashes of shared lines are then written out, so that a join with all lines knows their
    number: they go to every task if they are few, and else a very common line's partition
    is split.
    """
    norm = F.translate(F.btrim("line", F.lit(WHITE)), UPPER, LOWER)
    lines = (docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("twin"), F.posexplode(_lines(text)).alias("place", "line"))
             .select("id", "twin", "place", norm.alias("norm")).where(F.char_length("norm") >= shortest)
             .select("id", "twin", "place", F.xxhash64("norm").alias("h1"), F.xxhash64(F.lit(1), "norm").alias("h2")))
    shared = stored(lines.select("h1", "h2", "id").distinct().groupBy("h1", "h2")
                    .agg(F.count("*").alias("n"), F.max("id").alias("last")).where(F.col("n") >= documents), "shared-lines")
    return (lines.join(shared, ["h1", "h2"]).where(F.col("id") < F.col("last"))
            .groupBy(F.col("id").alias(key), "twin").agg(F.collect_set("place").alias("places")))


def drop_shared_lines(docs: DataFrame, documents: int = 3, shortest: int = 20, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``docs`` with shared lines (see ``shared_lines``) cut out of ``text``; the rest keep their order.

    Adds ``n_lines`` (before) and ``n_dropped``, with underscores at the end if ``docs`` has
    such columns. A null or empty text is one empty line; it stays as it is, as does every
    text without shared lines. A text of which no line is left becomes empty. Rows that
    repeat a key lose only lines of their own.
    """
    n_lines, n_dropped = free_name(docs, "n_lines"), free_name(docs, "n_dropped")
    drops = shared_lines(docs, documents, shortest, key, text).toDF("_of", "_twin", "_places")
    both = docs.alias("d").join(drops.alias("x"), (F.col(f"d.{key}") == F.col("x._of")) & (F.xxhash64(f"d.{text}") == F.col("x._twin")), "left")
    whole, places = F.col(f"d.{text}"), F.col("x._places")
    lines = F.split(whole, "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
    left = F.when(places.isNull(), whole).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return both.select(*(left.alias(c) if c == text else F.col(f"d.`{c}`") for c in docs.columns),
                       F.size(F.split(F.coalesce(whole, F.lit("")), "\n", -1)).cast("long").alias(n_lines),
                       F.coalesce(F.array_size(places), F.lit(0)).cast("long").alias(n_dropped))
