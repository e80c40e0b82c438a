"""Word statistics over text lines: tokens, counts under a punctuation rule, top-k
and heavy hitters. Counting uses partial aggregation, so frequent words are combined
inside each map task before the shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.functions.text import RULES, tokens


def line_tokens(lines: DataFrame, key_cols: Sequence[str] = ("file_name", "line_no"),
                text_col: str = "value") -> DataFrame:
    """One row per raw token with its 1-based position in the line."""
    return lines.select(*key_cols, F.posexplode(tokens(F.col(text_col))).alias("pos", "token")) \
        .select(*key_cols, (F.col("pos") + 1).cast("int").alias("pos"), "token")


def words(lines: DataFrame, rule: str = "narrow", text_col: str = "value") -> DataFrame:
    """Normalized, non-empty words (one row per occurrence) under ``rule``."""
    norm = RULES[rule]
    w = lines.select(F.explode(tokens(F.col(text_col))).alias("t")).select(norm(F.col("t")).alias("word"))
    return w.where(F.col("word") != "")


def word_counts(lines: DataFrame, rule: str = "narrow", text_col: str = "value") -> DataFrame:
    """Occurrences of every normalized word under ``rule``."""
    return words(lines, rule, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_counts_all_rules(lines: DataFrame, rules: Sequence[str] = ("narrow", "wide"),
                          text_col: str = "value") -> DataFrame:
    """Counts under several rules from one scan and one shuffle."""
    t = F.col("t")
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), RULES[r](t).alias("word")) for r in rules])
    occ = (lines.select(F.explode(tokens(F.col(text_col))).alias("t"))
           .select(F.inline(pairs)).where(F.col("word") != ""))
    return occ.groupBy("rule", "word").agg(F.count(F.lit(1)).alias("n"))


def top_words(lines: DataFrame, k: int = 10, rule: str = "narrow", text_col: str = "value") -> DataFrame:
    """The ``k`` most frequent words, ties by ascending word (code-point order).

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps its own
    top k, so no full sort happens.
    """
    counts = word_counts(lines, rule, text_col)
    return counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)


def heavy_hitters(lines: DataFrame, share: float = 0.00075, rule: str = "narrow",
                  text_col: str = "value") -> DataFrame:
    """Words that make up about ``share`` of all word occurrences or more, with estimated counts.

    One pass: each task keeps a sketch of its frequent words, and the sketches are merged,
    so rare words are never shuffled. A count is at most a quarter of the threshold too high
    and never too low. Hence every word at the threshold is found, and none below three
    quarters of it. ``share`` must be at least 0.00002.
    """
    # A sketch of n entries is off by at most 3.5 / n of all occurrences and is filled to three quarters.
    tracked = math.ceil(0.75 * 3.5 / (share / 4))
    most = math.ceil(1 / (0.75 * share))
    found = words(lines, rule, text_col).agg(
        F.call_function("approx_top_k", "word", F.lit(most), F.lit(tracked)).alias("top"), F.count("*").alias("total"))
    return (found.select("total", F.inline("top")).where(F.col("count") >= share * F.col("total"))
            .select(F.col("item").alias("word"), F.col("count").alias("n_est")))
