"""Text jobs over a data folder holding prose_lines.parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidepool.operators import words
from tidepool.sources.tables import read_table

TOKENS_SQL = r"""
WITH t AS (
  SELECT file_name, line_no,
         list_filter(regexp_split_to_array(value, '[ \t\n\x0B\f\r]+'), lambda x: x <> '') AS toks
  FROM prose_lines
)
SELECT file_name, line_no, CAST(generate_subscripts(toks, 1) AS INT) AS pos, unnest(toks) AS token FROM t
"""


def line_tokens_job(spark, base_dir: str) -> DataFrame:
    """Raw white-space-separated tokens of every line with their positions."""
    return words.line_tokens(read_table(spark, base_dir, "prose_lines"))


def word_counts_job(spark, base_dir: str) -> DataFrame:
    """Frequency of every word under the narrow and the wide punctuation rule."""
    return words.word_counts_all_rules(read_table(spark, base_dir, "prose_lines"))


def word_count_top_narrow_job(spark, base_dir: str) -> DataFrame:
    """Ten most frequent words under the narrow rule."""
    return words.top_words(read_table(spark, base_dir, "prose_lines"), 10, "narrow")


def word_count_top_wide_job(spark, base_dir: str) -> DataFrame:
    """Ten most frequent words under the wide rule."""
    return words.top_words(read_table(spark, base_dir, "prose_lines"), 10, "wide")


def word_heavy_hitters_job(spark, base_dir: str) -> DataFrame:
    """Words holding at least 0.075% of all narrow-rule word occurrences."""
    return words.heavy_hitters(read_table(spark, base_dir, "prose_lines"), 0.00075, "narrow")
