"""Validation of raw staff CSV lines into typed records and a quarantine of bad lines.

The rule is deliberately simple: split at every comma (quotes carry no meaning),
drop trailing empty fields, require exactly five fields, and require the id to be
an integer and the salary a decimal number written without padding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAFF_FIELDS = ["eid", "fname", "lname", "sal", "dept"]
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def parse_staff_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add typed fields and ``reject_reason`` (null for good lines) to every line.

    reject_reason is 'field_count' when the line does not hold five fields after
    trailing empty fields are removed, else 'bad_number' when the id or salary does
    not parse. Everything is built-in column expressions, evaluated in one pass.
    """
    fields = F.split(F.regexp_replace(F.col(line_col), r",+\z", ""), ",", -1)
    f = F.col("_f")
    eid_txt, sal_txt = F.get(f, 0), F.get(f, 3)
    return (lines.withColumn("_f", fields)
            .withColumn("eid", F.when(eid_txt.rlike(INTEGER_TEXT), eid_txt.try_cast("bigint")))
            .withColumn("fname", F.get(f, 1))
            .withColumn("lname", F.get(f, 2))
            .withColumn("sal", F.when(sal_txt.rlike(DECIMAL_TEXT), sal_txt.try_cast("double")))
            .withColumn("dept", F.get(f, 4))
            .withColumn("reject_reason",
                        F.when(F.size(f) != 5, F.lit("field_count"))
                        .when(F.col("eid").isNull() | F.col("sal").isNull(), F.lit("bad_number")))
            .drop("_f"))


def good_records(parsed: DataFrame, key_cols=("file_name", "line_no")) -> DataFrame:
    """Typed records of lines that passed validation."""
    return parsed.where(F.col("reject_reason").isNull()).select(*key_cols, *STAFF_FIELDS)


def rejected_lines(parsed: DataFrame, key_cols=("file_name", "line_no"),
                   line_col: str = "line") -> DataFrame:
    """Bad lines with their original text and the first reason that applies."""
    return parsed.where(F.col("reject_reason").isNotNull()).select(*key_cols, line_col, "reject_reason")
