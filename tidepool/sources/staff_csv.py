"""Headerless staff CSV read with an explicit schema (no inference pass)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAFF_SCHEMA = "eid bigint, fname string, lname string, sal int, dept string"


def parse_csv_lines(lines: DataFrame, schema: str = STAFF_SCHEMA, line_col: str = "line",
                    key_cols=("file_name", "line_no")) -> DataFrame:
    """Parse each CSV line with Spark's CSV reader rules and a fixed schema.

    Double quotes group a field (commas inside stay), fields are not trimmed, short
    rows are padded with nulls, extra fields are dropped, and a field that does not
    convert to its column's type becomes null while the rest of the row survives.
    Lines that are empty or only white space are skipped.
    """
    opts = {"mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": ""}
    parsed = (lines.where(~F.col(line_col).rlike(r"^[ \t\n\x0B\f\r]*$"))
              .select(*key_cols, F.from_csv(F.col(line_col), schema, opts).alias("_r")))
    return parsed.select(*key_cols, "_r.*")


def read_csv_files(spark, path: str, schema: str = STAFF_SCHEMA) -> DataFrame:
    """Read headerless CSV files from ``path`` with an explicit schema."""
    return spark.read.schema(schema).option("header", "false").option("mode", "PERMISSIVE").csv(path)
