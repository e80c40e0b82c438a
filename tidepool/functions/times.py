"""Time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of event times: UTC, millisecond precision.
TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS"
MS_PER_DAY = 86_400_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / F.lit(MS_PER_DAY)).cast("int"))


def utc_date_of_millis(ms: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def format_millis(ms: Column) -> Column:
    """Epoch milliseconds as 'yyyy-MM-dd'T'HH:mm:ss.SSS' in UTC; null stays null.

    The value is shifted onto a zone-free timestamp, so formatting ignores the
    session time zone.
    """
    ntz = F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(ntz, TIME_PATTERN)


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(ms)


def int_div(col: Column, n: int) -> Column:
    """Integer division truncated toward zero, as SQL ``div``; null stays null."""
    return ((col.cast("long") - col.cast("long") % F.lit(n)) / F.lit(n)).cast("long")
