"""Grouping requests into visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GAP_MS = 30 * 60 * 1000


def visitor_sessions(requests: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Sessions of each visitor, which end after ``gap_ms`` without a request.

    ``requests``: visitor_id, logged_at (epoch milliseconds), transaction_id, domain, is_bid;
    rows without visitor or time are left out. Requests in one slot of ``gap_ms`` always
    share a session, so sessions are found over the slots' first and last times: a visitor
    with a tenth of all requests still has few slots. Transactions that arrive twice count once.
    """
    timed = (requests.where(F.col("visitor_id").isNotNull() & F.col("logged_at").isNotNull())
             .withColumn("slot", F.floor(F.col("logged_at") / gap_ms)))
    slots = timed.groupBy("visitor_id", "slot").agg(F.min("logged_at").alias("first"), F.max("logged_at").alias("last"))
    in_order = Window.partitionBy("visitor_id").orderBy("slot")
    opens = F.when(F.col("first") - F.lag("last").over(in_order) <= gap_ms, None).otherwise(F.col("first"))
    begun = (slots.withColumn("opens", opens)
             .select("visitor_id", "slot", F.last("opens", ignorenulls=True).over(in_order).alias("start")))
    return (timed.join(begun, ["visitor_id", "slot"]).groupBy("visitor_id", "start").agg(
        F.max("logged_at").alias("end"), F.count_distinct("transaction_id").alias("requests"),
        F.count_distinct("domain").alias("domains"),
        F.count_distinct(F.when(F.col("is_bid"), F.col("transaction_id"))).alias("bids"))
        .select("visitor_id", F.timestamp_millis("start").alias("session_start"),
                F.timestamp_millis("end").alias("session_end"), "requests", "domains", "bids"))
