"""Reports on auctions and their bids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.times import utc_date_of_millis


def bidder_report(bids: DataFrame) -> DataFrame:
    """Auctions entered, bids, wins, money spent and win rate by UTC day and bidder.

    ``bids`` has a row for each bid, or one with ``bid_no`` 0 for an auction without any. An
    auction that was delivered again counts once. The highest bid wins what was sold, the
    first among equals.
    """
    auction = Window.partitionBy("auction_id")
    delivery, rank = F.struct("partition", "offset"), F.struct("amount_cents", (-F.col("bid_no")).alias("early"))
    once = bids.withColumn("first", F.min(delivery).over(auction)).where((F.col("first") == delivery) & (F.col("bid_no") > 0))
    won = (F.col("outcome") == "SOLD") & (F.col("best.early") == -F.col("bid_no"))
    return (once.withColumn("best", F.max(rank).over(auction)).groupBy(utc_date_of_millis(F.col("closed_at")).alias("day"), "bidder")
            .agg(F.count_distinct("auction_id").alias("auctions"), F.count("*").alias("bids"), F.count_if(won).alias("wins"),
                 F.coalesce(F.sum(F.when(won, F.col("amount_cents"))), F.lit(0)).cast("long").alias("spend_cents"))
            .withColumn("win_rate", F.col("wins") / F.col("auctions")))
