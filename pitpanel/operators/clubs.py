"""What clubs spend on transfers, earn from them, and gain on players they sell on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IN_ORDER = ["file_name", "event_position"]


def permanent_moves(events: DataFrame) -> DataFrame:
    """Completed moves other than loans, each transfer once, with the ``fee``: 0 if free, NULL if unknown."""
    moves = events.where("is_pending = 0 AND is_loan = 0")
    first = F.row_number().over(Window.partitionBy("transfer_id").orderBy(*IN_ORDER)) == 1
    named = moves.where("transfer_id IS NOT NULL").withColumn("_first", first).where("_first").drop("_first")
    return named.unionByName(moves.where("transfer_id IS NULL")).withColumn("fee", F.coalesce("fee_eur", F.when(F.col("is_free") == 1, 0)))


def trading_record(events: DataFrame) -> DataFrame:
    """Arrivals, departures, fees and resale profit per club and season; a NULL season counts as one.

    A departure is a resale if the player had come to that club on an earlier day; the latest such arrival
    is the purchase.  Its profit counts where both fees are known.
    """
    sides = F.explode(F.array(F.struct(F.lit(True).alias("arrives"), F.col("destination_club_id").alias("club_id")),
                              F.struct(F.lit(False).alias("arrives"), F.col("source_club_id").alias("club_id"))))
    moved = permanent_moves(events).select("*", sides.alias("side")).select("*", "side.*").where("club_id IS NOT NULL")
    day = F.date_diff("transfer_date", F.lit("1970-01-01").cast("date"))
    purchase = F.when(F.col("arrives") & F.col("transfer_date").isNotNull(), F.struct("transfer_date", *IN_ORDER, "fee"))
    earlier = Window.partitionBy("club_id", "trmrkt_player_id").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    traced = moved.withColumn("_day", day).withColumn("bought", F.max(purchase).over(earlier))
    sold = ~F.col("arrives") & F.col("transfer_date").isNotNull() & F.col("trmrkt_player_id").isNotNull()
    profit = F.when(sold, F.col("fee") - F.col("bought.fee"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    paid, received = total(F.when(F.col("arrives"), F.col("fee"))), total(F.when(~F.col("arrives"), F.col("fee")))
    return traced.groupBy("club_id", "season_id").agg(
        F.count_if(F.col("arrives")).alias("arrivals"), F.count_if(~F.col("arrives")).alias("departures"), paid.alias("fees_paid_eur"),
        received.alias("fees_received_eur"), (paid - received).alias("net_spend_eur"), F.count(profit).alias("resales"), total(profit).alias("resale_profit_eur"))
