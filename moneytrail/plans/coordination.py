"""Senders who pay the same recipients on the same day, the mark of the bipartite laundering pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.operators.timejoin import window_start
from moneytrail.plans.detectors import non_self


def sender_pairs(paid: DataFrame, min_common: int) -> DataFrame:
    """Pairs of senders that may have ``min_common`` recipients in common in a window.

    Two such senders still share a recipient after each drops its
    ``min_common - 1`` most popular ones. So only the others are joined, and a
    merchant whom everybody pays brings hardly any pairs together. ``few`` is
    the sender with fewer recipients in the window, ``many`` the other one.
    """
    senders = F.count(F.lit(1)).over(Window.partitionBy("window_start", "dest_account"))
    sender = Window.partitionBy("window_start", "source_account")
    rank = F.row_number().over(sender.orderBy(F.desc("senders"), "dest_account"))
    # Recipients with one sender join nobody, but count among those that a sender keeps.
    rare = (paid.withColumn("senders", senders)
            .select("window_start", "source_account", "dest_account", "senders", rank.alias("_rank"),
                    F.count(F.lit(1)).over(sender).alias("_recipients"))
            .where((F.col("_rank") >= min_common) & (F.col("senders") > 1)))

    def side(name: str) -> DataFrame:
        return rare.select("window_start", "dest_account", F.col("source_account").alias(name),
                           F.struct("_recipients", "source_account").alias(f"_{name}"))
    return (side("few").join(side("many"), ["window_start", "dest_account"])
            .where("_few < _many").select("window_start", "few", "many").distinct())


def coordinated_senders(tx: DataFrame, window: str = "1 day", min_common: int = 2) -> DataFrame:
    """Pairs of senders with at least ``min_common`` recipients in common in a window.

    Candidate pairs are compared on all recipients of the sender who has fewer
    of them, so a sender who pays thousands a day isn't listed for each partner.
    """
    paid = (tx.where(non_self()).withColumn("window_start", window_start(F.col("timestamp"), window))
            .groupBy("window_start", "source_account", "dest_account").agg(F.count(F.lit(1)).alias("n")))

    def side(name: str) -> DataFrame:
        return paid.select("window_start", F.col("source_account").alias(name), "dest_account",
                           F.col("n").alias(f"n_{name}"))
    common = (sender_pairs(paid, min_common).join(side("few"), ["window_start", "few"])
              .join(side("many"), ["window_start", "many", "dest_account"])
              .groupBy("few", "many", "window_start")
              .agg(F.count(F.lit(1)).alias("common_recipients"),
                   F.sum(F.col("n_few") + F.col("n_many")).alias("transfer_count")))
    return common.where(F.col("common_recipients") >= min_common).select(
        F.least("few", "many").alias("account_a"), F.greatest("few", "many").alias("account_b"),
        "window_start", "common_recipients", "transfer_count")


# DuckDB statement of the same result, over the ledger definitions: all pairs of each recipient's senders.
COORDINATED_SENDERS_SQL = """
SELECT * FROM (
    WITH paid AS (
        SELECT date_trunc('day', timestamp) AS window_start, source_account AS s, dest_account AS d, count(*) AS n
        FROM financial_transaction WHERE source_account <> dest_account GROUP BY ALL)
    SELECT a.s AS account_a, b.s AS account_b, a.window_start, count(*) AS common_recipients,
        CAST(sum(a.n + b.n) AS BIGINT) AS transfer_count
    FROM paid a JOIN paid b ON a.window_start = b.window_start AND a.d = b.d AND a.s < b.s
    GROUP BY ALL HAVING count(*) >= 2)
"""
