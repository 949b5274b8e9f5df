"""Layers of laundering attempts: how many hands the money passed, and how fast.

A transfer lies one layer behind the deepest earlier transfer to its sender.
All attempts are sorted at once, in as many rounds as the deepest has layers.
A round takes running maxima over each account's times, so an account with many
receipts and payments costs its transfers, not their pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.operators.timejoin import epoch_seconds
from moneytrail.plans.patterns import matched_lines
from moneytrail.session import storage_root

ATTEMPT = ["pattern_file", "attempt_no"]


def sort_into_layers(transfers: DataFrame) -> DataFrame:
    """Add ``layer`` to transfers of attempts: 1, or 1 + the highest layer that pays the sender strictly earlier."""
    storage_root(transfers.sparkSession)
    earlier = (Window.partitionBy(*ATTEMPT, "_account").orderBy("_at")
               .rangeBetween(Window.unboundedPreceding, -1))
    columns = transfers.columns
    state = transfers.withColumn("layer", F.lit(1).cast("long"))
    total = None
    while True:
        state = state.checkpoint()
        new = state.agg(F.sum("layer")).first()[0]
        if new == total:
            return state
        total = new
        at = epoch_seconds(F.col("timestamp"))
        receipts = state.select("*", F.col("dest_account").alias("_account"), at.alias("_at"),
                                F.col("layer").alias("_paid"))
        payments = state.select("*", F.col("source_account").alias("_account"), at.alias("_at"),
                                F.lit(None).cast("long").alias("_paid"))
        state = (receipts.unionByName(payments).withColumn("_deepest", F.max("_paid").over(earlier))
                 .where("_paid IS NULL")
                 .select(*columns, (F.coalesce("_deepest", F.lit(0)) + 1).cast("long").alias("layer")))


def layered_stack_depth(tx: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per attempt and layer: transfers, first time, and minutes since the layer before; with the attempt's depth.

    Counted are an attempt's lines that equal a ledger transaction, without
    transfers of an account to itself.
    """
    found = (matched_lines(tx, parsed.where(F.col("pattern_id").isNotNull()))
             .where(F.col("source_account") != F.col("dest_account"))
             .select(*ATTEMPT, "pattern_name", "timestamp", "source_account", "dest_account"))
    layers = sort_into_layers(found).groupBy(*ATTEMPT, "pattern_name", "layer").agg(
        F.count(F.lit(1)).alias("transfers"), F.min("timestamp").alias("first_time"))
    whole = Window.partitionBy(*ATTEMPT)
    before = F.lag("first_time").over(whole.orderBy("layer"))
    return layers.select(
        *ATTEMPT, "layer", "pattern_name", F.max("layer").over(whole).alias("depth"), "transfers", "first_time",
        F.timestamp_diff("MINUTE", before, F.col("first_time")).alias("minutes_since_previous"))


# DuckDB statement of the same result, over the ledger definitions.
LAYERED_STACK_DEPTH_SQL = """
SELECT pattern_file, attempt_no, layer, pattern_name, max(layer) OVER attempt AS depth, transfers, first_time,
    date_diff('minute', lag(first_time) OVER (PARTITION BY pattern_file, attempt_no ORDER BY layer), first_time)
        AS minutes_since_previous
FROM (
    SELECT pattern_file, attempt_no, pattern_name, layer, count(*) AS transfers, min(timestamp) AS first_time
    FROM (
        WITH RECURSIVE line AS (
            SELECT pattern_file, attempt_no, pattern_name, line_no, timestamp, source_account AS a, dest_account AS b
            FROM attempt_row SEMI JOIN financial_transaction USING (timestamp, source_bank, source_account, dest_bank,
                dest_account, amount_received, currency_received, amount_sent, currency_sent, form_of_payment)
            WHERE pattern_id IS NOT NULL AND source_account <> dest_account),
        walk AS (
            SELECT *, 1 AS n FROM line
            UNION
            SELECT l.*, n + 1 FROM walk w JOIN line l ON l.pattern_file = w.pattern_file
                AND l.attempt_no = w.attempt_no AND l.a = w.b AND l.timestamp > w.timestamp)
        SELECT pattern_file, attempt_no, pattern_name, line_no, timestamp, max(n) AS layer FROM walk GROUP BY ALL)
    GROUP BY ALL)
WINDOW attempt AS (PARTITION BY pattern_file, attempt_no)
"""
