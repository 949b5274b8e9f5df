"""Cheap estimates at scale: distinct counterparties, rate quantiles, heavy hitters.

The estimates use Spark's mergeable sketches: HyperLogLog for distinct
counts and the Greenwald-Khanna summary behind ``percentile_approx``. Both
aggregate partially on every task and merge fixed-size sketches in the
shuffle, so a hot sender or currency pair costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.plans.ledger import Ledger
from moneytrail.plans.views import fiu_exchange_view


def approx_distinct_counterparties(tx: DataFrame, log_size: int = 14) -> DataFrame:
    """Per sender, an estimate of its distinct recipients (non-self transfers).

    One pass with one HyperLogLog sketch per sender. A sketch starts as a
    short list, so senders with few recipients cost little and are counted
    almost exactly; it has at most ``2 ** log_size`` registers.
    """
    return (tx.where(F.col("source_account") != F.col("dest_account"))
            .groupBy("source_account")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("dest_account", F.lit(log_size)))
                 .cast("double").alias("recipients_estimate")))


def approx_rate_quantiles(ledger: Ledger, accuracy: int = 10000) -> DataFrame:
    """Per currency pair: exact row count and estimated 50/90/99th rate percentiles."""
    rated = fiu_exchange_view(ledger)
    return (rated.groupBy("currency_sent", "currency_received")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.percentile_approx("rate_ppm", [0.5, 0.9, 0.99], accuracy).alias("_q"))
            .select("currency_sent", "currency_received", "rows",
                    F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"),
                    F.col("_q")[2].cast("double").alias("p99")))


def heavy_hitter_accounts(tx: DataFrame, phi: float = 0.005, eps: float = 0.001) -> DataFrame:
    """Senders with at least a ``phi`` share of all transfers, with their counts.

    One pass: counts per sender are combined map-side, so only one partial
    count per sender and task crosses the shuffle, however hot a sender is.
    The counts are exact, which is within any error ``eps``; the cut-off is
    set halfway into the allowed band, ``(phi - eps / 2) * N``.
    """
    per = tx.groupBy("source_account").agg(F.count(F.lit(1)).alias("c"))
    total = per.agg(F.sum("c")).first()[0] or 0
    cut = (phi - eps / 2.0) * total
    return (per.where(F.col("c") >= F.lit(cut))
            .select("source_account", F.col("c").cast("double").alias("estimated_count")))
