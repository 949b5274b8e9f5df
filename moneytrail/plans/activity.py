"""When accounts were active, how old their alerts are, and how exchange rates moved by week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.operators.quantiles import lower_median
from moneytrail.plans.ledger import Ledger
from moneytrail.plans.views import with_rate_ppm


def account_first_seen(tx: DataFrame) -> DataFrame:
    """First and last transfer time and days active of every account, on either side.

    Days are combined before accounts, so a busy account is at most one row a day.
    """
    days = (tx.select(F.explode(F.array("source_account", "dest_account")).alias("account_id"), "timestamp")
            .groupBy("account_id", F.to_date("timestamp").alias("day"))
            .agg(F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")))
    return days.groupBy("account_id").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
        F.count(F.lit(1)).alias("active_days"))


def alert_aging(alerts: DataFrame, tx: DataFrame, active_days: int = 30) -> DataFrame:
    """Age in days of every standing alert, seen from the latest transfer's day.

    An account is active when its own latest transfer is under ``active_days`` old.
    """
    as_of = F.lit(tx.agg(F.to_date(F.max("timestamp"))).first()[0]).cast("date")
    days = lambda col: F.datediff(as_of, F.col(col)).cast("long")
    last = account_first_seen(tx).select("account_id", F.to_date("last_time").alias("last_day"))
    return alerts.join(last, "account_id").select(
        "detector", "account_id", days("first_seen").alias("days_since_first"),
        days("last_seen").alias("days_since_last"), days("last_day").alias("days_inactive"),
        (days("last_day") < active_days).alias("active"))


def currency_pair_drift(ledger: Ledger) -> DataFrame:
    """Lower-median exchange rate of every currency pair and week, and its change.

    Weeks start on Monday; the change is against the pair's latest earlier
    week with any transfer, and NULL where there is none or its rate was 0.
    """
    pair = ["currency_sent", "currency_received"]
    tx = ledger.financial_transaction.where(
        (F.col("currency_sent") != F.col("currency_received")) & (F.col("amount_sent") > 0))
    rated = with_rate_ppm(tx.select(
        *pair, F.trunc(F.to_date("timestamp"), "week").alias("week_start"), "amount_sent", "amount_received"))
    weeks = (rated.groupBy(*pair, "week_start").agg(F.count(F.lit(1)).alias("transfers"))
             .join(lower_median(rated, [*pair, "week_start"], "rate_ppm", name="median_rate_ppm"),
                   [*pair, "week_start"]))
    before = F.lag("median_rate_ppm").over(Window.partitionBy(*pair).orderBy("week_start"))
    change = F.when(F.col("previous_median_rate_ppm") != 0, F.lit(100.0) * (
        F.col("median_rate_ppm") - F.col("previous_median_rate_ppm")) / F.col("previous_median_rate_ppm"))
    return weeks.withColumn("previous_median_rate_ppm", before).select(
        *pair, "week_start", "transfers", "median_rate_ppm", "previous_median_rate_ppm",
        change.cast("double").alias("change_pct"))


# ---- DuckDB statements of the same results, over the ledger definitions ----

ACCOUNT_FIRST_SEEN_SQL = """
SELECT account_id, min(timestamp) AS first_time, max(timestamp) AS last_time,
    count(DISTINCT CAST(timestamp AS DATE)) AS active_days
FROM (SELECT source_account AS account_id, timestamp FROM financial_transaction
    UNION ALL SELECT dest_account, timestamp FROM financial_transaction)
GROUP BY account_id
"""

ALERT_AGING_SQL = """
SELECT detector, account_id, as_of - first_seen AS days_since_first, as_of - last_seen AS days_since_last,
    as_of - CAST(last_time AS DATE) AS days_inactive, as_of - CAST(last_time AS DATE) < 30 AS active
FROM ({alerts}) JOIN ({activity}) USING (account_id),
    (SELECT CAST(max(timestamp) AS DATE) AS as_of FROM financial_transaction)
"""

CURRENCY_PAIR_DRIFT_SQL = """
SELECT *, CASE WHEN previous_median_rate_ppm != 0
    THEN 100.0 * (median_rate_ppm - previous_median_rate_ppm) / previous_median_rate_ppm END AS change_pct
FROM (
    SELECT *, lag(median_rate_ppm) OVER (
        PARTITION BY currency_sent, currency_received ORDER BY week_start) AS previous_median_rate_ppm
    FROM (
        SELECT v.currency_sent, v.currency_received,
            CAST(date_trunc('week', t.timestamp) AS DATE) AS week_start, count(*) AS transfers,
            quantile_disc(v.rate_ppm, 0.5) AS median_rate_ppm
        FROM ({rates}) v JOIN financial_transaction t USING (transaction_id)
        GROUP BY ALL))
"""
