"""Behavioural laundering detectors over ledger transactions.

Each detector is a DataFrame function of the transactions with its rule's
thresholds as parameters. Counting detectors are grouped aggregates over
tumbling windows; detectors that pair transfers (cycles, rapid movement)
use time-bucketed joins so a busy account only meets transfers close in
time; dormancy finds silences from one row per sender and time chunk.

Amounts are compared only within one currency and never converted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.operators.cycles import ranked_edges, rising_cycles
from moneytrail.operators.timejoin import (
    bucketed_pairs,
    either,
    epoch_seconds,
    interval_seconds,
    window_start,
)
from moneytrail.plans.views import fiu_exchange_view
from moneytrail.plans.ledger import Ledger
from moneytrail.session import storage_root


def non_self() -> F.Column:
    return F.col("source_account") != F.col("dest_account")


# Detector weights of the account risk score, and where a hit is attributed.
RISK_WEIGHTS = {
    "fan_out": 10,
    "cycles": 20,
    "structuring": 15,
    "dormancy": 10,
    "unusual_exchange_rates": 5,
    "rapid_movement": 15,
    "round_amounts": 5,
    "smurfing": 15,
    "odd_hours": 5,
}
HIT_CAP = 5


def fan_out(tx: DataFrame, window: str = "1 day", min_recipients: int = 5) -> DataFrame:
    """Senders paying at least ``min_recipients`` distinct accounts in a window."""
    per = (tx.where(non_self())
           .withColumn("window_start", window_start(F.col("timestamp"), window))
           .groupBy("source_account", "window_start")
           .agg(F.count_distinct("dest_account").alias("recipient_count"),
                F.count(F.lit(1)).alias("transfer_count")))
    return per.where(F.col("recipient_count") >= min_recipients).select(
        "source_account", "window_start", F.col("recipient_count").cast("long"),
        "transfer_count")


def fan_in(tx: DataFrame, window: str = "1 day", min_senders: int = 5) -> DataFrame:
    """Recipients paid by at least ``min_senders`` distinct accounts in a window."""
    per = (tx.where(non_self())
           .withColumn("window_start", window_start(F.col("timestamp"), window))
           .groupBy("dest_account", "window_start")
           .agg(F.count_distinct("source_account").alias("sender_count"),
                F.count(F.lit(1)).alias("transfer_count")))
    return per.where(F.col("sender_count") >= min_senders).select(
        "dest_account", "window_start", F.col("sender_count").cast("long"), "transfer_count")


def gather_scatter_hubs(tx: DataFrame, window: str = "1 day", min_in: int = 3,
                        min_out: int = 3) -> DataFrame:
    """Accounts that collect from many and pay many within the same window."""
    base = tx.where(non_self()).withColumn("window_start", window_start(F.col("timestamp"), window))
    ins = (base.groupBy(F.col("dest_account").alias("account_id"), "window_start")
           .agg(F.count_distinct("source_account").alias("sender_count"))
           .where(F.col("sender_count") >= min_in))
    outs = (base.groupBy(F.col("source_account").alias("account_id"), "window_start")
            .agg(F.count_distinct("dest_account").alias("recipient_count"))
            .where(F.col("recipient_count") >= min_out))
    return ins.join(outs, ["account_id", "window_start"]).select(
        "account_id", "window_start", F.col("sender_count").cast("long"),
        F.col("recipient_count").cast("long"))


def timed_edges(tx: DataFrame) -> DataFrame:
    """Non-self transfers as edges between accounts, with their time in seconds."""
    return tx.where(non_self()).select(
        F.col("transaction_id").alias("id"), F.col("source_account").alias("src"),
        F.col("dest_account").alias("dst"), epoch_seconds(F.col("timestamp")).alias("sec"))


def cycles(tx: DataFrame, within: str = "24 hours") -> DataFrame:
    """a->b->c->a over three different accounts, times strictly rising, within the span."""
    span = interval_seconds(within)
    found = rising_cycles(ranked_edges(timed_edges(tx), span), 3, span)
    return found.select(*[F.col("steps")[i][field].alias(name) for field, names in (
        ("id", ("first_id", "second_id", "third_id")), ("src", ("account_a", "account_b", "account_c")))
        for i, name in enumerate(names)])


def structuring(tx: DataFrame, threshold: int = 10000, window: str = "1 day",
                min_count: int = 3) -> DataFrame:
    """Several below-threshold sends in one currency and window reaching the threshold."""
    per = (tx.where(F.col("amount_sent") < F.lit(threshold))
           .withColumn("window_start", window_start(F.col("timestamp"), window))
           .groupBy("source_account", "currency_sent", "window_start")
           .agg(F.count(F.lit(1)).alias("transfer_count"),
                F.sum("amount_sent").cast("decimal(30,2)").alias("total_sent")))
    return per.where((F.col("transfer_count") >= min_count)
                     & (F.col("total_sent") >= F.lit(threshold)))


def smurfing(tx: DataFrame, threshold: int = 10000, window: str = "1 day",
             min_senders: int = 3) -> DataFrame:
    """Recipients collecting below-threshold amounts from many senders in a window."""
    per = (tx.where(non_self() & (F.col("amount_received") < F.lit(threshold)))
           .withColumn("window_start", window_start(F.col("timestamp"), window))
           .groupBy("dest_account", "currency_received", "window_start")
           .agg(F.count_distinct("source_account").alias("sender_count"),
                F.count(F.lit(1)).alias("transfer_count"),
                F.sum("amount_received").cast("decimal(30,2)").alias("total_received")))
    return per.where(F.col("sender_count") >= min_senders).select(
        "dest_account", "currency_received", "window_start",
        F.col("sender_count").cast("long"), "transfer_count", "total_received")


# Greatest width of the time chunks that dormancy sums up each sender's transfers in.
DORMANCY_CHUNK_SECONDS = 7 * 86400
# Up to so many wake-ups are sent to all tasks; more of them are met by a shuffle.
WAKE_UPS_SENT = 500_000


def dormancy(tx: DataFrame, gap: str = "30 days", burst: str = "24 hours",
             min_count: int = 3) -> DataFrame:
    """Sends at least ``gap`` after the sender's previous send, opening a burst.

    Time chunks are no wider than the gap, so a silence ends with the first send
    of one chunk and began with the last of the one before. One row per sender
    and chunk finds them; only transfers of senders that woke are looked at again.
    """
    gap_s, burst_s = interval_seconds(gap), interval_seconds(burst)
    width = max(1, min(DORMANCY_CHUNK_SECONDS, gap_s))
    chunks = (tx.groupBy("source_account", F.floor(epoch_seconds(F.col("timestamp")) / width).alias("_chunk"))
              .agg(F.min("timestamp").alias("_woke"), F.max("timestamp").alias("_last"), F.count(F.lit(1)).alias("_n")))
    order = Window.partitionBy("source_account").orderBy("_chunk")
    reached = order.rangeBetween(Window.currentRow, -(-burst_s // width))
    woke = (chunks.select("source_account", "_woke", F.lag("_last").over(order).alias("previous_timestamp"),
                          F.sum("_n").over(reached).alias("_at_most"))
            .where((epoch_seconds(F.col("_woke")) - epoch_seconds(F.col("previous_timestamp")) >= gap_s)
                   & (F.col("_at_most") >= min_count)).drop("_at_most"))
    storage_root(tx.sparkSession)
    woke = woke.checkpoint(eager=True)
    if woke.count() <= WAKE_UPS_SENT:
        woke = F.broadcast(woke)
    since = epoch_seconds(F.col("timestamp")) - epoch_seconds(F.col("_woke"))
    counts = (tx.select("source_account", "timestamp").join(woke, "source_account").where(since.between(0, burst_s))
              .groupBy("source_account", F.col("_woke").alias("timestamp"), "previous_timestamp")
              .agg(F.count(F.lit(1)).alias("burst_count")).where(F.col("burst_count") >= min_count))
    first = (tx.select("transaction_id", "source_account", "timestamp")
             .join(woke.select("source_account", F.col("_woke").alias("timestamp")), ["source_account", "timestamp"]))
    return first.join(counts, ["source_account", "timestamp"]).select(
        "transaction_id", "source_account", "timestamp", "previous_timestamp", "burst_count")


def unusual_exchange_rates(ledger: Ledger, tolerance_pct: int = 20, keep: Sequence[str] = ()) -> DataFrame:
    """Cross-currency transfers whose rate is far from their pair's median, with the ``keep`` columns."""
    view = fiu_exchange_view(ledger, keep)
    far = (F.col("median_rate_ppm") > 0) & (
        F.abs(F.col("rate_ppm") - F.col("median_rate_ppm")) * 100
        > F.lit(tolerance_pct) * F.col("median_rate_ppm"))
    return view.where(far).select("transaction_id", "currency_sent", "currency_received",
                                  "rate_ppm", "median_rate_ppm", "deviation_pct", *keep)


def rapid_movement(tx: DataFrame, within: str = "6 hours", min_pct: int = 80) -> DataFrame:
    """Money passed on (80-100% of it, same currency) soon after it arrived.

    Amounts are cut into bands four times as wide as the least share on a log scale,
    so a receipt only meets payments of its own band and, where the share
    reaches it, the next lower one.
    """
    span = interval_seconds(within)
    base = tx.where(non_self())
    # A little wider than the share, so rounding can't move a pair two bands apart.
    width = -math.log(min(max(min_pct, 1), 99) / 100) * (1 + 1e-9)

    def band(amount: str, less: float = 0.0) -> F.Column:
        """Band of an amount above 0, or of one lower on the log scale; payments of nothing have their own."""
        value = F.col(amount).cast("double")
        return F.when(value > 0, F.floor((F.log(value) - less) / (4 * width))).otherwise(F.lit(-1_000_000))
    ins = base.select(F.col("transaction_id").alias("in_transaction_id"),
                      F.col("dest_account").alias("i_account"),
                      F.col("currency_received").alias("i_currency"),
                      F.col("amount_received").alias("amount_in"),
                      F.col("timestamp").alias("i_time"),
                      either(band("amount_received"), band("amount_received", width)).alias("i_band"))
    outs = base.select(F.col("transaction_id").alias("out_transaction_id"),
                       F.col("source_account").alias("o_account"),
                       F.col("currency_sent").alias("o_currency"),
                       F.col("amount_sent").alias("amount_out"),
                       F.col("timestamp").alias("o_time"), band("amount_sent").alias("o_band"))
    pairs = bucketed_pairs(ins, outs, [("i_account", "o_account"), ("i_currency", "o_currency"), ("i_band", "o_band")],
                           "i_time", "o_time", span)
    whole = ((F.col("amount_out") * 100 >= F.col("amount_in") * F.lit(min_pct))
             & (F.col("amount_out") <= F.col("amount_in")))
    return pairs.where(whole).select(
        "in_transaction_id", "out_transaction_id", F.col("i_account").alias("account_id"),
        F.col("i_currency").alias("currency"), "amount_in", "amount_out")


def round_amounts(tx: DataFrame, unit: int = 1000) -> DataFrame:
    """Positive amounts sent that are exact multiples of ``unit``."""
    return (tx.where((F.col("amount_sent") > 0) & (F.col("amount_sent") % F.lit(unit) == 0))
            .select("transaction_id", "source_account", "amount_sent", "currency_sent"))


def odd_hours(tx: DataFrame, start: int = 0, end: int = 5) -> DataFrame:
    """Transfers with ``start <= hour < end``, wrapping past midnight if start > end."""
    h = F.hour("timestamp")
    cond = (h >= start) & (h < end) if start <= end else (h >= start) | (h < end)
    return tx.where(cond).select("transaction_id", "source_account", "timestamp")


def detector_hits(ledger: Ledger) -> DataFrame:
    """(detector, account_id, hits) for every detector run with default parameters."""
    tx = ledger.financial_transaction

    def by(df: DataFrame, name: str, col: str) -> DataFrame:
        return df.select(F.lit(name).alias("detector"), F.col(col).alias("account_id"))

    cycle_members = cycles(tx).select(
        F.explode(F.array("account_a", "account_b", "account_c")).alias("account_id"))
    attributed = [
        by(fan_out(tx), "fan_out", "source_account"),
        by(cycle_members, "cycles", "account_id"),
        by(structuring(tx), "structuring", "source_account"),
        by(dormancy(tx), "dormancy", "source_account"),
        by(unusual_exchange_rates(ledger, keep=["source_account"]), "unusual_exchange_rates", "source_account"),
        by(rapid_movement(tx), "rapid_movement", "account_id"),
        by(round_amounts(tx), "round_amounts", "source_account"),
        by(smurfing(tx), "smurfing", "dest_account"),
        by(odd_hours(tx), "odd_hours", "source_account"),
    ]
    union = attributed[0]
    for df in attributed[1:]:
        union = union.unionByName(df)
    return union.groupBy("detector", "account_id").agg(F.count(F.lit(1)).alias("hits"))


def risk_scores(ledger: Ledger, hits: DataFrame | None = None,
                weights: dict[str, int] | None = None) -> DataFrame:
    """Per account: sum of weight * least(hits, 5); 0 when no detector hits it."""
    w = weights or RISK_WEIGHTS
    h = hits if hits is not None else detector_hits(ledger)
    weight = None
    for name, value in w.items():
        weight = (F.when(F.col("detector") == name, F.lit(value)) if weight is None
                  else weight.when(F.col("detector") == name, F.lit(value)))
    scored = (h.withColumn("_points", weight.otherwise(F.lit(0)) * F.least(F.col("hits"),
                                                                          F.lit(HIT_CAP)))
              .groupBy("account_id").agg(F.sum("_points").alias("_score")))
    return (ledger.bank_account.select("account_id").join(scored, "account_id", "left")
            .select("account_id", F.coalesce(F.col("_score"), F.lit(0)).cast("int")
                    .alias("risk_score")))


def detector_precision(ledger: Ledger, hits: DataFrame | None = None) -> DataFrame:
    """Per detector: flagged accounts, how many touched illicit transfers, the ratio."""
    from moneytrail.plans.reports import implicated_accounts

    h = hits if hits is not None else detector_hits(ledger)
    implicated = implicated_accounts(ledger.financial_transaction).withColumn("_imp", F.lit(1))
    per = (h.select("detector", "account_id").distinct()
           .join(implicated, "account_id", "left")
           .groupBy("detector").agg(F.count(F.lit(1)).alias("flagged_accounts"),
                                    F.count("_imp").alias("implicated")))
    spark = ledger.financial_transaction.sparkSession
    names = spark.createDataFrame([(d,) for d in RISK_WEIGHTS], "detector string")
    return (names.join(per, "detector", "left")
            .select("detector",
                    F.coalesce(F.col("flagged_accounts"), F.lit(0)).cast("long")
                    .alias("flagged_accounts"),
                    F.coalesce(F.col("implicated"), F.lit(0)).cast("long").alias("implicated"))
            .withColumn("precision",
                        F.when(F.col("flagged_accounts") > 0,
                               F.col("implicated") / F.col("flagged_accounts")).cast("double")))


# ---- DuckDB statements of the same results, over the ledger definitions ----

FAN_OUT_SQL = """
SELECT source_account, date_trunc('day', timestamp) AS window_start,
    count(DISTINCT dest_account) AS recipient_count, count(*) AS transfer_count
FROM financial_transaction WHERE source_account <> dest_account
GROUP BY ALL HAVING count(DISTINCT dest_account) >= 5
"""

FAN_IN_SQL = """
SELECT dest_account, date_trunc('day', timestamp) AS window_start,
    count(DISTINCT source_account) AS sender_count, count(*) AS transfer_count
FROM financial_transaction WHERE source_account <> dest_account
GROUP BY ALL HAVING count(DISTINCT source_account) >= 5
"""

GATHER_SCATTER_HUBS_SQL = """
SELECT i.account_id, i.window_start, i.sender_count, o.recipient_count
FROM (SELECT dest_account AS account_id, date_trunc('day', timestamp) AS window_start,
             count(DISTINCT source_account) AS sender_count
      FROM financial_transaction WHERE source_account <> dest_account GROUP BY ALL) i
JOIN (SELECT source_account AS account_id, date_trunc('day', timestamp) AS window_start,
             count(DISTINCT dest_account) AS recipient_count
      FROM financial_transaction WHERE source_account <> dest_account GROUP BY ALL) o
  USING (account_id, window_start)
WHERE i.sender_count >= 3 AND o.recipient_count >= 3
"""

CYCLES_SQL = """
SELECT t1.transaction_id AS first_id, t2.transaction_id AS second_id,
    t3.transaction_id AS third_id, t1.source_account AS account_a,
    t1.dest_account AS account_b, t2.dest_account AS account_c
FROM financial_transaction t1
JOIN financial_transaction t2 ON t2.source_account = t1.dest_account
JOIN financial_transaction t3 ON t3.source_account = t2.dest_account
                             AND t3.dest_account = t1.source_account
WHERE t1.source_account <> t1.dest_account AND t2.source_account <> t2.dest_account
  AND t2.dest_account <> t1.source_account
  AND t1.timestamp < t2.timestamp AND t2.timestamp < t3.timestamp
  AND t3.timestamp - t1.timestamp <= INTERVAL 24 HOUR
"""

STRUCTURING_SQL = """
SELECT source_account, currency_sent, date_trunc('day', timestamp) AS window_start,
    count(*) AS transfer_count, sum(amount_sent) AS total_sent
FROM financial_transaction WHERE amount_sent < 10000
GROUP BY ALL HAVING count(*) >= 3 AND sum(amount_sent) >= 10000
"""

DORMANCY_SQL = """
SELECT * FROM (
    SELECT t.transaction_id, t.source_account, t.timestamp,
        (SELECT max(p.timestamp) FROM financial_transaction p
          WHERE p.source_account = t.source_account AND p.timestamp < t.timestamp)
            AS previous_timestamp,
        (SELECT count(*) FROM financial_transaction b
          WHERE b.source_account = t.source_account AND b.timestamp >= t.timestamp
            AND b.timestamp <= t.timestamp + INTERVAL 24 HOUR) AS burst_count
    FROM financial_transaction t)
WHERE previous_timestamp IS NOT NULL
  AND timestamp - previous_timestamp >= INTERVAL 30 DAY AND burst_count >= 3
"""

RAPID_MOVEMENT_SQL = """
SELECT i.transaction_id AS in_transaction_id, o.transaction_id AS out_transaction_id,
    i.dest_account AS account_id, i.currency_received AS currency,
    i.amount_received AS amount_in, o.amount_sent AS amount_out
FROM financial_transaction i
JOIN financial_transaction o ON o.source_account = i.dest_account
                            AND o.currency_sent = i.currency_received
WHERE i.source_account <> i.dest_account AND o.source_account <> o.dest_account
  AND o.timestamp > i.timestamp AND o.timestamp - i.timestamp <= INTERVAL 6 HOUR
  AND o.amount_sent * 100 >= i.amount_received * 80 AND o.amount_sent <= i.amount_received
"""

ROUND_AMOUNTS_SQL = """
SELECT transaction_id, source_account, amount_sent, currency_sent
FROM financial_transaction WHERE amount_sent > 0 AND amount_sent % 1000 = 0
"""

SMURFING_SQL = """
SELECT dest_account, currency_received, date_trunc('day', timestamp) AS window_start,
    count(DISTINCT source_account) AS sender_count, count(*) AS transfer_count,
    sum(amount_received) AS total_received
FROM financial_transaction
WHERE source_account <> dest_account AND amount_received < 10000
GROUP BY ALL HAVING count(DISTINCT source_account) >= 3
"""

ODD_HOURS_SQL = """
SELECT transaction_id, source_account, timestamp
FROM financial_transaction WHERE hour(timestamp) >= 0 AND hour(timestamp) < 5
"""

UNUSUAL_EXCHANGE_RATES_SQL = """
SELECT transaction_id, currency_sent, currency_received, rate_ppm, median_rate_ppm,
    deviation_pct
FROM ({fiu}) v
WHERE median_rate_ppm > 0 AND abs(rate_ppm - median_rate_ppm) * 100 > 20 * median_rate_ppm
"""

DETECTOR_HITS_SQL = """
SELECT detector, account_id, count(*) AS hits FROM (
    SELECT 'fan_out' AS detector, source_account AS account_id FROM ({fan_out})
    UNION ALL SELECT 'cycles', account_a FROM ({cycles})
    UNION ALL SELECT 'cycles', account_b FROM ({cycles})
    UNION ALL SELECT 'cycles', account_c FROM ({cycles})
    UNION ALL SELECT 'structuring', source_account FROM ({structuring})
    UNION ALL SELECT 'dormancy', source_account FROM ({dormancy})
    UNION ALL SELECT 'unusual_exchange_rates', t.source_account
        FROM ({unusual}) u JOIN financial_transaction t USING (transaction_id)
    UNION ALL SELECT 'rapid_movement', account_id FROM ({rapid})
    UNION ALL SELECT 'round_amounts', source_account FROM ({round_amounts})
    UNION ALL SELECT 'smurfing', dest_account FROM ({smurfing})
    UNION ALL SELECT 'odd_hours', source_account FROM ({odd_hours}))
GROUP BY detector, account_id
"""

ACCOUNT_RISK_SCORES_SQL = """
SELECT a.account_id, CAST(coalesce(s.score, 0) AS INTEGER) AS risk_score
FROM bank_account a
LEFT JOIN (
    SELECT account_id, sum(least(hits, 5) * CASE detector
        WHEN 'cycles' THEN 20 WHEN 'structuring' THEN 15 WHEN 'rapid_movement' THEN 15
        WHEN 'smurfing' THEN 15 WHEN 'fan_out' THEN 10 WHEN 'dormancy' THEN 10
        ELSE 5 END) AS score
    FROM ({hits}) GROUP BY account_id) s USING (account_id)
"""

DETECTOR_PRECISION_SQL = """
SELECT d.detector, count(h.account_id) AS flagged_accounts,
    count(h.account_id) FILTER (WHERE h.account_id IN (
        SELECT source_account FROM financial_transaction WHERE is_laundering
        UNION SELECT dest_account FROM financial_transaction WHERE is_laundering))
        AS implicated,
    CASE WHEN count(h.account_id) > 0 THEN implicated / flagged_accounts END AS precision
FROM (VALUES ('fan_out'), ('cycles'), ('structuring'), ('dormancy'),
             ('unusual_exchange_rates'), ('rapid_movement'), ('round_amounts'), ('smurfing'),
             ('odd_hours')) AS d(detector)
LEFT JOIN (SELECT DISTINCT detector, account_id FROM ({hits})) h USING (detector)
GROUP BY d.detector
"""

AML_DAILY_SCREENING_SQL = "SELECT detector, account_id, hits FROM ({hits})"


def detector_hits_sql(fiu_sql: str) -> str:
    """The DuckDB statement of ``detector_hits`` (used by the scores and precision)."""
    unusual = UNUSUAL_EXCHANGE_RATES_SQL.format(fiu=fiu_sql)
    return DETECTOR_HITS_SQL.format(
        fan_out=FAN_OUT_SQL, cycles=CYCLES_SQL, structuring=STRUCTURING_SQL,
        dormancy=DORMANCY_SQL, unusual=unusual, rapid=RAPID_MOVEMENT_SQL,
        round_amounts=ROUND_AMOUNTS_SQL, smurfing=SMURFING_SQL, odd_hours=ODD_HOURS_SQL)
