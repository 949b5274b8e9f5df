"""Role views over the ledger, and the queries each role runs on them.

Each view has one row per transaction and only ever adds columns through
left joins, so missing bank or account data gives NULL and never drops a
row. The views are lazy: a query's filter is pushed below the joins and
the whole query is one pass over the transactions.

The bank and account dimensions grow with the data, so they are joined
without broadcast hints; adaptive execution broadcasts them at run time
when their measured size is small, and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.operators.quantiles import lower_median
from moneytrail.plans.ledger import Ledger

SEVERITY = {"CYCLE": 3, "GATHER-SCATTER": 3, "SCATTER-GATHER": 3, "STACK": 2, "BIPARTITE": 2}

TELLER_COLUMNS = ["transaction_id", "timestamp", "amount_sent", "currency_sent",
                  "amount_received", "currency_received", "source_account", "source_bank_name",
                  "source_bank_country", "dest_account", "dest_bank_name", "dest_bank_country",
                  "type_of_transaction", "fees", "currency_switch"]
AUDITOR_COLUMNS = ["transaction_id", "timestamp", "amount_sent", "currency_sent",
                   "amount_received", "currency_received", "source_bank_name",
                   "source_bank_country", "dest_bank_name", "dest_bank_country", "pattern_name",
                   "legal_status", "currency_switch"]


def transaction_type() -> Column:
    return F.when(F.col("source_account") == F.col("dest_account"), F.lit("Deposit")).otherwise(
        F.lit("Transfer"))


def currency_switch() -> Column:
    return F.when(F.col("currency_sent") != F.col("currency_received"), F.lit(1)).otherwise(
        F.lit(0)).cast("int")


def _with_bank_details(tx: DataFrame, bank: DataFrame) -> DataFrame:
    src = bank.select(F.col("bank_id").alias("source_bank"),
                      F.col("name").alias("source_bank_name"),
                      F.col("country").alias("source_bank_country"))
    dst = bank.select(F.col("bank_id").alias("dest_bank"),
                      F.col("name").alias("dest_bank_name"),
                      F.col("country").alias("dest_bank_country"))
    return tx.join(src, "source_bank", "left").join(dst, "dest_bank", "left")


def source_customer_view(ledger: Ledger) -> DataFrame:
    """The sender's side of every transaction."""
    tx = ledger.financial_transaction
    acct = ledger.bank_account.select(F.col("account_id").alias("source_account"),
                                      F.col("type").alias("your_account_type"))
    bank = ledger.bank.select(F.col("bank_id").alias("source_bank"),
                              F.col("name").alias("your_bank"))
    return (tx.join(acct, "source_account", "left").join(bank, "source_bank", "left")
            .select("transaction_id", "timestamp",
                    F.col("source_account").alias("your_account"),
                    "your_account_type", "your_bank",
                    transaction_type().alias("type_of_transaction"),
                    "amount_sent", "currency_sent", "form_of_payment",
                    F.col("dest_account").alias("sent_to"),
                    F.when(F.col("amount_received").isNotNull(), F.lit("Completed"))
                    .otherwise(F.lit("Pending")).alias("transaction_status")))


def teller_view(ledger: Ledger) -> DataFrame:
    """Both banks' names and countries, fees and the currency switch flag."""
    tx = _with_bank_details(ledger.financial_transaction, ledger.bank)
    return tx.select(
        "transaction_id", "timestamp", "amount_sent", "currency_sent", "amount_received",
        "currency_received", "source_account", "source_bank_name", "source_bank_country",
        "dest_account", "dest_bank_name", "dest_bank_country",
        transaction_type().alias("type_of_transaction"),
        (F.col("amount_sent") - F.col("amount_received")).cast("decimal(21,2)").alias("fees"),
        currency_switch().alias("currency_switch"))


def auditor_view(ledger: Ledger) -> DataFrame:
    """Amounts, banks, pattern and legal status; no account ids."""
    tx = _with_bank_details(ledger.financial_transaction, ledger.bank)
    catalogue = F.broadcast(ledger.laundering_pattern)
    return (tx.join(catalogue, "pattern_id", "left")
            .select("transaction_id", "timestamp", "amount_sent", "currency_sent",
                    "amount_received", "currency_received", "source_bank_name",
                    "source_bank_country", "dest_bank_name", "dest_bank_country",
                    "pattern_name",
                    F.when(F.col("is_laundering"), F.lit("ILLICIT")).otherwise(F.lit("LEGAL"))
                    .alias("legal_status"),
                    currency_switch().alias("currency_switch")))


def latest(df: DataFrame, k: int) -> DataFrame:
    return df.orderBy(F.col("timestamp").desc(), F.col("transaction_id").asc()).limit(k)


def customer_recent_activity(ledger: Ledger, accounts: Sequence[str], k: int = 10) -> DataFrame:
    """The k latest sends of the given accounts, together."""
    view = source_customer_view(ledger).where(F.col("your_account").isin(list(accounts)))
    return latest(view, k).select(
        "transaction_id", "timestamp", "type_of_transaction", "amount_sent", "currency_sent",
        "sent_to", "form_of_payment", "your_account_type", "your_bank", "transaction_status")


def teller_fx_fees(ledger: Ledger, k: int = 50) -> DataFrame:
    """Latest cross-currency transfers where more was sent than received."""
    view = teller_view(ledger).where((F.col("fees") > 0) & (F.col("currency_switch") == 1))
    return latest(view, k).select(*TELLER_COLUMNS)


def auditor_illicit_fx(ledger: Ledger, k: int = 50) -> DataFrame:
    """Latest illicit cross-currency transfers."""
    view = auditor_view(ledger).where((F.col("legal_status") == "ILLICIT")
                                      & (F.col("currency_switch") == 1))
    return latest(view, k).select(*[c for c in AUDITOR_COLUMNS if c != "currency_switch"])


def severity(name: Column) -> Column:
    """3 for cycles and the two scatter patterns, 2 for stack and bipartite, else 1."""
    expr = None
    for pname, grade in SEVERITY.items():
        expr = (F.when(name == pname, F.lit(grade)) if expr is None
                else expr.when(name == pname, F.lit(grade)))
    return expr.otherwise(F.lit(1)).cast("int")


def risk_analyst_view(ledger: Ledger) -> DataFrame:
    """One row per transaction-pattern link with pattern name and severity."""
    catalogue = F.broadcast(ledger.laundering_pattern)
    tx = ledger.financial_transaction.select(
        "transaction_id", "timestamp", "source_account", "dest_account", "amount_sent",
        "currency_sent")
    return (ledger.transaction_pattern.join(catalogue, "pattern_id", "left")
            .join(tx, "transaction_id")
            .select("transaction_id", "pattern_id", "pattern_name",
                    severity(F.col("pattern_name")).alias("severity"),
                    "timestamp", "source_account", "dest_account", "amount_sent",
                    "currency_sent"))


def compliance_officer_view(ledger: Ledger) -> DataFrame:
    """Per account and currency: sent and received counts and volumes, illicit legs."""
    tx = ledger.financial_transaction
    legs = tx.select(F.inline(F.array(
        F.struct(F.col("source_account").alias("account_id"),
                 F.col("currency_sent").alias("currency"),
                 F.lit(True).alias("sent"), F.col("amount_sent").alias("amount"),
                 F.col("is_laundering").alias("illicit")),
        F.struct(F.col("dest_account").alias("account_id"),
                 F.col("currency_received").alias("currency"),
                 F.lit(False).alias("sent"), F.col("amount_received").alias("amount"),
                 F.col("is_laundering").alias("illicit")))))
    zero = F.lit(0).cast("decimal(30,2)")
    per = legs.groupBy("account_id", "currency").agg(
        F.count_if(F.col("sent")).alias("sent_count"),
        F.sum(F.when(F.col("sent"), F.col("amount"))).alias("sent_volume"),
        F.count_if(~F.col("sent")).alias("received_count"),
        F.sum(F.when(~F.col("sent"), F.col("amount"))).alias("received_volume"),
        F.count_if(F.col("illicit")).alias("illicit_count"))
    return per.select(
        "account_id", "currency", "sent_count",
        F.coalesce(F.col("sent_volume").cast("decimal(30,2)"), zero).alias("sent_volume"),
        "received_count",
        F.coalesce(F.col("received_volume").cast("decimal(30,2)"), zero).alias("received_volume"),
        "illicit_count", (F.col("illicit_count") > 0).alias("laundering_flag"))


def with_rate_ppm(df: DataFrame, received: str = "amount_received",
                  sent: str = "amount_sent", name: str = "rate_ppm") -> DataFrame:
    """Add floor(received * 1e6 / sent), computed exactly on whole cents."""
    return (df.withColumn("_r", (F.col(received) * 100).cast("decimal(38,0)")
                          * F.lit(1000000).cast("decimal(38,0)"))
            .withColumn("_s", (F.col(sent) * 100).cast("decimal(38,0)"))
            .withColumn(name, F.expr(
                "_r div _s - CASE WHEN _r < 0 AND _r % _s != 0 THEN 1 ELSE 0 END").cast("long"))
            .drop("_r", "_s"))


def fiu_exchange_view(ledger: Ledger, keep: Sequence[str] = ()) -> DataFrame:
    """Rate of each cross-currency transfer against its pair's lower median, with the ``keep`` columns.

    The rate is exact integer parts per million. The lower median of a pair
    (the ceil(n/2)-th smallest rate) is found by an exact distributed
    selection. These medians, one row per currency pair, are sent to all tasks.
    """
    tx = ledger.financial_transaction.where(
        (F.col("currency_sent") != F.col("currency_received")) & (F.col("amount_sent") > 0))
    rated = with_rate_ppm(tx.select("transaction_id", "currency_sent", "currency_received",
                                    "amount_sent", "amount_received", *keep))
    medians = lower_median(rated, ["currency_sent", "currency_received"], "rate_ppm",
                           name="median_rate_ppm")
    dev = F.when(F.col("median_rate_ppm") != 0,
                 F.lit(100.0) * (F.col("rate_ppm") - F.col("median_rate_ppm"))
                 / F.col("median_rate_ppm"))
    return (rated.join(F.broadcast(medians), ["currency_sent", "currency_received"])
            .select("transaction_id", "currency_sent", "currency_received", "amount_sent",
                    "amount_received", "rate_ppm", "median_rate_ppm",
                    dev.cast("double").alias("deviation_pct"), *keep))


# ---- DuckDB statements of the same results, over the ledger definitions ----

SOURCE_CUSTOMER_VIEW_SQL = """
SELECT t.transaction_id, t.timestamp, t.source_account AS your_account,
    a.type AS your_account_type, b.name AS your_bank,
    CASE WHEN t.source_account = t.dest_account THEN 'Deposit' ELSE 'Transfer' END
        AS type_of_transaction,
    t.amount_sent, t.currency_sent, t.form_of_payment, t.dest_account AS sent_to,
    CASE WHEN t.amount_received IS NOT NULL THEN 'Completed' ELSE 'Pending' END
        AS transaction_status
FROM financial_transaction t
LEFT JOIN bank_account a ON a.account_id = t.source_account
LEFT JOIN bank b ON b.bank_id = t.source_bank
"""

TELLER_VIEW_SQL = """
SELECT t.transaction_id, t.timestamp, t.amount_sent, t.currency_sent, t.amount_received,
    t.currency_received, t.source_account, s.name AS source_bank_name,
    s.country AS source_bank_country, t.dest_account, d.name AS dest_bank_name,
    d.country AS dest_bank_country,
    CASE WHEN t.source_account = t.dest_account THEN 'Deposit' ELSE 'Transfer' END
        AS type_of_transaction,
    t.amount_sent - t.amount_received AS fees,
    CASE WHEN t.currency_sent <> t.currency_received THEN 1 ELSE 0 END AS currency_switch
FROM financial_transaction t
LEFT JOIN bank s ON s.bank_id = t.source_bank
LEFT JOIN bank d ON d.bank_id = t.dest_bank
"""

AUDITOR_VIEW_SQL = """
SELECT t.transaction_id, t.timestamp, t.amount_sent, t.currency_sent, t.amount_received,
    t.currency_received, s.name AS source_bank_name, s.country AS source_bank_country,
    d.name AS dest_bank_name, d.country AS dest_bank_country, p.pattern_name,
    CASE WHEN t.is_laundering THEN 'ILLICIT' ELSE 'LEGAL' END AS legal_status,
    CASE WHEN t.currency_sent <> t.currency_received THEN 1 ELSE 0 END AS currency_switch
FROM financial_transaction t
LEFT JOIN bank s ON s.bank_id = t.source_bank
LEFT JOIN bank d ON d.bank_id = t.dest_bank
LEFT JOIN laundering_pattern p ON p.pattern_id = t.pattern_id
"""

CUSTOMER_RECENT_ACTIVITY_SQL = f"""
SELECT transaction_id, timestamp, type_of_transaction, amount_sent, currency_sent, sent_to,
    form_of_payment, your_account_type, your_bank, transaction_status
FROM ({SOURCE_CUSTOMER_VIEW_SQL}) v
WHERE your_account IN ('100000000', '10E3779B1')
ORDER BY timestamp DESC, transaction_id ASC LIMIT 10
"""

TELLER_FX_FEES_SQL = f"""
SELECT * FROM ({TELLER_VIEW_SQL}) v
WHERE fees > 0 AND currency_switch = 1
ORDER BY timestamp DESC, transaction_id ASC LIMIT 50
"""

AUDITOR_ILLICIT_FX_SQL = f"""
SELECT * EXCLUDE (currency_switch) FROM ({AUDITOR_VIEW_SQL}) v
WHERE legal_status = 'ILLICIT' AND currency_switch = 1
ORDER BY timestamp DESC, transaction_id ASC LIMIT 50
"""

RISK_ANALYST_VIEW_SQL = """
SELECT l.transaction_id, l.pattern_id, p.pattern_name,
    CASE WHEN p.pattern_name IN ('CYCLE', 'GATHER-SCATTER', 'SCATTER-GATHER') THEN 3
         WHEN p.pattern_name IN ('STACK', 'BIPARTITE') THEN 2 ELSE 1 END AS severity,
    t.timestamp, t.source_account, t.dest_account, t.amount_sent, t.currency_sent
FROM transaction_pattern l
LEFT JOIN laundering_pattern p USING (pattern_id)
JOIN financial_transaction t USING (transaction_id)
"""

COMPLIANCE_OFFICER_VIEW_SQL = """
SELECT account_id, currency,
    count(*) FILTER (WHERE sent) AS sent_count,
    coalesce(sum(amount) FILTER (WHERE sent), 0) AS sent_volume,
    count(*) FILTER (WHERE NOT sent) AS received_count,
    coalesce(sum(amount) FILTER (WHERE NOT sent), 0) AS received_volume,
    count(*) FILTER (WHERE illicit) AS illicit_count,
    count(*) FILTER (WHERE illicit) > 0 AS laundering_flag
FROM (
    SELECT source_account AS account_id, currency_sent AS currency, true AS sent,
        amount_sent AS amount, is_laundering AS illicit FROM financial_transaction
    UNION ALL
    SELECT dest_account, currency_received, false, amount_received, is_laundering
    FROM financial_transaction)
GROUP BY account_id, currency
"""

FIU_EXCHANGE_VIEW_SQL = """
SELECT transaction_id, currency_sent, currency_received, amount_sent, amount_received,
    rate_ppm, median_rate_ppm,
    CASE WHEN median_rate_ppm <> 0
         THEN 100.0 * (rate_ppm - median_rate_ppm) / median_rate_ppm END AS deviation_pct
FROM (
    SELECT r.*, m.median_rate_ppm FROM (
        SELECT transaction_id, currency_sent, currency_received, amount_sent, amount_received,
            CASE WHEN rc >= 0 THEN rc // sc ELSE -((-rc + sc - 1) // sc) END AS rate_ppm
        FROM (SELECT *, CAST(amount_received * 100 AS HUGEINT) * 1000000 AS rc,
                        CAST(amount_sent * 100 AS HUGEINT) AS sc
              FROM financial_transaction
              WHERE currency_sent <> currency_received AND amount_sent > 0)) r
    JOIN (
        SELECT currency_sent, currency_received, rate_ppm AS median_rate_ppm FROM (
            SELECT currency_sent, currency_received, rate_ppm,
                row_number() OVER (PARTITION BY currency_sent, currency_received
                                   ORDER BY rate_ppm) AS rn,
                count(*) OVER (PARTITION BY currency_sent, currency_received) AS n
            FROM (SELECT currency_sent, currency_received,
                      CASE WHEN rc >= 0 THEN rc // sc ELSE -((-rc + sc - 1) // sc) END
                          AS rate_ppm
                  FROM (SELECT *, CAST(amount_received * 100 AS HUGEINT) * 1000000 AS rc,
                                  CAST(amount_sent * 100 AS HUGEINT) AS sc
                        FROM financial_transaction
                        WHERE currency_sent <> currency_received AND amount_sent > 0)))
        WHERE rn = (n + 1) // 2) m
    USING (currency_sent, currency_received))
"""
