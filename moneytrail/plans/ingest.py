"""Feed ingestion: distinct lines, validation, typing, ids and dimensions.

A feed line is identified by ``(feed_file, line_no)``; a line delivered
twice is one line. Every step is a DataFrame transformation: one shuffle
removes repeated deliveries, validation is a chain of built-in expressions,
and dense ids come from the chunked numbering operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moneytrail.functions import parsing as P
from moneytrail.functions.keys import PATTERN_CATALOGUE, canonical_account_type
from moneytrail.operators.legs import two_legs
from moneytrail.operators.numbering import DEFAULT_CHUNK_ROWS, number_placed, number_rows
from moneytrail.sources.tables import FEED_FIELDS

def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Stop with an error when an input has no rows at all."""
    if df.limit(1).count() == 0:
        raise ValueError(f"{what} is empty")
    return df


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per delivered line; repeated deliveries of a line are copies."""
    return feed.dropDuplicates(["feed_file", "line_no"])


def ingest_csv(feed: DataFrame) -> DataFrame:
    """The feed as delivered text, one row per distinct line, with its width."""
    lines = distinct_lines(feed)
    return lines.select(
        "feed_file", "line_no",
        P.field_count(F.col("is_laundering"), F.col("extra_field")).alias("field_count"),
        *FEED_FIELDS)


def classify(lines: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and the typed values to distinct feed lines.

    Each field is parsed once; the reason is derived from the parsed values.
    """
    parsed = lines.select(
        "feed_file", "line_no", *FEED_FIELDS, "extra_field",
        P.parse_minute(F.col("timestamp")).alias("_ts"),
        P.parse_amount(F.col("amount_received")).alias("_received"),
        P.parse_amount(F.col("amount_sent")).alias("_sent"),
        P.flag_is_integer(F.col("is_laundering")).alias("_flag_ok"),
        P.parse_flag(F.col("is_laundering")).alias("_flag"),
    )
    return parsed.withColumn("reject_reason", P.reason_from_parsed(
        F.col("is_laundering"), F.col("_ts"), F.col("_received"), F.col("_sent"),
        F.col("_flag_ok"))).drop("_flag_ok")


# Line numbers of one chunk of a feed file; all lines of a chunk meet in one task.
CHUNK_LINES = 1 << 12
# Where a line stands: its chunk, and how many lines of the chunk are accepted up to it.
PLACE = ["line_chunk", "place"]


def placed_lines(feed: DataFrame) -> DataFrame:
    """Distinct, validated feed lines with their places, in one shuffle of typed values.

    Lines are typed before they are dealt out by chunk. Copies then meet in
    the task that also counts the chunk's accepted lines, so ids need no
    second shuffle.
    """
    typed = classify(feed).drop("timestamp", "amount_received", "amount_sent", "extra_field")
    chunked = typed.withColumn("line_chunk", F.floor(F.col("line_no") / F.lit(CHUNK_LINES)))
    key = ["feed_file", "line_chunk"]
    order = Window.partitionBy(*key).orderBy("line_no")
    copy = F.lag(F.lit(True)).over(order).isNotNull() & F.lag("line_no").over(order).eqNullSafe(F.col("line_no"))
    lines = chunked.repartition(*key).withColumn("_copy", copy).where(~F.col("_copy")).drop("_copy")
    return lines.withColumn("place", F.count(F.when(F.col("reject_reason").isNull(), 1)).over(
        order.rowsBetween(Window.unboundedPreceding, 0)))


def rejects(classified: DataFrame) -> DataFrame:
    """Every rejected line with the first rule it breaks."""
    return (classified.where(F.col("reject_reason").isNotNull())
            .select("feed_file", "line_no", "reject_reason"))


def normalize(classified: DataFrame) -> DataFrame:
    """Typed rows of the accepted lines, with their places if known; text fields stay byte for byte."""
    return (classified.where(F.col("reject_reason").isNull())
            .select("feed_file", "line_no",
                    F.col("_ts").alias("timestamp"),
                    "source_bank", "source_account", "dest_bank", "dest_account",
                    F.col("_received").alias("amount_received"), "currency_received",
                    F.col("_sent").alias("amount_sent"), "currency_sent",
                    "form_of_payment",
                    F.col("_flag").alias("is_laundering"),
                    *[c for c in PLACE if c in classified.columns]))


def assign_ids(accepted: DataFrame, start: int | F.Column = 1,
               chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Dense transaction ids ``start..`` in ``(feed_file, line_no)`` order."""
    if "place" in accepted.columns:
        return number_placed(accepted, ["feed_file", "line_chunk"], "place", start=start,
                             name="transaction_id").drop(*PLACE)
    chunk = F.struct(F.col("feed_file"), F.floor(F.col("line_no") / F.lit(chunk_rows)))
    return number_rows(accepted, ["line_no"], chunk, start=start, name="transaction_id")


def long_lines(classified: DataFrame) -> DataFrame:
    """Lines with at least eleven fields, accepted or not: the dimension source."""
    return classified.where(F.col("is_laundering").isNotNull())


def account_bank_pairs(long: DataFrame) -> DataFrame:
    """Distinct (account, bank) pairs named on either side of the feed."""
    legs = two_legs(long, [{"account_id": "source_account", "bank_id": "source_bank"},
                           {"account_id": "dest_account", "bank_id": "dest_bank"}])
    return legs.select("account_id", "bank_id").distinct()


def dim_banks(long: DataFrame) -> DataFrame:
    """Distinct bank ids on either side, compared as exact text."""
    legs = long.select(F.explode(F.array("source_bank", "dest_bank")).alias("bank_id"))
    return legs.distinct()


def dim_payment_forms(long: DataFrame) -> DataFrame:
    return long.select("form_of_payment").distinct()


def account_types(account_master: DataFrame) -> DataFrame:
    """One mapped type per reference account: the alphabetically smallest."""
    return (account_master
            .select("account_id", canonical_account_type(F.col("account_type")).alias("type"))
            .groupBy("account_id").agg(F.min("type").alias("type")))


def dim_accounts(long: DataFrame, account_master: DataFrame) -> DataFrame:
    """One row per account: smallest paired bank id, bank count, reference type."""
    pairs = account_bank_pairs(long)
    accounts = pairs.groupBy("account_id").agg(
        F.min("bank_id").alias("bank_id"),
        F.count(F.lit(1)).alias("bank_count"))
    return (accounts.join(account_types(account_master), "account_id", "left")
            .select("account_id", "type", "bank_id", "bank_count"))


def account_bank_conflicts(long: DataFrame) -> DataFrame:
    """Accounts named with two or more banks, the banks sorted, and the one kept."""
    pairs = account_bank_pairs(long)
    return (pairs.groupBy("account_id")
            .agg(F.sort_array(F.collect_list("bank_id")).alias("banks"))
            .where(F.size("banks") >= 2)
            .select("account_id", "banks", F.col("banks")[0].alias("kept_bank")))


def latest_bank_records(bank_master: DataFrame) -> DataFrame:
    """The newest reference record of each bank id."""
    return (bank_master.groupBy("bank_id")
            .agg(F.max_by(F.struct("name", "country"), "updated_at").alias("_rec"))
            .select("bank_id", F.col("_rec.name").alias("name"),
                    F.col("_rec.country").alias("country")))


def dim_enrich(banks: DataFrame, bank_master: DataFrame) -> DataFrame:
    """Feed banks with name and country from their latest reference record."""
    return (banks.join(latest_bank_records(bank_master), "bank_id", "left")
            .select("bank_id", "name", "country"))


def pattern_catalog(spark: SparkSession) -> DataFrame:
    """The eight laundering patterns (a fixed, tiny table)."""
    schema = T.StructType([T.StructField("pattern_id", T.LongType()),
                           T.StructField("pattern_name", T.StringType())])
    return spark.createDataFrame(PATTERN_CATALOGUE, schema)


def feed_quality_report(classified: DataFrame, feed: DataFrame) -> DataFrame:
    """Per feed file: delivered, distinct, accepted and rejected lines by reason."""
    delivered = feed.groupBy("feed_file").agg(F.count(F.lit(1)).alias("delivered_lines"))
    reason = F.col("reject_reason")
    per_file = classified.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(reason.isNull()).alias("accepted"),
        *[F.count_if(reason == r).alias(r) for r in P.REJECT_REASONS])
    return (delivered.join(per_file, "feed_file")
            .select("feed_file", "delivered_lines", "distinct_lines", "accepted",
                    *P.REJECT_REASONS))


def load_summary(feed: DataFrame, classified: DataFrame, banks: DataFrame,
                 accounts: DataFrame, forms: DataFrame) -> DataFrame:
    """One row of load counts; ``accounts`` is the account dimension.

    Each count is a global aggregate of one row; they are stacked as
    (metric, value) rows and pivoted in one final aggregate.
    """
    lines = classified.agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count_if(F.col("is_laundering").isNotNull()).alias("long_lines"),
        F.count_if(F.col("reject_reason").isNull()).alias("transfers"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
    counts = [
        feed.agg(F.count(F.lit(1)).alias("input_lines")),
        lines,
        banks.agg(F.count(F.lit(1)).alias("banks")),
        accounts.agg(F.count(F.lit(1)).alias("accounts"),
                     F.coalesce(F.sum("bank_count"), F.lit(0)).alias("account_bank_pairs")),
        forms.agg(F.count(F.lit(1)).alias("payment_forms")),
    ]
    stacked = None
    for c in counts:
        rows = c.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("metric"), F.col(n).cast("long").alias("value"))
            for n in c.columns])))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    return stacked.agg(*[F.max(F.when(F.col("metric") == n, F.col("value"))).alias(n)
                         for n in LOAD_SUMMARY_COLUMNS])


LOAD_SUMMARY_COLUMNS = ["input_lines", "distinct_lines", "long_lines", "banks", "accounts",
                        "account_bank_pairs", "payment_forms", "transfers", "rejected"]


# ---- DuckDB statements of the same results, over the ledger definitions ----

INGEST_CSV_SQL = """
SELECT feed_file, line_no,
    CASE WHEN is_laundering IS NULL THEN 10 WHEN extra_field IS NOT NULL THEN 12 ELSE 11 END
        AS field_count,
    timestamp, source_bank, source_account, dest_bank, dest_account, amount_received,
    currency_received, amount_sent, currency_sent, form_of_payment, is_laundering
FROM feed_line
"""

CSV_FEED_ROUNDTRIP_SQL = """
SELECT feed_file, 1 + row_number() OVER (PARTITION BY feed_file ORDER BY line_no) AS line_no,
    timestamp, source_bank, source_account, dest_bank, dest_account, amount_received,
    currency_received, amount_sent, currency_sent, form_of_payment, is_laundering,
    CASE WHEN is_laundering IS NOT NULL THEN extra_field END AS extra_field,
    reject_reason, transaction_id
FROM feed_line
LEFT JOIN (SELECT feed_file, line_no, reject_reason FROM rejected_line) USING (feed_file, line_no)
LEFT JOIN (SELECT feed_file, line_no, transaction_id FROM accepted) USING (feed_file, line_no)
"""

INGEST_REJECTS_SQL = "SELECT feed_file, line_no, reject_reason FROM rejected_line"

INGEST_NORMALIZE_SQL = """
SELECT feed_file, line_no, timestamp, source_bank, source_account, dest_bank, dest_account,
    amount_received, currency_received, amount_sent, currency_sent, form_of_payment,
    is_laundering
FROM accepted
"""

ASSIGN_TRANSACTION_IDS_SQL = "SELECT feed_file, line_no, transaction_id FROM accepted"

DIM_BANKS_SQL = "SELECT bank_id FROM bank"

DIM_ACCOUNTS_SQL = "SELECT account_id, type, bank_id, bank_count FROM bank_account"

DIM_PAYMENT_FORMS_SQL = "SELECT DISTINCT form_of_payment FROM feed_long"

DIM_ENRICH_SQL = "SELECT bank_id, name, country FROM bank"

DIM_PATTERNS_SQL = "SELECT pattern_id, pattern_name FROM laundering_pattern"

ACCOUNT_BANK_CONFLICTS_SQL = """
SELECT account_id, list_sort(list(bank_id)) AS banks, min(bank_id) AS kept_bank
FROM account_pair GROUP BY account_id HAVING count(*) >= 2
"""

FEED_QUALITY_REPORT_SQL = """
SELECT c.feed_file, d.delivered_lines, count(*) AS distinct_lines,
    count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
    count(*) FILTER (WHERE reject_reason = 'short_row') AS short_row,
    count(*) FILTER (WHERE reject_reason = 'bad_timestamp') AS bad_timestamp,
    count(*) FILTER (WHERE reject_reason = 'bad_amount') AS bad_amount,
    count(*) FILTER (WHERE reject_reason = 'bad_flag') AS bad_flag
FROM feed_checked c
JOIN (SELECT feed_file, count(*) AS delivered_lines FROM wire_transfer GROUP BY feed_file) d
  USING (feed_file)
GROUP BY c.feed_file, d.delivered_lines
"""

LOAD_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM wire_transfer) AS input_lines,
    (SELECT count(*) FROM feed_line) AS distinct_lines,
    (SELECT count(*) FROM feed_long) AS long_lines,
    (SELECT count(*) FROM bank) AS banks,
    (SELECT count(*) FROM bank_account) AS accounts,
    (SELECT count(*) FROM account_pair) AS account_bank_pairs,
    (SELECT count(DISTINCT form_of_payment) FROM feed_long) AS payment_forms,
    (SELECT count(*) FROM accepted) AS transfers,
    (SELECT count(*) FROM rejected_line) AS rejected
"""
