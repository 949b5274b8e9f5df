"""Laundering-attempt files: parse attempt blocks and link them to transactions.

An attempts file is a sequence of text lines. A block opens at a line
starting ``BEGIN LAUNDERING ATTEMPT - <PATTERN>`` (optionally ``: <note>``)
and closes at a line starting ``END LAUNDERING ATTEMPT``, or else before the
next BEGIN line or at the end of the file. Lines inside a block in the
feed's comma form describe the attempt's transfers.

Block membership is a forward fill over line numbers: each line takes the
latest BEGIN and END line numbers at or before it. The fill runs as chunked
running maxima, so a very long file is never held by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.functions import parsing as P
from moneytrail.functions.keys import pattern_name_to_id
from moneytrail.operators.numbering import DEFAULT_CHUNK_ROWS, number_rows, running_max
from moneytrail.sources.tables import FEED_FIELDS

BEGIN_MARKER = "BEGIN LAUNDERING ATTEMPT - "
END_MARKER = "END LAUNDERING ATTEMPT"

# Fields compared when linking an attempt line to a ledger transaction.
LINK_FIELDS = ["timestamp", "source_bank", "source_account", "dest_bank", "dest_account",
               "amount_received", "currency_received", "amount_sent", "currency_sent",
               "form_of_payment"]

PARSED_COLUMNS = ["pattern_file", "line_no", "attempt_no", "pattern_name", "pattern_id", "note",
                  "complete", "timestamp", "source_bank", "source_account", "dest_bank",
                  "dest_account", "amount_received", "currency_received", "amount_sent",
                  "currency_sent", "form_of_payment", "is_laundering"]


def _strip(col: Column) -> Column:
    return P.strip_space(col)


def mark_blocks(pattern_lines: DataFrame, begin_marker: str = BEGIN_MARKER,
                end_marker: str = END_MARKER,
                chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Tag every line with the BEGIN and END line numbers at or before it."""
    line = F.col("line")
    marked = pattern_lines.select(
        "pattern_file", "line_no", "line",
        F.when(line.startswith(begin_marker), F.col("line_no")).alias("begin_at"),
        F.when(line.startswith(end_marker), F.col("line_no")).alias("end_at"))
    chunk = F.floor(F.col("line_no") / F.lit(chunk_rows))
    return running_max(marked, ["begin_at", "end_at"], "line_no", chunk,
                       partition_by=["pattern_file"], suffix="_last")


def attempts(marked: DataFrame, begin_marker: str = BEGIN_MARKER,
             chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per block: file, opening line, attempt number, name, note, complete."""
    begins = marked.where(F.col("begin_at").isNotNull())
    rest = F.substring(F.col("line"), len(begin_marker) + 1, 1 << 30)
    heads = begins.select(
        "pattern_file",
        F.col("line_no").alias("block_line"),
        _strip(F.regexp_extract(rest, "^([^:]*)", 1)).alias("pattern_name"),
        F.when(F.instr(rest, ":") > 0, _strip(F.regexp_extract(rest, "^[^:]*:(.*)$", 1)))
        .alias("note"))
    numbered = number_rows(heads, ["block_line"],
                           F.floor(F.col("block_line") / F.lit(chunk_rows)),
                           partition_by=["pattern_file"], name="attempt_no")
    closed = (marked.where(F.col("end_at").isNotNull() & F.col("begin_at_last").isNotNull())
              .select("pattern_file", F.col("begin_at_last").alias("block_line"))
              .distinct().withColumn("complete", F.lit(True)))
    return (numbered.join(closed, ["pattern_file", "block_line"], "left")
            .withColumn("complete", F.coalesce(F.col("complete"), F.lit(False)))
            .withColumn("pattern_id", pattern_name_to_id(F.col("pattern_name"))))


def block_lines(marked: DataFrame) -> DataFrame:
    """Lines inside an open block: after its BEGIN, with no END since."""
    inside = (F.col("begin_at_last").isNotNull()
              & F.col("begin_at").isNull()
              & (F.col("end_at_last").isNull() | (F.col("end_at_last") < F.col("begin_at_last"))))
    return marked.where(inside).select("pattern_file", "line_no", "line",
                                       F.col("begin_at_last").alias("block_line"))


def split_fields(lines: DataFrame) -> DataFrame:
    """Split each line into CSV fields; keep lines with at least eleven."""
    parts = lines.withColumn("_fields", P.csv_fields(F.col("line"))).where(F.size("_fields") >= 11)
    return parts.select(
        *[c for c in lines.columns if c != "line"],
        *[F.get(F.col("_fields"), F.lit(i)).alias(name)
          for i, name in enumerate(FEED_FIELDS)])


def parse_pattern_files(pattern_lines: DataFrame, begin_marker: str = BEGIN_MARKER,
                        end_marker: str = END_MARKER) -> DataFrame:
    """One typed row per valid transfer line inside an attempt block."""
    marked = mark_blocks(pattern_lines, begin_marker, end_marker)
    heads = attempts(marked, begin_marker)
    rows = split_fields(block_lines(marked))
    parsed = rows.select(
        "pattern_file", "line_no", "block_line",
        P.parse_minute(F.col("timestamp")).alias("timestamp"),
        "source_bank", "source_account", "dest_bank", "dest_account",
        P.parse_amount(F.col("amount_received")).alias("amount_received"), "currency_received",
        P.parse_amount(F.col("amount_sent")).alias("amount_sent"), "currency_sent",
        "form_of_payment",
        P.parse_flag(F.col("is_laundering")).alias("is_laundering"),
        P.flag_is_integer(F.col("is_laundering")).alias("_flag_ok"))
    typed = parsed.where(P.reason_from_parsed(
        F.lit(""), F.col("timestamp"), F.col("amount_received"), F.col("amount_sent"),
        F.col("_flag_ok")).isNull()).drop("_flag_ok")
    return typed.join(heads, ["pattern_file", "block_line"]).select(*PARSED_COLUMNS)


def near_lines(transactions: DataFrame, parsed: DataFrame) -> DataFrame:
    """Transactions whose compared fields hash like those of an attempt line.

    Attempt lines are few beside transactions, so their hashes go to the
    transactions, and only the few left are shuffled for the exact comparison.
    """
    key = F.xxhash64(*LINK_FIELDS).alias("_key")
    return transactions.select("*", key).join(
        F.broadcast(parsed.select(key).distinct()), "_key", "left_semi").drop("_key")


def link_patterns(transactions: DataFrame, parsed: DataFrame) -> DataFrame:
    """Distinct (transaction_id, pattern_id) where an attempt line equals a transaction.

    The ten fields before the label are compared: text exactly, amounts and
    times as values. It is an equi-join on all ten, so Spark hashes on them
    together and no single field's skew concentrates the work.
    """
    lines = (parsed.where(F.col("pattern_id").isNotNull())
             .select(*LINK_FIELDS, "pattern_id").distinct())
    tx = near_lines(transactions.select("transaction_id", *LINK_FIELDS), lines)
    return tx.join(lines, LINK_FIELDS).select("transaction_id", "pattern_id").distinct()


def smallest_links(links: DataFrame) -> DataFrame:
    """Per transaction: the smallest linked pattern id and the number of patterns."""
    return links.groupBy("transaction_id").agg(
        F.min("pattern_id").alias("linked_pattern_id"),
        F.count(F.lit(1)).alias("link_count"))


def matched_lines(transactions: DataFrame, parsed: DataFrame) -> DataFrame:
    """Parsed attempt lines equal to at least one transaction."""
    keys = near_lines(transactions.select(*LINK_FIELDS), parsed).distinct()
    return parsed.join(keys, LINK_FIELDS, "left_semi")


def pattern_attempt_summary(transactions: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per attempt with parsed rows: size, accounts, time span and ledger matches."""
    matched = (matched_lines(transactions, parsed)
               .select("pattern_file", "line_no").withColumn("_matched", F.lit(1)))
    rows = parsed.join(matched, ["pattern_file", "line_no"], "left")
    accounts = (rows.select("pattern_file", "attempt_no",
                            F.explode(F.array("source_account", "dest_account")).alias("acct"))
                .distinct().groupBy("pattern_file", "attempt_no")
                .agg(F.count(F.lit(1)).alias("accounts")))
    per = rows.groupBy("pattern_file", "attempt_no").agg(
        F.first("pattern_name").alias("pattern_name"),
        F.first("complete").alias("complete"),
        F.count(F.lit(1)).alias("transfer_lines"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count("_matched").alias("matched_lines"))
    return per.join(accounts, ["pattern_file", "attempt_no"]).select(
        "pattern_file", "attempt_no", "pattern_name", "complete", "transfer_lines", "accounts",
        "first_time", "last_time", "matched_lines")


def label_link_agreement(transactions: DataFrame, links: DataFrame) -> DataFrame:
    """Counts of transactions by label and by whether any attempt line links them."""
    linked = links.select("transaction_id").distinct().withColumn("_linked", F.lit(True))
    tagged = transactions.select("transaction_id", "is_laundering").join(
        linked, "transaction_id", "left")
    flagged = F.col("is_laundering")
    has_link = F.col("_linked").isNotNull()
    counts = tagged.agg(
        F.count_if(flagged & has_link).alias("flagged_linked"),
        F.count_if(flagged & ~has_link).alias("flagged_unlinked"),
        F.count_if(~flagged & has_link).alias("unflagged_linked"),
        F.count_if(~flagged & ~has_link).alias("unflagged_unlinked"))
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(c).alias("transactions"))
        for c in counts.columns])))


# ---- DuckDB statements of the same results, over the ledger definitions ----

PARSE_PATTERN_FILES_SQL = "SELECT * FROM attempt_row"

LINK_PATTERNS_SQL = "SELECT transaction_id, pattern_id FROM transaction_pattern"

LINK_PATTERN_ATTEMPTS_SQL = """
SELECT t.transaction_id, t.is_laundering, min(l.pattern_id) AS pattern_id,
    count(l.pattern_id) AS link_count
FROM financial_transaction t LEFT JOIN transaction_pattern l USING (transaction_id)
GROUP BY t.transaction_id, t.is_laundering
"""

PATTERN_ATTEMPT_SUMMARY_SQL = """
SELECT r.pattern_file, r.attempt_no, any_value(r.pattern_name) AS pattern_name,
    any_value(r.complete) AS complete, count(*) AS transfer_lines,
    (SELECT count(DISTINCT a) FROM (
        SELECT source_account AS a FROM attempt_row x
        WHERE x.pattern_file = r.pattern_file AND x.attempt_no = r.attempt_no
        UNION ALL
        SELECT dest_account FROM attempt_row x
        WHERE x.pattern_file = r.pattern_file AND x.attempt_no = r.attempt_no)) AS accounts,
    min(r.timestamp) AS first_time, max(r.timestamp) AS last_time,
    count(*) FILTER (WHERE EXISTS (
        SELECT 1 FROM accepted t
        WHERE t.timestamp = r.timestamp AND t.source_bank = r.source_bank
          AND t.source_account = r.source_account AND t.dest_bank = r.dest_bank
          AND t.dest_account = r.dest_account AND t.amount_received = r.amount_received
          AND t.currency_received = r.currency_received AND t.amount_sent = r.amount_sent
          AND t.currency_sent = r.currency_sent AND t.form_of_payment = r.form_of_payment))
        AS matched_lines
FROM attempt_row r
GROUP BY r.pattern_file, r.attempt_no
"""

LABEL_LINK_AGREEMENT_SQL = """
SELECT c.category, count(t.transaction_id) AS transactions
FROM (VALUES ('flagged_linked'), ('flagged_unlinked'), ('unflagged_linked'),
             ('unflagged_unlinked')) AS c(category)
LEFT JOIN (
    SELECT transaction_id,
        CASE WHEN is_laundering THEN 'flagged_' ELSE 'unflagged_' END
        || CASE WHEN transaction_id IN (SELECT transaction_id FROM transaction_pattern)
                THEN 'linked' ELSE 'unlinked' END AS category
    FROM financial_transaction) t USING (category)
GROUP BY c.category
"""
