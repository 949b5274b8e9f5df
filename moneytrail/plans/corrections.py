"""Corrections of a stored ledger: new attempt links, and rejected lines that can be repaired.

A correction writes changed rows beside the old ones, for the load batches they
belong to, and makes all of them visible with one commit file. A correction
that stops half-way changes nothing, and running one again finds nothing to do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.functions.parsing import strip_space
from moneytrail.plans import ingest as I
from moneytrail.plans import ledger as L
from moneytrail.plans import patterns as PT
from moneytrail.session import storage_root
from moneytrail.sources.tables import RawInputs


def relink(spark: SparkSession, path: str, pattern_lines: DataFrame) -> int:
    """Make the stored links and pattern ids those of the given attempt files.

    Only load batches with a transaction whose links or pattern id change are
    written anew. Returns the number of such transactions.
    """
    storage_root(spark)
    tx = L.read_batches(spark, path, "financial_transaction")
    stored = L.read_batches(spark, path, "transaction_pattern")
    links = PT.link_patterns(tx, PT.parse_pattern_files(pattern_lines)).checkpoint()
    smallest = PT.smallest_links(links).select("transaction_id", F.col("linked_pattern_id").alias("_new"))
    pair = ["transaction_id", "pattern_id"]
    relinked = (stored.select(*pair).exceptAll(links.select(*pair))
                .union(links.select(*pair).exceptAll(stored.select(*pair))).select("transaction_id"))
    labels = tx.select("load_batch", *pair).join(smallest, "transaction_id", "left")
    changed = (labels.join(relinked.distinct().withColumn("_relinked", F.lit(True)), "transaction_id", "left")
               .where(F.col("_relinked") | ~F.col("pattern_id").eqNullSafe(F.col("_new")))
               .groupBy("load_batch").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    total = changed.agg(F.sum("n")).first()[0]
    if not total:
        return 0
    batches = changed.select("load_batch")
    new_tx = (tx.join(batches, "load_batch", "left_semi").join(smallest, "transaction_id", "left")
              .withColumn("pattern_id", F.col("_new")).drop("_new"))
    new_links = links.join(new_tx.select("transaction_id", "load_batch"), "transaction_id")
    L.revise(spark, path, {"financial_transaction": new_tx, "transaction_pattern": new_links}, batches)
    return total


def repair_fields(lines: DataFrame) -> DataFrame:
    """Feed lines with times and labels of other common spellings put into the feed's own.

    Dashed dates get slashes and seconds go; ``true`` and ``false`` become 1
    and 0, and whole numbers with a point and zeros lose these.
    """
    time = F.regexp_replace(F.replace(strip_space(F.col("timestamp")), F.lit("-"), F.lit("/")),
                            "^(\\S+ [0-9]{1,2}:[0-9]{1,2}):[0-5][0-9]$", "$1")
    label = strip_space(F.col("is_laundering"))
    number = (F.when(F.lower(label) == "true", F.lit("1")).when(F.lower(label) == "false", F.lit("0"))
              .otherwise(F.regexp_replace(label, "^([+-]?[0-9]+)\\.0+$", "$1")))
    return lines.withColumn("timestamp", time).withColumn("is_laundering", number)


def recover_rejects(spark: SparkSession, path: str, raw: RawInputs) -> DataFrame:
    """Repair the stored ledger's rejected lines and append those that pass; one row per line that was rejected.

    Recovered transactions continue the stored ids, and their lines leave the
    stored rejects in the same commit. ``remaining_reason`` tells why a line
    still fails. A second run returns only the lines that are still rejected.
    """
    storage_root(spark)
    stored = L.read_ledger(spark, path)
    key = ["feed_file", "line_no"]
    rejected = L.read_batches(spark, path, "rejected_line")
    lines = I.distinct_lines(raw.feed.join(rejected.select(*key), key, "left_semi"))
    classified = I.classify(repair_fields(lines)).checkpoint()
    start = (stored.financial_transaction.agg(F.max("transaction_id")).first()[0] or 0) + 1
    tx, links, source = [df.checkpoint() for df in L.build_transactions(
        I.normalize(classified), PT.parse_pattern_files(raw.pattern_lines), start=start)]
    typed = source.join(tx.select("transaction_id", "timestamp", "is_laundering"), "transaction_id")
    outcome = (rejected.select(*key, "reject_reason")
               .join(classified.select(*key, F.col("reject_reason").alias("remaining_reason")), key, "left")
               .join(typed, key, "left")
               .select(*key, "reject_reason", "remaining_reason", "transaction_id", "timestamp", "is_laundering")
               .checkpoint())
    if not source.isEmpty():
        name = f"recovery-{uuid.uuid4().hex[:12]}"
        L.write_tables({"financial_transaction": tx, "transaction_pattern": links, "transaction_source": source},
                       path, name)
        batches = rejected.join(source, key, "left_semi").select("load_batch").distinct()
        left = rejected.join(batches, "load_batch", "left_semi").join(source, key, "left_anti")
        L.revise(spark, path, {"rejected_line": left}, batches, new_batch=name, files=source.select("feed_file"))
    return outcome
