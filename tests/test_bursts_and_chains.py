"""Rolling bursts and layering chains on transfers with worked answers (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from moneytrail.operators.timejoin import bucketed_pairs, either
from moneytrail.plans.coordination import coordinated_senders, sender_pairs
from moneytrail.plans.detectors import dormancy, rapid_movement
from moneytrail.plans.ledger import TRANSACTION_SCHEMA

START = dt.datetime(2022, 9, 1)


def ledger_rows(spark, transfers):
    """Transactions numbered from 1: hours after the start, sender, recipient, amount."""
    rows = [(i, START + dt.timedelta(hours=h), "Wire", a, "1", b, "1", Decimal(m), "Euro", Decimal(m), "Euro", None, False)
            for i, (h, a, b, m) in enumerate(transfers, 1)]
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA).repartition(3)


def test_rapid_movement_at_the_limits_of_share_and_time(spark):
    tx = ledger_rows(spark, [
        (0, "A", "B", "100.00"), (6, "B", "C", "80.00"), (6, "B", "C", "79.99"), (6.1, "B", "C", "90.00"),
        (0, "B", "C", "100.00"), (1, "B", "D", "100.00"), (1, "B", "D", "100.01"),
        (10, "E", "F", "0.00"), (11, "F", "G", "0.00"), (11, "F", "G", "0.01")])
    assert {(r[0], r[1]) for r in rapid_movement(tx).collect()} == {(1, 2), (1, 6), (8, 9)}


def test_pairs_meet_once_with_few_copies(spark):
    """Every pair within six hours is found once, though most receipts go to one time bucket only."""
    hours = spark.range(100).selectExpr("id AS h", "'A' AS k", "timestamp_ntz'2022-09-01' + make_dt_interval(0, id) AS t")
    pairs = bucketed_pairs(hours.toDF("a", "ka", "ta"), hours.toDF("b", "kb", "tb"), [("ka", "kb")], "ta", "tb", 6 * 3600)
    assert sorted((r.a, r.b) for r in pairs.collect()) == [(a, b) for a in range(100) for b in range(a + 1, min(a + 7, 100))]
    buckets = hours.select(either(F.floor(F.col("h") / 12), F.floor((F.col("h") + 6) / 12)))
    assert buckets.count() < 1.6 * hours.count()


def test_dormancy_looks_again_only_at_senders_that_woke(spark):
    """Wakes at the limits of gap and burst, also across time chunks; transfers are never shuffled one by one."""
    day = 24
    tx = ledger_rows(spark, [
        (0, "A", "B", "1.00"), (30 * day, "A", "B", "1.00"), (30 * day, "A", "C", "1.00"), (31 * day, "A", "B", "1.00"),
        (0, "D", "B", "1.00"), (30 * day - 1, "D", "B", "1.00"), (30 * day, "D", "B", "1.00"), (30 * day, "D", "C", "1.00"),
        (0, "E", "B", "1.00"), (40 * day, "E", "B", "1.00"), (40 * day, "E", "B", "1.00"), (41 * day + 1, "E", "B", "1.00")])
    found = dormancy(tx)
    assert {(r.transaction_id, r.previous_timestamp, r.burst_count) for r in found.collect()} == {(2, START, 3), (3, START, 3)}
    assert found._jdf.queryExecution().sparkPlan().toString().count("BroadcastHashJoin") == 2
    short = dormancy(tx, gap="1 hour", burst="12 days", min_count=2)
    assert {(r.transaction_id, r.burst_count) for r in short.collect()} == {(2, 3), (3, 3), (6, 3), (7, 2), (8, 2), (10, 3), (11, 3)}


def test_busy_senders_are_compared_by_their_partners_recipients(spark):
    """A pays twenty accounts, two of them also paid by B and by C; the pairs list those of B and C."""
    shared = [(h, who, to, "5") for h, who in ((1, "B"), (2, "C")) for to in ("R1", "R2")]
    transfers = [(3, "A", f"R{k}", "5") for k in range(20)] + shared + [(4, "B", "R1", "5")]
    tx = ledger_rows(spark, transfers)
    paid = tx.groupBy(F.lit(START).alias("window_start"), "source_account", "dest_account").count()
    assert sorted((r.few, r.many) for r in sender_pairs(paid, 2).collect()) == [("B", "A"), ("B", "C"), ("C", "A")]
    found = {(r.account_a, r.account_b, r.common_recipients, r.transfer_count) for r in coordinated_senders(tx).collect()}
    assert found == {("A", "B", 2, 5), ("A", "C", 2, 4), ("B", "C", 2, 5)}
