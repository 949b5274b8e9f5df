"""Sketch-based estimates stay within their stated error against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from moneytrail import jobs
from moneytrail.plans import sketches as K
from moneytrail.plans import views as V


def test_distinct_counterparties_within_five_percent(spark, small):
    tx = jobs.stored_ledger(spark, small).financial_transaction
    exact = {r[0]: r[1] for r in tx.where(F.col("source_account") != F.col("dest_account"))
             .groupBy("source_account").agg(F.count_distinct("dest_account")).collect()}
    got = {r[0]: r[1] for r in K.approx_distinct_counterparties(tx).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def test_rate_quantiles_within_rank_band(spark, small):
    ledger = jobs.stored_ledger(spark, small)
    rates = {}
    for r in V.fiu_exchange_view(ledger).collect():
        rates.setdefault((r.currency_sent, r.currency_received), []).append(r.rate_ppm)
    for r in K.approx_rate_quantiles(ledger).collect():
        values = sorted(rates[(r.currency_sent, r.currency_received)])
        n = len(values)
        assert r.rows == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= est <= values[hi - 1]


def test_heavy_hitters_meet_both_bounds(spark, small):
    tx = jobs.stored_ledger(spark, small).financial_transaction
    counts = {r[0]: r[1] for r in tx.groupBy("source_account").count().collect()}
    total = sum(counts.values())
    got = {r[0]: r[1] for r in K.heavy_hitter_accounts(tx).collect()}
    for a, c in counts.items():
        if c >= 0.005 * total:
            assert a in got
        if c < 0.004 * total:
            assert a not in got
    assert all(abs(got[a] - counts[a]) <= 0.001 * total for a in got)
