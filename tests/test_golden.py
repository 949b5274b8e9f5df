"""Reports, views and detectors on the seven-transfer ledger with worked answers."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from moneytrail.plans import detectors as D
from moneytrail.plans import views as V

from golden import golden_ledger


@pytest.fixture(scope="module")
def ledger(spark):
    return golden_ledger(spark)


def test_fx_views(ledger):
    fees = V.teller_fx_fees(ledger).collect()
    assert [(r["transaction_id"], r["fees"]) for r in fees] == [(2, Decimal("100.00"))]
    assert [r["transaction_id"] for r in V.auditor_illicit_fx(ledger).collect()] == [4, 2]


def test_detectors(ledger):
    tx = ledger.financial_transaction
    assert [tuple(r)[:3] for r in D.cycles(tx).collect()] == [(2, 3, 4)]
    pairs = sorted((r[0], r[1]) for r in D.rapid_movement(tx).collect())
    assert pairs == [(2, 3), (3, 4)]
    assert [r[0] for r in D.round_amounts(tx).collect()] == [2]
    assert sorted(r[0] for r in D.odd_hours(tx).collect()) == [2, 3, 4, 5, 7]


def test_odd_hours_wrap_past_midnight(ledger):
    got = sorted(r[0] for r in D.odd_hours(ledger.financial_transaction, 23, 1).collect())
    assert got == [1, 2, 6, 7]
