"""Corrections of stored ledgers: relinking and recovered rejects; the few feed lines here are made up."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from moneytrail import jobs
from moneytrail.functions import parsing as P
from moneytrail.plans import corrections as C
from moneytrail.plans import ledger as L
from moneytrail.plans.layers import sort_into_layers
from moneytrail.sources.tables import FEED_SCHEMA, TABLE_SCHEMAS, RawInputs


def rows(df):
    return sorted(map(tuple, df.collect()))


LINES = [("2022/9/3 4:05", "1", "0"), (" 2022-09-03 04:05\t", "1", "1"), ("2022/9/3 4:05:59", "1", " TRUE "),
         ("2022/9/3 4:05:60", "1", "0"), ("2022-9-31 4:05", "1", "0"), ("2022/9/3 4:05", "1", "1.0"),
         ("2022/9/3 4:05", "1", "0.5"), ("2022/9/3 4:05", "1", "false"), ("2022-9-3 4:05", "nan", "1.00"),
         ("2022/9/3 4:05", "1", None), ("2022/9/3 4:05:1", "1", "0")]


def test_rejects_are_repaired_once(spark, monkeypatch):
    feed = [("a.csv", k, time, "1", "A", "1", "B", amount, "Euro", "1", "Euro", "Cash", label, None)
            for k, (time, amount, label) in enumerate(LINES, 2)]
    raw = RawInputs(spark.createDataFrame(feed, FEED_SCHEMA), *[
        spark.createDataFrame([], TABLE_SCHEMAS[t]) for t in ("pattern_file_line", "bank_master", "account_master")])
    path = tempfile.mkdtemp(prefix="ledger-") + "/ledger"
    jobs.load_inputs(spark, raw, path)
    before = rows(L.read_ledger(spark, path).rejected_line)

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")
    with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
        m.setattr(L, "revise", stopped)
        C.recover_rejects(spark, path, raw)
    assert rows(L.read_ledger(spark, path).rejected_line) == before
    assert L.read_ledger(spark, path).financial_transaction.count() == 1
    time = dt.datetime(2022, 9, 3, 4, 5)
    found = {r["line_no"]: tuple(r)[2:] for r in C.recover_rejects(spark, path, raw).collect()}
    assert found == {
        3: ("bad_timestamp", None, 2, time, True), 4: ("bad_timestamp", None, 3, time, True),
        5: ("bad_timestamp", "bad_timestamp", None, None, None), 6: ("bad_timestamp", "bad_timestamp", None, None, None),
        7: ("bad_flag", None, 4, time, True), 8: ("bad_flag", "bad_flag", None, None, None),
        9: ("bad_flag", None, 5, time, False), 10: ("bad_timestamp", "bad_amount", None, None, None),
        11: ("short_row", "short_row", None, None, None), 12: ("bad_timestamp", "bad_timestamp", None, None, None)}
    ledger = L.read_ledger(spark, path)
    assert rows(ledger.financial_transaction.select("transaction_id")) == [(k,) for k in range(1, 6)]
    assert {r["line_no"] for r in ledger.rejected_line.collect()} == {5, 6, 8, 10, 11, 12}
    again = C.recover_rejects(spark, path, raw).collect()
    assert len(again) == 6 and L.read_ledger(spark, path).financial_transaction.count() == 5
    assert set(P.REJECT_REASONS) >= {r["remaining_reason"] for r in again}


def test_layers_of_attempts(spark):
    """A stack of three layers with a late second start, and a cycle whose times never rise twice."""
    moves = [(1, 0, "A", "B"), (1, 1, "B", "C"), (1, 1, "B", "D"), (1, 2, "C", "E"), (1, 0, "D", "F"), (1, 2, "D", "G"),
             (2, 5, "A", "B"), (2, 5, "B", "C"), (2, 6, "C", "A"), (2, 6, "C", "A")]
    df = spark.createDataFrame([("f", n, dt.datetime(2022, 9, 1, h), a, b) for n, h, a, b in moves],
                               "pattern_file string, attempt_no long, timestamp timestamp_ntz, source_account string, "
                               "dest_account string")
    found = sorted((r["attempt_no"], r["timestamp"].hour, r["source_account"], r["dest_account"], r["layer"])
                   for r in sort_into_layers(df).collect())
    assert [f[4] for f in found] == [1, 1, 2, 2, 3, 3, 1, 1, 2, 2]
