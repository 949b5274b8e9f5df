"""Incremental loads, merges and reruns: nothing doubles, stored rows never change."""

from __future__ import annotations

import os
import tempfile

import pytest
from moneytrail.session import read_marker, write_marker
from moneytrail.plans import ingest as I
from moneytrail.plans import ledger as L


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stopped_overwrite_keeps_the_old_ledger(spark, monkeypatch):
    path = os.path.join(tempfile.mkdtemp(prefix="ledger-"), "ledger")

    def write(transactions: int) -> None:
        """Store a made-up ledger that has only transaction ids."""
        tables = {name: spark.createDataFrame([], schema) for name, schema in L.TABLE_SCHEMAS.items()}
        ids = spark.createDataFrame([(i,) for i in range(transactions)], "transaction_id long")
        tables["financial_transaction"] = tables["financial_transaction"].unionByName(ids, allowMissingColumns=True)
        files = spark.createDataFrame([("a.csv",)], "feed_file string")
        L.write_ledger(spark, L.Ledger(**tables), path, files, ids.groupBy().count())

    def stopped(*args, **kwargs):
        raise RuntimeError("stopped")

    def stop_at(step: str) -> None:
        with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
            m.setattr(L, step, stopped)
            write(5)

    stop_at("write_marker")
    assert not L.ledger_exists(spark, path)
    write(3)
    for step in ("commit_batch", "write_marker"):
        stop_at(step)
        assert L.read_ledger(spark, path).financial_transaction.count() == 3
    write(4)
    assert L.read_ledger(spark, path).financial_transaction.count() == 4
    assert spark.read.parquet(L.current_folder(spark, path) + "/load_summary").first()[0] == 4


def test_marker_is_replaced_whole(spark, tmp_path):
    path = f"{tmp_path}/CURRENT"
    for text in ("first", "second, longer", ""):
        write_marker(spark, path, text)
        assert read_marker(spark, path) == text
    assert [p.name for p in tmp_path.iterdir() if not p.name.startswith(".")] == ["CURRENT"]
