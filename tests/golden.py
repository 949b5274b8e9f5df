"""A seven-transfer ledger with known answers (made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from moneytrail.plans.ingest import pattern_catalog
from moneytrail.plans.ledger import TABLE_SCHEMAS, Ledger


def _t(day: int, hour: int, minute: int) -> dt.datetime:
    return dt.datetime(2022, 9, day, hour, minute)


BANKS = [("001", "Alpha", "USA"), ("002", "Beta", "UK"), ("003", "Alpha", "Japan")]
ACCOUNTS = [("A1", "Individual", "001", 1), ("A2", "Corporate", "002", 1),
            ("A3", "Individual", "003", 1), ("A4", "Government", "001", 1),
            ("A5", "Corporate", "002", 1)]
HOME = {a: b for a, _, b, _ in ACCOUNTS}

# id, time, from, to, sent, sent currency, received, received currency, form, pattern
TRANSFERS = [
    (1, _t(2, 23, 59), "A1", "A1", "100.00", "US Dollar", "100.00", "US Dollar", "Cash", None),
    (2, _t(3, 0, 0), "A1", "A2", "1000.00", "US Dollar", "900.00", "Euro", "Wire", 18),
    (3, _t(3, 1, 0), "A2", "A3", "850.00", "Euro", "850.00", "Euro", "ACH", 18),
    (4, _t(3, 2, 0), "A3", "A1", "800.00", "Euro", "880.00", "US Dollar", "ACH", 18),
    (5, _t(3, 2, 0), "A1", "A4", "50.25", "US Dollar", "50.25", "US Dollar", "ACH", 12),
    (6, _t(8, 23, 59), "A5", "A2", "20.10", "US Dollar", "20.10", "US Dollar", "Cheque", None),
    (7, _t(9, 0, 0), "A1", "A2", "5.00", "US Dollar", "5.00", "US Dollar", "Cheque", None),
]


def golden_ledger(spark) -> Ledger:
    tx = [(i, t, form, a, HOME[a], b, HOME[b], Decimal(s), sc, Decimal(r), rc,
           None if p is None else p, p is not None)
          for i, t, a, b, s, sc, r, rc, form, p in TRANSFERS]
    links = [(i, p) for i, *_, p in TRANSFERS if p is not None]
    return Ledger(
        bank=spark.createDataFrame(BANKS, TABLE_SCHEMAS["bank"]),
        bank_account=spark.createDataFrame(ACCOUNTS, TABLE_SCHEMAS["bank_account"]),
        laundering_pattern=pattern_catalog(spark),
        financial_transaction=spark.createDataFrame(tx, TABLE_SCHEMAS["financial_transaction"]),
        transaction_pattern=spark.createDataFrame(links, TABLE_SCHEMAS["transaction_pattern"]),
        transaction_source=spark.createDataFrame([], TABLE_SCHEMAS["transaction_source"]),
        rejected_line=spark.createDataFrame([], TABLE_SCHEMAS["rejected_line"]),
    )
