"""Reading raw CSV feed files by position, then validating them.

The feed lines below are made up for the test; each one exercises a rule.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from moneytrail.functions.parsing import csv_fields
from moneytrail.plans import ingest as I

HEADER = "Timestamp,From Bank,Account,To Bank,Account,Amount Received,Receiving Currency," \
         "Amount Paid,Payment Currency,Payment Format,Is Laundering"
LINES = [
    "2022/09/03 14:05,010,A1,10,A2,100.00,US Dollar,100.00,US Dollar,ACH,0",      # banks 010 and 10
    "2022/9/3 4:05,001,A1,002,A3,1e3,Euro,2.675,Euro,\"Wire, intl\",1",          # quoted comma
    "2022/09/03 14:05,001,A1,002,A3,100.00,,100.00,,Cash,0,memo text",           # 12 fields
    "2022/09/03 14:05,001,A1,002,A3,100.00,Euro,100.00,Euro,Cash",               # 10 fields
    "2022-09-03 04:05,001,A1,002,A3,100.00,Euro,100.00,Euro,Cash,0",             # dashed date
    "2022/09/03 14:05,001,A1,002,A3,nan,Euro,100.00,Euro,Cash,0",                # nan amount
    "2022/09/03 14:05,001,A1,002,A3,100.00,Euro,100.00,Euro,Cash,1.0",           # float label
    "",
    "2022/09/03 14:05,001,A1,002,A3,100.00,Euro,100.00,Euro,Cash,0",
]


def test_long_quoted_fields(spark):
    memo = 'a ""b"", ' * 3000  # made-up memo full of commas and quotes
    rows = spark.createDataFrame([(f'x,,"{memo}",', ), ("", ), ('"a,b",c"d', )], "line string")
    found = [r[0] for r in rows.select(csv_fields(rows["line"])).collect()]
    assert found == [["x", "", memo.replace('""', '"'), ""], [""], ["a,b", 'c"d']]
