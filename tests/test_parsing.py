"""Validation and typing of feed text, one dirty case per rule."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from moneytrail.functions import parsing as P


def test_minute_parsing(spark):
    cases = [
        ("2022/09/03 14:05", datetime.datetime(2022, 9, 3, 14, 5)),
        ("2022/9/3 4:05", datetime.datetime(2022, 9, 3, 4, 5)),
        (" \t2022/09/03 14:05  ", datetime.datetime(2022, 9, 3, 14, 5)),
        ("2022-09-03 04:05", None),
        ("2022/02/30 00:00", None),
        ("2022/09/03 24:00", None),
        ("2022/09/03 23:60", None),
        ("2022/09/03 04:05:00", None),
        ("", None),
        ("2024/02/29 00:00", datetime.datetime(2024, 2, 29)),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(P.parse_minute(F.col("t"))).collect()]
    assert got == [w for _, w in cases]


def test_amount_parsing(spark):
    cases = [
        ("1e3", Decimal("1000.00")), ("75e3", Decimal("75000.00")), ("2.675", Decimal("2.68")),
        (" 6.22", Decimal("6.22")), ("26.988571", Decimal("26.99")), ("47.190", Decimal("47.19")),
        ("abc", None), ("N/A", None), ("nan", None), ("inf", None), ("1_000", None),
        ("12,50", None), ("", None), ("1e30", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "a string")
    got = [r[0] for r in df.select(P.parse_amount(F.col("a"))).collect()]
    assert got == [w for _, w in cases]


def test_flag_and_reasons(spark):
    rows = [
        ("2022/09/03 14:05", "1.00", "1.00", None, "short_row"),
        ("2022-09-03 14:05", "1.00", "1.00", "0", "bad_timestamp"),
        ("2022/09/03 14:05", "abc", "1.00", "0", "bad_amount"),
        ("2022/09/03 14:05", "1.00", "", "0", "bad_amount"),
        ("2022/09/03 14:05", "1.00", "1.00", "1.0", "bad_flag"),
        ("2022/09/03 14:05", "1.00", "1.00", "true", "bad_flag"),
        ("2022/09/03 14:05", "1.00", "1.00", "", "bad_flag"),
        ("2022/09/03 14:05", "1.00", "1.00", " 0", None),
        ("2022/09/03 14:05", "1.00", "1.00", "2", None),
        ("bad", "abc", "1.00", "x", "bad_timestamp"),
    ]
    df = spark.createDataFrame(rows, "t string, r string, s string, f string, want string")
    out = df.select(P.reject_reason(F.col("t"), F.col("r"), F.col("s"), F.col("f")).alias("got"),
                    "want", P.parse_flag(F.col("f")).alias("flag")).collect()
    assert [r["got"] for r in out] == [r["want"] for r in out]
    assert [r["flag"] for r in out][7:9] == [False, True]
