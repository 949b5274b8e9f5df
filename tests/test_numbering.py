"""Dense numbering and running maxima do not depend on how input is split."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from moneytrail.operators.numbering import number_rows, running_max
from moneytrail.plans import ingest as I


def test_number_rows_dense_in_order_for_any_split(spark):
    rnd = random.Random(3)
    keys = [(f"f{rnd.randint(0, 5)}", rnd.randint(1, 5000)) for _ in range(3000)]
    keys = sorted(set(keys))
    df = spark.createDataFrame(keys, "file string, line long")
    for parts in (1, 7):
        split = df.repartition(parts)
        out = number_rows(split, ["line"], F.struct("file", F.floor(F.col("line") / 64)),
                          start=10, name="id")
        got = sorted((r.file, r.line, r.id) for r in out.collect())
        assert [g[2] for g in got] == list(range(10, 10 + len(keys)))


def test_running_max_forward_fills_markers(spark):
    rows = [("a", i, i if i % 17 == 0 else None) for i in range(1, 400)]
    rows += [("b", i, None) for i in range(1, 50)]
    df = spark.createDataFrame(rows, "g string, n long, m long").repartition(5)
    out = running_max(df, ["m"], "n", F.floor(F.col("n") / 10), partition_by=["g"])
    for r in out.collect():
        want = (r.n // 17) * 17 if r.g == "a" and r.n >= 17 else None
        assert r.m_so_far == want
