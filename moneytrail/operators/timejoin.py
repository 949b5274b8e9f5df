"""Time-bounded equi-joins without quadratic hub groups.

Joining transfers on an account alone pairs every transfer into a busy
account with every transfer out of it. When the pair must also be close in
time (``0 < t2 - t1 <= span``), both sides are cut into time buckets four times as
wide as the span: the later side keeps its own bucket and the earlier side is
copied into the next one only where the span reaches it. The equi-join on
(key, bucket) then only meets transfers at most five spans apart, and an exact
filter keeps the true pairs. Each true pair meets exactly once.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def interval_seconds(text: str) -> int:
    """Seconds in a span such as ``'24 hours'``, ``'1 day'`` or ``'30 days'``."""
    m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+?)s?\s*", text)
    if not m or m.group(2).lower() not in _UNITS:
        raise ValueError(f"not a span: {text!r}")
    return int(m.group(1)) * _UNITS[m.group(2).lower()]


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a zoneless timestamp."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def window_start(ts: Column, span: str) -> Column:
    """Start of the tumbling window (aligned to 1970-01-01 00:00) holding ``ts``."""
    return F.window(ts, span)["start"]


def either(first: Column, last: Column) -> Column:
    """One row for each of two buckets, a single one where they are the same."""
    return F.explode(F.array_distinct(F.array(first, last)))


def bucketed_pairs(earlier: DataFrame, later: DataFrame, keys: Sequence[tuple[str, str]],
                   earlier_time: str, later_time: str, span_seconds: int,
                   strict: bool = True) -> DataFrame:
    """Pairs with equal keys and ``0 < later - earlier <= span`` (``>= 0`` if not strict).

    ``keys`` pairs a column of ``earlier`` with a column of ``later``.
    Both inputs must have distinct column names (alias them first).
    """
    e_sec = epoch_seconds(F.col(earlier_time))
    l_sec = epoch_seconds(F.col(later_time))
    width = 4 * span_seconds
    e = earlier.withColumn("_e_sec", e_sec).withColumn("_bucket", either(
        F.floor(F.col("_e_sec") / width), F.floor((F.col("_e_sec") + span_seconds) / width)))
    lt = later.withColumn("_l_sec", l_sec).withColumn(
        "_lbucket", F.floor(F.col("_l_sec") / width))
    cond = [e[a] == lt[b] for a, b in keys] + [e["_bucket"] == lt["_lbucket"]]
    gap = F.col("_l_sec") - F.col("_e_sec")
    lower = gap > 0 if strict else gap >= 0
    return (e.join(lt, cond).where(lower & (gap <= span_seconds))
            .drop("_bucket", "_lbucket", "_e_sec", "_l_sec"))
