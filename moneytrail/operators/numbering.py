"""Ordered numbering and running values without one-task windows.

A window over a whole table (or over one huge group) runs in a single task.
These operators split the order into chunks of bounded size: a small table
of per-chunk counts (or maxima) gives each chunk its carry-in, and the
window inside a chunk only ever sees that chunk's rows. The result does not
depend on how the input is split into files or partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one chunk: a chunk is a range of this many consecutive line
# numbers, so no task ever numbers more rows than this.
DEFAULT_CHUNK_ROWS = 1 << 18


def number_rows(df: DataFrame, order_by: Sequence[str], chunk: Column,
                partition_by: Sequence[str] = (), start: int | Column = 1,
                name: str = "row_no") -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_by`` order within groups.

    ``chunk`` must be a column that never decreases along ``order_by``
    (for example ``struct(file, line_no div n)``); each chunk is numbered by
    its own window and shifted by the rows of all earlier chunks. Ties in
    ``order_by`` are numbered in an arbitrary order, so pass a unique order.
    """
    parts = list(partition_by)
    tagged = df.withColumn("_chunk", chunk)
    counts = tagged.groupBy(*parts, "_chunk").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*parts).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_chunk",
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*parts, "_chunk").orderBy(*order_by)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(offsets, [*parts, "_chunk"])
            .withColumn(name, (start_col + F.col("_offset") + F.row_number().over(inside) - 1)
                        .cast("long"))
            .drop("_chunk", "_offset"))


def number_placed(df: DataFrame, chunk: Sequence[str], place: str, start: int | Column = 1,
                  name: str = "row_no") -> DataFrame:
    """Number rows ``start, start+1, ...`` that already know their place (1, 2, ...) in their chunk.

    Chunks follow each other in the order of the ``chunk`` columns. Only the
    table of chunks, one row each, is sent to all tasks; rows stay where they are.
    """
    before = Window.orderBy(*chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(*chunk).agg(F.max(place).alias("_rows")).select(
        *[F.col(c).alias(f"_of_{c}") for c in chunk],
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in chunk]
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (df.join(F.broadcast(offsets), same)
            .withColumn(name, (start_col + F.col("_offset") + F.col(place) - 1).cast("long"))
            .drop("_offset", *[f"_of_{c}" for c in chunk]))


def running_max(df: DataFrame, values: Sequence[str], order_by: str, chunk: Column,
                partition_by: Sequence[str] = (), suffix: str = "_so_far") -> DataFrame:
    """Running maxima of ``values`` (NULLs ignored) up to and including each row.

    Used as a forward fill: when a value is set only on marker rows and
    grows along the order, its running maximum is the latest marker so far.
    """
    parts = list(partition_by)
    tagged = df.withColumn("_chunk", chunk)
    chunk_max = tagged.groupBy(*parts, "_chunk").agg(
        *[F.max(v).alias(f"_cmax_{v}") for v in values])
    before = Window.partitionBy(*parts).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = chunk_max.select(*parts, "_chunk",
                             *[F.max(f"_cmax_{v}").over(before).alias(f"_carry_{v}")
                               for v in values])
    inside = Window.partitionBy(*parts, "_chunk").orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(carry, [*parts, "_chunk"])
    for v in values:
        out = out.withColumn(f"{v}{suffix}",
                             F.greatest(F.col(f"_carry_{v}"), F.max(v).over(inside)))
    return out.drop("_chunk", *[f"_carry_{v}" for v in values])
