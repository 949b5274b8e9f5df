"""Two-sided expansion of transfers in a single scan.

A transfer touches two banks, two accounts and two currencies. Reports that
count both sides stack a sending leg and a receiving leg. ``inline`` over an
array of two structs produces both legs from one scan, where a ``UNION ALL``
of two selects would read the table twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def two_legs(df: DataFrame, sides: Sequence[Mapping[str, str]],
             keep: Sequence[str] = ()) -> DataFrame:
    """Emit one row per side of each input row.

    ``sides`` maps output names to input columns for each side, e.g.
    ``[{"bank_id": "source_bank"}, {"bank_id": "dest_bank"}]``; ``keep``
    columns are copied to every leg. A ``side`` column (0, 1, ...) tells the
    legs apart.
    """
    names = list(sides[0].keys())
    structs = []
    for i, side in enumerate(sides):
        fields = [F.col(side[n]).alias(n) for n in names]
        fields += [F.col(k).alias(k) for k in keep]
        structs.append(F.struct(F.lit(i).alias("side"), *fields))
    return df.select(F.inline(F.array(*structs)))
