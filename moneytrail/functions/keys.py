"""Small shared expressions: keyed choices, the pattern catalogue, text forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moneytrail.functions.parsing import strip_space

# The laundering pattern catalogue: id and name, as the ledger stores them.
PATTERN_CATALOGUE = [
    (11, "FAN-IN"),
    (12, "FAN-OUT"),
    (13, "GATHER-SCATTER"),
    (14, "SCATTER-GATHER"),
    (15, "RANDOM"),
    (16, "STACK"),
    (17, "BIPARTITE"),
    (18, "CYCLE"),
]

PATTERN_NAMES = [name for _, name in PATTERN_CATALOGUE]

# The three account types, in their stored spelling.
ACCOUNT_TYPES = ["Corporate", "Government", "Individual"]


def keyed_number(seed: str, *parts: Column) -> Column:
    """A repeatable non-negative number derived from a seed and key columns.

    The first eight hex digits of an MD5 digest, read as an integer, so the
    same key always gets the same number on every run and every engine.
    """
    digest = F.md5(F.concat_ws("\u0001", F.lit(seed), *[p.cast("string") for p in parts]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def keyed_pattern_id(key: Column, seed: str = "pattern") -> Column:
    """A placeholder pattern id in 11..18 that depends only on the key."""
    return F.lit(11) + keyed_number(seed, key) % F.lit(8)


def pattern_name_to_id(name: Column) -> Column:
    """Catalogue id of a pattern name (exact text), NULL when unknown."""
    expr = None
    for pid, pname in PATTERN_CATALOGUE:
        expr = (F.when(name == pname, F.lit(pid)) if expr is None
                else expr.when(name == pname, F.lit(pid)))
    return expr.cast("long")


def canonical_account_type(raw: Column) -> Column:
    """Map a reference-data account type to its stored spelling.

    The value is trimmed and compared without case; anything that is not
    one of the three types gives NULL.
    """
    text = F.lower(strip_space(raw))
    expr = None
    for t in ACCOUNT_TYPES:
        expr = (F.when(text == t.lower(), F.lit(t)) if expr is None
                else expr.when(text == t.lower(), F.lit(t)))
    return expr
