"""Column expressions that validate and type feed text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; no Python runs per row.

Rules (applied in this order by ``reject_reason``):

* ``short_row`` -- the line has fewer than eleven fields (no label field);
* ``bad_timestamp`` -- after removing surrounding white space the time is
  not a real ``year/month/day hour:minute`` (one- or two-digit parts, no
  seconds);
* ``bad_amount`` -- either amount is not a finite decimal number fitting
  ``decimal(20,2)`` (an exponent and surrounding white space are allowed;
  ``nan``, ``inf``, underscores and commas are refused);
* ``bad_flag`` -- the label is not an optionally signed integer
  (surrounding white space allowed).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"

# Regular expressions of the accepted text forms.
TIME_PATTERN = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2})$"
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

REJECT_REASONS = ["short_row", "bad_timestamp", "bad_amount", "bad_flag"]


# White space removed around fields (the characters of Java's \s class).
WHITE_SPACE = " \t\n\r\f\u000b"


# Never a character of text, so it can stand for a field's end.
FIELD_END = "\uffff"


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line as text; commas inside double quotes belong to a field.

    Every second piece between quote marks lies outside quotes, and only
    commas there end a field, so long fields cost no more than their length.
    Unlike Spark's CSV parser this tells empty fields from absent ones.
    """
    pieces = F.transform(F.split(line, '"'), lambda piece, i: F.when(
        i % 2 == 0, F.replace(piece, F.lit(","), F.lit(FIELD_END))).otherwise(piece))
    return F.transform(F.split(F.array_join(pieces, '"'), FIELD_END), _unquote)


def _unquote(field: Column) -> Column:
    """Remove the quotes around a quoted field and undo doubled quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def strip_space(col: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(col, F.lit(WHITE_SPACE))


def parse_minute(col: Column) -> Column:
    """Parse ``yyyy/M/d H:m`` text into a zoneless timestamp; NULL if invalid.

    The text form is checked by a regular expression, the parts by range
    checks and the day against the month's length, so the timestamp is only
    built from valid parts; no session time zone is involved.
    """
    text = strip_space(col)
    parts = F.split(text, "[/ :]")
    y, m, d, h, mi = [F.get(parts, F.lit(i)).try_cast("int") for i in range(5)]
    shaped = (text.rlike(TIME_PATTERN) & m.between(1, 12) & (d >= 1) & (h <= 23)
              & (mi <= 59))
    fits_month = d <= F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.when(shaped, F.when(fits_month, F.make_timestamp_ntz(y, m, d, h, mi, F.lit(0))))


def parse_amount(col: Column) -> Column:
    """Parse a decimal amount, rounding half-up to two places; NULL if invalid."""
    text = strip_space(col)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(MONEY))


def flag_is_integer(col: Column) -> Column:
    return strip_space(col).rlike(INTEGER_PATTERN)


def parse_flag(col: Column) -> Column:
    """True when the integer label is non-zero; NULL when it is not an integer."""
    text = strip_space(col)
    return F.when(text.rlike(INTEGER_PATTERN), text.rlike("[1-9]"))


def reason_from_parsed(label: Column, ts: Column, received: Column, sent: Column,
                       flag_ok: Column) -> Column:
    """The first rule broken, from already parsed values (NULL when accepted)."""
    return (
        F.when(label.isNull(), F.lit("short_row"))
        .when(ts.isNull(), F.lit("bad_timestamp"))
        .when(received.isNull() | sent.isNull(), F.lit("bad_amount"))
        .when(~flag_ok, F.lit("bad_flag"))
    )


def reject_reason(timestamp: Column, amount_received: Column, amount_sent: Column,
                  label: Column) -> Column:
    """The first rule a line breaks, or NULL for an accepted line."""
    return reason_from_parsed(label, parse_minute(timestamp), parse_amount(amount_received),
                              parse_amount(amount_sent), flag_is_integer(label))


def field_count(label: Column, extra: Column) -> Column:
    """10 for a short line, 12 when an extra field is present, else 11."""
    return (F.when(label.isNull(), F.lit(10))
            .when(extra.isNotNull(), F.lit(12))
            .otherwise(F.lit(11)))
