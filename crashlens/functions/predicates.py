"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and push down to the scan where the source allows it. Text
tests are exact: case-sensitive and untrimmed, in binary order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One character of Unicode white space: ASCII controls, NEL and the
# separator categories (no-break space included). Java and RE2 both accept it.
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"

# An integer as text: optional sign and decimal digits, white space around.
INTEGER_TEXT = r"^[\t\n\x{0B}\f\r ]*[+-]?[0-9]+[\t\n\x{0B}\f\r ]*$"


def known(col: str | Column, sentinels: Iterable[str]) -> Column:
    """True when the value is neither NULL nor one of ``sentinels``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~c.isin(list(sentinels))


def contains_in_any(cols: Iterable[str], needle: str) -> Column:
    """True when any of ``cols`` contains ``needle``; a NULL column does not block the others."""
    parts = [F.coalesce(F.col(c).contains(needle), F.lit(False)) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out | p
    return out


def integer_reading(col: str | Column) -> Column:
    """The value read as a 32-bit integer, or NULL.

    Only an optional sign followed by decimal digits, with surrounding white
    space, reads as an integer; ``'1.5'`` and out-of-range digits give NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c, F.lit(" \t\n\u000b\f\r")).try_cast("int"))


def reads_as_integer(col: str | Column) -> Column:
    """True when :func:`integer_reading` gives a number."""
    return integer_reading(col).isNotNull()


def text_above(col: str | Column, threshold: str, non_values: Iterable[str] = ()) -> Column:
    """True when the text sorts after ``threshold`` in binary order and is not a non-value."""
    c = F.col(col) if isinstance(col, str) else col
    return (c > F.lit(threshold)) & ~c.isin(list(non_values))


def damage_level(col: str | Column) -> Column:
    """The integer right after a leading ``'DAMAGED '``, or NULL for any other text."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, r"^DAMAGED ([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def normal_text(col: str | Column) -> Column:
    """Case- and spacing-insensitive form of free text.

    Surrounding white space is removed, each inner run of Unicode white space
    (no-break space included) becomes one space, and the text is upper-cased.
    Dashes and other characters stay as they are.
    """
    c = F.col(col) if isinstance(col, str) else col
    ws = WHITE_SPACE_CLASS
    trimmed = F.regexp_replace(c, f"^{ws}+|{ws}+$", "")
    return F.upper(F.regexp_replace(trimmed, f"{ws}+", " "))


def utc_wall_clock(col: str | Column) -> Column:
    """The timestamp shifted so that formatting it in the session time zone shows UTC."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_utc_timestamp(c, F.current_timezone())


def utc_month(col: str | Column) -> Column:
    """``'YYYY-MM'`` of the timestamp's UTC calendar month."""
    return F.date_format(utc_wall_clock(col), "yyyy-MM")


def utc_day(col: str | Column) -> Column:
    """Calendar date of the timestamp in UTC."""
    return F.to_date(utc_wall_clock(col))
