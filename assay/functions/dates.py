"""Strict date parsing: a value must match the pattern exactly and be a real calendar day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns accepted by `strict_date`, with the text shape each one requires.
_SHAPES = {
    "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
    "yyyyMMdd": r"^[0-9]{8}$",
}


def strict_date(col: Column | str, pattern: str) -> Column:
    """Parse text as a date; anything that is not exactly `pattern` (blank, padded,
    impossible day) gives null instead of an error."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_SHAPES[pattern]), F.try_to_date(c, pattern))


def month_start(col: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def text_range(col: str, start, end, pattern: str) -> Column:
    """A Parquet-pushable superset of `strict_date(col, pattern) between start and end`.

    Text that strictly parses has a fixed width of zero-padded digits, so its text order
    equals date order and a string range keeps every row the exact filter keeps.
    """
    fmt = {"yyyy-MM-dd": "%Y-%m-%d", "yyyyMMdd": "%Y%m%d"}[pattern]
    return F.col(col).between(start.strftime(fmt), end.strftime(fmt))
