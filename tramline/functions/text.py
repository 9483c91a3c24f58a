"""Parsing raw GTFS text cells into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
UNSIGNED_PATTERN = r"^[0-9]+$"
DATE_PATTERN = r"^[0-9]{8}$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True for null, empty or whitespace-only text."""
    c = col_of(c)
    return c.isNull() | (F.trim(c) == "")


def null_if_blank(c) -> Column:
    """The text as given, or null when it is blank."""
    c = col_of(c)
    return F.when(~is_blank(c), c)


def trimmed_or_null(c) -> Column:
    """Trimmed text, or null when blank."""
    c = col_of(c)
    return F.when(~is_blank(c), F.trim(c))


def coordinate_text(c) -> Column:
    """Coordinate text with surrounding spaces and one leading '+' removed."""
    return F.regexp_replace(F.trim(col_of(c)), r"^\+", "")


def parse_decimal(c) -> Column:
    """Double from decimal text, null when the text is not a number."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_coordinate(c) -> Column:
    return parse_decimal(coordinate_text(c))


def parse_int_or(c, default: int | None = 0) -> Column:
    """Trimmed integer text as int; blank or unparsable gives ``default``."""
    t = F.trim(col_of(c))
    value = F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))
    return value if default is None else F.coalesce(value, F.lit(default))


def parse_number_or_null(c) -> Column:
    """Trimmed number text as double; blank or unparsable gives null."""
    return parse_decimal(F.trim(col_of(c)))


def parse_gtfs_date(c) -> Column:
    """``yyyyMMdd`` text as a date; blank, null or invalid gives null."""
    c = col_of(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def gtfs_flag(c) -> Column:
    """A GTFS weekday flag: true only for the exact text '1'."""
    return F.coalesce(col_of(c) == "1", F.lit(False))
