"""Parsing and rendering of the text fields the document store carries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with a point as separator and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The legacy correlation pair text: "(r, p)".
PAIR_PATTERN = r"^\(\s*([^,()]*?)\s*,\s*([^,()]*?)\s*\)$"

_INF = float("inf")


def is_finite(x: Column) -> Column:
    """True for a non-null, non-NaN, finite double."""
    return F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(_INF)), F.lit(False))


def strip_space(text: Column) -> Column:
    """Text without surrounding white space of any kind (tabs and line breaks too)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_decimal_point(text: Column) -> Column:
    """Text trimmed of surrounding white space and read as a finite decimal with a point.

    Null for null or empty text, NaN, infinities, decimal commas and anything
    else that is not a plain number.
    """
    t = strip_space(text)
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(is_finite(value), value)


def parse_decimal_comma(text: Column) -> Column:
    """Number written with a decimal comma, such as "76,417684"; null when unreadable."""
    value = F.trim(F.translate(text, ",", ".")).try_cast("double")
    return F.when(is_finite(value), value)


def number_text(x: Column) -> Column:
    """Shortest text that reads back as exactly the same double (exponent allowed)."""
    return x.cast("string")


def format_pair(r: Column, p: Column) -> Column:
    """Legacy pair text "(R, P)", or "None" when r is null."""
    return F.when(r.isNull(), F.lit("None")).otherwise(
        F.concat(F.lit("("), number_text(r), F.lit(", "), F.coalesce(number_text(p), F.lit("nan")), F.lit(")"))
    )


def _read_number(text: Column) -> Column:
    """A pair side as a double: numbers with exponents, and nan, read back; other text gives null."""
    t = F.lower(F.trim(text))
    return F.when(t == "nan", F.lit(float("nan"))).otherwise(
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    )


def parse_pair(text: Column) -> Column:
    """struct(r, p) from legacy pair text; "None" or unreadable text gives two nulls."""
    t = F.trim(text)
    matched = t.rlike(PAIR_PATTERN)
    r = _read_number(F.regexp_extract(t, PAIR_PATTERN, 1))
    p = _read_number(F.regexp_extract(t, PAIR_PATTERN, 2))
    ok = matched & r.isNotNull() & p.isNotNull()
    return F.struct(F.when(ok, r).alias("r"), F.when(ok, p).alias("p"))
