"""Column expressions shared by the jobs.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Unicode white space at either end of a text, as Python's str.strip() removes it.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"
# An optional sign and ASCII digits: the only accepted form of an integer id.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A finite decimal number with an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Trim Unicode white space from both ends (Spark's trim removes spaces only)."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def blank_to_null(c) -> Column:
    c = col_(c)
    return F.when(c != "", c)


def clean_text(c) -> Column:
    """Trimmed text, with an empty result as null."""
    return blank_to_null(strip(c))


def parse_integer(text) -> Column:
    """Long value of sign-and-digits text; null for anything else."""
    text = col_(text)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def unit_price(price, area, exact: bool = False) -> Column:
    """Price per square metre; null when the area is null or not positive.

    A whole price divides as integers, truncating toward zero (40000 / 60 is
    666); a fractional price, or `exact=True`, divides exactly.
    """
    price, area = col_(price), col_(area)
    quotient = price / area
    quotient_type = "decimal(38,13)"
    if not exact:
        whole = price == F.floor(price)
        quotient = F.when(whole, F.call_function("div", price, area).cast(quotient_type)).otherwise(
            quotient
        )
    return F.when(area > 0, quotient)


def mean_half_up(total, count, places: int = 2) -> Column:
    """total ÷ count in exact decimal, rounded half up; null when count is 0."""
    total, count = col_(total), col_(count)
    return F.when(count > 0, F.round(total / count, places).cast("double"))


def number_text(c) -> Column:
    """Decimal as audit text: no trailing zeros or trailing point (41000.50 → 41000.5)."""
    text = col_(c).cast("string")
    return F.when(text.contains("."), F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)


def display_text(c) -> Column:
    """A value in a message: '-' for null or empty."""
    c = col_(c)
    return F.when(c.isNull() | (c == ""), F.lit("-")).otherwise(c)
