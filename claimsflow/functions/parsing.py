"""Lenient number parsing for measures served as text.

A measure parses when, apart from surrounding spaces, tabs and line breaks,
it is a plain decimal number: optional sign, digits, optional fraction and
optional exponent. Anything else (blank, '*', 'NaN', '1,234', '$5', ...)
becomes NULL and the row is kept. Parsing goes through DECIMAL so that
'12.0' and '1.2e1' give the same count and rounding is exact, half away
from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimsflow.schema import AMOUNT_TYPE

# Whole-value pattern for a parseable measure; group 1 is the number itself.
NUMBER_PATTERN = r"^[ \t\r\n]*([+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)[ \t\r\n]*$"


def numeric_text(col: Column) -> Column:
    """The number inside ``col``, or '' when it does not parse (NULL stays NULL)."""
    return F.regexp_extract(col.cast("string"), NUMBER_PATTERN, 1)


def _when_number(col: Column, cast) -> Column:
    # Only text that matched the pattern reaches the cast; a failed cast takes
    # an exception path, which is slow when a column is mostly blanks.
    text = numeric_text(col)
    return F.when(text != F.lit(""), cast(text))


def parse_count(col: Column) -> Column:
    """Parse text into a whole-number count (bigint), NULL when unparseable."""
    return _when_number(col, lambda t: t.try_cast("decimal(38,0)").try_cast("bigint"))


def parse_amount(col: Column) -> Column:
    """Parse text into an amount with two decimals, NULL when unparseable."""
    return _when_number(col, lambda t: t.try_cast(AMOUNT_TYPE))
