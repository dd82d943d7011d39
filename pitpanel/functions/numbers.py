"""Number parsing expressions.

Statistics and values arrive as text.  A readable number is a trimmed decimal
or exponent literal (``12``, ``-0.5``, ``1.25e6``); thousands separators,
ranges such as ``24-123`` and any other text are unreadable and become NULL.
NaN and infinities never survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, once, trim_ws

NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
LONG_MIN = -9.223372036854775e18
LONG_MAX = 9.223372036854775e18


def parse_double(c: Column | str) -> Column:
    number = once(trim_ws(c), lambda t: F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double")))
    return once(number, lambda d: F.when(~F.isnan(d) & (F.abs(d) != float("inf")), d))


def truncate_to_long(d: Column | str) -> Column:
    """Whole number toward zero ('12.9' to 12, '-12.9' to -12); NULL out of range."""
    return once(col_of(d), lambda d: F.when((d > LONG_MIN) & (d < LONG_MAX), d.cast("long")))


def parse_long(c: Column | str) -> Column:
    return truncate_to_long(parse_double(c))


def round_half_even(c: Column | str, places: int) -> Column:
    return F.bround(col_of(c), places)
