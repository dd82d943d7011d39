"""Text cleaning expressions.

Two forms of a name are used throughout:

* the display form (``clean_text``): all white space becomes spaces, outer white
  space is trimmed, inner white-space runs become one space, blank becomes NULL;
* the match key (``match_key``): trimmed and lower-cased only, so a doubled inner
  space or a dropped accent yields a different key.

"White space" is Unicode white space, which Spark's ``trim`` does not cover
(it leaves tabs and no-break spaces), so the expressions use one explicit
character class.  The class is written in a syntax that Java and RE2 both read.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: ASCII blanks plus NEL, no-break space, ogham space mark,
# the U+2000..U+200A spaces, line/paragraph separators, narrow no-break space,
# medium mathematical space, ideographic space and the four information separators.
WS_CLASS = (
    r"\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# The same characters one by one.
WS_CHARS = ("\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
            "\u2028\u2029\u202f\u205f\u3000")
RUN_PATTERN = rf"[{WS_CLASS}]+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _is_visible_ascii(char: Column) -> Column:
    """Whether a text starts with one of the ASCII characters above the space."""
    return (char >= "!") & (char < "\x7f")


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    ``btrim`` lists all characters of a text, so it runs only where an end can be white space.
    """
    c = col_of(c)
    clean_ends = _is_visible_ascii(c) & _is_visible_ascii(F.substring(c, -1, 1))
    return F.when(clean_ends, c).otherwise(F.btrim(c, F.lit(WS_CHARS)))


def trim_long(c: Column | str) -> Column:
    """``trim_ws`` for long texts.

    The ends are compared as bytes, because ``substring`` counts all characters to find the last one.
    """
    c = col_of(c)
    blank_end = reduce(or_, [end(F.lit(w)) for w in WS_CHARS for end in (c.startswith, c.endswith)])
    return F.when(blank_end, trim_ws(c)).otherwise(c)


def blank_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c != "", c)


def trimmed_or_null(c: Column | str) -> Column:
    """Trimmed text, NULL when blank."""
    return blank_to_null(trim_ws(c))


def clean_text(c: Column | str) -> Column:
    """Display form: white space to spaces, trim, collapse runs of spaces; blank to NULL."""
    spaced = F.translate(col_of(c), WS_CHARS, " " * len(WS_CHARS))
    return blank_to_null(F.regexp_replace(F.trim(spaced), "  +", " "))


def match_key(c: Column | str) -> Column:
    """Join key of a name: trimmed, Unicode lower case, inner text untouched."""
    return F.lower(trim_ws(c))


def is_digits(c: Column | str) -> Column:
    return col_of(c).rlike(r"^[0-9]+$")


def id_sort_key(c: Column | str) -> Column:
    """Order of identifiers: all-digit IDs first by numeric value, then the rest by text."""
    c = col_of(c)
    digits = is_digits(c)
    return F.struct(
        (~digits).alias("is_text"),
        F.when(digits, c.try_cast("decimal(38,0)")).alias("number"),
        c.alias("text"),
    )
