"""Coded label cleaning: league names, nation codes and position groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import clean_text, trim_ws

# Position classes in priority order: any goalkeeper listing wins, then forward,
# midfielder, defender.
POSITION_PRIORITY = ["GK", "FW", "MF", "DF"]


def cleaned_comp(c: Column | str) -> Column:
    """League without its short prefix: drop a first token of at most 5 characters
    when at least two tokens are present ('xb Liga Prima' to 'Liga Prima',
    a bare 'Liga Prima' to 'Prima')."""
    t = clean_text(c)
    return F.regexp_replace(t, r"^[^ ]{1,5} (?=.)", "")


def cleaned_nation(c: Column | str) -> Column:
    """Nation code: last token of the cleaned text ('eng ENG' to 'ENG')."""
    return F.substring_index(clean_text(c), " ", -1)


def position_group(c: Column | str) -> Column:
    """One position class from a comma list by fixed priority; otherwise the cleaned text."""
    cleaned = clean_text(c)
    parts = F.transform(F.split(cleaned, ","), lambda p: trim_ws(p))
    pick = F.lit(None).cast("string")
    for code in reversed(POSITION_PRIORITY):
        pick = F.when(F.array_contains(parts, code), F.lit(code)).otherwise(pick)
    return F.when(cleaned.isNotNull(), F.coalesce(pick, cleaned))
