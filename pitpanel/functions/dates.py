"""Date parsing expressions.

Value observations write dates as ``M/D/YYYY`` or ``YYYY-M-D`` text.  Event
documents write local-midnight timestamps with an offset; the calendar date is
the written one (the first ten characters), because converting through UTC
would move ``2023-07-01T00:00:00+02:00`` to 30 June and leak the future into
an as-of join on a 30 June anchor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, trim_ws

US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
ISO_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_observation_date(c: Column | str) -> Column:
    """Month/day/year first, then year-month-day; impossible dates give NULL."""
    t = trim_ws(c)
    return F.when(t.rlike(US_DATE), F.try_to_date(t, "M/d/yyyy")).when(t.rlike(ISO_DATE), t.try_cast("date"))


def written_date(c: Column | str) -> Column:
    """Calendar date as written at the start of an ISO timestamp, offset ignored."""
    head = F.substring(col_of(c), 1, 10)
    return F.when(head.rlike(ISO_PREFIX), head.try_cast("date"))
