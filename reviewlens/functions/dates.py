"""Review date parsing: an ordered list of exact formats, and a run date for the rest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted review date layouts, tried in this order: (full-match pattern, parse format,
# characters holding the calendar day).
DATE_LAYOUTS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd", (1, 10)),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss", (1, 10)),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ssXXX", (1, 10)),
    (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy", None),
]


def as_date_literal(as_of: str | dt.date) -> Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def parse_review_date(col: Column, as_of: str | dt.date) -> Column:
    """Calendar day of the text when it fully matches an accepted layout and the day exists;
    otherwise ``as_of``. An offset is validated but does not move the written day."""
    s = col.cast("string")
    result = None
    for pattern, fmt, day_span in DATE_LAYOUTS:
        parsed = F.try_to_timestamp(s, F.lit(fmt))
        if day_span is None:
            day = F.to_date(parsed)
        else:
            day = F.to_date(F.try_to_timestamp(F.substring(s, day_span[0], day_span[1]), F.lit("yyyy-MM-dd")))
        cond = s.rlike(pattern) & parsed.isNotNull()
        result = F.when(cond, day) if result is None else result.when(cond, day)
    return result.otherwise(as_date_literal(as_of))
