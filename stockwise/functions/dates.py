"""Day-first date text as the feeds deliver it.

A date text is valid when it is ``d-M-yyyy``: a one- or two-digit day, a one- or
two-digit month and a four-digit year, hyphen separated, forming a real date,
with nothing before or after. Everything else (ISO dates, slashes, ``N/A``,
empty text) is not a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST_PATTERN = "d-M-yyyy"
DAY_FIRST_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: str | Column, pattern: str = DAY_FIRST_PATTERN,
                    shape: str | None = DAY_FIRST_SHAPE) -> Column:
    """Tolerant parse: the date, or NULL when the text is NULL or not a valid date."""
    text = _col(c)
    parsed = F.try_to_date(text, pattern)
    if shape is None:
        return parsed
    return F.when(text.rlike(shape), parsed)


def parse_day_first_strict(c: str | Column, what: str,
                           pattern: str = DAY_FIRST_PATTERN) -> Column:
    """Strict parse: NULL stays NULL, any other text that is not a date fails the job."""
    text = _col(c)
    parsed = parse_day_first(text, pattern)
    return (F.when(text.isNull(), F.lit(None).cast("date"))
            .when(parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparseable {what}: '"), text, F.lit("'")))
                  .cast("date"))
            .otherwise(parsed))
