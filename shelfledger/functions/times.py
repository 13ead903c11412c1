"""Scrape timestamp parsing and calendar keys.

All timestamps are timezone-naive and are never cast to a timezone-aware type, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    dayofmonth,
    format_string,
    lit,
    month,
    quarter,
    trim,
    trunc,
    when,
)

# An ISO date with optional time, seconds, fractional seconds and UTC offset. Spark's cast validates
# the values, but on its own would also accept a bare year or a year and month.
_SCRAPE_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?)?\z"
)


def parse_scrape_time(text: Column | str) -> Column:
    """Parse ``text`` as ``timestamp_ntz``, or null if invalid. Any UTC offset is ignored."""
    trimmed = trim(text)
    return when(trimmed.rlike(_SCRAPE_TIME_PATTERN), trimmed.try_cast("timestamp_ntz"))


def time_literal(moment: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``F.lit`` would apply the system time zone."""
    return lit(moment and moment.isoformat()).cast("timestamp_ntz")


def month_start(moment: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(moment, "month")


def month_key(moment: Column | str) -> Column:
    """Return the month as a yyyyMM integer."""
    return F.year(moment) * 100 + month(moment)


def date_key(moment: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return month_key(moment) * 100 + dayofmonth(moment)


def calendar_periods(date_col: Column | str) -> Column:
    """Return the periods containing a date, such as ``['2024-02', '2024-Q1', '2024', 'all']``."""
    year = F.year(date_col)
    return array(
        format_string("%04d-%02d", year, month(date_col)),
        format_string("%04d-Q%d", year, quarter(date_col)),
        format_string("%04d", year),
        lit("all"),
    )
