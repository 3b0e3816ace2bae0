"""Calendar expressions for the hourly tables, which store time as separate integer columns.

The expressions read the columns ``year``, ``month``, ``day``, ``weekday`` and ``hour``.
Monday is weekday 0. Month strings use the ``YYYY-MM`` format, e.g. ``2020-09``.
"""

import re
from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_COLS = ["year", "month"]
DATE_COLS = [*MONTH_COLS, "day"]
ROAD_DAY_COLS = ["road_id", *DATE_COLS]
ROAD_HOUR_COLS = [*ROAD_DAY_COLS, "weekday", "hour"]

Month = tuple[int, int]
Date = tuple[int, int, int]

# Avoid make_date(year, month, day): given a filter on September, Catalyst propagates the constant
# month = 9 and may evaluate make_date before the filter, which fails on another month's 31st.
DATE_SQL = "date_add(make_date(year, month, 1), day - 1)"


def parse_month(month: str) -> Month:
    """Parse a ``YYYY-MM`` string into a ``(year, month)`` tuple."""
    match = re.fullmatch(r"(\d{4})-(0[1-9]|1[0-2])", month)
    if not match:
        raise ValueError(f"Expected a month written like 2020-09, got {month!r}.")
    return int(match[1]), int(match[2])


def format_month(year: int, month: int) -> str:
    """Format a year and month as ``YYYY-MM``."""
    return f"{year:04d}-{month:02d}"


def month_label() -> Column:
    """Format the ``year`` and ``month`` columns as ``YYYY-MM``."""
    return F.expr(
        "concat(IF(year BETWEEN 0 AND 999, lpad(year, 4, '0'), string(year)),"
        " IF(month BETWEEN 0 AND 9, '-0', '-'), month)"
    )


def in_months(months: Iterable[str]) -> Column:
    """Build a filter for rows in ``months`` that supports predicate pushdown."""
    clauses = [
        f"(year = {year} AND month = {month})"
        for year, month in map(parse_month, months)
    ]
    return F.expr(" OR ".join(clauses) or "false")


def on_dates(dates: Iterable[Date]) -> Column:
    """Build a filter for rows on ``dates`` that supports predicate pushdown."""
    clauses = [
        f"(year = {year} AND month = {month} AND day IN ({', '.join(str(d[2]) for d in days)}))"
        for (year, month), days in groupby(sorted(dates), key=lambda date: date[:2])
    ]
    return F.expr(" OR ".join(clauses) or "false")


def timestamp_in_months(timestamp: str, months: Iterable[str]) -> Column:
    """Build a filter for ``timestamp`` values in ``months`` that supports predicate pushdown."""
    starts = [
        f"make_timestamp_ntz({y}, {m}, 1, 0, 0, 0)" for y, m in map(parse_month, months)
    ]
    clauses = [
        f"({timestamp} >= {ts} AND {timestamp} < {ts} + INTERVAL 1 MONTH)"
        for ts in starts
    ]
    return F.expr(" OR ".join(clauses) or "false")


def date_parts(timestamp: str) -> dict[str, Column]:
    """Extract ``year``, ``month`` and ``day`` from a date or timestamp."""
    return {
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "day": F.day(timestamp),
    }


def hour_parts(timestamp: str) -> dict[str, Column]:
    """Extract ``year``, ``month``, ``day``, ``weekday`` and ``hour`` from a timestamp."""
    return {
        **date_parts(timestamp),
        "weekday": F.weekday(timestamp),
        "hour": F.hour(timestamp),
    }


def hour_start(timestamp: str) -> Column:
    """Truncate a local timestamp to the hour; ``date_trunc`` would use the session time zone."""
    parts = ", ".join(
        f"{part}({timestamp})" for part in ("year", "month", "day", "hour")
    )
    return F.expr(f"make_timestamp_ntz({parts}, 0, 0)")


def has_valid_time() -> Column:
    """Check that ``hour`` is between 0 and 23 and ``weekday`` matches the date."""
    return F.expr(f"hour BETWEEN 0 AND 23 AND weekday = weekday({DATE_SQL})")


def season() -> Column:
    """Return the season code: 0 for Mar-May, 1 for Jun-Aug, 2 for Sep-Nov, 3 for Dec-Feb."""
    return F.expr("IF(month BETWEEN 1 AND 12, int((month + 9) % 12 DIV 3), NULL)")


def week_of_month() -> Column:
    """Return the ISO week offset from the first of the month, which can be negative at New Year."""
    return F.expr(f"weekofyear({DATE_SQL}) - weekofyear(make_date(year, month, 1))")


def day_type() -> Column:
    """Classify the day as ``weekday`` or ``weekend``, or null if the weekday is out of range."""
    return F.expr("""CASE WHEN weekday BETWEEN 0 AND 4 THEN 'weekday'
                WHEN weekday BETWEEN 5 AND 6 THEN 'weekend' END""")


def peak() -> Column:
    """Return the peak period: ``am`` for hours 7 to 9, ``pm`` for 17 to 19, otherwise null."""
    return F.expr(
        "CASE WHEN hour IN (7, 8, 9) THEN 'am' WHEN hour IN (17, 18, 19) THEN 'pm' END"
    )
