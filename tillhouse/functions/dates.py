"""Date expressions. The current date is always passed in, so reruns use the same cutoffs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, col, lit, trunc

# English month abbreviations used in store reports.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def parse_month(month: int | str) -> int:
    """Parse 1 to 12, or a case-insensitive three-letter English month, into a month number."""
    normalized = str(month).strip().capitalize()
    if normalized in MONTHS:
        return MONTHS.index(normalized) + 1
    if normalized.isdecimal() and 1 <= int(normalized) <= 12:
        return int(normalized)
    raise ValueError(
        f"{month!r} is not a month; use 1 to 12 or one of {', '.join(MONTHS)}"
    )


def subtract_years(base_date: date, years: int) -> Column:
    """Subtract ``years`` from a date; 29 February becomes the 28th in non-leap years."""
    return add_months(lit(base_date), -12 * years)


def in_month(column: str, year: int, month: int | str) -> Column:
    """Return a date range predicate for a month that can be pushed down to the Parquet scan."""
    return _in_month_range(column, date(year, parse_month(month), 1), 1)


def in_year(column: str, year: int) -> Column:
    """Return a date range predicate for a year that can be pushed down to the Parquet scan."""
    return _in_month_range(column, date(year, 1, 1), 12)


def month_start(column: str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return trunc(column, "month").alias("month_start")


def _in_month_range(column: str, start_date: date, num_months: int) -> Column:
    return (col(column) >= lit(start_date)) & (
        col(column) < add_months(lit(start_date), num_months)
    )
