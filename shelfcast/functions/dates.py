"""Date expressions. Weeks start on Monday, and results are independent of the time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_SATURDAY = 5


def date_literal(day: date) -> Column:
    """Return `day` as a date literal. PySpark's own conversion fails for years before 1000."""
    return F.lit(day.isoformat()).cast("date")


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate the date to the first day of its month."""
    return F.trunc(date_col, "month")


def is_weekend(date_col: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(date_col) >= _SATURDAY


def calendar_week(date_col: Column | str) -> Column:
    """Return the non-ISO week number (0 to 53), with week 1 starting on the year's first Monday."""
    return F.floor((F.dayofyear(date_col) + 6 - F.weekday(date_col)) / 7).cast("int")


def zero_pad(number: Column | str, width: int) -> Column:
    """Format a numeric date part as a zero-padded, fixed-width string."""
    number = F.col(number) if isinstance(number, str) else number
    return F.lpad(number.cast("string"), width, "0")
