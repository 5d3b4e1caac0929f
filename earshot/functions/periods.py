"""Date filters relative to an explicit as-of date rather than the system clock.

The bounds are literals, so the filters are pushed down to the Parquet scan and prune row groups.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, date_add, date_sub, lit, trunc

RECENT_DAYS = 30


def day_literal(day: date | None) -> Column:
    """Return a date literal, typed as a date even when `day` is None."""
    return lit(day).cast("date")


def in_month(date_col: Column, as_of: date | None) -> Column:
    """Check whether `date_col` falls in the same calendar month as `as_of`."""
    return in_calendar_period(date_col, as_of, "month")


def in_calendar_period(
    date_col: Column, as_of: date | None, unit: str, periods_ago: int = 0
) -> Column:
    """Check whether `date_col` falls in the week, month or year `periods_ago` before `as_of`.

    Periods are calendar-aligned, and weeks run from Monday to Sunday.
    """
    current_start = trunc(day_literal(as_of), unit)

    def period_start(offset: int) -> Column:
        if unit == "week":
            return date_add(current_start, 7 * offset)
        return add_months(current_start, {"month": 1, "year": 12}[unit] * offset)

    return (date_col >= period_start(-periods_ago)) & (
        date_col < period_start(1 - periods_ago)
    )


def is_recent(date_col: Column, as_of: date | None, days: int = RECENT_DAYS) -> Column:
    """Check whether `date_col` falls in the last `days` days, up to and including `as_of`."""
    end_date = day_literal(as_of)
    return date_col.between(date_sub(end_date, days - 1), end_date)
