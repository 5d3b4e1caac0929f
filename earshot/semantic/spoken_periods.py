"""Parse natural-language date expressions into periods."""

import re
from calendar import monthrange
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column

from earshot.functions.periods import RECENT_DAYS, in_calendar_period, is_recent
from earshot.semantic.model import VocabularyError

MONTHS = (
    "january february march april may june july august september october november december"
).split()

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
PERIOD_PATTERN = re.compile(
    rf"""\b(?:
        (?:from|between)\s(?P<first>{_DATE_PATTERN})\s(?:to|and)\s(?P<last>{_DATE_PATTERN})
            (?:,?\s(?:both\sdays\sincluded|inclusive))?
        | on\s(?P<day>{_DATE_PATTERN})
        | (?P<which>this|last)\s(?P<unit>week|month|year)
        | (?:last|past)\s(?P<days>\d{{1,5}})\sdays
        | (?:(?P<month>{"|".join(MONTHS)})\s)?(?P<year>(?:19|20)\d\d)
        | (?<!most\s)recent(?:ly)? | lately
    )\b""",
    re.VERBOSE,
)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def contains(self, date_col: Column, as_of: date | None) -> Column:
        """Return a predicate for dates within the range."""
        return date_col.between(self.first, self.last)


@dataclass(frozen=True)
class CalendarPeriod:
    """The calendar week, month or year that is `ago` periods before the current one."""

    unit: str
    ago: int = 0

    def contains(self, date_col: Column, as_of: date | None) -> Column:
        """Return a predicate for dates within the period, relative to `as_of`."""
        return in_calendar_period(date_col, as_of, self.unit, self.ago)


@dataclass(frozen=True)
class TrailingDays:
    """A trailing window of `days` days ending on the reference date."""

    days: int = RECENT_DAYS

    def contains(self, date_col: Column, as_of: date | None) -> Column:
        """Return a predicate for dates within the window ending on `as_of`."""
        return is_recent(date_col, as_of, self.days)


Period = DateRange | CalendarPeriod | TrailingDays


def parse_period(match: re.Match) -> Period:
    """Convert a `PERIOD_PATTERN` match into a period."""
    if match["first"] or match["day"]:
        try:
            bounds = [
                date.fromisoformat(match[group] or match["day"])
                for group in ("first", "last")
            ]
        except ValueError as error:
            raise VocabularyError(f"There is no such day: {match[0]}") from error
        return DateRange(*bounds)
    if match["month"]:
        year = int(match["year"])
        month = MONTHS.index(match["month"]) + 1
        return DateRange(
            date(year, month, 1), date(year, month, monthrange(year, month)[1])
        )
    if match["year"]:
        return DateRange(
            date(int(match["year"]), 1, 1), date(int(match["year"]), 12, 31)
        )
    if match["which"]:
        return CalendarPeriod(match["unit"], ago=int(match["which"] == "last"))
    return TrailingDays(int(match["days"] or RECENT_DAYS))
