"""Run parameters shared by the pipelines.

One ``as_of`` cut-off is used for a whole run, so results are reproducible
rather than depending on the wall clock.
"""

from __future__ import annotations

import calendar
import datetime as dt

DEFAULT_AS_OF = dt.datetime(2024, 1, 1)
DEFAULT_OFFICE = 2
CALENDAR_START = dt.date(2019, 1, 1)
WEEKLY_CALENDAR_START = dt.date(2019, 12, 29)  # a Sunday


def shift_months(value, months: int):
    """Add calendar months, clipping the day to the month's end."""
    total = value.year * 12 + (value.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    day = min(value.day, calendar.monthrange(year, month)[1])
    return value.replace(year=year, month=month, day=day)


def as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))
