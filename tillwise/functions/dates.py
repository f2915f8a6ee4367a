"""Calendar helpers: months, thirds of a month and look-back periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(day: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(day, "month")


def month_end(day: Column) -> Column:
    """Last day of the month: the ``part_date`` every mart row carries."""
    return F.last_day(day)


def month_index(day: Column) -> Column:
    """Months since year 0, so calendar-month RANGE frames count gaps and year ends."""
    return F.year(day) * 12 + F.month(day) - 1


def month_third(day: Column) -> Column:
    """Third of the month: days 1-10 give 1, 11-20 give 2, 21-31 give 3; NULL stays NULL."""
    d = F.dayofmonth(day)
    return (F.when(d <= 10, F.lit(1)).when(d <= 20, F.lit(2))
            .when(d.isNotNull(), F.lit(3)).cast("int"))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def last_day_of(day: dt.date) -> dt.date:
    nxt = dt.date(day.year + (day.month == 12), day.month % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def shift_months(day: dt.date, months: int) -> dt.date:
    """The last day of the month ``months`` away from ``day``'s month."""
    index = day.year * 12 + day.month - 1 + months
    return last_day_of(dt.date(index // 12, index % 12 + 1, 1))


def month_bounds(part_date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month containing ``part_date``."""
    end = last_day_of(as_date(part_date))
    return end.replace(day=1), end


def months_back(part_date, n: int) -> list[dt.date]:
    """Month ends of the month of ``part_date`` and the ``n`` months before it, oldest first."""
    end = last_day_of(as_date(part_date))
    return [shift_months(end, -k) for k in range(n, -1, -1)]


def period_bounds(part_date, n: int = 2) -> dict[str, dt.date]:
    """Bounds of the month and of its ``n``-month look-back."""
    start, end = month_bounds(part_date)
    prev_end = start - dt.timedelta(days=1)
    prev_start = shift_months(end, -n).replace(day=1)
    return {"date_start": start, "date_end": end,
            "prev_date_start": prev_start, "prev_date_end": prev_end}
