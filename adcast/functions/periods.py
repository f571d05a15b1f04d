"""The ad server's named date ranges, as first and last day."""

from __future__ import annotations

import datetime as dt

Days = tuple[dt.date, dt.date]


def _month_start(day: dt.date, months_back: int) -> dt.date:
    months = day.year * 12 + day.month - 1 - months_back
    return dt.date(months // 12, months % 12 + 1, 1)


def _days_back(day: dt.date, days: int) -> dt.date:
    return day - dt.timedelta(days=days)


def named_range(name: str, as_of: dt.date, periods_back: int = 0) -> Days:
    """The range ``name`` seen from ``as_of``, or the one as many periods before it.

    TODAY, YESTERDAY, LAST_WEEK (the last full week, from Monday), LAST_MONTH and
    LAST_3_MONTHS (full calendar months).
    """
    if name in ("TODAY", "YESTERDAY"):
        day = _days_back(as_of, periods_back + (name == "YESTERDAY"))
        return day, day
    if name == "LAST_WEEK":
        monday = _days_back(as_of, as_of.weekday() + 7 * (periods_back + 1))
        return monday, _days_back(monday, -6)
    months = {"LAST_MONTH": 1, "LAST_3_MONTHS": 3}[name]
    back = months * periods_back
    return _month_start(as_of, back + months), _days_back(_month_start(as_of, back), 1)


NAMED_RANGES = ("TODAY", "YESTERDAY", "LAST_WEEK", "LAST_MONTH", "LAST_3_MONTHS")
