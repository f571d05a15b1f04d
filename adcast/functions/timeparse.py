"""Day-first date and time cells of the configuration sheets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from adcast.functions.text import col

_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_TIME = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"


def day_first_timestamp(date_cell: str | Column, time_cell: str | Column) -> Column:
    """Wall-clock timestamp from 'd/m/yyyy' and 'h:m:s' cells, or null.

    One or two digits per part, a four-digit year and a 24-hour clock.  A
    part that is absent or does not form a real date-time gives null rather
    than an error, so one bad cell never stops a job.
    """
    d, t = col(date_cell), col(time_cell)

    def part(c: Column, pattern: str, i: int) -> Column:
        return F.regexp_extract(c, pattern, i).try_cast("int")

    seconds = part(t, _TIME, 3)
    ok = d.rlike(_DATE) & t.rlike(_TIME) & (seconds < 60)
    return F.when(ok, F.try_make_timestamp_ntz(
        part(d, _DATE, 3), part(d, _DATE, 2), part(d, _DATE, 1),
        part(t, _TIME, 1), part(t, _TIME, 2), seconds))


def wall_clock(value: dt.datetime) -> Column:
    """A wall-clock literal (no zone), independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (toward minus infinity).

    A start 3 days 23 hours ahead gives 3; yesterday gives -1.
    """
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")
