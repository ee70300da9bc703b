"""Calendar arithmetic on Columns: date parts, calendar keys and periods.

The stored calendar has one row per day from 1970-01-01 to 2030-12-31 and
numbers days from 1. Because the key is a pure function of the date, facts
compute it with ``datediff`` instead of joining the calendar, and sales on
days that the calendar doesn't hold yet keep their facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_START = dt.date(1970, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def ntz(ts: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal of the given wall-clock time.

    Built from text, so no time zone takes part: a naive Python datetime
    passed to ``lit`` would become a zoned timestamp interpreted in the
    Python process's zone, and comparing it with a zone-less column would
    shift by the difference to the session's zone.
    """
    if not isinstance(ts, dt.datetime):
        ts = dt.datetime(ts.year, ts.month, ts.day)
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def to_date_col(ts: Column | str) -> Column:
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def calendar_key(date_col: Column, start: dt.date = CALENDAR_START) -> Column:
    """Calendar key of a date: days since ``start`` plus one. The count goes on
    before and after the days that the stored calendar holds."""
    return (F.datediff(date_col, F.lit(start)) + 1).cast("bigint")


def date_of_key(key: Column, start: dt.date = CALENDAR_START) -> Column:
    """The date that has this calendar key."""
    return F.date_add(F.lit(start), (key - 1).cast("int"))


def period_of(ts: Column | str) -> Column:
    """Load period yyyymm of a timestamp or date, by year and month."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(c) * 100 + F.month(c)).cast("int")


def date_parts(date_col: Column) -> dict[str, Column]:
    """The calendar's date parts. Weekday counts Sunday as 1."""
    return {
        "time_day": F.dayofmonth(date_col),
        "time_month": F.month(date_col),
        "time_year": F.year(date_col),
        "time_weekday": F.dayofweek(date_col),
        "time_quarter": F.quarter(date_col),
    }


def period_start(period: int) -> dt.datetime:
    return dt.datetime(period // 100, period % 100, 1)


def period_end(period: int) -> dt.datetime:
    """First instant after the period."""
    year, month = divmod(period, 100)
    return dt.datetime(year + (month == 12), 1 if month == 12 else month + 1, 1)


def periods_between(first: int, last: int) -> list[int]:
    """All yyyymm periods from ``first`` to ``last``, both included."""
    out = []
    year, month = divmod(first, 100)
    while year * 100 + month <= last:
        out.append(year * 100 + month)
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return out


def in_periods(ts: Column | str, periods) -> Column:
    """Predicate: timestamp falls in one of the yyyymm periods.

    Written as half-open timestamp ranges rather than ``month(ts) = m`` so
    that parquet min/max statistics can skip row groups.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(False)
    for p in sorted(set(periods)):
        cond = cond | ((c >= ntz(period_start(p))) & (c < ntz(period_end(p))))
    return cond


def parse_dmy(text: Column | str) -> Column:
    """Read day-first date strings such as ``31/01/2016``; null where they name no
    day of the calendar."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(c, "dd/MM/yyyy").cast("timestamp_ntz")


def add_milliseconds(ts: Column, n: int) -> Column:
    return F.timestamp_add("MILLISECOND", F.lit(n), ts)


def load_timestamp(ts: dt.datetime | None = None) -> Column:
    """The effective time of a load: the given instant, or the session's
    local time evaluated once per query."""
    return ntz(ts) if ts is not None else F.localtimestamp()


def member_caption(col: Column | str) -> Column:
    """Text caption of an integer date part (cube member captions)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
