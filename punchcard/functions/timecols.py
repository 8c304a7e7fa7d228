"""Column helpers for wall-clock times.

Swipe times are ``timestamp_ntz`` wall-clock values. These helpers only use
field extraction and arithmetic (``hour``, ``minute``, ``make_dt_interval``,
``timestamp_diff``), which never consult the session time zone, so results are
the same whatever zone the session runs in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names in ISO order, Monday first.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_of_day(ts: Column | str) -> Column:
    """Minutes after midnight, 0 to 1439; NULL stays NULL."""
    ts = col(ts)
    return (F.hour(ts) * 60 + F.minute(ts)).cast("int")


def truncate_to_minute(ts: Column | str) -> Column:
    """The timestamp with seconds and fractions set to zero."""
    ts = col(ts)
    return ts - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), ts))


def truncate_to_hour(ts: Column | str) -> Column:
    """The timestamp with minutes, seconds and fractions set to zero."""
    ts = col(ts)
    return ts - F.make_dt_interval(mins=F.minute(ts), secs=F.extract(F.lit("SECOND"), ts))


def shift_minutes(ts: Column | str, minutes: int | Column) -> Column:
    """The timestamp moved by a number of minutes."""
    m = minutes if isinstance(minutes, Column) else F.lit(int(minutes))
    return F.timestamp_add("MINUTE", m, col(ts))


def business_day(ts: Column | str, cutoff: int) -> Column:
    """Calendar date of the time minus the cutoff: the day a swipe belongs to."""
    return shift_minutes(ts, -int(cutoff)).cast("date")


def day_at_minute(d: Column | str, minutes: Column | int) -> Column:
    """The timestamp of a date plus a number of minutes."""
    return shift_minutes(col(d).cast("timestamp_ntz"), minutes)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from start to end (exact for minute-truncated times)."""
    return F.timestamp_diff("MINUTE", col(start), col(end)).cast("int")


def iso_weekday(d: Column | str) -> Column:
    """ISO weekday number of a date, Monday = 1."""
    return (F.weekday(col(d)) + 1).cast("int")


def weekday_name(d: Column | str) -> Column:
    """English weekday name of a date, capitalised and unpadded."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    # Guarded so the column is typed nullable: element_at declares a non-NULL
    # result here, yet a NULL date (an absentee row) yields NULL.
    d = col(d)
    return F.when(d.isNotNull(), F.element_at(names, iso_weekday(d)))


def format_date(d: Column | str) -> Column:
    """A date as 'dd.MM.yyyy'; NULL stays NULL."""
    d = col(d)
    return F.when(d.isNotNull(), F.format_string("%02d.%02d.%04d", F.dayofmonth(d), F.month(d), F.year(d)))


def format_clock(ts: Column | str) -> Column:
    """Time of day of a timestamp as 'HH:mm:ss'; NULL stays NULL."""
    ts = col(ts)
    return F.when(ts.isNotNull(), F.format_string("%02d:%02d:%02d", F.hour(ts), F.minute(ts), F.second(ts)))


def format_minutes(m: Column | str) -> Column:
    """Minutes as 'HH:MM:00' (hours may exceed 23); NULL stays NULL."""
    m = col(m)
    hours = F.floor(m / 60).cast("int")
    mins = (m - hours * 60).cast("int")
    return F.when(m.isNotNull(), F.format_string("%02d:%02d:00", hours, mins))


def parse_clock_minutes(s: Column | str) -> Column:
    """'HH:MM[:SS]' text as minutes after midnight, seconds dropped; NULL stays NULL."""
    parts = F.split(col(s), ":")
    return (F.element_at(parts, 1).cast("int") * 60 + F.element_at(parts, 2).cast("int")).cast("int")


def clock(text: str) -> int:
    """'HH:MM' as minutes after midnight, for report parameters."""
    h, m = text.split(":")[:2]
    return int(h) * 60 + int(m)


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal (any time zone on ``value`` is ignored)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")
