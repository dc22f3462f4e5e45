"""Zone-less local timestamps built from a flight date and an 'HHMM' clock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.clean import clock_minute


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def at_clock(date: str | Column, clock: str | Column) -> Column:
    """The date at a clean 'HHMM' clock, as TIMESTAMP_NTZ.

    '2400' is midnight of the next day; a NULL date or clock gives NULL.  The
    arithmetic is on zone-less values, so the session time zone never
    shifts the result.
    """
    minutes = clock_minute(clock)
    return _col(date).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), minutes, F.lit(0)
    )


def clock_text(clock: str | Column) -> Column:
    """'HH:MM' rendering of an 'HHMM' clock ('2400' gives '24:00')."""
    k = _col(clock)
    return F.concat(F.substring(k, 1, 2), F.lit(":"), F.substring(k, 3, 2))


def truncate(ts: str | Column, unit: str = "hour") -> Column:
    """A TIMESTAMP_NTZ cut down to its ``hour`` or ``day``, staying zone-less.

    ``date_trunc`` works on session-zone timestamps, so a wall clock that
    falls in a daylight-saving gap of the session zone would move; these
    parts are taken from the zone-less value itself.
    """
    t = _col(ts)
    if unit == "day":
        return F.to_date(t).cast("timestamp_ntz")
    if unit == "hour":
        return F.make_timestamp_ntz(
            F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)
        )
    raise ValueError(f"unsupported unit {unit!r}")


def hour_of(ts: str | Column) -> Column:
    """The clock hour a zone-less timestamp falls in, as TIMESTAMP_NTZ."""
    return truncate(ts, "hour")


def ntz_literal(value: dt.datetime) -> Column:
    """A Python wall-clock datetime as a TIMESTAMP_NTZ literal, read from its text.

    ``F.lit(datetime)`` would pass through the Python and session time zones.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_text(d: str | Column) -> Column:
    """'yyyy-MM-dd' of a date or of a zone-less timestamp's date."""
    return F.to_date(_col(d)).cast("string")


def month_text(d: str | Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.substring(date_text(d), 1, 7)


def hour_minute_text(ts: str | Column) -> Column:
    """'HH:mm' of a zone-less timestamp, from its own fields."""
    t = _col(ts)
    return F.concat(F.lpad(F.hour(t).cast("string"), 2, "0"), F.lit(":"), F.lpad(F.minute(t).cast("string"), 2, "0"))
