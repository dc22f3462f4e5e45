"""Column expressions that turn raw delivered text into typed values.

Every helper returns a ``Column`` built from Spark built-ins only, so the
cleaning runs inside whole-stage codegen and never leaves the JVM.  Values
that do not parse become NULL instead of failing the job (``try_*``
functions), which keeps ANSI mode on for everything else.

The expressions are kept short on purpose: Spark compiles all columns of a
layer into one method, and the JVM only interprets methods of more than 8,000
bytes of bytecode, many times slower.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trim surrounding spaces; empty text becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def clean_code(c: str | Column) -> Column:
    """Trimmed, upper-cased code; empty becomes NULL."""
    return F.upper(clean_text(c))


def clean_int(c: str | Column) -> Column:
    """Integer text, optionally with an all-zero fraction ('93.00'); else NULL."""
    return F.regexp_extract(F.trim(_col(c)), r"^([+-]?\d+)(\.0*)?$", 1).try_cast("int")


def clean_double(c: str | Column) -> Column:
    """Decimal number text ('10.0', '-3', '10.0+'); 'M', empty or junk give NULL."""
    return F.regexp_extract(F.trim(_col(c)), r"^([+-]?(\d+\.?\d*|\.\d+))\+?$", 1).try_cast("double")


def clean_clock(c: str | Column) -> Column:
    """Local clock 'HHMM'; 1-4 digits are left-padded, '2400' is kept, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^((([01]?\d|2[0-3])?[0-5])?\d|2400)\z"), F.lpad(t, 4, "0"))


def clock_minute(clock: str | Column) -> Column:
    """Minutes after midnight of a clean 'HHMM' clock ('2400' gives 1440)."""
    k = _col(clock)
    return (F.substring(k, 1, 2).cast("int") * 60 + F.substring(k, 3, 2).cast("int"))


def parse_flight_date(c: str | Column) -> Column:
    """'yyyy-MM-dd' or 'M/d/yyyy 12:00:00 AM' as a date; anything else NULL."""
    t = F.trim(_col(c))
    us = r"^(\d{1,2})/(\d{1,2})/(\d{4})( 12:00:00 AM)?$"
    return (
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), t)
        .when(t.rlike(us), F.regexp_replace(t, us, "$3-$1-$2"))
        .try_cast("date")
    )


def parse_report_time(c: str | Column) -> Column:
    """'dd.MM.yyyy HH:mm' or 'yyyy-MM-dd HH:mm' as a zone-less timestamp.

    The result is the wall clock as written, independent of the session time
    zone, and an impossible date or time ('31.02.2024 25:00') gives NULL.
    """
    t = F.trim(_col(c))
    eu = r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}:\d{2})$"
    iso = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2})$"
    return (
        F.when(t.rlike(eu), F.regexp_replace(t, eu, "$3-$2-$1 $4:00"))
        .when(t.rlike(iso), F.regexp_replace(t, iso, "$1:00"))
        .try_cast("timestamp_ntz")
    )
