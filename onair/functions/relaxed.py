"""Relaxed readers for the looser text forms the source database accepts on insert.

Beyond the canonical ``HH:MM:SS`` and ``yyyy-MM-dd HH:mm[:ss]`` forms, the
database reads:

* durations and times of day: one to three hour digits, hours and minutes
  alone, a day count before them (``1 02:00``, ``1 10``), a leading minus, and
  bare numbers read right to left as ``[H]HMMSS`` (``335`` is 3:35);
* timestamps: any punctuation as a delimiter, ``T`` or blanks between date and
  time, one-digit parts, two-digit years (00-69 are 20xx, 70-99 are 19xx), a
  date alone (midnight), and the parts without delimiters.

Durations end at 838:59:59 either way, timestamps run from 1970-01-01 00:00:01
to 2038-01-19 03:14:07.  Fractions of a second round to the nearest second.  All readers are built-in
column expressions; an unreadable value gives NULL.  Canonical text goes through
the strict readers, which are faster and read it the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from onair.functions.timecodes import read_hms, read_play_time

_TIME_COLON = r"^(-?)(?:([0-9]{1,2}) )?([0-9]{1,3}):([0-9]{1,2})(?::([0-9]{1,2}))?(\.[0-9]+)?\z"
_TIME_DAYS = r"^(-?)([0-9]{1,2}) ([0-9]{1,2})\z"
_TIME_NUMBER = r"^(-?)([0-9]{1,7})(\.[0-9]+)?\z"
_TS_DELIMITED = (r"^([0-9]{2}|[0-9]{4})[\p{Punct} ]([0-9]{1,2})[\p{Punct} ]([0-9]{1,2})"
                 r"(?:[T ]+([0-9]{1,2})\p{Punct}([0-9]{1,2})(?:\p{Punct}([0-9]{1,2})(\.[0-9]+)?)?)?\z")
_TS_COMPACT = r"^([0-9]{2}|[0-9]{4})([0-9]{2})([0-9]{2})(?:([0-9]{2})([0-9]{2})([0-9]{2})(\.[0-9]+)?)?\z"

#: Largest duration, in seconds, and largest timestamp, in seconds since 1970.
LONGEST, LATEST = 838 * 3600 + 59 * 60 + 59, 2 ** 31 - 1


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _group(c: Column, pattern: str, i: int) -> Column:
    """Group ``i`` of a match as a number; 0 if the text leaves it out."""
    g = F.regexp_extract(c, pattern, i)
    return F.when(g != "", g.cast("int")).otherwise(0)


def _rounded_up(c: Column, pattern: str, i: int) -> Column:
    """1 if the fraction in group ``i`` is half a second or more, else 0."""
    return F.when(F.substring(F.regexp_extract(c, pattern, i), 2, 1) >= "5", 1).otherwise(0)


def _apart(c: Column, read: Callable[[Column], Column]) -> Column:
    """``read(c)`` as a function of its own; within the code of a whole query it grows too long to compile."""
    return F.transform(F.array(c), read)[0]


def _loose_seconds(c: Column) -> Column:
    d, h, m, s = (_group(c, _TIME_COLON, i) for i in range(2, 6))
    colon = F.when(c.rlike(_TIME_COLON) & (m < 60) & (s < 60),
                   d * 86400 + h * 3600 + m * 60 + s + _rounded_up(c, _TIME_COLON, 6))
    hours = _group(c, _TIME_DAYS, 3)
    days = F.when(c.rlike(_TIME_DAYS) & (hours < 24), _group(c, _TIME_DAYS, 2) * 86400 + hours * 3600)
    digits = _group(c, _TIME_NUMBER, 2)
    nh, nm, ns = F.floor(digits / 10000), F.floor(digits / 100) % 100, digits % 100
    number = F.when(c.rlike(_TIME_NUMBER) & (nm < 60) & (ns < 60),
                    nh * 3600 + nm * 60 + ns + _rounded_up(c, _TIME_NUMBER, 3))
    return (F.coalesce(colon, days, number) * F.when(c.startswith("-"), -1).otherwise(1)).cast("int")


def relaxed_seconds(col, time_of_day: bool = False) -> Column:
    """Seconds from any accepted duration form; with ``time_of_day`` from 0 to below 24 hours."""
    secs = F.coalesce(read_hms(col), _apart(F.trim(_c(col)), _loose_seconds))
    return F.when(secs.between(0, 86399) if time_of_day else F.abs(secs) <= LONGEST, secs)


def _timestamp(c: Column, pattern: str) -> Column:
    year, month, day, hour, minute, second = (_group(c, pattern, i) for i in range(1, 7))
    short = F.length(F.regexp_extract(c, pattern, 1)) == 2
    year = F.when(short, year + F.when(year < 70, 2000).otherwise(1900)).otherwise(year)
    read = F.try_make_timestamp(year, month, day, hour, minute, second.cast("decimal(16,6)"))
    up = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), _rounded_up(c, pattern, 7).cast("decimal(18,6)"))
    return F.when(c.rlike(pattern), read + up)


def relaxed_timestamp(col) -> Column:
    """Timestamp (session time zone, UTC in the jobs) from any accepted date-time form."""
    loose = _apart(F.trim(_c(col)), lambda c: F.coalesce(_timestamp(c, _TS_DELIMITED), _timestamp(c, _TS_COMPACT)))
    read = F.coalesce(read_play_time(col), loose)
    return F.when(F.unix_seconds(read).between(1, LATEST), read)
