"""Readers for text that arrives where the stored column is typed.

Durations and times of day arrive as ``HH:MM:SS``; play times as
``yyyy-MM-dd HH:mm:ss`` with optional seconds; salaries as decimal text.
A value that does not have the form reads as NULL, so callers can tell
an unreadable value (text present, reading NULL) from a missing one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HMS_PATTERN = r"^([0-9]{2}):([0-5][0-9]):([0-5][0-9])\z"
PLAY_TIME_FULL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
PLAY_TIME_SHORT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SALARY_LIMIT = 100000000  # salaries are decimal(10,2): absolute value below 10^8


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def read_hms(col, time_of_day: bool = False) -> Column:
    """Seconds from ``HH:MM:SS`` text (two digits each, minutes and seconds below 60).

    With ``time_of_day`` the hours must also be below 24.
    """
    c = _c(col)
    h = F.regexp_extract(c, HMS_PATTERN, 1).cast("int")
    m = F.regexp_extract(c, HMS_PATTERN, 2).cast("int")
    s = F.regexp_extract(c, HMS_PATTERN, 3).cast("int")
    ok = c.rlike(HMS_PATTERN)
    if time_of_day:
        ok = ok & (h < 24)
    return F.when(ok, h * 3600 + m * 60 + s).cast("int")


def format_hms(seconds) -> Column:
    """Show seconds as ``HH:MM:SS``, with a minus if negative; the inverse of :func:`read_hms`."""
    s = F.abs(_c(seconds))
    return F.when(
        s.isNotNull(),
        F.format_string("%s%02d:%02d:%02d", F.when(_c(seconds) < 0, "-").otherwise(""), F.floor(s / 3600).cast("int"),
                        F.floor((s % 3600) / 60).cast("int"), (s % 60).cast("int")),
    )


def read_play_time(col) -> Column:
    """Timestamp from ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd HH:mm`` naming a real date and time.

    Parsed in the session time zone, which the jobs keep at UTC.
    """
    c = _c(col)
    return (F.when(c.rlike(PLAY_TIME_FULL), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))
             .when(c.rlike(PLAY_TIME_SHORT), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm"))))


def read_money(col) -> Column:
    """Decimal(20,2) from text: optional minus, digits, optional point and one or two digits."""
    c = _c(col)
    return F.when(c.rlike(MONEY_PATTERN), c.try_cast("decimal(20,2)"))


def read_salary(col) -> Column:
    """A monthly salary as decimal(10,2): money text of absolute value below 10^8, else NULL."""
    v = read_money(col)
    return F.when(F.abs(v) < F.lit(SALARY_LIMIT), v).cast("decimal(10,2)")


def read_flag(col) -> Column:
    """Boolean from a 0/1 flag; any other value, and NULL, gives NULL."""
    c = _c(col)
    return F.when(c == 1, F.lit(True)).when(c == 0, F.lit(False))


def read_date_text(col) -> Column:
    """Date from ``yyyy-MM-dd`` text naming a real calendar date, else NULL."""
    c = _c(col)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
