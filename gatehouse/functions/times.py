"""Times of day and zoneless timestamps.

Times of day are stored as ``HH:mm:ss`` text. All timestamps are wall-clock
``timestamp_ntz``; literals are built from text so that neither the Python
process's zone nor the session zone can shift them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# H:MM or HH:MM from 0:00 to 23:59, no seconds (access rules).
HOUR_MINUTE = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])\z"
# H:MM, HH:MM or HH:MM:SS up to 23:59:59 (attendance schedules).
HOUR_MINUTE_SECOND = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?\z"
# YYYY-MM-DD, a space or T, HH:MM:SS and an optional fraction.
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def ts_literal(value: str | dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal; a bare date means its midnight."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    if len(text) == 10:
        text += " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: str | dt.date) -> Column:
    return F.lit(str(value)).cast("date")


def normalise_time(col: Column, pattern: str) -> Column:
    """``HH:mm:ss`` text for a valid time of day, else NULL."""
    h = F.regexp_extract(col, pattern, 1)
    m = F.regexp_extract(col, pattern, 2)
    s = F.regexp_extract(col, pattern, 4) if pattern == HOUR_MINUTE_SECOND else F.lit("")
    ok = F.coalesce(col.rlike(pattern), F.lit(False))
    return F.when(ok, F.concat_ws(":", F.lpad(h, 2, "0"), m, F.when(s == "", "00").otherwise(s)))


def day_plus_time(day: Column, time_of_day: Column) -> Column:
    """The instant ``time_of_day`` (``HH:mm:ss[.f]``) on ``day``."""
    return F.concat_ws(" ", day.cast("string"), time_of_day).cast("timestamp_ntz")


def parse_date_time(col: Column) -> Column:
    """A scanner's device time as wall clock, NULL when not a valid date-time."""
    return F.when(F.coalesce(col.rlike(DATE_TIME), F.lit(False)), F.regexp_replace(col, "T", " ").try_cast("timestamp_ntz"))


def parse_date(col: Column) -> Column:
    return F.when(F.coalesce(col.rlike(DATE_ONLY), F.lit(False)), col.try_cast("date"))
