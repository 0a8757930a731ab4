"""Calendar columns from epoch-millisecond timestamps, independent of time zone.

``timestamp_millis`` would follow the session time zone and shift hours, days
and weeks.  Adding the milliseconds to the zone-less epoch instead gives a
``TIMESTAMP_NTZ`` holding the UTC wall-clock time, on which ``hour``, ``day``,
``weekofyear`` (ISO 8601) and friends do not consult the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """Epoch milliseconds -> TIMESTAMP_NTZ of the UTC wall-clock time."""
    return F.timestamp_add("MILLISECOND", ts, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """Epoch milliseconds -> UTC calendar date."""
    return F.to_date(utc_wall_clock(ts))


def weekday_number(ts: Column, week_start: str = "monday") -> Column:
    """Day of week of the UTC instant, counted from 0.

    ``week_start="monday"`` numbers weekdays Monday = 0 ... Sunday = 6;
    ``week_start="sunday"`` numbers them Sunday = 0 ... Saturday = 6.
    """
    t = utc_wall_clock(ts)
    if week_start == "monday":
        return F.weekday(t).cast("int")
    if week_start == "sunday":
        return (F.dayofweek(t) - 1).cast("int")
    raise ValueError(f"week_start must be 'monday' or 'sunday', not {week_start!r}")


def hour_of_day(ts: Column) -> Column:
    """Hour (0-23) of the UTC instant."""
    return F.hour(utc_wall_clock(ts)).cast("int")


def calendar_parts(ts: Column, week_start: str = "monday") -> list[Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday columns."""
    t = utc_wall_clock(ts)
    weekday = weekday_number(ts, week_start)
    return [
        F.hour(t).cast("int").alias("hour"),
        F.dayofmonth(t).cast("int").alias("day"),
        F.weekofyear(t).cast("int").alias("week"),
        F.month(t).cast("int").alias("month"),
        F.year(t).cast("int").alias("year"),
        weekday.cast("int").alias("weekday"),
    ]


def file_date(path: Column) -> Column:
    """The YYYY-MM-DD date written in a daily file's name."""
    return F.to_date(F.regexp_extract(path, r"(\d{4}-\d{2}-\d{2})[^/]*$", 1))
