"""UTC calendar columns derived from an event instant.

All derived values are computed from the UTC wall clock of the instant, so
they do not depend on the session time zone: when the session zone is not
UTC the instant is first shifted so that its local rendering equals UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Day names indexed by day_of_week, 0 = Sunday.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def utc_wall_clock(ts: Column, spark: SparkSession | None = None) -> Column:
    """The instant as a value whose session-zone rendering is its UTC time."""
    zone = "UTC"
    if spark is not None:
        zone = spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"
    if zone.upper() in ("UTC", "Z", "+00:00", "GMT", "ETC/UTC"):
        return ts
    return F.to_utc_timestamp(ts, zone)


def event_date(t: Column) -> Column:
    return F.to_date(t)


def week_start(t: Column) -> Column:
    """Monday of the week containing t."""
    return F.to_date(F.date_trunc("week", t))


def month_start(t: Column) -> Column:
    return F.trunc(F.to_date(t), "month")


def day_of_week(t: Column) -> Column:
    """0 = Sunday ... 6 = Saturday."""
    return (F.dayofweek(t) - F.lit(1)).cast("int")


def hour_of_day(t: Column) -> Column:
    return F.hour(t).cast("int")


def day_name(dow: Column) -> Column:
    """Name of a 0 = Sunday day number; NULL for NULL."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.when(dow.between(0, 6), F.element_at(names, dow + F.lit(1)))
