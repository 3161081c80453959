"""Arithmetic on local `timestamp_ntz` values, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return `value` as a `timestamp_ntz` literal. `F.lit` would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the signed number of minutes from `start` to `end`, as a double."""
    return (end - start).cast("long") / 60


def to_epoch_minute(timestamp: Column) -> Column:
    """Convert a timestamp to whole minutes since the Unix epoch."""
    return F.floor(
        minutes_between(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)
    )


def epoch_minute_to_date(epoch_minute: Column) -> Column:
    """Convert a `to_epoch_minute` value to a date."""
    return F.date_from_unix_date(F.floor(epoch_minute / (24 * 60)).cast("int"))


def add_minutes(timestamp: Column, minutes: Column) -> Column:
    """Add a signed number of minutes to `timestamp`."""
    return timestamp + F.make_dt_interval(mins=F.lit(1)) * minutes


def weekday_from_monday(timestamp: Column) -> Column:
    """Return the weekday (Monday=1 to Sunday=7), as used by the classifier and traffic tables."""
    return F.weekday(timestamp.cast("date")) + 1


def weekday_from_sunday(timestamp: Column) -> Column:
    """Return the weekday (Sunday=1 to Saturday=7), as used by the additive models."""
    return F.dayofweek(timestamp.cast("date"))


def weekday_name(weekday: Column) -> Column:
    """Return the English name for a weekday number (Monday=1)."""
    return F.element_at(F.lit(list(WEEKDAY_NAMES)), weekday)


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before `timestamp`."""
    return F.trunc(timestamp.cast("date"), "week")
