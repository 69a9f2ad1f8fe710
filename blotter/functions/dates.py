"""Calendar columns derived from the feed's wall-clock timestamps.

Feed timestamp strings are never cast to Spark timestamps, so neither the session time zone nor a
daylight saving transition can shift them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    length,
    lit,
    month,
    second,
    substring,
    unix_date,
    weekday,
    when,
    year,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_DAY = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_CLOCK = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECONDS = r":[0-5][0-9](?:\.[0-9]{1,9})?"
_ISO_TIMESTAMP = rf"\A{_DAY}(?:[T ]{_CLOCK}(?:{_SECONDS})?)?\z"


def occurrence_date(timestamp_str: Column) -> Column:
    """Parse the date from an ISO timestamp without a time zone. Return null unless the entire string is valid."""
    return when(
        timestamp_str.rlike(_ISO_TIMESTAMP),
        substring(timestamp_str, 1, 10).try_cast("date"),
    )


def calendar_columns(timestamp_str: Column, date: Column) -> dict[str, Column]:
    """Derive time of day, year, month, weekday and hour from a timestamp string and its ``occurrence_date``."""
    hour_minute = when(
        length(timestamp_str) > 10, substring(timestamp_str, 12, 5)
    ).otherwise("00:00")
    time = when(date.isNotNull(), hour_minute)
    return {
        "incident_time": time,
        "incident_year": year(date).cast("long"),
        "incident_month": month(date).cast("long"),
        "day_of_week": get(lit(list(WEEKDAYS)), weekday(date)),
        "hour_of_day": substring(time, 1, 2).cast("long"),
    }


def epoch_minute(date: Column, time: Column) -> Column:
    """Convert a date and an ``HH:MM`` string to wall-clock minutes since the epoch, or null if the time is invalid."""
    hour = substring(time, 1, 2).cast("long")
    minute = substring(time, 4, 2).cast("long")
    return when(
        time.rlike(rf"\A{_CLOCK}\z"),
        (unix_date(date).cast("long") * 24 + hour) * 60 + minute,
    )


def epoch_second(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole wall-clock seconds since the epoch."""
    epoch_day = unix_date(timestamp.cast("date")).cast("long")
    return (
        (epoch_day * 24 + F.hour(timestamp)) * 60 + F.minute(timestamp)
    ) * 60 + second(timestamp)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current time in the store's format: a naive UTC ``datetime`` truncated to seconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
