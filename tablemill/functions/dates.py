"""Timestamp parsing and time arithmetic in whole seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd (year 0001 or later), optionally followed by HH:mm:ss.
_DATETIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)

_SECONDS_PER_DAY = 24 * 60 * 60


def parse_timestamp(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``. Other formats and invalid dates return null."""
    return F.when(text.rlike(_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def to_seconds(hours: Column, minutes: Column, seconds: Column) -> Column:
    """Convert a time of day or duration to total seconds."""
    return (hours.cast("bigint") * 60 + minutes) * 60 + seconds


def seconds_of_day(timestamp: Column) -> Column:
    """Return the number of whole seconds since midnight."""
    return to_seconds(F.hour(timestamp), F.minute(timestamp), F.second(timestamp))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating both timestamps to whole seconds first."""
    days = F.datediff(end.cast("date"), start.cast("date")).cast("bigint")
    return days * _SECONDS_PER_DAY + seconds_of_day(end) - seconds_of_day(start)


def format_seconds(seconds: Column) -> Column:
    """Format a duration as ``HH:MM:SS`` without wrapping at 24 hours. Negative durations return null."""

    def zero_pad(number: Column) -> Column:
        return F.concat(F.when(number < 10, "0").otherwise(""), number.cast("string"))

    minutes = F.call_function("div", seconds, F.lit(60))
    hours = F.call_function("div", minutes, F.lit(60))
    return F.when(
        seconds >= 0,
        F.concat_ws(":", *map(zero_pad, (hours, minutes % 60, seconds % 60))),
    )
