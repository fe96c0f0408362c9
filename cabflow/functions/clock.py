"""Wall-clock time and calendar expressions. No time zone conversion is applied."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    dayofmonth,
    hour,
    lit,
    lpad,
    month,
    sequence,
    substring,
    timestamp_add,
    weekday,
    year,
)

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
HOURS_PER_DAY = 24
SECONDS_PER_DAY = 86_400
TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def second_of_day(timestamp: Column) -> Column:
    """Return the number of whole seconds since midnight."""
    return hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)


def format_time_of_day(seconds: Column) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``."""
    parts = (seconds / 3600, seconds % 3600 / 60, seconds % 60)
    return concat_ws(
        ":", *(lpad(part.cast("int").cast("string"), 2, "0") for part in parts)
    )


def parse_hour(time_str: Column) -> Column:
    """Extract the hour from an ``HH:mm:ss`` string."""
    return substring(time_str, 1, 2).cast("int")


def parse_second_of_day(time_str: Column) -> Column:
    """Parse an ``HH:mm:ss`` string into seconds since midnight."""
    minute, second = (substring(time_str, start, 2).cast("int") for start in (4, 7))
    return parse_hour(time_str) * 3600 + minute * 60 + second


def timestamp_from_day_second(day: Column, seconds: Column) -> Column:
    """Build a timestamp from a date and seconds since midnight."""
    return timestamp_add("SECOND", seconds, day.cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def format_month(day: Column) -> Column:
    """Format a date or timestamp as ``yyyyMM``."""
    return lpad((year(day) * 100 + month(day)).cast("string"), 6, "0")


def day_text(day: Column) -> Column:
    """Format a date or timestamp as ``yyyyMMdd``."""
    date_int = year(day) * 10_000 + month(day) * 100 + dayofmonth(day)
    return lpad(date_int.cast("string"), 8, "0")


def weekday_name(day: Column) -> Column:
    """Return the abbreviated weekday name, ``Mon`` to ``Sun``."""
    return lit(list(WEEKDAYS))[weekday(day)]


def all_hours() -> Column:
    """Return an array of the hours 0 to 23."""
    return sequence(lit(0), lit(HOURS_PER_DAY - 1))


def hours_spanned(start: Column, end: Column) -> Column:
    """Return the hours that overlap the inclusive interval between two ``HH:mm:ss`` strings."""
    return sequence(parse_hour(start), parse_hour(end))


def hour_flags(start: Column, end: Column) -> Column:
    """Return an array of 24 flags: 1 for each hour that overlaps the interval, otherwise 0."""
    first, last = parse_hour(start), parse_hour(end)
    return array(
        *(lit(h).between(first, last).cast("int") for h in range(HOURS_PER_DAY))
    )
