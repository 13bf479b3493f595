"""Date and time helpers for incidents and updates. All use UTC, regardless of session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    make_interval,
    octet_length,
    pmod,
    trunc,
    try_to_timestamp,
    unix_seconds,
    when,
    year,
)

# Source timestamp format, e.g. "03/27/2014 09:30:00 PM".
TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
TIME_LENGTH = 22
UNPADDED_TIME_FORMAT = "M/d/yyyy h:m:s a"

# Matches TIME_FORMAT with a valid time of day. Does not check that the date exists.
_TIME_PATTERN = (
    r"\A\d\d/\d\d/(?!0000)\d{4} (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]\z"
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def parse_utc_timestamp(text: Column, time_format: str) -> Column:
    """Parse a string without a time zone as UTC. Return null if it does not match the format."""
    return try_to_timestamp(concat(text, lit(" Z")), lit(f"{time_format} X"))


def event_time(text: Column) -> Column:
    """Parse a source timestamp. Return null unless it is a valid, zero-padded, 12-hour time."""
    # Reject signed years and year 0, which Spark's parser would accept.
    has_valid_year = (octet_length(text) == TIME_LENGTH) & ~text.contains("/0000")
    return parse_utc_timestamp(when(has_valid_year, text), TIME_FORMAT)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_source_timestamp(timestamp: Column) -> Column:
    """Format a timestamp in the source format. `date_format` would use the session time zone."""
    second = pmod(unix_seconds(timestamp), SECONDS_PER_DAY)
    hour = floor(second / SECONDS_PER_HOUR)
    minute = floor(second / 60) % 60
    am_pm = when(hour < 12, "AM").otherwise("PM")
    time = format_string(
        " %02d:%02d:%02d %s", (hour + 11) % 12 + 1, minute, second % 60, am_pm
    )
    return concat(date_format(to_utc_date(timestamp), "MM/dd/yyyy"), time)


def event_day(text: Column) -> Column:
    """Return the date of `event_time` without the cost of parsing the full timestamp."""
    iso_date = concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return when(text.rlike(_TIME_PATTERN), iso_date).try_cast("date")


def event_year(text: Column) -> Column:
    """Return the year of a source timestamp string, or null if it is invalid."""
    return year(event_day(text))


def event_month(text: Column) -> Column:
    """Return the first day of the month of a source timestamp string, or null if it is invalid."""
    return trunc(event_day(text), "month")


def hour_of_week(ts: Column) -> Column:
    """Return the hour of the week, from 0 (Monday 00:00) to 167."""
    # Offset by three days because the Unix epoch fell on a Thursday.
    return pmod(floor(unix_seconds(ts) / SECONDS_PER_HOUR) + 3 * 24, 7 * 24).cast("int")


def hours_interval(hours: int) -> Column:
    """Return an interval of elapsed hours, unaffected by daylight saving changes."""
    return make_interval(hours=lit(hours))


def time_bucket(epoch_seconds: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing `epoch_seconds`."""
    return floor(epoch_seconds / bucket_seconds)
