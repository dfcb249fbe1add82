"""UTC date and time expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxlake.functions.numbers import rounded_ratio

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

_ISO_DATE = r"\d{4}-\d\d-\d\d"
_ISO_LOCAL_TIME = _ISO_DATE + r"T\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Invalid input returns null."""
    with_offset = F.when(text.rlike(rf"\A{_ISO_LOCAL_TIME}{_ISO_ZONE}\z"), text).when(
        text.rlike(rf"\A{_ISO_LOCAL_TIME}\z"), F.concat(text, F.lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def parse_iso_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD date. Invalid dates and other formats return null."""
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text).try_cast("date")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp at the start of a date in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def utc_hour_of_day(timestamp: str) -> Column:
    """Return the UTC hour (0 to 23) of a timestamp column."""
    return F.expr(
        f"int(pmod(unix_seconds({timestamp}), {SECONDS_PER_DAY}) div {SECONDS_PER_HOUR})"
    )


def hour_floor(timestamp: str) -> Column:
    """Round a timestamp column down to the hour."""
    micros = f"unix_micros({timestamp})"
    return F.expr(f"timestamp_micros({micros} - pmod({micros}, {MICROS_PER_HOUR}))")


def hour_ceiling(timestamp: str) -> Column:
    """Round a timestamp column up to the hour, leaving exact hours unchanged."""
    micros = f"unix_micros({timestamp})"
    return F.expr(f"timestamp_micros({micros} + pmod(-{micros}, {MICROS_PER_HOUR}))")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact elapsed time from start to end in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def days_between(start: str, end: str) -> Column:
    """Return the elapsed time between two timestamp columns in 86,400-second days, rounded to one decimal place."""
    return rounded_ratio(
        f"unix_micros({end}) - unix_micros({start})", str(MICROS_PER_DAY), 12, 1
    )


def format_utc_iso(timestamp: str) -> Column:
    """Format a timestamp column as YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00, omitting fractional seconds if zero."""
    seconds = f"pmod(unix_seconds({timestamp}), {SECONDS_PER_DAY})"
    micros = f"pmod(unix_micros({timestamp}), {MICROS_PER_SECOND})"
    format_args = f"{seconds} div {SECONDS_PER_HOUR}, {seconds} div 60 % 60, {seconds} % 60, {micros}"
    time_of_day = F.expr(
        f"replace(format_string('T%02d:%02d:%02d.%06d+00:00', {format_args}), '.000000', '')"
    )
    return F.concat(utc_day(timestamp).cast("string"), time_of_day)
