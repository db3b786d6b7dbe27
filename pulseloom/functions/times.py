"""Event-time parsing and UTC date arithmetic, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime.fromtimestamp(0, UTC)

# These patterns only validate the format. Spark's cast then rejects invalid dates, times and
# offsets; on its own it would also accept padded strings, year-only values and zone names.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a full ISO 8601 timestamp with a zone offset. Return null for any other input."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}T{_TIME_PATTERN}{_ZONE_PATTERN}\z"),
        text.try_cast("timestamp"),
    )


def event_time(text: Column) -> Column:
    """Parse like `parse_iso_timestamp`, but allow a space for `T`, no zone (UTC) or a date only."""
    normalized = (
        when(
            text.rlike(rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}{_ZONE_PATTERN}\z"), text
        )
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}\z"),
            concat(text, lit("Z")),
        )
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


def timestamp_range_prefilter(
    text: Column, start_micros: int | None, end_micros: int | None
) -> Column:
    """Build a coarse filter on timestamp strings for a range given in epoch microseconds.

    It only compares strings, which allows predicate pushdown. Each string starts with its local
    date, which is less than a day from UTC. A bound of None leaves that side unbounded.
    """
    predicate = lit(True)
    if start_micros is not None:
        predicate &= text >= _format_epoch_day(start_micros // to_micros(DAY) - 1)
    if end_micros is not None:
        # A tilde sorts after anything that can follow the date.
        predicate &= text < f"{_format_epoch_day(end_micros // to_micros(DAY) + 1)}~"
    return predicate


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds, Spark's internal timestamp unit."""
    return duration // MICROSECOND


def epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to epoch microseconds, treating naive datetimes as UTC."""
    return to_micros(timestamp.replace(tzinfo=timestamp.tzinfo or UTC) - _EPOCH)


def utc_midnight(day: date) -> datetime:
    """Return the start of `day` in UTC."""
    return datetime.combine(day, time(), UTC)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def timestamp_literal(microseconds: int | None) -> Column:
    """Create a timestamp literal from epoch microseconds, or a null timestamp for None."""
    return timestamp_micros(lit(microseconds).cast("bigint"))


def floor_div(value: Column, divisor: int) -> Column:
    """Apply exact integer floor division, so timestamps before 1970 also round down."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def period_index(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the period containing `timestamp`, counted from the epoch."""
    return floor_div(unix_micros(timestamp), to_micros(duration))


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period at `index`; the inverse of `period_index`."""
    return timestamp_micros(index * to_micros(duration))


def truncate_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Truncate `timestamp` to the start of its period."""
    return period_start(period_index(timestamp, duration), duration)


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Add a fixed duration to `timestamp`, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def micros_to_seconds(microseconds: Column) -> Column:
    return microseconds / to_micros(SECOND)


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour_of_day(timestamp: Column | str) -> Column:
    return pmod(period_index(timestamp, HOUR), lit(24)).cast("int")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format as `YYYY-MM-DD hh:mm:ss` in UTC, with fractional seconds only if nonzero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + lit(MICROSECOND) * unix_micros(timestamp)).cast("string")


def _format_epoch_day(epoch_day: int) -> str:
    ordinal = min(max(_EPOCH.toordinal() + epoch_day, 1), date.max.toordinal())
    return date.fromordinal(ordinal).isoformat()
