"""Helpers for timezone-naive UTC timestamps, all independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_8601_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?\z"
)
EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def parse_utc(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def to_iso_string(moment: datetime | None) -> str | None:
    return None if moment is None else as_utc(moment).isoformat()


def from_iso_string(text: str | None) -> datetime | None:
    return None if text is None else parse_utc(text)


def instant(moment: datetime | None) -> Column:
    """Build a `timestamp_ntz` literal. `lit` would shift a naive datetime by the system time zone."""
    return F.lit(to_iso_string(moment)).cast("timestamp_ntz")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta.resolution


def parse_timestamp(column: str) -> Column:
    """Parse `YYYY-MM-DDThh:mm:ss[.fraction][Z|+hh:mm|-hh:mm]` to UTC; anything else becomes null.

    Spark's cast alone is too lenient: it accepts a bare year and ignores the UTC offset.
    """
    text = F.col(column)
    local_time = text.try_cast("timestamp_ntz")
    has_offset = F.substring(text, -6, 1).isin("+", "-")
    utc_time = F.convert_timezone(F.substring(text, -6, 6), F.lit("UTC"), local_time)
    return F.when(
        text.rlike(ISO_8601_PATTERN), F.when(has_offset, utc_time).otherwise(local_time)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(column: str) -> Column:
    return F.call_function(
        "div", F.col(column) - instant(EPOCH), F.lit(timedelta.resolution)
    )


def from_epoch_micros(micros: Column) -> Column:
    return instant(EPOCH) + F.lit(timedelta.resolution) * micros


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round the integer `value` down to the nearest multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def truncate_timestamp(column: str, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its time bucket of length `interval`."""
    return from_epoch_micros(
        floor_to_multiple(epoch_micros(column), to_micros(interval))
    )


def current_utc_timestamp() -> Column:
    """Return the current UTC timestamp, which is constant within a query or streaming micro-batch."""
    return from_epoch_micros(F.unix_micros(F.current_timestamp()))


def date_of(column: str) -> Column:
    return F.col(column).cast("date")


def week_of(column: str) -> Column:
    """Return the start date (Monday) of a timestamp's week."""
    return F.trunc(date_of(column), "week")


def month_of(column: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(date_of(column), "month")
