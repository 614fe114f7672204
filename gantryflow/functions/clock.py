"""Time arithmetic on epoch seconds, which keeps results independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
UTC = "UTC"

# Time to live of a stored result, in seconds since its last update.
RESULT_TTL = DAY


def slot(value: Column | str, width: int) -> Column:
    """Return an integer's bucket index, using floor division by ``width``."""
    value = col(value) if isinstance(value, str) else value
    return call_function("div", value - pmod(value, lit(width)), lit(width))


def slot_start(value: Column | str, width: int) -> Column:
    """Round an integer down to a multiple of ``width``."""
    return slot(value, width) * width


def arrival_second() -> Column:
    """Return ``arrived_at`` rounded down to epoch seconds."""
    return unix_seconds("arrived_at")


def _to_local_seconds(seconds: Column | str, zone: str) -> Column | str:
    if zone == UTC:
        return seconds
    return unix_seconds(from_utc_timestamp(timestamp_seconds(seconds), zone))


def to_local_date(seconds: Column | str, zone: str = UTC) -> Column:
    """Convert epoch seconds to a date in ``zone``."""
    return date_from_unix_date(slot(_to_local_seconds(seconds, zone), DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    """Return the start of a UTC day in epoch seconds."""
    return unix_date(day).cast("long") * DAY


def hour_of_day(seconds: Column | str) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return pmod(slot(seconds, HOUR), lit(24)).cast("int")


def is_weekend(seconds: Column | str) -> Column:
    """Check whether an epoch timestamp falls on a Saturday or Sunday in UTC."""
    return weekday(to_local_date(seconds)) >= 5


def _format_time(
    seconds: Column | str, zone: str, units: Sequence[tuple[int, int]]
) -> Column:
    """Format epoch seconds as the local date followed by a two-digit field per unit.

    Each unit is a ``(length in seconds, modulus)`` pair, such as ``(HOUR, 24)``.
    """
    local = _to_local_seconds(seconds, zone)
    fields = (
        lpad(pmod(slot(local, unit), lit(modulus)).cast("string"), 2, "0")
        for unit, modulus in units
    )
    return concat_ws(":", to_local_date(local).cast("string"), *fields)


def format_second(seconds: Column | str, zone: str = UTC) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd:HH:mm:ss``."""
    return _format_time(seconds, zone, [(HOUR, 24), (MINUTE, 60), (1, 60)])


def format_minute(seconds: Column | str, zone: str = UTC) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd:HH:mm``."""
    return _format_time(seconds, zone, [(HOUR, 24), (MINUTE, 60)])


def expiration_time(updated_at: Column | str) -> Column:
    """Return the expiration timestamp: ``updated_at`` plus ``RESULT_TTL``."""
    return timestamp_micros(unix_micros(updated_at) + RESULT_TTL * MICROS_PER_SECOND)


def is_expired(now: Column) -> Column:
    """Check whether ``expires_at`` is at or before ``now``."""
    return col("expires_at") <= now
