"""Epoch-based timestamp arithmetic that is independent of the session time zone."""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

# The last second of 2099. Larger values indicate millisecond or nanosecond timestamps.
LAST_EPOCH_SECOND = 4_102_444_799

# IANA names that Spark resolves although the JVM does not list them.
_FIXED_OFFSET_ZONES = {"EST", "HST", "MST"}


def period_number(instant: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned period of length ``seconds`` containing ``instant``."""
    return F.floor(F.unix_seconds(instant) / seconds)


def period_start(period_index: Column, seconds: int) -> Column:
    """Return the start timestamp of the given period."""
    return F.timestamp_seconds(period_index * seconds)


def floor_time(instant: Column | str, seconds: int) -> Column:
    """Round ``instant`` down to a multiple of ``seconds``."""
    return period_start(period_number(instant, seconds), seconds)


def utc_date(instant: Column | str) -> Column:
    """Return the calendar date of ``instant`` in UTC."""
    return F.date_from_unix_date(period_number(instant, SECONDS_PER_DAY).cast("int"))


def epoch_day_range(start_seconds: float, end_seconds: float) -> range:
    """Return the inclusive range of epoch days spanned by two timestamps in epoch seconds."""
    return range(
        int(start_seconds // SECONDS_PER_DAY), int(end_seconds // SECONDS_PER_DAY) + 1
    )


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds`` to ``instant``."""
    return F.timestamp_micros(F.unix_micros(instant) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def is_epoch_seconds(value: Column) -> Column:
    """Check whether ``value``, read as epoch seconds, falls within the years 1970 to 2099."""
    return value.between(0, LAST_EPOCH_SECOND)


def is_known_zone(column: str) -> Column:
    """Check for an exact IANA zone name, rejecting offsets and abbreviations such as PST."""
    names = ", ".join(f"'{name}'" for name in _zone_names())
    return F.expr(f"{column} IN ({names})")


def exchange_shifted(instant: Column, zone: Column) -> Column:
    """Reinterpret the UTC wall-clock time of ``instant`` as local time in a valid ``zone``.

    Noon becomes 17:00 for a zone five hours behind UTC. DST transitions use the previous offset.
    """
    return F.to_utc_timestamp(instant, zone)


def to_local_time(instant: Column | str, zone: Column) -> Column:
    """Convert ``instant`` to wall-clock time in ``zone``, represented as a UTC timestamp."""
    return F.from_utc_timestamp(instant, zone)


def micros_of_day(local_time: Column | str) -> Column:
    """Return the microseconds since midnight for a ``to_local_time`` result."""
    return F.pmod(F.unix_micros(local_time), F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND))


def hours_to_micros(hour: Column) -> Column:
    """Convert a whole ``hour`` to microseconds since midnight."""
    return hour.cast("long") * (SECONDS_PER_HOUR * MICROS_PER_SECOND)


def within_hours(
    local_time: Column | str, start_hour: Column, end_hour: Column
) -> Column:
    """Check whether ``local_time`` is between ``start_hour``:00:00 and ``end_hour``:00:00.

    Expects a ``to_local_time`` result. Both bounds are inclusive, have microsecond precision and
    apply on every day of the week. Nothing matches if the start is after the end.
    """
    return micros_of_day(local_time).between(
        hours_to_micros(start_hour), hours_to_micros(end_hour)
    )


@cache
def _zone_names() -> list[str]:
    """List the IANA names in the JVM time zone database, which Spark uses for conversions."""
    jvm = SparkSession.active()._jvm
    names = jvm.java.lang.String.join(
        ",", jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    return sorted(
        {name for name in names if not name.startswith("SystemV/")}
        | _FIXED_OFFSET_ZONES
    )
