"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    lit,
    nullifzero,
    pmod,
    timestamp_micros,
    unix_micros,
)

from arenamart.functions.values import as_column, coalesce_zero, integer_divide

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_PACKED_VALUE_OFFSET = Decimal(10**19)
_PACKED_VALUE_RANGE = Decimal(2 * 10**19)
_NULL_TIME_SENTINEL = -4 * 10**18


def utc(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO 8601 string to UTC. Naive datetimes are assumed to be in UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def epoch_micros(moment: datetime) -> int:
    return (utc(moment) - EPOCH) // timedelta(microseconds=1)


def period_number(time: Column | str, period_micros: int) -> Column:
    """Return the number of periods between the epoch and `time`, rounded down."""
    micros = unix_micros(time)
    return integer_divide(micros - pmod(micros, period_micros), period_micros)


def floor_time(time: Column | str, period_micros: int) -> Column:
    return timestamp_micros(period_number(time, period_micros) * period_micros)


def shift_time(time: Column | str, offset_micros: Column | int) -> Column:
    return timestamp_micros(unix_micros(time) + offset_micros)


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(period_number(time, DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, truncated toward zero. The result is negative if `end` precedes `start`."""
    return integer_divide(unix_micros(end) - unix_micros(start), SECOND)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional minutes, truncated to whole seconds."""
    return seconds_between(start, end) / 60


def pack_time_value(time: Column | str, value: Column | str) -> Column:
    """Pack a timestamp and an integer into one decimal that sorts like `struct(time, value)`, nulls first.

    `unpack_value(min(pack_time_value(...)))` returns the earliest value, and `max` the latest. A struct would give
    the same result, but it forces a sort-based aggregation, whereas a decimal allows hash aggregation.
    """
    micros = coalesce(unix_micros(time), lit(_NULL_TIME_SENTINEL))
    return micros * lit(_PACKED_VALUE_RANGE) + coalesce_zero(
        as_column(value) + lit(_PACKED_VALUE_OFFSET)
    )


def unpack_value(packed: Column | str) -> Column:
    """Extract the value from the result of `pack_time_value`."""
    return (
        nullifzero(pmod(packed, lit(_PACKED_VALUE_RANGE))) - lit(_PACKED_VALUE_OFFSET)
    ).cast("long")
