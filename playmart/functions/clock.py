"""Timestamp and calendar helpers that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# Epoch milliseconds for the start of year 1 and the end of year 9999, inclusive.
_MIN_EPOCH_MS = -62_135_596_800_000
_MAX_EPOCH_MS = 253_402_300_799_999


def valid_millis(epoch_ms: Column) -> Column:
    """Return `epoch_ms`, or null if it falls outside the years 1 to 9999."""
    return F.when(epoch_ms.between(_MIN_EPOCH_MS, _MAX_EPOCH_MS), epoch_ms)


def to_local_timestamp(epoch_ms: Column, zone: str = "UTC") -> Column:
    """Convert epoch milliseconds to local time in `zone`, or null outside the years 1 to 9999."""
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    utc_ts = F.timestamp_add("MILLISECOND", valid_millis(epoch_ms), epoch)
    if zone == "UTC":
        return utc_ts
    local_ts = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ts)
    return F.when(F.year(local_ts).between(1, 9999), local_ts)


def to_epoch_millis(dt: datetime) -> int:
    """Convert a datetime to epoch milliseconds, treating naive datetimes as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return round(aware_dt.timestamp() * 1000)


def periods_since_epoch(epoch_ms: Column, period_ms: int) -> Column:
    """Return the number of whole periods between the epoch and `epoch_ms`."""
    return F.floor(epoch_ms / period_ms)


def hours_since_epoch(timestamp: Column) -> Column:
    """Return the number of whole hours between the epoch and a local timestamp."""
    return F.unix_date(F.to_date(timestamp)).cast("bigint") * 24 + F.hour(timestamp)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which uses the session time zone."""
    return F.timestamp_add(
        "HOUR", F.hour(timestamp), F.to_date(timestamp).cast("timestamp_ntz")
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.date_sub(F.to_date(timestamp), F.weekday(timestamp))


def weekday_from_sunday(timestamp: Column) -> Column:
    """Return the day of the week from Sunday (0) to Saturday (6), as in the bulk load."""
    return F.dayofweek(timestamp) - 1


def weekday_from_monday(timestamp: Column) -> Column:
    """Return the day of the week from Monday (0) to Sunday (6), as in the plays-only load."""
    return F.weekday(timestamp)


def calendar_fields(timestamp: Column, monday_first: bool = False) -> dict[str, Column]:
    """Return the time dimension columns. `week` is the ISO week; `year` is the calendar year."""
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(timestamp),
        "week": F.weekofyear(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
        "weekday": (
            weekday_from_monday(timestamp)
            if monday_first
            else weekday_from_sunday(timestamp)
        ),
    }
