"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# The daily jobs start at this UTC hour, so it is the arrival cutoff for the previous day's rows.
RUN_HOUR = 6


def as_utc(instant: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return instant.astimezone(UTC) if instant.tzinfo else instant.replace(tzinfo=UTC)


def instant_literal(instant: datetime) -> Column:
    """Return a timestamp literal that is independent of the system time zone."""
    return F.lit(as_utc(instant))


def insert_stamps(run_time: datetime) -> dict[str, Column]:
    """Return the audit timestamp columns for inserted rows, for use with ``withColumns``."""
    return {
        "created_at": instant_literal(run_time),
        "last_modified_at": instant_literal(run_time),
    }


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def hour_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_micros(
        _floor_divide(F.unix_micros(instant), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return _day_of(F.unix_micros(instant))


def first_midnight(instant: Column | str) -> Column:
    """Return the first UTC date that starts at or after the timestamp."""
    return _day_of(F.unix_micros(instant) + (MICROS_PER_DAY - 1))


def days_late(report_day: Column | str, arrived_at: Column | str) -> Column:
    """Count the daily runs a row missed: 0 if it arrived on time, null if ``report_day`` is null."""
    cutoff_micros = (
        F.unix_date(report_day) + 1
    ) * MICROS_PER_DAY + RUN_HOUR * MICROS_PER_HOUR
    delay_micros = F.unix_micros(arrived_at) - cutoff_micros
    return F.when(delay_micros < 0, 0).otherwise(
        _floor_divide(delay_micros, MICROS_PER_DAY) + 1
    )


def _day_of(micros: Column) -> Column:
    return F.date_from_unix_date(_floor_divide(micros, MICROS_PER_DAY).cast("int"))


def _floor_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))
