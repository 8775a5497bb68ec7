"""Scheduling helpers for the daily jobs."""

from datetime import UTC, date, datetime, time, timedelta

from bidloom.functions.times import RUN_HOUR, as_utc

RETRY_DELAY = timedelta(minutes=5)


def scheduled_run(day: date) -> datetime:
    """Return the scheduled UTC run time for the given day."""
    return datetime.combine(day, time(RUN_HOUR), UTC)


def days_between(first_day: date, last_day: date) -> list[date]:
    """Return every date from ``first_day`` to ``last_day``, inclusive."""
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def daily_run_times(start: datetime, end: datetime) -> list[datetime]:
    """Return the scheduled run times between ``start`` and ``end``, inclusive."""
    start, end = as_utc(start), as_utc(end)
    return [
        run
        for run in map(scheduled_run, days_between(start.date(), end.date()))
        if start <= run <= end
    ]


# Default dates for the built-in queries. Jobs do not use these defaults.
REPORT_DAY = date(2025, 4, 7)
RUN_TIME = scheduled_run(date(2025, 4, 8))
