"""Time constants and period helpers. All dates and naive datetimes in the library are UTC."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

BUCKET_INTERVAL = timedelta(minutes=15)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

# Delay between the end of a day and the delivery of its daily reports.
REPORT_DELAY = timedelta(hours=11)

# Library functions never read the wall clock, so that runs are reproducible. They default to
# this timestamp; the CLI passes in the current time.
DEFAULT_CLOCK = datetime(2024, 1, 21, 14, 7)
DEFAULT_RUN_DATE = DEFAULT_CLOCK.date()
DEFAULT_CAMPAIGN_DATE = date(2024, 1, 5)


@dataclass(frozen=True)
class Period:
    """Half-open time interval ``[start, end)``."""

    start: datetime
    end: datetime


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime.combine(day, time.min)


def current_bucket_start(clock: datetime) -> datetime:
    """Return the start of the 15-minute bucket that contains ``clock``."""
    return clock - (clock - datetime.min) % BUCKET_INTERVAL


def period_from_dates(first_day: date, last_day: date) -> Period:
    """Return the period from ``first_day`` through ``last_day``, inclusive."""
    return Period(start_of_day(first_day), start_of_day(last_day) + DAY)


def trailing_days_period(run_date: date, days: int = 1) -> Period:
    """Return the last ``days`` full days before ``run_date`` (by default, the previous day)."""
    return period_from_dates(run_date - days * DAY, run_date - DAY)


def alert_lookback_period(clock: datetime) -> Period:
    """Return the period covering all closed 15-minute buckets since the previous day began."""
    return Period(start_of_day(clock.date()) - DAY, current_bucket_start(clock))
