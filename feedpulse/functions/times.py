"""Arithmetic on ``timestamp_ntz`` columns, independent of the session and system time zones."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedpulse.clock import BUCKET_INTERVAL, DAY, REPORT_DELAY

_EPOCH = datetime(1970, 1, 1)
_SECOND = timedelta(seconds=1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def moment(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would apply the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def to_event_date(time: Column | str = "time") -> Column:
    """Return the calendar date of ``time``, aliased as ``date``."""
    return _to_column(time).cast("date").alias("date")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return _decimal_seconds_between(start, end).cast("double")


def epoch_seconds(time: Column | str) -> Column:
    """Convert ``time`` to whole seconds since the Unix epoch, rounding down."""
    time = _to_column(time)
    # unix_timestamp is fast but truncates toward zero, which rounds pre-1970 timestamps up.
    pre_epoch_seconds = (time - moment(datetime.min)).cast("long") - (
        _EPOCH - datetime.min
    ) // _SECOND
    return F.when(time >= moment(_EPOCH), F.unix_timestamp(time)).otherwise(
        pre_epoch_seconds
    )


def to_slot_index(time: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned slot of size ``width`` that contains ``time``."""
    return F.floor(epoch_seconds(time) / (width // _SECOND))


def slot_start(slot_index: Column | str, width: timedelta) -> Column:
    """Return the start timestamp of the slot at ``slot_index``."""
    return from_epoch_micros(_to_column(slot_index) * (width // timedelta.resolution))


def to_epoch_micros(time: Column | str) -> Column:
    """Convert ``time`` to microseconds since the Unix epoch."""
    return F.unix_micros(to_instant(time))


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to ``timestamp_ntz``."""
    return moment(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * _to_column(micros)


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark time windows and watermarks."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def to_bucket_start(time: Column | str = "time") -> Column:
    """Floor ``time`` to its 15-minute bucket, aliased as ``ts``. Drops rows with a null time."""
    return F.window(time, format_duration(BUCKET_INTERVAL)).start.alias("ts")


def to_local_date(time: Column | str, time_zone: str) -> Column:
    """Convert the UTC timestamp ``time`` to the local date in ``time_zone``."""
    local_time = F.from_utc_timestamp(
        F.timestamp_seconds(epoch_seconds(time)), time_zone
    )
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(local_time) / (DAY // _SECOND)).cast("int")
    )


def is_loaded_before_report() -> Column:
    """Return whether a log row was loaded before the report cutoff for its event date."""
    day_end_seconds = (to_slot_index("time", DAY) + 1) * (DAY // _SECOND)
    return epoch_seconds("loaded_at") < day_end_seconds + REPORT_DELAY // _SECOND


def to_instant(time: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to ``timestamp``, the type that watermarks require."""
    return F.timestamp_seconds(_decimal_seconds_between(moment(_EPOCH), time))


def from_instant(instant: Column | str) -> Column:
    """Convert a ``timestamp`` to ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(F.unix_micros(instant))


def _decimal_seconds_between(start: Column | str, end: Column | str) -> Column:
    return (_to_column(end) - _to_column(start)).cast("decimal(18, 6)")
