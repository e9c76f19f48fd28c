"""UTC date and time helpers that use epoch arithmetic, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
HOURS_PER_DAY = 24


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time(), UTC)


def epoch_period(ts_col: str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``ts_col``."""
    return F.expr(f"floor(unix_seconds({ts_col}) / {period_seconds})")


def epoch_hour(ts_col: str) -> Column:
    """Return whole hours since the Unix epoch, so consecutive hours differ by one."""
    return epoch_period(ts_col, SECONDS_PER_HOUR)


def utc_hour(ts_col: str) -> Column:
    """Truncate ``ts_col`` to the start of its UTC hour."""
    seconds = f"unix_seconds({ts_col})"
    return F.expr(f"timestamp_seconds({seconds} - pmod({seconds}, {SECONDS_PER_HOUR}))")


def hour_of_day(ts_col: str) -> Column:
    """Extract the UTC hour (0-23) from ``ts_col``."""
    return F.expr(
        f"int(pmod(unix_seconds({ts_col}), {SECONDS_PER_DAY}) div {SECONDS_PER_HOUR})"
    )


def utc_day(ts_col: str) -> Column:
    """Extract the UTC date from ``ts_col``."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({ts_col}) / {SECONDS_PER_DAY})))"
    )


def day_start_seconds(date_col: str) -> Column:
    """Return midnight UTC at the start of ``date_col``, in epoch seconds."""
    return F.expr(f"unix_date({date_col}) * {SECONDS_PER_DAY}L")
