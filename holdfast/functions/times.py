"""Arithmetic on ``timestamp_ntz`` values. A day is 24 hours, regardless of session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1)


def instant(moment: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")


def day_interval(days: int | Column) -> Column:
    """Build an interval of the given number of days."""
    return F.make_dt_interval(F.lit(days))


def whole_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from start to end, rather than calendar days."""
    return F.extract(F.lit("DAY"), end - start).cast("bigint")


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the fractional number of days from start to end."""
    return (end - start).cast("decimal(18,6)").cast("double") / SECONDS_PER_DAY


def period_number(moment: Column, duration: timedelta) -> Column:
    """Return the index, from the epoch, of the fixed-length period containing the timestamp."""
    seconds = (moment - instant(EPOCH)).cast("decimal(18,6)")
    return F.floor(F.floor(seconds).cast("bigint") / duration.total_seconds())
