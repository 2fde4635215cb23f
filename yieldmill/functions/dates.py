"""Calendar arithmetic on timestamps without a time zone.

Several built-in functions (`add_months`, `date_trunc`, `unix_millis`) drop the time of day or depend on
the session time zone. These helpers avoid both problems.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    make_dt_interval,
    make_ym_interval,
    month,
    trunc,
    when,
    year,
)

EPOCH = datetime(1970, 1, 1)
MICROSECOND = "INTERVAL '0.000001' SECOND"


def moment(value: datetime) -> Column:
    """Create a `timestamp_ntz` literal. A plain `lit(datetime)` would use the session time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def add_months(timestamp: Column, months: int | Column) -> Column:
    """Add calendar months, preserving the time of day and clamping the day to the end of the target month."""
    return timestamp + make_ym_interval(lit(0), lit(months))


def add_days(timestamp: Column, days: int | Column) -> Column:
    """Add whole days, preserving the time of day."""
    return timestamp + make_dt_interval(lit(days))


def clamp_to_min(timestamp: Column, lower_bound: Column) -> Column:
    """Clamp a timestamp to a lower bound. A null bound is ignored, and a null timestamp stays null."""
    return when(lower_bound > timestamp, lower_bound).otherwise(timestamp)


def to_calendar_date(timestamp: Column) -> Column:
    """Cast a timestamp to a date."""
    return timestamp.cast("date")


def first_day(timestamp: Column, grain: str) -> Column:
    """Truncate a timestamp to the first day of its 'week' (Monday), 'month', 'quarter' or 'year'."""
    return trunc(to_calendar_date(timestamp), grain)


def previous_microsecond(timestamp: Column) -> Column:
    """Subtract one microsecond from a timestamp. A date is treated as the start of that day."""
    return timestamp.cast("timestamp_ntz") - expr(MICROSECOND)


def month_index(date: Column) -> Column:
    """Return a sequential month index, so that consecutive calendar months differ by one."""
    return year(date) * 12 + month(date)


def epoch_millis(timestamp: Column) -> Column:
    """Return the milliseconds since 1970-01-01 00:00, rounded towards negative infinity."""
    seconds = (timestamp - moment(EPOCH)).cast("decimal(18,6)")
    return floor(seconds * 1000).cast("bigint")
