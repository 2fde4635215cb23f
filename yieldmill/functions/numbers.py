"""Arithmetic helpers that return null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, try_divide, when

# Returns that match to this many decimal places are ranked as ties.
RANKING_DECIMALS = 10


def is_finite(number: Column) -> Column:
    """Check that a number is not null, NaN or infinite. Spark sorts NaN above infinity."""
    return (number > float("-inf")) & (number < float("inf"))


def simple_return(start: Column, end: Column) -> Column:
    """Compute the simple return from `start` to `end`, or null if `start` is zero."""
    return try_divide(end.cast("double"), start.cast("double")) - 1


def clip(number: Column, limit: float) -> Column:
    """Clip a number to the range `[-limit, limit]`, preserving nulls."""
    return when(number > limit, limit).when(number < -limit, -limit).otherwise(number)


def round_for_ranking(number: Column) -> Column:
    """Round a number so that floating-point noise does not break ties."""
    return F.round(number, RANKING_DECIMALS)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform 64-bit integer division. Unlike `floor(a / b)`, it stays exact beyond 2**53."""
    return call_function("div", dividend.cast("bigint"), lit(divisor).cast("bigint"))
