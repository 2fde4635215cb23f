"""Run the main job for multiple periods at once. All periods share the same two scans of the value history."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, try_divide, when

from yieldmill.functions.dates import to_calendar_date, first_day, previous_microsecond
from yieldmill.history.series import CODE_KEY
from yieldmill.returns.period import LookBack, compute_code_returns, join_to_funds
from yieldmill.sources.tables import FundTables

DEFAULT_HORIZON_MONTHS = (1, 3, 6, 12, 24, 36)
DAYS_PER_YEAR = 365


def compute_trailing_returns(
    tables: FundTables, months: Sequence[int] = DEFAULT_HORIZON_MONTHS
) -> DataFrame:
    """Compute each fund's cumulative return for every horizon in `months`."""
    if not months:
        raise ValueError("at least one look-back period is needed")
    period_starts = {n: LookBack(n).start() for n in months}
    return _compute_period_returns(
        tables, period_starts, "months", "period_start", "period_end", "clamped", "ret"
    )


def compute_to_date_returns(tables: FundTables) -> DataFrame:
    """Compute each fund's month-to-date, quarter-to-date, year-to-date and since-inception returns.

    The first three start just before the calendar period, so the previous period's last value is the baseline.
    Inception is the establishment date, or the first valuation date if null. `annual_ret` requires at least a year.
    """
    period_starts = {
        grain: previous_microsecond(first_day(col("period_end"), grain))
        for grain in ("month", "quarter", "year")
    }
    period_starts["inception"] = coalesce("establishment_date", "first_value_date")
    days = datediff(
        to_calendar_date(col("period_end")), to_calendar_date(col("period_start"))
    )
    annualized_return = F.pow(1 + col("ret"), try_divide(lit(DAYS_PER_YEAR), days)) - 1
    returns = _compute_period_returns(
        tables, period_starts, "span", "period_start", "period_end", "ret"
    )
    return returns.withColumn(
        "annual_ret",
        when((days >= DAYS_PER_YEAR) & (col("ret") > -1), annualized_return),
    )


def trailing_returns(
    spark: SparkSession, data_dir: str, months: Sequence[int] = DEFAULT_HORIZON_MONTHS
) -> DataFrame:
    """Report every eligible fund's trailing returns. The default horizons range from one month to three years."""
    return compute_trailing_returns(FundTables.from_folder(spark, data_dir), months)


def to_date_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every eligible fund's to-date and since-inception returns, annualized for periods of a year or more."""
    return compute_to_date_returns(FundTables.from_folder(spark, data_dir))


def _compute_period_returns(
    tables: FundTables,
    period_starts: Mapping[str | int, Column],
    label_col: str,
    *output_cols: str
) -> DataFrame:
    per_code = compute_code_returns(tables, period_starts).select(
        *CODE_KEY, col("period").alias(label_col), *output_cols
    )
    return join_to_funds(tables, per_code, n_periods=len(period_starts))
