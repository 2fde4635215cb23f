"""Audit trail for published returns: source record dates and staleness."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from yieldmill.functions.dates import to_calendar_date
from yieldmill.history.series import CODE_KEY
from yieldmill.history.trading_days import TradingCalendar
from yieldmill.returns.period import (
    ONE_MONTH,
    LookBack,
    join_to_funds,
    compute_look_back_returns,
)
from yieldmill.sources.tables import FundTables, read_table


def trace_returns(
    tables: FundTables,
    calendar: TradingCalendar,
    run_day: date,
    look_back: LookBack = ONE_MONTH,
) -> DataFrame:
    """Report the value and factor dates used for each return, and its staleness in trading days as of `run_day`."""
    returns = calendar.locate(
        compute_look_back_returns(tables, look_back),
        to_calendar_date(col("period_end")),
        "end_day",
    )
    stale_days = greatest(
        calendar.count_through(run_day) - col("end_day.n_open"), lit(0)
    )
    audit_trail = returns.select(
        *CODE_KEY,
        col("at_start.end_date").alias("start_value_date"),
        col("at_end.end_date").alias("end_value_date"),
        col("at_start.factor_date").alias("start_factor_date"),
        col("at_end.factor_date").alias("end_factor_date"),
        stale_days.cast("int").alias("stale_days"),
    )
    return join_to_funds(tables, audit_trail)


def period_return_trace(
    spark: SparkSession, data_dir: str, run_day: date = date(2024, 5, 31)
) -> DataFrame:
    """Load the tables in `data_dir` and report each return's value and factor dates and staleness in trading days."""
    calendar = TradingCalendar(read_table(spark, data_dir, "trading_calendar"))
    return trace_returns(FundTables.from_folder(spark, data_dir), calendar, run_day)
