"""Reporting cadence and data freshness per code. A code that stops reporting keeps publishing a stale return."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, median, when

from yieldmill.history.series import CODE_KEY, code_date_window
from yieldmill.history.trading_days import TradingCalendar, get_last_daily_values
from yieldmill.sources.tables import read_tables

# Maximum median gap, in trading days, for each cadence. Longer gaps are classified as 'rare'.
CADENCE_THRESHOLDS = {"daily": 2, "weekly": 7, "monthly": 25}

# A code is overdue once the time since its last valuation exceeds this multiple of its median gap.
OVERDUE_GAP_MULTIPLIER = 3


def classify_cadences(
    net_value: DataFrame, calendar: TradingCalendar, run_day: date
) -> DataFrame:
    """Classify each code valued by `run_day` from its median gap and its staleness, both in trading days.

    A code with a single valuation day has no gap, so its `cadence` and `overdue` are null.
    """
    daily_values = get_last_daily_values(net_value).filter(col("value_day") <= run_day)
    day_index = col("place.n_open")
    gap = day_index - lag(day_index).over(code_date_window())
    per_code = (
        calendar.locate(daily_values, col("value_day"), "place")
        .withColumn("gap", gap)
        .groupBy(*CODE_KEY)
        .agg(
            F.max("value_day").alias("last_day"),
            median("gap").alias("usual_gap"),
            F.max(day_index).alias("n_open"),
        )
    )
    median_gap = col("usual_gap")
    stale_days = (calendar.count_through(run_day) - col("n_open")).cast("int")
    cadence_cases = (
        when(median_gap <= max_gap, name)
        for name, max_gap in CADENCE_THRESHOLDS.items()
    )
    return per_code.withColumn("silent_days", stale_days).select(
        *CODE_KEY,
        coalesce(*cadence_cases, when(median_gap.isNotNull(), "rare")).alias("cadence"),
        "usual_gap",
        "last_day",
        "silent_days",
        (col("silent_days") > OVERDUE_GAP_MULTIPLIER * median_gap).alias("overdue"),
    )


def reporting_cadence(
    spark: SparkSession, data_dir: str, run_day: date = date(2024, 5, 31)
) -> DataFrame:
    """Report each code's cadence (daily, weekly, monthly or rare) and whether its next value is overdue."""
    net_value, trading_calendar = read_tables(
        spark, data_dir, "net_value", "trading_calendar"
    )
    return classify_cadences(net_value, TradingCalendar(trading_calendar), run_day)
