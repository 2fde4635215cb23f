"""Detection of valuation gaps, during which a backward as-of lookup returns a stale value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, datediff, lead

from yieldmill.history.series import CODE_KEY, code_date_window
from yieldmill.history.trading_days import TradingCalendar, get_last_daily_values
from yieldmill.sources.tables import read_tables


def find_valuation_gaps(
    net_value: DataFrame, calendar: TradingCalendar, min_days: int = 5
) -> DataFrame:
    """Find consecutive valuation days of a code with at least `min_days` trading days strictly between them."""
    daily_values = get_last_daily_values(net_value).withColumnRenamed(
        "value_day", "from_day"
    )
    intervals = daily_values.withColumn(
        "to_day", lead("from_day").over(code_date_window())
    )
    candidates = intervals.filter(datediff("to_day", "from_day") > min_days)
    indexed = calendar.locate(
        calendar.locate(candidates, col("from_day"), "first"),
        date_sub("to_day", 1),
        "last",
    )
    n_missed = (col("last.n_open") - col("first.n_open")).cast("int")
    return indexed.filter(n_missed >= min_days).select(
        *CODE_KEY,
        "from_day",
        "to_day",
        col("first.next_open").alias("first_missed"),
        n_missed.alias("missed_days")
    )


def valuation_gaps(spark: SparkSession, data_dir: str, min_days: int = 5) -> DataFrame:
    """Report gaps of at least `min_days` trading days in which a code has no valuation."""
    net_value, trading_calendar = read_tables(
        spark, data_dir, "net_value", "trading_calendar"
    )
    return find_valuation_gaps(net_value, TradingCalendar(trading_calendar), min_days)
