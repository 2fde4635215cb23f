"""Detection of stale feeds that keep delivering the same value, which makes returns appear to be zero."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lag, last, lead, row_number, struct, when

from yieldmill.history.series import CODE_KEY, code_date_window
from yieldmill.history.trading_days import get_last_daily_values
from yieldmill.plans.lanes import cumulative_frame
from yieldmill.sources.tables import read_table


def find_unchanged_runs(net_value: DataFrame, min_days: int = 10) -> DataFrame:
    """Find runs of at least `min_days` consecutive valuation days on which a code closed at the same value.

    A run is `ongoing` if it includes the code's latest value.
    """
    window = code_date_window()
    window_columns = {
        "day_no": row_number().over(window).cast("bigint"),
        "opens": ~col("unit_nv").eqNullSafe(lag("unit_nv").over(window)),
        "next_nv": lead("unit_nv").over(window),
    }
    run_start = last(
        when(col("opens"), struct("value_day", "day_no")), ignorenulls=True
    ).over(cumulative_frame(window))
    daily_values = (
        get_last_daily_values(net_value)
        .withColumns(window_columns)
        .withColumn("opening", run_start)
    )
    runs = daily_values.filter("next_nv IS DISTINCT FROM unit_nv").selectExpr(
        *CODE_KEY,
        "opening.value_day AS from_day",
        "value_day AS to_day",
        "day_no - opening.day_no + 1 AS n_days",
        "unit_nv",
        "next_nv IS NULL AS ongoing",
    )
    return runs.filter(col("n_days") >= min_days)


def frozen_values(spark: SparkSession, data_dir: str, min_days: int = 10) -> DataFrame:
    """Report runs of at least `min_days` valuation days over which a code's unit value did not change."""
    return find_unchanged_runs(read_table(spark, data_dir, "net_value"), min_days)
