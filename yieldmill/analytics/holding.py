"""Rolling holding-period returns and the probability of a gain over a given period.

A trailing return depends on one start and end date, whereas these statistics cover every such period in the history.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    last,
    lit,
    struct,
    unix_date,
    when,
)

from yieldmill.analytics.peers import GAIN_THRESHOLD
from yieldmill.functions.numbers import simple_return
from yieldmill.history.closes import daily_returns
from yieldmill.history.series import CODE_KEY

HOLDING_DAYS = (30, 91, 365, 730)

# Allows for weekly reporting plus a long weekend. An older close is not a realistic entry price.
MAX_STALE_DAYS = 10


def compute_holding_period_stats(
    closes_df: DataFrame,
    holding_days: Sequence[int] = HOLDING_DAYS,
    max_stale_days: int = MAX_STALE_DAYS,
) -> DataFrame:
    """Compute the share of gains and the mean, worst and best returns per code and holding period length.

    Expects `compute_daily_closes` output. Each close ends an N-day period that starts at the latest close at least
    N calendar days earlier. If the two are more than N + `max_stale_days` days apart, e.g. due to a reporting gap
    or an outlier date, the period counts only in `n_stale`. A code with under N days of history has no row for N.
    """
    day_window = Window.partitionBy(*CODE_KEY).orderBy("day_no")

    def build_return_expr(days: int) -> Column:
        entry_window = day_window.rangeBetween(Window.unboundedPreceding, -days)
        entry_day, entry_price = (
            last(name).over(entry_window) for name in ("day_no", "adj_close")
        )
        is_stale = col("day_no") - entry_day > days + max_stale_days
        ret = when(~is_stale, simple_return(entry_price, col("adj_close")))
        return struct(is_stale.alias("is_stale"), ret.alias("ret")).alias(
            f"held_{days}"
        )

    def build_stats_expr(days: int) -> Column:
        ret = col(f"held_{days}.ret")
        return struct(
            lit(days).alias("holding_days"),
            count(ret).alias("n_holdings"),
            count_if(f"held_{days}.is_stale").alias("n_stale"),
            avg((ret > GAIN_THRESHOLD).cast("double")).alias("gain_share"),
            avg(ret).alias("mean_ret"),
            F.min(ret).alias("worst_ret"),
            F.max(ret).alias("best_ret"),
        )

    returns_df = closes_df.withColumn("day_no", unix_date("value_day")).select(
        *CODE_KEY, *map(build_return_expr, holding_days)
    )
    stats_df = returns_df.groupBy(*CODE_KEY).agg(
        array(*map(build_stats_expr, holding_days)).alias("outcomes")
    )
    return stats_df.select(*CODE_KEY, inline("outcomes")).filter(
        "n_holdings + n_stale > 0"
    )


def holding_period_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's share of gains and return statistics over a month, a quarter, a year and two years."""
    return compute_holding_period_stats(daily_returns(spark, data_dir))
