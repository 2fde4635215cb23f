"""Risk metrics per code: maximum drawdown and rolling volatility."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    stddev_samp,
    struct,
    when,
)

from yieldmill.functions.dates import month_index
from yieldmill.history.closes import get_positive_adjusted_values, read_monthly_returns
from yieldmill.history.series import CODE_KEY, plan_code_lanes
from yieldmill.plans.lanes import Lane, earlier, highest
from yieldmill.plans.lineage import union_all
from yieldmill.sources.tables import read_tables

MONTHS_PER_YEAR = 12


def compute_max_drawdowns(
    net_value: DataFrame, adjusting_factor: DataFrame
) -> DataFrame:
    """Compute each code's maximum drawdown with its peak, trough and recovery dates.

    Ties resolve to the earliest dates. All dates are null if there is no drawdown, and `recovery_date` is null
    if the value has not recovered.
    """
    lanes = plan_code_lanes(net_value, adjusting_factor)
    drawdowns = union_all(
        _compute_drawdowns_by_peak(
            get_positive_adjusted_values(net_value, adjusting_factor, [lane]), lane
        )
        for lane in lanes
    )
    worst_drawdown = F.min(
        struct(
            (-col("drawdown")).alias("depth"),
            "trough_date",
            "peak_date",
            "recovery_date",
        )
    )
    has_drawdown = col("max_drawdown") > 0
    date_columns = (
        when(has_drawdown, col("worst")[name]).alias(name)
        for name in ("peak_date", "trough_date", "recovery_date")
    )
    per_code = drawdowns.groupBy(*CODE_KEY).agg(
        F.max("drawdown").alias("max_drawdown"), worst_drawdown.alias("worst")
    )
    return per_code.select(*CODE_KEY, "max_drawdown", *date_columns)


def compute_rolling_volatility(
    returns: DataFrame, window_months: int = 12, min_returns: int = 6
) -> DataFrame:
    """Compute the mean and annualised volatility of monthly returns over a trailing window of calendar months."""
    window = (
        Window.partitionBy(*CODE_KEY)
        .orderBy("month_no")
        .rangeBetween(1 - window_months, 0)
    )
    n_returns = count("*").over(window)
    volatility = stddev_samp("ret").over(window) * math.sqrt(MONTHS_PER_YEAR)
    return returns.withColumn("month_no", month_index(col("month_start"))).select(
        *CODE_KEY,
        "month_start",
        n_returns.cast("int").alias("n_returns"),
        avg("ret").over(window).alias("mean_ret"),
        when(n_returns >= min_returns, volatility).alias("volatility"),
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each code's maximum drawdown, including intraday values."""
    return compute_max_drawdowns(
        *read_tables(spark, data_dir, "net_value", "adjusting_factor")
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each code's annualised volatility and mean monthly return over a rolling 12-month window."""
    return compute_rolling_volatility(read_monthly_returns(spark, data_dir))


def _compute_drawdowns_by_peak(values: DataFrame, lane: Lane) -> DataFrame:
    """Return the first peak date and the largest drawdown for each code and running maximum.

    Each row is labelled with the most recent preceding peak, so rows with the same label form a drawdown period
    followed by its recovery row. The remaining steps are aggregations, which tolerate skew from hot keys.
    """

    def get_previous_peak(window: WindowSpec) -> dict[str, Column]:
        return {"high": F.max("point").over(earlier(window))}

    points = lane.keep(values).withColumn("point", struct("adjusted", "end_date"))
    with_peaks = lane.window(
        points, ["end_date"], get_previous_peak, before={"point": highest}
    )
    is_peak = coalesce(col("adjusted") >= col("high.adjusted"), lit(True))
    # A peak row gets two labels because it ends one drawdown period and starts the next.
    labels = array("high", when(is_peak, col("point")))
    labelled = with_peaks.select(
        *CODE_KEY, "adjusted", "end_date", explode(labels).alias("label")
    )
    peak_value = col("label.adjusted")
    peak_date = col("label.end_date")
    depth = when(
        col("adjusted") < peak_value, col("adjusted") / peak_value - 1
    ).otherwise(0.0)
    is_recovery = (col("adjusted") >= peak_value) & (col("end_date") > peak_date)
    per_period = (
        labelled.filter(peak_value.isNotNull())
        .groupBy(*CODE_KEY, peak_value.alias("level"), peak_date.alias("since"))
        .agg(
            F.min(
                struct(depth.alias("depth"), col("end_date").alias("trough_date"))
            ).alias("trough"),
            F.min(when(is_recovery, col("end_date"))).alias("recovery_date"),
        )
    )
    per_peak = per_period.groupBy(*CODE_KEY, "level").agg(
        F.min("since").alias("peak_date"),
        F.min(struct("trough.*", "recovery_date")).alias("fall"),
    )
    drawdown = F.abs("fall.depth").alias("drawdown")
    return per_peak.select(
        *CODE_KEY, "peak_date", drawdown, "fall.trough_date", "fall.recovery_date"
    )
