"""Closing values and period-over-period returns, computed from positive adjusted values only.

A code has at most one close per day, regardless of how many intraday values it has. Its number of closes is
therefore bounded by the date range, so downstream windows can partition by code without skew handling.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    expr,
    first,
    inline,
    lag,
    lit,
    max_by,
    struct,
    when,
)

from yieldmill.functions.dates import MICROSECOND, to_calendar_date, first_day
from yieldmill.functions.numbers import simple_return
from yieldmill.history.series import (
    CODE_KEY,
    apply_adjustment_factors,
    plan_code_lanes,
    build_factor_series,
    code_date_window,
    filter_valid_values,
)
from yieldmill.operators.latest import last_per_period, latest_per_key
from yieldmill.plans.joins import lookup_join
from yieldmill.plans.lanes import Lane, cumulative_frame
from yieldmill.plans.lineage import materialize, union_all
from yieldmill.sources.schemas import TIMESTAMP, UNIT_VALUE
from yieldmill.sources.tables import read_tables

MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}

# Multiplying a positive unit value by a smaller factor could underflow to zero.
MIN_POSITIVE_FACTOR = 1e-300


def get_positive_adjusted_values(
    net_value: DataFrame,
    adjusting_factor: DataFrame,
    lanes: Sequence[Lane] | None = None,
) -> DataFrame:
    """Return `inner_code`, `end_date` and `adjusted` for positive adjusted values, whose ratios are meaningful."""
    adjusted = apply_adjustment_factors(net_value, adjusting_factor, lanes)
    return adjusted.filter(col("adjusted") > 0).select(
        *CODE_KEY, "end_date", "adjusted"
    )


def compute_daily_closes(
    net_value: DataFrame, adjusting_factor: DataFrame
) -> DataFrame:
    """Compute each code's `adj_close` per `value_day`, with the return since `prev_day` and the cumulative return."""
    day = to_calendar_date(col("end_date"))
    lanes = plan_code_lanes(net_value, adjusting_factor)
    if lanes[-1].is_hot:
        # Hot keys have many intraday values. Dropping rows that cannot be a daily close usually removes the skew.
        regular_lane, hot_lane = lanes
        candidates = materialize(
            _get_close_candidates(hot_lane.take(net_value), adjusting_factor, day)
        )
        net_value = union_all([regular_lane.take(net_value), candidates])
        lanes = plan_code_lanes(candidates, adjusting_factor)
        lanes[0] = replace(lanes[0], n_rows=lanes[0].n_rows + regular_lane.n_rows)
    close = col("adjusted")
    window = code_date_window()
    return _compute_closes(net_value, adjusting_factor, day, lanes).select(
        *CODE_KEY,
        col("period").alias("value_day"),
        close.alias("adj_close"),
        lag("period").over(window).alias("prev_day"),
        simple_return(lag(close).over(window), close).alias("ret"),
        simple_return(first(close).over(cumulative_frame(window)), close).alias(
            "cumulative_ret"
        ),
    )


def compute_monthly_closes(
    net_value: DataFrame, adjusting_factor: DataFrame
) -> DataFrame:
    """Compute each code's `close_date` and `adj_close` per `month_start`."""
    month = first_day(col("end_date"), "month")
    candidates = materialize(_get_close_candidates(net_value, adjusting_factor, month))
    closes = _compute_closes(
        candidates,
        adjusting_factor,
        month,
        plan_code_lanes(candidates, adjusting_factor),
    )
    return closes.selectExpr(
        *CODE_KEY,
        "period AS month_start",
        "end_date AS close_date",
        "adjusted AS adj_close",
    )


def compute_monthly_returns(
    net_value: DataFrame, adjusting_factor: DataFrame
) -> DataFrame:
    """Return `inner_code`, `month_start` and `ret` for each month whose previous month also has a close."""
    closes = compute_monthly_closes(net_value, adjusting_factor)
    ret = _period_over_period_return(CODE_KEY, "month_start", lit(1))
    return closes.select(*CODE_KEY, "month_start", ret.alias("ret")).filter(
        col("ret").isNotNull()
    )


def compute_period_closes(closes: DataFrame) -> DataFrame:
    """Roll up `compute_monthly_closes` output to monthly, quarterly and yearly closes and returns (null after a gap)."""
    grains = (
        struct(lit(name).alias("grain"), lit(n).alias("months"))
        for name, n in MONTHS_PER_GRAIN.items()
    )
    periods = (
        closes.select("*", inline(array(*grains)))
        .groupBy(
            *CODE_KEY,
            "grain",
            "months",
            expr("trunc(month_start, grain)").alias("first_day"),
        )
        .agg(
            F.max("close_date").alias("close_date"),
            max_by("adj_close", "close_date").alias("adj_close"),
        )
    )
    ret = _period_over_period_return([*CODE_KEY, "grain"], "first_day", col("months"))
    return periods.withColumn("ret", ret).drop("months")


def read_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input tables from `data_dir` and compute their monthly returns."""
    return compute_monthly_returns(
        *read_tables(spark, data_dir, "net_value", "adjusting_factor")
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each code's daily close, return since the previous close and cumulative return."""
    return compute_daily_closes(
        *read_tables(spark, data_dir, "net_value", "adjusting_factor")
    )


def calendar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each code's return for every calendar month, quarter and year."""
    return compute_period_closes(
        compute_monthly_closes(
            *read_tables(spark, data_dir, "net_value", "adjusting_factor")
        )
    )


def _get_close_candidates(
    net_value: DataFrame, adjusting_factor: DataFrame, period: Column
) -> DataFrame:
    """Select candidate daily or monthly closes using map-side aggregation, before joining the adjustment factors.

    If all of a code's factors are positive, its close is the period's last positive value. Other codes keep
    all their dates, because the factor determines which adjusted values are positive.
    """
    below_min_factors = build_factor_series(adjusting_factor).rows.filter(
        col("factor") < MIN_POSITIVE_FACTOR
    )
    exempt_codes = materialize(
        below_min_factors.select(*CODE_KEY, lit(True).alias("exempt")).distinct()
    )
    flagged_values = lookup_join(
        filter_valid_values(net_value), exempt_codes, CODE_KEY, "left"
    ).filter("exempt OR unit_nv > 0")
    return get_latest_candidates(flagged_values, period, col("exempt"))


def get_latest_candidates(
    values: DataFrame, period: Column, is_exempt: Column
) -> DataFrame:
    """Reduce valid values to a small candidate set that includes the latest value per code and day or month.

    Ties on the date resolve to the greatest value. Rows matching `is_exempt` keep all their dates, and all
    negative values must be exempt.
    """
    bucketed = values.withColumn(
        "slot", when(is_exempt, col("end_date")).otherwise(period.cast(TIMESTAMP))
    )
    # Ordering by a (date, value) struct would sort the whole table. Instead, group by the value's integer part and
    # pack the microsecond offset (at most a month) and the six decimals into one bigint, allowing a hash aggregate.
    packed_expr = f"((end_date - slot) div {MICROSECOND}) * 1000000 + bigint((unit_nv - bigint(unit_nv)) * 1000000)"
    latest = bucketed.groupBy(*CODE_KEY, "slot", expr("bigint(unit_nv) AS whole")).agg(
        expr(f"max({packed_expr}) AS packed")
    )
    return latest.select(
        *CODE_KEY,
        expr(f"slot + {MICROSECOND} * (packed div 1000000)").alias("end_date"),
        expr("whole + packed % 1000000 * 0.000001").cast(UNIT_VALUE).alias("unit_nv"),
    )


def _compute_closes(
    net_value: DataFrame,
    adjusting_factor: DataFrame,
    period: Column,
    lanes: Sequence[Lane],
) -> DataFrame:
    """Return the last positive adjusted value for each code and `period`."""

    def get_lane_candidates(lane: Lane) -> DataFrame:
        values = get_positive_adjusted_values(
            net_value, adjusting_factor, [lane]
        ).withColumn("period", period)
        return (
            latest_per_key(values, [*CODE_KEY, "period"], ["end_date"])
            if lane.is_hot
            else values
        )

    return last_per_period(
        union_all(map(get_lane_candidates, lanes)), CODE_KEY, "period", ["end_date"]
    )


def _period_over_period_return(
    keys: Sequence[str], period_column: str, period_months: Column
) -> Column:
    window = Window.partitionBy(*keys).orderBy("close_date")
    is_consecutive = add_months(lag(period_column).over(window), period_months) == col(
        period_column
    )
    return when(
        is_consecutive, simple_return(lag("adj_close").over(window), col("adj_close"))
    )
