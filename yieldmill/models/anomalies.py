"""Anomaly scores for delivered unit values, so that the worst outliers are reviewed before returns are published.

Each code's beta to the codes of its fund type and its typical daily residual are estimated with robust statistics.
Each value is then compared with the value implied by the neighbouring closes, adjusted for peer returns. The score
is the absolute difference in standard deviations. Using the median of several neighbouring closes prevents one
mistyped value from inflating the scores of its neighbours.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    median,
    sqrt,
    struct,
    try_divide,
    when,
)

from yieldmill.analytics.benchmarks import with_fund_type
from yieldmill.functions.dates import to_calendar_date
from yieldmill.history.closes import compute_daily_closes
from yieldmill.history.series import CODE_KEY, plan_code_lanes, build_factor_series
from yieldmill.models.moves import MAX_DAILY_MOVE, with_peer_moves
from yieldmill.operators.asof import Series, asof_join
from yieldmill.sources.tables import read_tables

ANOMALY_THRESHOLD = 10.0
NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)

# Median absolute deviation (MAD) of a normal distribution, in standard deviations.
MAD_SCALE_FACTOR = 0.6745

# Floor on the daily deviation, so that a code with a flat history is not flagged for a tiny change.
MIN_DAILY_DEVIATION = 5e-4


def estimate_closes(closes: DataFrame) -> DataFrame:
    """Compute an `expected` struct per code and day from `compute_daily_closes` output with a `peer_group` column.

    The struct holds the `log_close` implied by the neighbouring closes and the typical `deviation` for their
    distance in days. Both are null for a code with a single close, as there is nothing to compare it with.
    """
    code_window = Window.partitionBy(*CODE_KEY)
    day_window = code_window.orderBy("value_day")
    move = col("move")
    peer_move = col("peer_move")
    peer_level = col("peer_level")
    is_inlier = F.abs(move) <= MAX_DAILY_MOVE * sqrt("days")
    sum_xy = F.sum(when(is_inlier, peer_move * move)).over(code_window)
    sum_xx = F.sum(when(is_inlier, peer_move * peer_move)).over(code_window)
    beta = coalesce(try_divide(sum_xy, sum_xx), lit(0.0))
    fitted = with_peer_moves(closes, "peer_group").withColumn("beta", beta)

    abs_residual = F.abs(move - col("beta") * peer_move) / sqrt("days")
    deviation = greatest(
        median(abs_residual).over(code_window) / MAD_SCALE_FACTOR,
        lit(MIN_DAILY_DEVIATION),
    )
    residual_level = log("adj_close") - col("beta") * peer_level
    with_residuals = fitted.withColumns(
        {"daily_deviation": deviation, "own_level": residual_level}
    )

    levels = {
        f"level_{i}": lag("own_level", offset).over(day_window)
        for i, offset in enumerate(NEIGHBOUR_OFFSETS)
    }
    distances = (
        F.abs(datediff(lag("value_day", offset).over(day_window), "value_day"))
        for offset in NEIGHBOUR_OFFSETS
    )
    with_neighbours = with_residuals.withColumns(
        {**levels, "distance": greatest(*distances)}
    )
    expected = struct(
        (_median_of_columns(*levels) + col("beta") * peer_level).alias("log_close"),
        (col("daily_deviation") * sqrt("distance")).alias("deviation"),
    )
    return with_neighbours.select(*CODE_KEY, "value_day", expected.alias("expected"))


def score_values(
    net_value: DataFrame, adjusting_factor: DataFrame, fund_archives: DataFrame
) -> DataFrame:
    """Return every `net_value` row with its `expected_nv`, anomaly `score` and `verdict`.

    The verdict is 'unusable' if the date or value is null, 'not_positive' if the adjusted value is 0 or less,
    'unscored' if the code has no other day to compare with, and otherwise 'doubtful' or 'normal'.
    """
    closes_with_type = with_fund_type(
        compute_daily_closes(net_value, adjusting_factor), fund_archives, "left"
    )
    closes = closes_with_type.withColumn(
        "peer_group", coalesce("fund_type", lit(""))
    ).drop("fund_type", "cumulative_ret")
    # Materializing the closes would lose their partitioning by code and force another shuffle that includes every
    # derived column. Computing them twice moves far fewer bytes.
    daily_estimates = estimate_closes(closes).withColumn(
        "value_day", col("value_day").cast("timestamp_ntz")
    )
    joined = asof_join(
        net_value.select("row_id", *CODE_KEY, "end_date", "unit_nv"),
        CODE_KEY,
        col("end_date"),
        [
            build_factor_series(adjusting_factor),
            Series(daily_estimates, "value_day", "expected"),
        ],
        plan_code_lanes(net_value, adjusting_factor),
    )
    factor = coalesce("factor", lit(1.0))
    adjusted = col("unit_nv").cast("double") * factor
    expected = when(
        to_calendar_date(col("value_day")) == to_calendar_date(col("end_date")),
        col("expected"),
    )
    score = when(
        adjusted > 0,
        F.abs(log(adjusted) - expected["log_close"]) / expected["deviation"],
    )
    verdict = (
        when(col("end_date").isNull() | col("unit_nv").isNull(), "unusable")
        .when(adjusted <= 0, "not_positive")
        .when(col("score").isNull(), "unscored")
        .when(col("score") >= ANOMALY_THRESHOLD, "doubtful")
        .otherwise("normal")
    )
    expected_nv = try_divide(exp(expected["log_close"]), factor)
    scored = joined.withColumns(
        {"expected_nv": expected_nv, "score": score}
    ).withColumn("verdict", verdict)
    return scored.select(
        "row_id", *CODE_KEY, "end_date", "unit_nv", "expected_nv", "score", "verdict"
    )


def value_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every delivered value against its code's normal behaviour relative to its peers."""
    return score_values(
        *read_tables(spark, data_dir, "net_value", "adjusting_factor", "fund_archives")
    )


def _median_of_columns(*names: str) -> Column:
    """Return the median of up to four columns, ignoring nulls: their mean, without the min and max if any remain."""
    n = sum(col(name).isNotNull().cast("int") for name in names)
    total = sum(coalesce(name, lit(0.0)) for name in names)
    return when(n > 2, (total - least(*names) - greatest(*names)) / (n - 2)).otherwise(
        try_divide(total, n)
    )
