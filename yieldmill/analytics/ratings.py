"""Star ratings based on risk-adjusted returns within each fund type."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    least,
    lit,
    sqrt,
    stddev_samp,
    when,
)

from yieldmill.analytics.benchmarks import (
    MIN_STDDEV,
    MIN_MONTHS,
    compute_benchmarks,
    read_returns_with_fund_type,
)
from yieldmill.analytics.risk import MONTHS_PER_YEAR
from yieldmill.functions.numbers import round_for_ranking
from yieldmill.history.series import CODE_KEY
from yieldmill.operators.ranking import with_rank
from yieldmill.plans.joins import lookup_join
from yieldmill.plans.lineage import materialize

# The money market fund type, whose benchmark is the proxy for the risk-free rate.
RISK_FREE_TYPE = "1109"

# Cutoffs for the share of higher-ranked codes in a fund type, in thousandths. Each one reached deducts one of five stars.
STAR_RATING_THRESHOLDS = (100, 325, 675, 900)


def compute_risk_ratios(returns_df: DataFrame) -> DataFrame:
    """Compute annualized Sharpe and Sortino ratios for codes with at least `MIN_MONTHS` of returns.

    Expects materialized monthly returns with `fund_type`. The mean excess return over the risk-free rate (0 in
    months without one) is divided by its standard deviation for Sharpe and by its downside deviation for Sortino.
    A ratio is null when its denominator is below `MIN_STDDEV`.
    """
    risk_free_df = compute_benchmarks(
        returns_df.filter(col("fund_type") == RISK_FREE_TYPE)
    ).select("month_start", "median_ret")
    excess_ret = col("ret") - coalesce("median_ret", lit(0.0))
    risk_measures = {
        "sharpe": stddev_samp(excess_ret),
        "sortino": sqrt(avg(least(excess_ret, lit(0.0)) ** 2)),
    }
    ratios = (
        when(
            risk >= MIN_STDDEV, avg(excess_ret) / risk * math.sqrt(MONTHS_PER_YEAR)
        ).alias(name)
        for name, risk in risk_measures.items()
    )
    joined_df = lookup_join(
        returns_df, materialize(risk_free_df), ["month_start"], "left"
    )
    ratios_df = joined_df.groupBy(*CODE_KEY, "fund_type").agg(
        count("*").cast("int").alias("n_months"), *ratios
    )
    return ratios_df.filter(col("n_months") >= MIN_MONTHS)


def assign_star_ratings(ratios_df: DataFrame) -> DataFrame:
    """Assign one to five `stars` by Sharpe ratio rank within each fund type.

    Expects materialized `compute_risk_ratios` output. Codes with a null Sharpe ratio are dropped.
    """
    ranked_df = with_rank(ratios_df, ["fund_type"], round_for_ranking(col("sharpe")))
    stars_deducted = sum(
        (1000 * col("n_greater") >= threshold * col("n_total")).cast("int")
        for threshold in STAR_RATING_THRESHOLDS
    )
    return ranked_df.select(
        *ratios_df.columns,
        (len(STAR_RATING_THRESHOLDS) + 1 - stars_deducted).alias("stars")
    )


def risk_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's Sharpe and Sortino ratios and its star rating within its fund type."""
    return assign_star_ratings(
        materialize(
            compute_risk_ratios(
                materialize(read_returns_with_fund_type(spark, data_dir))
            )
        )
    )
