"""Estimate a code's monthly return before it is reported, from the returns its peers have reported."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from yieldmill.analytics.benchmarks import TYPE_MONTH_KEYS, read_returns_with_fund_type
from yieldmill.functions.numbers import clip
from yieldmill.history.series import CODE_KEY
from yieldmill.models.clusters import MAX_MONTHLY_RETURN
from yieldmill.plans.joins import lookup_join
from yieldmill.plans.lineage import materialize

# Each code's beta is shrunk towards 1 by a prior with the weight of one month with a 3% peer return.
PRIOR_WEIGHT = 0.03**2


def estimate_returns(returns: DataFrame, first_month: date) -> DataFrame:
    """Estimate each return from `first_month` onwards, given materialized monthly returns with fund types.

    The `estimate` is the leave-one-out mean return of the code's fund type in that month (or of the whole market
    if it has no peers), multiplied by the code's beta to that mean, fitted on the months before `first_month`.
    """
    # Decimal sums are exact, so a code's own return cannot leak into its leave-one-out mean through rounding error.
    clipped = returns.withColumn(
        "limited", clip(col("ret"), MAX_MONTHLY_RETURN).cast("decimal(12,10)")
    )

    def with_leave_one_out_mean(
        df: DataFrame, keys: Sequence[str], output_col: str
    ) -> DataFrame:
        totals = materialize(
            clipped.groupBy(*keys).agg(
                F.sum("limited").alias("total"), count("*").alias("n")
            )
        )
        mean = try_divide((col("total") - col("limited")).cast("double"), col("n") - 1)
        return (
            lookup_join(df, totals, keys, "left", skewed_like=clipped)
            .withColumn(output_col, mean)
            .drop("total", "n")
        )

    with_means = with_leave_one_out_mean(
        with_leave_one_out_mean(clipped, TYPE_MONTH_KEYS, "of_type"),
        ["month_start"],
        "of_market",
    )
    peer_mean = coalesce("of_type", "of_market", lit(0.0))
    is_training = col("month_start") < first_month
    code_window = Window.partitionBy(*CODE_KEY)
    sum_xy, sum_xx = (
        F.sum(when(is_training, peer_mean * column).otherwise(0.0)).over(code_window)
        + PRIOR_WEIGHT
        for column in (col("limited").cast("double"), peer_mean)
    )
    estimated = with_means.withColumn("estimate", peer_mean * sum_xy / sum_xx)
    return estimated.filter(~is_training).select(
        *CODE_KEY, "month_start", "ret", "estimate"
    )


def peer_return_estimate(
    spark: SparkSession, data_dir: str, first_month: date = date(2024, 1, 1)
) -> DataFrame:
    """Return each monthly return from `first_month` onwards with its out-of-sample, peer-based estimate."""
    return estimate_returns(
        materialize(read_returns_with_fund_type(spark, data_dir, "left")), first_month
    )
