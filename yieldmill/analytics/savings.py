"""Returns of a savings plan that invests a fixed amount in a code every month (dollar-cost averaging)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, count, max_by

from yieldmill.analytics.benchmarks import MIN_MONTHS
from yieldmill.functions.dates import month_index
from yieldmill.history.closes import compute_monthly_closes
from yieldmill.history.series import CODE_KEY
from yieldmill.sources.tables import read_tables

MAX_ITERATIONS = 200
TOLERANCE = 1e-14


def simulate_savings_plans(closes: DataFrame) -> DataFrame:
    """Simulate investing 1 at every close except the last, given the output of `compute_monthly_closes`.

    `monthly_growth` is the money-weighted rate: the constant growth factor at which the payments would have
    reached the same `final_value`.
    """
    code_window = Window.partitionBy(*CODE_KEY)
    month = month_index(col("month_start"))
    payments = closes.withColumns(
        {
            "months_held": F.max(month).over(code_window) - month,
            "last_close": max_by("adj_close", month).over(code_window),
        }
    )
    plans = (
        payments.filter(col("months_held") > 0)
        .groupBy(*CODE_KEY)
        .agg(
            count("*").cast("int").alias("n_payments"),
            (F.sum(1 / col("adj_close")) * F.max("last_close")).alias("final_value"),
            # The list is bounded: at most one entry per calendar month.
            collect_list("months_held").alias("months_held"),
        )
        .filter(col("n_payments") >= MIN_MONTHS - 1)
    )
    growth = arrow_udf(growth_factors, "double")("months_held", "final_value")
    return plans.select(
        *CODE_KEY, "n_payments", "final_value", growth.alias("monthly_growth")
    )


def growth_factors(months_held: pa.Array, final_value: pa.Array) -> pa.Array:
    """Solve `sum(g ** m for m in months_held) == final_value` for each plan's growth factor g > 0.

    The log of the sum is increasing and convex in log g, so Newton's method converges from any initial guess.
    """
    lengths = months_held.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    months = months_held.flatten().to_numpy().astype(float)
    log_target = np.log(final_value.to_numpy())
    log_growth = np.zeros(len(lengths))
    for _ in range(MAX_ITERATIONS):
        exponents = months * np.repeat(log_growth, lengths)
        max_exponents = np.maximum.reduceat(exponents, offsets)
        terms = np.exp(exponents - np.repeat(max_exponents, lengths))
        sums = np.add.reduceat(terms, offsets)
        step = (
            (max_exponents + np.log(sums) - log_target)
            * sums
            / np.add.reduceat(months * terms, offsets)
        )
        log_growth -= step
        if not np.any(np.abs(step) > TOLERANCE):
            break
    return pa.array(np.exp(log_growth))


def savings_plan_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the final value and money-weighted growth of a monthly savings plan for each code."""
    return simulate_savings_plans(
        compute_monthly_closes(
            *read_tables(spark, data_dir, "net_value", "adjusting_factor")
        )
    )
