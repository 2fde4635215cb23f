"""Returns-based style analysis (Sharpe, 1992): find the benchmark weights that minimise a code's tracking error.

When the weights sum to 1, the residual is the weighted sum of the code's excess returns over each benchmark.
Spark therefore aggregates each code to a small Gram matrix (the mean pairwise products of those excess returns),
which is all the solver needs.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, coalesce, col, count, lit, when

from yieldmill.analytics.benchmarks import (
    MIN_MONTHS,
    compute_benchmarks,
    read_returns_with_fund_type,
)
from yieldmill.history.series import CODE_KEY
from yieldmill.plans.joins import lookup_join
from yieldmill.plans.lineage import materialize

# Fund types whose benchmarks represent equity, bond, money market and overseas holdings.
STYLE_FUND_TYPES = ("1101", "1105", "1109", "1112")


def fit_style_weights(
    returns: DataFrame, styles: Sequence[str] = STYLE_FUND_TYPES
) -> DataFrame:
    """Fit each code's non-negative style `weights` and `rmse` from materialized monthly returns with fund types."""
    benchmarks = compute_benchmarks(returns.filter(col("fund_type").isin(*styles)))
    style_returns = benchmarks.groupBy("month_start").agg(
        array(
            *(
                F.max(when(col("fund_type") == style, col("median_ret")))
                for style in styles
            )
        ).alias("styles")
    )
    joined = lookup_join(returns, materialize(style_returns), ["month_start"], "left")
    excess_returns = [
        col("ret") - coalesce(col("styles")[index], lit(0.0))
        for index in range(len(styles))
    ]
    moments = joined.groupBy(*CODE_KEY).agg(
        count("*").cast("int").alias("n_months"),
        array(*(avg(x * y) for x in excess_returns for y in excess_returns)).alias(
            "products"
        ),
    )
    fit = arrow_udf(best_mixes, "weights array<double>, rmse double")("products")
    fitted = moments.filter(col("n_months") >= MIN_MONTHS).withColumn("fit", fit)
    return fitted.select(*CODE_KEY, "n_months", "fit.weights", "fit.rmse")


def best_mixes(products: pa.Array) -> pa.Array:
    """Minimise w'Gw subject to w >= 0 and sum(w) = 1 for each flattened Gram matrix G.

    Return the weights w and the RMSE, sqrt(w'Gw). The optimum lies in the interior of some face of the simplex,
    so the problem is solved on every face and the best solution is kept.
    """
    flattened = products.flatten().to_numpy()
    n_styles = round((len(flattened) / len(products)) ** 0.5)
    gram = flattened.reshape(-1, n_styles, n_styles)
    scaled = (
        gram
        / np.maximum(np.trace(gram, axis1=1, axis2=2), np.finfo(float).tiny)[
            :, None, None
        ]
    )
    best_weights = np.zeros((len(gram), n_styles))
    min_error = np.full(len(gram), np.inf)
    for face in (
        list(face)
        for n in range(1, n_styles + 1)
        for face in combinations(range(n_styles), n)
    ):
        # A small ridge term keeps the system non-singular when benchmarks are identical.
        system = scaled[:, face][:, :, face] + 1e-14 * np.eye(len(face))
        weights = np.zeros_like(best_weights)
        weights[:, face] = np.linalg.solve(system, np.ones(len(face))).clip(min=0)
        weights /= weights.sum(axis=1, keepdims=True)
        error = np.einsum("ni,nij,nj->n", weights, gram, weights)
        is_better = error < min_error
        best_weights[is_better], min_error[is_better] = (
            weights[is_better],
            error[is_better],
        )
    offsets = np.arange(len(best_weights) + 1, dtype=np.int32) * n_styles
    columns = [
        pa.ListArray.from_arrays(offsets, best_weights.ravel()),
        np.sqrt(min_error.clip(min=0)),
    ]
    return pa.StructArray.from_arrays(columns, ["weights", "rmse"])


def style_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each code's style exposure: the fund-type benchmark weights that best track its monthly returns."""
    return fit_style_weights(
        materialize(read_returns_with_fund_type(spark, data_dir, "left"))
    )
