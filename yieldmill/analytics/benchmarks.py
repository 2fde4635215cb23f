"""Fund type benchmarks (the median monthly return across a type's codes) and benchmark-relative metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_samp,
    product,
    stddev_samp,
    try_divide,
    var_samp,
    when,
)

from yieldmill.history.closes import compute_monthly_returns
from yieldmill.history.series import CODE_KEY
from yieldmill.operators.ranking import exact_median
from yieldmill.plans.joins import lookup_join
from yieldmill.plans.lineage import materialize
from yieldmill.sources.tables import read_tables

TYPE_MONTH_KEYS = ("fund_type", "month_start")
INDEX_BASE_LEVEL = 1000.0

# Per-code statistics require MIN_MONTHS of returns. A series with stddev below MIN_STDDEV is treated as constant.
MIN_MONTHS = 12
MIN_STDDEV = 1e-9


def with_fund_type(
    df: DataFrame, archives_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `fund_type` to closes or returns. Use `how="left"` to keep codes without a type."""
    fund_types_df = archives_df.filter(col("fund_type").isNotNull()).select(
        *CODE_KEY, "fund_type"
    )
    return df.join(fund_types_df, list(CODE_KEY), how)


def read_returns_with_fund_type(
    spark: SparkSession, data_dir: str, how: str = "inner"
) -> DataFrame:
    """Compute monthly returns from the tables in `data_dir` and add `fund_type`."""
    net_value_df, factors_df, archives_df = read_tables(
        spark, data_dir, "net_value", "adjusting_factor", "fund_archives"
    )
    return with_fund_type(
        compute_monthly_returns(net_value_df, factors_df), archives_df, how
    )


def compute_benchmarks(returns_df: DataFrame) -> DataFrame:
    """Compute `n_codes` and the exact `median_ret` per fund type and month from materialized monthly returns."""
    return exact_median(returns_df, TYPE_MONTH_KEYS, "ret").toDF(
        *TYPE_MONTH_KEYS, "n_codes", "median_ret"
    )


def compute_index_levels(returns_df: DataFrame) -> DataFrame:
    """Compute benchmark returns and compound them into an `index_level` column."""
    growth_factor = product(1 + col("median_ret")).over(
        Window.partitionBy("fund_type").orderBy("month_start")
    )
    return compute_benchmarks(returns_df).withColumn(
        "index_level", INDEX_BASE_LEVEL * growth_factor
    )


def fit_benchmark_regressions(returns_df: DataFrame) -> DataFrame:
    """Compute beta, alpha and tracking error for each code with at least `MIN_MONTHS` of returns.

    Beta and alpha are null when the benchmark is constant.
    """
    joined_df = lookup_join(
        returns_df, materialize(compute_benchmarks(returns_df)), TYPE_MONTH_KEYS
    )
    slope = try_divide(covar_samp("ret", "median_ret"), var_samp("median_ret"))
    beta = when(stddev_samp("median_ret") >= MIN_STDDEV, slope)
    regressions_df = joined_df.groupBy(*CODE_KEY).agg(
        count("*").cast("int").alias("n_months"),
        beta.alias("beta"),
        (avg("ret") - beta * avg("median_ret")).alias("alpha"),
        stddev_samp(col("ret") - col("median_ret")).alias("tracking_error"),
    )
    return regressions_df.filter(col("n_months") >= MIN_MONTHS)


def type_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly benchmark index for each fund type."""
    return compute_index_levels(
        materialize(read_returns_with_fund_type(spark, data_dir))
    )


def peer_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's beta, alpha and tracking error against its fund type's benchmark."""
    return fit_benchmark_regressions(
        materialize(read_returns_with_fund_type(spark, data_dir))
    )
