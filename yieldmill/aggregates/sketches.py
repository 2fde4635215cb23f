"""Single-pass quantiles, distinct counts and heavy hitters with a small aggregation state per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    year,
)

from yieldmill.analytics.benchmarks import with_fund_type
from yieldmill.functions.dates import first_day
from yieldmill.history.closes import compute_daily_closes
from yieldmill.history.series import filter_valid_values
from yieldmill.sources.tables import read_table, read_tables

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14

# The levels of `cube(provider, month_start)`, indexed by grouping ID.
COVERAGE_LEVELS = ("provider_month", "provider", "month", "all")


def compute_return_quantiles(
    closes_df: DataFrame,
    archives_df: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate return percentiles per fund type and year from `compute_daily_closes` output."""
    returns_df = with_fund_type(closes_df.filter(col("ret").isNotNull()), archives_df)
    quantiles = percentile_approx(
        "ret", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    quantiles_df = returns_df.groupBy(
        "fund_type", year("value_day").alias("return_year")
    ).agg(
        count("*").alias("n_returns"),
        quantiles.alias("ret"),
        lit(list(percentiles)).alias("pct"),
    )
    exploded_df = quantiles_df.select(
        "fund_type", "return_year", "n_returns", inline(arrays_zip("pct", "ret"))
    )
    return exploded_df.select("fund_type", "return_year", "pct", "n_returns", "ret")


def compute_provider_coverage(net_value_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct codes per provider and month, merging the HLL sketches for totals."""
    sketches_df = (
        filter_valid_values(net_value_df)
        .groupBy("provider", first_day(col("end_date"), "month").alias("month_start"))
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("inner_code", HLL_PRECISION).alias("codes"),
        )
    )
    totals_df = sketches_df.cube("provider", "month_start").agg(
        lit(list(COVERAGE_LEVELS))[grouping_id()].alias("group_level"),
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("codes")).alias("approx_codes"),
    )
    return totals_df.select(
        "group_level", "provider", "month_start", "n_rows", "approx_codes"
    )


def find_frequent_values(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Return values that make up at least `1 / one_in` of non-null rows, with counts `n_rows` and `n_total`.

    Counts use map-side aggregation, so the exact result costs no more than verifying a sketch's candidates.
    """
    non_null_df = df.filter(col(column).isNotNull())
    counts_df = non_null_df.groupBy(column).agg(count("*").alias("n_rows"))
    with_total_df = counts_df.withColumn(
        "n_total", counts_df.agg(F.sum("n_rows")).scalar()
    )
    return with_total_df.filter(col("n_rows") * one_in >= col("n_total"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution and loss tails of close-to-close returns for each fund type and year."""
    net_value_df, factors_df, archives_df = read_tables(
        spark, data_dir, "net_value", "adjusting_factor", "fund_archives"
    )
    return compute_return_quantiles(
        compute_daily_closes(net_value_df, factors_df), archives_df
    )


def approx_reporting_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct codes per provider and month, with totals across providers and months."""
    return compute_provider_coverage(read_table(spark, data_dir, "net_value"))


def frequent_request_codes(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find the most requested codes, counting retries, to identify returns worth precomputing."""
    frequent_df = find_frequent_values(
        read_table(spark, data_dir, "return_request"), "inner_code", one_in
    )
    return frequent_df.withColumnRenamed("n_rows", "approx_requests")
