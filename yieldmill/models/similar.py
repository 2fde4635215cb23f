"""Find codes with highly correlated monthly returns.

The correlation of two series equals their dot product after centring and scaling to unit length, so this is a
nearest-neighbour search that avoids comparing all pairs.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
    trunc,
)

from yieldmill.analytics.benchmarks import MIN_STDDEV
from yieldmill.functions.dates import add_months
from yieldmill.history.closes import compute_monthly_returns
from yieldmill.history.series import CODE_KEY
from yieldmill.operators.neighbours import nearest_neighbours
from yieldmill.plans.lineage import materialize
from yieldmill.sources.tables import read_table, read_tables

LAST_MONTH = date(2024, 5, 1)
N_MONTHS = 12


def build_return_vectors(
    returns: DataFrame, last_month: date, n_months: int = N_MONTHS
) -> DataFrame:
    """Build a unit `vector` for each code with non-constant returns covering all `n_months` up to `last_month`."""
    last_month_start = trunc(lit(last_month), "month")
    recent = returns.filter(
        col("month_start").between(
            F.add_months(last_month_start, 1 - n_months), last_month_start
        )
    )
    series = recent.groupBy(*CODE_KEY).agg(
        sort_array(collect_list(struct("month_start", "ret")))["ret"].alias("rets"),
        avg("ret").alias("mean"),
        stddev_samp("ret").alias("deviation"),
    )
    valid_series = series.filter(
        (size("rets") == n_months) & (col("deviation") >= MIN_STDDEV)
    )
    norm = col("deviation") * (n_months - 1) ** 0.5
    return valid_series.select(
        *CODE_KEY,
        transform("rets", lambda ret: (ret - col("mean")) / norm).alias("vector")
    )


def read_return_vectors(
    spark: SparkSession, data_dir: str, last_month: date
) -> DataFrame:
    """Run `build_return_vectors` on the tables in `data_dir`, reading only the values for the required months."""
    net_value, factors = read_tables(spark, data_dir, "net_value", "adjusting_factor")
    last_month_start = lit(last_month.replace(day=1)).cast("timestamp_ntz")
    end_date = col("end_date")
    recent = net_value.filter(
        (end_date >= add_months(last_month_start, -N_MONTHS))
        & (end_date < add_months(last_month_start, 1))
    )
    return build_return_vectors(compute_monthly_returns(recent, factors), last_month)


def find_most_correlated(
    vectors: DataFrame, k: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Find each code's approximate top `k` neighbours from materialized return vectors, with exact correlations."""
    neighbours = nearest_neighbours(
        vectors.withColumnRenamed("inner_code", "id"), k, group_cols
    )
    return neighbours.toDF("inner_code", "similar_code", "place", "correlation")


def similar_codes(
    spark: SparkSession, data_dir: str, last_month: date = LAST_MONTH, k: int = 5
) -> DataFrame:
    """Find alternatives to each code: the `k` most correlated codes in the market over the last twelve months."""
    return find_most_correlated(
        materialize(read_return_vectors(spark, data_dir, last_month)), k
    )


def manager_overlaps(
    spark: SparkSession, data_dir: str, last_month: date = LAST_MONTH, k: int = 3
) -> DataFrame:
    """Find overlapping products: for each code, the `k` most correlated codes with the same manager.

    Results are exact for managers with up to about 2,000 codes. For larger managers, recall is at least 90%.
    """
    managers = (
        read_table(spark, data_dir, "fund_archives")
        .select(*CODE_KEY, "manager_id")
        .dropna()
    )
    vectors = read_return_vectors(spark, data_dir, last_month).join(
        managers, list(CODE_KEY)
    )
    overlaps = find_most_correlated(materialize(vectors), k, ["manager_id"])
    return overlaps.join(managers, list(CODE_KEY)).select(
        "manager_id", *overlaps.columns
    )
