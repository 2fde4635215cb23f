"""Two-stage aggregations defined by an initial value, a per-slice aggregate and a merge across slices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, try_divide

from yieldmill.functions.dates import first_day
from yieldmill.history.series import CODE_KEY
from yieldmill.operators.ranking import with_slice
from yieldmill.operators.reduce import aggregate_slices
from yieldmill.plans.files import validate_folder
from yieldmill.plans.lineage import create_scratch_folder
from yieldmill.sinks.text import format_as_tuples, write_lines
from yieldmill.sources.schemas import SCHEMAS
from yieldmill.sources.tables import read_table


def create_pairs_df(spark: SparkSession, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Create a DataFrame from `(k, v)` pairs, recording their input order in `pair_id`."""
    return spark.createDataFrame(
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)], SCHEMAS["keyed_pairs"]
    )


def compute_sum_count_mean(df: DataFrame, column: str) -> DataFrame:
    """Return one row with an integer column's exact `total`, count `n` and `mean` (NaN for empty input)."""
    totals_df = df.agg(
        coalesce(F.sum(column), lit(0)).alias("total"), count(column).alias("n")
    )
    return totals_df.withColumn(
        "mean", coalesce(try_divide("total", "n"), lit(float("nan")))
    )


def sum_slice_maxima(
    pairs_df: DataFrame, output_dir: str, n_slices: int = 100, initial_value: int = 4
) -> DataFrame:
    """Write the pairs as text to `output_dir` and sum each key's maxima across equal-sized slices.

    Each maximum is at least `initial_value`. Slices are based on `pair_id` rather than Spark partitions,
    so the result is the same on any cluster.
    """
    output_dir = validate_folder(output_dir)
    sliced_df = with_slice(pairs_df, "pair_id", n_slices)
    write_lines(format_as_tuples(pairs_df.select("k", "v")), output_dir)
    totals_df = aggregate_slices(
        sliced_df,
        ["k"],
        col("slice"),
        initial_value,
        lambda initial: greatest(initial, F.max("v")),
        F.sum,
    )
    return totals_df.select(
        "k", col("result").alias("total"), col("n_slices").cast("int")
    )


def compute_mean_monthly_high(net_value_df: DataFrame) -> DataFrame:
    """Sum and average each code's monthly highs, each floored at 0. Rows with null dates form one extra month."""
    totals_df = aggregate_slices(
        net_value_df.filter(col("unit_nv").isNotNull()),
        CODE_KEY,
        first_day(col("end_date"), "month"),
        0,
        lambda initial: greatest(initial, F.max("unit_nv")),
        F.sum,
    )
    mean = col("result").cast("double") / col("n_slices")
    return totals_df.select(
        *CODE_KEY, "n_slices", col("result").alias("total"), mean.alias("mean_high")
    )


def global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, count and mean of all values in `keyed_pairs`."""
    return compute_sum_count_mean(read_table(spark, data_dir, "keyed_pairs"), "v")


def slice_max_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each key's maxima across 100 slices of `keyed_pairs`."""
    return sum_slice_maxima(
        read_table(spark, data_dir, "keyed_pairs"),
        f"{create_scratch_folder(spark, 'text')}/pairs",
    )


def sliced_user_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's mean monthly high."""
    return compute_mean_monthly_high(read_table(spark, data_dir, "net_value"))
