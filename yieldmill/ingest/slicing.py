"""Compute scan boundaries for the next extract from the output of the previous one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from yieldmill.functions.numbers import integer_divide
from yieldmill.operators.ranking import compute_value_positions
from yieldmill.sources.tables import read_table


def compute_balanced_split_points(df: DataFrame, key: str, n_slices: int) -> DataFrame:
    """Return the `n_slices - 1` keys that split a table into slices of roughly equal row count.

    Split point i is the first key whose cumulative row count reaches i / n_slices of the total, so a hot key can
    appear more than once. `slice_rows` counts the rows after the previous split point, up to and including this
    one. The keys can be passed to `build_range_predicates`.
    """
    running_count = col("n_before") + col("n")
    first = integer_divide(col("n_before") * n_slices, col("n_total")) + 1
    last = least(
        integer_divide(running_count * n_slices, col("n_total")), lit(n_slices - 1)
    )
    split_points_df = compute_value_positions(df, [], key).select(
        explode(when(first <= last, sequence(first, last))).alias("cut_no"),
        key,
        running_count.alias("n_through"),
    )
    sorted_df = split_points_df.agg(sort_array(collect_list(struct("*"))).alias("cuts"))
    prev_running_count = coalesce(get("cuts", col("pos") - 1)["n_through"], lit(0))
    return sorted_df.select("cuts", posexplode("cuts").alias("pos", "cut")).select(
        col("cut.cut_no").cast("int").alias("cut_no"),
        col("cut")[key].alias("upper_key"),
        (col("cut.n_through") - prev_running_count).alias("slice_rows"),
    )


def balanced_scan_ranges(
    spark: SparkSession, data_dir: str, n_slices: int = 32
) -> DataFrame:
    """Return the codes that split the skewed `net_value` table into scan slices of roughly equal row count."""
    split_points_df = compute_balanced_split_points(
        read_table(spark, data_dir, "net_value"), "inner_code", n_slices
    )
    return split_points_df.withColumnRenamed("upper_key", "upper_code")
