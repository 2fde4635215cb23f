"""Exact ranks, medians and row positions within groups of any size. Null keys form a regular group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, rank, when

from yieldmill.functions.numbers import integer_divide
from yieldmill.plans.joins import lookup_join
from yieldmill.plans.lanes import (
    Lane,
    plan_lanes,
    cumulative_frame,
    total,
    whole,
    plan_global_lane,
)
from yieldmill.plans.lineage import materialize, union_all


def compute_value_positions(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the sorted positions of the non-null values in each group.

    Each output row is a run of `n` equal values, preceded by `n_before` of the group's `n_total` values.
    Equal values may be split across several runs.
    """
    return union_all(
        _count_value_runs(lane, df, value_col) for lane in plan_lanes(df, keys)
    )


def median_of_positions(value_col: str) -> Column:
    """Build the median aggregate (the mean of the two middle values) over `compute_value_positions` output."""
    lower, upper = (
        F.max(
            when(
                col("n_before") <= integer_divide(col("n_total") - offset, 2),
                col(value_col),
            )
        )
        for offset in (1, 0)
    )
    return (lower + upper) / 2


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return `n_values` and `median` per group. Unlike the built-in `median`, this never holds a group in memory."""
    positions = compute_value_positions(df, keys, value_col)
    return positions.groupBy(*keys).agg(
        F.sum("n").alias("n_values"), median_of_positions(value_col).alias("median")
    )


def with_rank(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Drop rows with a null value, then add the group's count of greater values (`n_greater`) and size (`n_total`)."""
    non_null = df.withColumn("_value", value).filter(col("_value").isNotNull())

    def rank_lane(lane: Lane) -> DataFrame:
        if lane.is_hot:
            n_greater = col("n_total") - col("n_before") - col("n")
            ranks = _count_value_runs(lane, non_null, "_value").select(
                *keys, "_value", n_greater.alias("n_greater"), "n_total"
            )
            return lookup_join(
                lane.take(non_null),
                materialize(ranks),
                [*keys, "_value"],
                null_safe=True,
            )
        window = Window.partitionBy(*keys).orderBy(desc("_value"))
        counts = {
            "n_greater": rank().over(window).cast("bigint") - 1,
            "n_total": count("*").over(whole(window)),
        }
        return lane.take(non_null).withColumns(counts)

    return union_all(map(rank_lane, plan_lanes(df, keys))).select(
        *df.columns, "n_greater", "n_total"
    )


def quantile_of_rank(n_quantiles: int) -> Column:
    """Return the quantile of each `with_rank` row, from 1 (the greatest values) to `n_quantiles`."""
    return (1 + integer_divide(n_quantiles * col("n_greater"), col("n_total"))).cast(
        "int"
    )


def with_slice(df: DataFrame, order_by: str, n_slices: int) -> DataFrame:
    """Assign rows to contiguous, equally sized slices, ordered by the unique column `order_by`.

    Given n rows, `slice` i covers the positions from floor(i * n / n_slices) up to the start of the next slice.
    """
    if n_slices < 1:
        raise ValueError(f"the number of slices must be at least 1, not {n_slices}")
    lane = plan_global_lane(df)

    def assign_slice(window: WindowSpec) -> dict[str, Column]:
        return {
            "slice": integer_divide(
                F.sum("_n").over(cumulative_frame(window)) * n_slices - 1, lane.n_rows
            ).cast("int")
        }

    return lane.window(
        df.withColumn("_n", lit(1)), [order_by], assign_slice, before={"_n": total}
    ).drop("_n")


def _count_value_runs(lane: Lane, df: DataFrame, value_col: str) -> DataFrame:
    def build_counts(window: WindowSpec) -> dict[str, Column]:
        return {
            "n_before": F.sum("n").over(cumulative_frame(window)) - col("n"),
            "n_total": F.sum("n").over(whole(window)),
        }

    unit_counts = (
        lane.take(df)
        .filter(col(value_col).isNotNull())
        .select(*lane.keys, value_col, lit(1).cast("bigint").alias("n"))
    )
    return lane.window(
        lane.thin(unit_counts, {"n": F.sum("n")}),
        [value_col],
        build_counts,
        before={"n": total},
        after={"n": total},
    )
