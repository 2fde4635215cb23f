"""Global running totals without a single-partition window."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from yieldmill.plans.columns import unique_column_name
from yieldmill.plans.lanes import cumulative_frame
from yieldmill.plans.lineage import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], weights: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum for each named weight, and return the result along with the grand totals.

    Weights must be non-null integers. The table is range-partitioned by `order_by`, which may have any columns
    and types, and only one row of sums per partition is collected to the driver.
    """
    range_col = unique_column_name(df, "range")
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn(range_col, spark_partition_id())
    )
    per_range = partitioned.groupBy(range_col).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    sums = {row[range_col]: row for row in per_range.collect()}
    window = cumulative_frame(Window.partitionBy(range_col).orderBy(*order_by))
    columns, totals = {}, {}
    for name, weight in weights.items():
        subtotals = (
            sums[index][name] if index in sums else 0
            for index in range(max(sums, default=0) + 1)
        )
        *offsets, totals[name] = accumulate(subtotals, initial=0)
        columns[name] = (
            lit(np.array(offsets, np.int64))[col(range_col)]
            + F.sum(weight).over(window)
            - weight
        )
    return partitioned.withColumns(columns).drop(range_col), totals
