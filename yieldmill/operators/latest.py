"""Select the latest row or the top N rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest `order_by` values. Nulls sort lowest.

    Ties are broken by the remaining columns, so the result does not depend on input order.
    Rows are partially aggregated before the shuffle, so a key may have any number of rows.
    """
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def last_per_period(
    df: DataFrame, keys: Sequence[str], period: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key and `period`, which must be non-decreasing in `order_by`.

    Each key must fit in a single task. Rows stay partitioned by key and sorted, so adjacent window
    operations reuse the same shuffle and sort.
    """
    next_period = lead(period).over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_is_last", ~next_period.eqNullSafe(col(period)))
        .filter("_is_last")
        .drop("_is_last")
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based row number in `place`.

    Catalyst applies the limit within every input partition first, for `n` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
