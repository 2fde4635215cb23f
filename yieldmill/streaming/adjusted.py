"""Maintain the adjusted value history from value and adjustment factor streams, either of which may lag."""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from yieldmill.history.series import (
    CODE_KEY,
    VALUE_KEY,
    apply_adjustment_factors,
    filter_valid_values,
)
from yieldmill.plans.joins import lookup_join
from yieldmill.plans.lineage import materialize, union_all
from yieldmill.sinks.table import StoredTable
from yieldmill.streaming.feeds import start_foreach_batch
from yieldmill.streaming.partitions import BY_CODE, month_partition_expr, read_codes

VALUE_COLUMNS = (*VALUE_KEY, "unit_nv")
FACTOR_COLUMNS = (*CODE_KEY, "ex_divi_date", "growth_rate_factor")


class AdjustedHistory:
    """Upserts adjusted history, preferring the higher unit value, then the later write, so restatements always apply.

    Each batch reads only the factors for its codes. History is read only for a new factor, from its month onward.
    The adjusted value (value * factor) is computed on read because it does not compress and would double the row size.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.factors = StoredTable(spark, f"{folder}/factors", partition_by=BY_CODE)
        self.history = StoredTable(
            spark,
            f"{folder}/history",
            VALUE_KEY,
            ["unit_nv"],
            month_partition_expr("end_date"),
        )

    def start(
        self, values: DataFrame, factors: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over `net_value` and `adjusting_factor` rows."""
        combined = union_all(
            [
                filter_valid_values(values).select(*VALUE_COLUMNS),
                factors.select(*FACTOR_COLUMNS).dropna(),
            ]
        )
        return start_foreach_batch(combined, self.process, self.folder, interval)

    def process(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Adjust the batch's values and restate stored values dated on or after one of its factors."""
        values, factors = (
            batch_df.select(*columns).dropna()
            for columns in (VALUE_COLUMNS, FACTOR_COLUMNS)
        )
        self.factors.merge(factors.distinct())
        if self.history.exists() and not factors.isEmpty():
            values = values.unionByName(materialize(self._covered_by(factors)))
        self.history.merge(
            apply_adjustment_factors(values, read_codes(self.factors, values)).drop(
                "factor_date", "adjusted"
            )
        )

    def read(self) -> DataFrame:
        """Return each value with the factor effective on its date and the resulting adjusted value."""
        return self.history.read().withColumn(
            "adjusted", col("unit_nv").cast("double") * col("factor")
        )

    def _covered_by(self, factors: DataFrame) -> DataFrame:
        min_ex_dates = materialize(
            factors.groupBy(*CODE_KEY).agg(F.min("ex_divi_date").alias("earliest"))
        )

        def filter_affected_rows(df: DataFrame) -> DataFrame:
            return (
                lookup_join(df, min_ex_dates, CODE_KEY)
                .filter("end_date >= earliest")
                .select(*df.columns)
            )

        first_month = min(
            self.history.partitions_of(min_ex_dates.selectExpr("earliest AS end_date"))
        )
        return self.history.read(
            filter_affected_rows, range(first_month, sys.maxsize)
        ).select(*VALUE_COLUMNS)
