"""Time series of unit values, adjustment factors and adjusted values.

A unit value drops at a payout and jumps at a split. The cumulative factor offsets both, so multiplying a
value by the factor in effect on its date makes it comparable over time. Rows without a date or a finite
value are ignored, and duplicate dates resolve to the highest value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import coalesce, col, lit

from yieldmill.functions.dates import add_days
from yieldmill.functions.numbers import is_finite
from yieldmill.operators.asof import Series, align
from yieldmill.plans.lanes import Lane, plan_lanes
from yieldmill.plans.lineage import union_all
from yieldmill.sources.tables import read_tables

CODE_KEY = ("inner_code",)
VALUE_KEY = ("inner_code", "end_date")

LATE_AFTER_DAYS = 3


def filter_valid_values(net_value: DataFrame) -> DataFrame:
    """Return the rows where both `end_date` and `unit_nv` are non-null."""
    return net_value.filter("end_date IS NOT NULL AND unit_nv IS NOT NULL")


def is_late() -> Column:
    """Return a predicate for `net_value` rows written more than `LATE_AFTER_DAYS` days after their `end_date`."""
    return col("update_time") > add_days(col("end_date"), LATE_AFTER_DAYS)


def code_date_window() -> WindowSpec:
    """Return a window partitioned by code and ordered by `end_date`.

    Use only when the row count per code is bounded by the calendar, e.g. one row per day.
    """
    return Window.partitionBy(*CODE_KEY).orderBy("end_date")


def build_value_series(net_value: DataFrame) -> Series:
    """Build the time series of `unit_nv` by `end_date`."""
    return Series(net_value, "end_date", "unit_nv")


def build_factor_series(adjusting_factor: DataFrame) -> Series:
    """Build the time series of finite `factor` values by `factor_date`."""
    finite_factors = adjusting_factor.filter(is_finite(col("growth_rate_factor")))
    return Series(finite_factors, "ex_divi_date", "growth_rate_factor").named(
        "factor_date", "factor"
    )


def plan_code_lanes(*tables: DataFrame) -> list[Lane]:
    """Plan the skew-handling lanes for a job that sorts these tables' rows per code."""
    return plan_lanes(union_all(table.select(*CODE_KEY) for table in tables), CODE_KEY)


def apply_adjustment_factors(
    net_value: DataFrame,
    adjusting_factor: DataFrame,
    lanes: Sequence[Lane] | None = None,
) -> DataFrame:
    """Return `unit_nv`, the as-of `factor` and their product, `adjusted`, per code and `end_date`.

    `factor_date` is the factor's effective date. If no factor is in effect, `factor` defaults to 1.
    """
    aligned = align(
        build_value_series(net_value),
        CODE_KEY,
        [build_factor_series(adjusting_factor)],
        lanes or plan_code_lanes(net_value, adjusting_factor),
    )
    factor = coalesce("factor", lit(1.0))
    return aligned.withColumns(
        {"factor": factor, "adjusted": col("unit_nv").cast("double") * factor}
    )


def adjusted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full unit value history, adjusted for payouts and splits."""
    return apply_adjustment_factors(
        *read_tables(spark, data_dir, "net_value", "adjusting_factor")
    )
