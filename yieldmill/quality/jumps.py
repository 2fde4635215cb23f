"""Detection of jumps not explained by a distribution or split, suggesting a missing factor or a data entry error."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit

from yieldmill.functions.numbers import simple_return
from yieldmill.history.series import CODE_KEY, plan_code_lanes, build_value_series
from yieldmill.operators.asof import Series, align
from yieldmill.plans.lanes import last_value
from yieldmill.plans.lineage import union_all
from yieldmill.sources.tables import read_tables


def find_unexplained_jumps(
    net_value: DataFrame, adjusting_factor: DataFrame, threshold: float = 0.2
) -> DataFrame:
    """Find relative changes larger than `threshold` from a positive previous value, with no factor in between.

    Any recorded adjustment factor counts as an explanation, regardless of size. The comparison uses exact decimals.
    """
    factors = Series(adjusting_factor, "ex_divi_date", "growth_rate_factor")

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "prev_date": lag("end_date").over(window),
            "prev_nv": lag("unit_nv").over(window),
        }

    lagged = union_all(
        lane.window(
            lane.keep(
                align(build_value_series(net_value), CODE_KEY, [factors], [lane]).drop(
                    "growth_rate_factor"
                )
            ),
            ["end_date"],
            build_lag_columns,
            before={"end_date": last_value, "unit_nv": last_value},
        )
        for lane in plan_code_lanes(net_value, adjusting_factor)
    )
    prev_nv = col("prev_nv")
    current_nv = col("unit_nv")
    is_jump = (prev_nv > 0) & (
        F.abs(current_nv - prev_nv) > prev_nv * lit(Decimal(str(threshold)))
    )
    is_explained = coalesce(col("ex_divi_date") > col("prev_date"), lit(False))
    return lagged.filter(is_jump & ~is_explained).select(
        *CODE_KEY,
        "end_date",
        "unit_nv",
        "prev_date",
        "prev_nv",
        simple_return(prev_nv, current_nv).alias("move")
    )


def unexplained_jumps(
    spark: SparkSession, data_dir: str, threshold: float = 0.2
) -> DataFrame:
    """Report relative changes above `threshold` between consecutive unit values that no recorded factor explains."""
    return find_unexplained_jumps(
        *read_tables(spark, data_dir, "net_value", "adjusting_factor"), threshold
    )
