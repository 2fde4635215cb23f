"""Individual payout and split events, derived from cumulative adjustment factors."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import coalesce, col, lag, lead, lit, try_divide

from yieldmill.functions.dates import previous_microsecond
from yieldmill.history.series import (
    CODE_KEY,
    plan_code_lanes,
    build_factor_series,
    build_value_series,
)
from yieldmill.operators.asof import align, asof_join
from yieldmill.plans.lanes import first_value, last_value
from yieldmill.plans.lineage import union_all
from yieldmill.sources.tables import read_tables


def compute_factor_changes(
    net_value: DataFrame, adjusting_factor: DataFrame
) -> DataFrame:
    """Return each factor with its `valid_to`, its ratio to the previous factor (`step`) and its implied payout.

    The implied payout is the drop from the preceding unit value that the factor change offsets.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        previous_factor = coalesce(lag("factor").over(window), lit(1.0))
        return {
            "valid_to": lead("factor_date").over(window),
            "step": try_divide("factor", previous_factor),
        }

    events = union_all(
        lane.window(
            lane.keep(
                align(build_factor_series(adjusting_factor), CODE_KEY, lanes=[lane])
            ),
            ["factor_date"],
            build_window_columns,
            before={"factor": last_value},
            after={"factor_date": first_value},
        )
        for lane in plan_code_lanes(adjusting_factor)
    )
    lanes = plan_code_lanes(net_value, adjusting_factor)
    with_prior_value = asof_join(
        events,
        CODE_KEY,
        previous_microsecond(col("factor_date")),
        [build_value_series(net_value)],
        lanes,
    )
    payout = col("unit_nv").cast("double") * (1 - try_divide(lit(1.0), "step"))
    return with_prior_value.select(
        *CODE_KEY,
        col("factor_date").alias("ex_divi_date"),
        "valid_to",
        "factor",
        "step",
        col("unit_nv").alias("nv_before"),
        payout.alias("implied_payout"),
    )


def payout_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payout or split with its factor's validity interval and implied payout."""
    return compute_factor_changes(
        *read_tables(spark, data_dir, "net_value", "adjusting_factor")
    )
