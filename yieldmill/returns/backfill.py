"""Backfill the main job's return for every valuation timestamp of every code."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import col, explode, last, lit, when

from yieldmill.functions.numbers import simple_return
from yieldmill.history.series import (
    CODE_KEY,
    plan_code_lanes,
    build_factor_series,
    build_value_series,
)
from yieldmill.operators.asof import align
from yieldmill.plans.lanes import Lane, last_value, cumulative_frame
from yieldmill.plans.lineage import union_all
from yieldmill.returns.period import (
    ONE_MONTH,
    LookBack,
    adjusted_or_par,
    get_code_terms,
    clamp_to_establishment_date,
)
from yieldmill.returns.requests import LOOKUP_INPUTS
from yieldmill.sources.tables import read_tables


def compute_rolling_returns(
    net_value: DataFrame,
    adjusting_factor: DataFrame,
    fund_archives: DataFrame,
    issue_listing: DataFrame,
    look_back: LookBack = ONE_MONTH,
) -> DataFrame:
    """Compute the look-back return at each valuation date for every code with a par value.

    Each valuation in the adjusted series also emits a probe row for an as-of lookup at its period start. Both rows
    stay in the code's partition, so the history is shuffled only once.
    """
    terms = get_code_terms(fund_archives, issue_listing)
    fill_cols = ("unit_nv", "factor")
    adjusted_value = adjusted_or_par(col("unit_nv"), col("factor"))
    is_probe = col("asks")

    def forward_fill(window: WindowSpec) -> dict[str, Column]:
        return {
            name: last(name, ignorenulls=True).over(cumulative_frame(window))
            for name in fill_cols
        }

    def lookup_start_values(lane: Lane) -> DataFrame:
        series = align(
            build_value_series(net_value),
            CODE_KEY,
            [build_factor_series(adjusting_factor)],
            [lane],
            all_dates=True,
        )
        probe_flags = explode(
            when(col("unit_nv").isNull(), lit([False])).otherwise(lit([False, True]))
        )
        exploded = lane.join(series, terms).withColumns(
            {"period_end": col("end_date"), "asks": probe_flags}
        )
        timeline = lane.keep(
            exploded.select(
                *CODE_KEY,
                is_probe,
                "period_end",
                "par_value",
                adjusted_value.alias("adj_end"),
                when(is_probe, clamp_to_establishment_date(look_back.start()))
                .otherwise(col("end_date"))
                .alias("moment"),
                *(when(~is_probe, col(name)).alias(name) for name in fill_cols),
            )
        )
        window_input, probes = (
            (timeline.filter(~is_probe), timeline.filter(is_probe))
            if lane.is_hot
            else (timeline, None)
        )
        return lane.window(
            window_input,
            ["moment", "asks"],
            forward_fill,
            before=dict.fromkeys(fill_cols, last_value),
            guests=probes,
        )

    filled_probes = union_all(
        map(lookup_start_values, plan_code_lanes(net_value, adjusting_factor))
    ).filter(is_probe)
    return filled_probes.select(
        *CODE_KEY,
        "period_end",
        col("moment").alias("period_start"),
        adjusted_value.alias("adj_start"),
        "adj_end",
        simple_return(adjusted_value, col("adj_end")).alias("ret"),
    )


def period_return_backfill(
    spark: SparkSession, data_dir: str, months: int = 1
) -> DataFrame:
    """Report the full history of look-back returns for every code."""
    return compute_rolling_returns(
        *read_tables(spark, data_dir, *LOOKUP_INPUTS), LookBack(months)
    )
