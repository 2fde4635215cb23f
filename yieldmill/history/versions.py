"""Restatement history of unit values."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit

from yieldmill.history.series import VALUE_KEY, filter_valid_values
from yieldmill.operators.asof import Series, align
from yieldmill.plans.lanes import (
    Lane,
    first_value,
    last_value,
    plan_lanes,
    cumulative_frame,
    total,
)
from yieldmill.plans.lineage import union_all
from yieldmill.sources.tables import read_table


def build_restatement_history(net_value: DataFrame) -> DataFrame:
    """Return every version of each restated value with its validity interval (SCD Type 2).

    A new version starts whenever the value for a code and date differs from the previous update.
    """
    updates = Series(filter_valid_values(net_value), "update_time", "unit_nv").named(
        "valid_from", "unit_nv"
    )
    versions = union_all(
        _build_versions(updates, lane) for lane in plan_lanes(updates.rows, VALUE_KEY)
    )
    restated = versions.filter((col("version_no") > 1) | col("valid_to").isNotNull())
    return restated.select(
        *VALUE_KEY, "version_no", "unit_nv", "valid_from", "valid_to"
    )


def value_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of restated unit values, each valid from its `update_time` until superseded."""
    return build_restatement_history(read_table(spark, data_dir, "net_value"))


def _build_versions(updates: Series, lane: Lane) -> DataFrame:
    with_previous = lane.window(
        lane.keep(align(updates, VALUE_KEY, lanes=[lane])),
        ["valid_from"],
        lambda window: {"previous": lag("unit_nv").over(window)},
        before={"unit_nv": last_value},
    )
    version_starts = lane.keep(
        with_previous.filter("unit_nv IS DISTINCT FROM previous").withColumn(
            "one", lit(1)
        )
    )

    def build_version_columns(window: WindowSpec) -> dict[str, Column]:
        version_no = F.sum("one").over(cumulative_frame(window)).cast("int")
        return {"version_no": version_no, "valid_to": lead("valid_from").over(window)}

    return lane.window(
        version_starts,
        ["valid_from"],
        build_version_columns,
        before={"one": total},
        after={"valid_from": first_value},
    )
