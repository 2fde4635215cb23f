"""Restatement detection: compare point-in-time returns with the same returns recomputed from current data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from yieldmill.functions.dates import moment
from yieldmill.history.series import CODE_KEY
from yieldmill.returns.period import (
    ONE_MONTH,
    LookBack,
    join_to_funds,
    compute_look_back_returns,
)
from yieldmill.sources.tables import FundTables, read_tables


def restate_returns(
    tables: FundTables, run_time: datetime, look_back: LookBack = ONE_MONTH
) -> DataFrame:
    """Compute each fund's return as of `run_time` from rows written by then (`known_*`) and from all rows (`final_*`).

    The value and factor tables must include `update_time`. The `known_*` columns are null for codes that had
    no value at `run_time`.
    """
    is_known_at_run_time = col("update_time") <= moment(run_time)
    final = tables.derived(
        net_value=tables.net_value.filter(col("end_date") <= moment(run_time))
    )
    known = final.derived(
        net_value=final.net_value.filter(is_known_at_run_time),
        adjusting_factor=final.adjusting_factor.filter(is_known_at_run_time),
    )

    def compute_returns(snapshot: FundTables, prefix: str) -> DataFrame:
        return compute_look_back_returns(snapshot, look_back).selectExpr(
            *CODE_KEY, f"period_end AS {prefix}_end", f"ret AS {prefix}_ret"
        )

    joined = compute_returns(known, "known").join(
        compute_returns(final, "final"), list(CODE_KEY), "right"
    )
    return join_to_funds(
        tables,
        joined.withColumn("restated", expr("known_ret IS DISTINCT FROM final_ret")),
    )


def return_restatements(
    spark: SparkSession, data_dir: str, run_time: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Flag the returns published at `run_time` that late-arriving data has since changed."""
    net_value, factors = read_tables(spark, data_dir, "net_value", "adjusting_factor")
    tables = FundTables.from_folder(
        spark, data_dir, net_value=net_value, adjusting_factor=factors
    )
    return restate_returns(tables, run_time)
