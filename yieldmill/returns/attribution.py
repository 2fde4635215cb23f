"""Attribute returns to unit value changes versus payouts and splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from yieldmill.functions.numbers import simple_return
from yieldmill.history.series import CODE_KEY
from yieldmill.returns.period import LookBack, join_to_funds, compute_look_back_returns
from yieldmill.sources.tables import FundTables


def attribute_returns(tables: FundTables, look_back: LookBack) -> DataFrame:
    """Decompose each fund's return into `price_ret` (from unadjusted unit values) and `payout_ret` (the residual).

    This explains why the published return differs from `price_ret`, which investors see in the unit value alone.
    """
    start_value, end_value = (
        coalesce(f"at_{boundary}.unit_nv", "par_value") for boundary in ("start", "end")
    )
    per_code = compute_look_back_returns(tables, look_back).select(
        *CODE_KEY,
        "period_start",
        "period_end",
        "ret",
        simple_return(start_value, end_value).alias("price_ret"),
    )
    return join_to_funds(
        tables, per_code.withColumn("payout_ret", col("ret") - col("price_ret"))
    )


def return_attribution(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Report the price and payout components of every eligible fund's return, over one year by default."""
    return attribute_returns(FundTables.from_folder(spark, data_dir), LookBack(months))
