"""Likely root causes of unexplained jumps, with suggested corrections."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log10, when

from yieldmill.history.series import CODE_KEY, VALUE_KEY, filter_valid_values
from yieldmill.plans.joins import lookup_join
from yieldmill.plans.lineage import materialize
from yieldmill.quality.jumps import find_unexplained_jumps
from yieldmill.sources.tables import read_tables


def diagnose_jumps(
    jumps: DataFrame, net_value: DataFrame, threshold: float = 0.2
) -> DataFrame:
    """Label each jump with the first `diagnosis` that applies.

    `jumps` must be the materialized output of `find_unexplained_jumps` for the same `net_value` and `threshold`.

    - 'rebound': the value has reverted to near its level before the previous jump. No correction is needed.
    - 'slipped_decimal': shifting the decimal point brings it near the previous value, and the next value rebounds
      or there is none yet. The `suggested_nv` is the rescaled value.
    - 'outlier': the value is not positive, or the next value rebounds. The `suggested_nv` is the previous value.
    - 'level_shift': the change persists, as after an unrecorded distribution or split. Multiplying the code's
      adjustment factor by `suggested_step` from this date on would offset it.
    """

    def is_close(value: Column, base: Column) -> Column:
        return F.abs(value - base) <= base * lit(Decimal(str(threshold)))

    prev_jumps = jumps.selectExpr(
        *CODE_KEY, "end_date AS prev_date", "prev_nv AS earlier_nv"
    )
    next_jumps = jumps.selectExpr(
        *CODE_KEY, "prev_date AS end_date", "unit_nv AS next_nv"
    )
    joined = jumps.join(prev_jumps, [*CODE_KEY, "prev_date"], "left").join(
        next_jumps, list(VALUE_KEY), "left"
    )
    latest_dates = (
        filter_valid_values(net_value)
        .groupBy(*CODE_KEY)
        .agg(F.max("end_date").alias("newest_date"))
    )
    joined = lookup_join(joined, materialize(latest_dates), CODE_KEY, skewed_like=jumps)

    prev_nv = col("prev_nv")
    current_nv = col("unit_nv")
    ratio = when(current_nv > 0, prev_nv.cast("double") / current_nv.cast("double"))
    decimal_shift = F.round(log10(ratio))
    rescaled_nv = current_nv * F.pow(lit(10.0), decimal_shift)
    rebounds = is_close(col("next_nv"), prev_nv)
    is_latest = col("end_date") == col("newest_date")
    diagnosis_expr = (
        when(is_close(current_nv, col("earlier_nv")), "rebound")
        .when(
            (decimal_shift != 0)
            & is_close(rescaled_nv, prev_nv)
            & (rebounds | is_latest),
            "slipped_decimal",
        )
        .when((current_nv <= 0) | rebounds, "outlier")
        .otherwise("level_shift")
    )
    diagnosis = col("diagnosis")
    return joined.withColumn("diagnosis", diagnosis_expr).select(
        *VALUE_KEY,
        "unit_nv",
        "prev_nv",
        "diagnosis",
        when(diagnosis == "slipped_decimal", rescaled_nv)
        .when(diagnosis == "outlier", prev_nv)
        .alias("suggested_nv"),
        when(diagnosis == "level_shift", ratio).alias("suggested_step"),
    )


def jump_diagnoses(
    spark: SparkSession, data_dir: str, threshold: float = 0.2
) -> DataFrame:
    """Classify each unexplained jump as a data entry error, its rebound or a missing factor, and suggest a fix."""
    net_value, factors = read_tables(spark, data_dir, "net_value", "adjusting_factor")
    return diagnose_jumps(
        materialize(find_unexplained_jumps(net_value, factors, threshold)),
        net_value,
        threshold,
    )
