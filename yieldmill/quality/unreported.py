"""Identify funds excluded from the return job and the reason for each exclusion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from yieldmill.history.series import CODE_KEY, filter_valid_values
from yieldmill.plans.joins import lookup_join
from yieldmill.returns.universe import (
    get_codes_with_eligible_class,
    get_fund_code_mappings,
    has_eligible_type,
    get_listed_funds,
    get_substitute_codes,
)
from yieldmill.sources.tables import FundTables

# One reason per eligibility check in the return job, in the order the checks apply to a fund's codes.
EXCLUSION_REASONS = (
    "no_mapping",
    "no_archive",
    "fund_type",
    "attach_type",
    "no_value",
    "no_par",
)


def find_unreported_funds(tables: FundTables) -> DataFrame:
    """Find listed funds without a return, each with the first eligibility check that leaves it with no codes."""
    par_flags = tables.issue_listing.select(
        *CODE_KEY, col("par_value").isNotNull().alias("has_par")
    )
    codes_with_values = (
        filter_valid_values(tables.net_value)
        .select(*CODE_KEY, lit(True).alias("has_value"))
        .distinct()
    )
    availability_flags = codes_with_values.join(
        par_flags, list(CODE_KEY), "left"
    ).withColumnRenamed("inner_code", "code")
    class_flags = get_codes_with_eligible_class(tables.fund_attach).withColumn(
        "classed", lit(True)
    )
    enriched_archives = (
        tables.fund_archives.join(class_flags, list(CODE_KEY), "left")
        .join(
            get_substitute_codes(tables.fund_archives, tables.code_relationship),
            list(CODE_KEY),
            "left",
        )
        .withColumn("code", coalesce("substitute", "inner_code"))
    )
    checks = {
        "fund_type": has_eligible_type(),
        "attach_type": col("classed"),
        "no_value": col("has_value"),
        "no_par": col("has_par"),
    }
    failure_indices = (
        when(~check.eqNullSafe(True), EXCLUSION_REASONS.index(reason))
        for reason, check in checks.items()
    )
    per_code = lookup_join(
        enriched_archives,
        availability_flags,
        ["code"],
        "left",
        sized_by=codes_with_values,
    ).select(
        col("inner_code").alias("related_code"),
        coalesce(*failure_indices, lit(len(EXCLUSION_REASONS))).alias("passed"),
    )
    per_fund = (
        lookup_join(
            get_fund_code_mappings(tables.secu_map),
            per_code,
            ["related_code"],
            "left",
            sized_by=tables.fund_archives,
        )
        .groupBy("fund_code")
        .agg(
            F.max(coalesce("passed", lit(EXCLUSION_REASONS.index("no_archive")))).alias(
                "passed"
            )
        )
    )
    funds = (
        get_listed_funds(tables.fund_basic_info)
        .join(per_fund, "fund_code", "left")
        .fillna({"passed": 0})
    )
    reason = lit(list(EXCLUSION_REASONS))[col("passed")]
    return funds.filter(col("passed") < len(EXCLUSION_REASONS)).select(
        "fund_code", reason.alias("reason")
    )


def unreported_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every fund excluded from the main job, with its exclusion reason."""
    return find_unreported_funds(FundTables.from_folder(spark, data_dir))
