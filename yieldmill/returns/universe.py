"""Fund universe: select the funds eligible for returns and resolve the codes that supply their values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from yieldmill.history.series import CODE_KEY
from yieldmill.plans.joins import lookup_join
from yieldmill.sources.tables import FundTables, read_tables

# The ineligible fund type (money market) and `fund_attach` class. Both are compared as exact strings.
EXCLUDED_FUND_TYPE = "1109"
EXCLUDED_ATTACH_TYPE = "55"

UNIVERSE_INPUTS = ("fund_basic_info", "secu_map", "fund_archives", "fund_attach")


def has_eligible_type() -> Column:
    """Build a predicate for `fund_archives` rows with an eligible fund type. It is null if `fund_type` is null."""
    return col("fund_type") != EXCLUDED_FUND_TYPE


def get_codes_with_eligible_class(fund_attach: DataFrame) -> DataFrame:
    """Return the codes with at least one `fund_attach` class other than the excluded one."""
    return (
        fund_attach.filter(col("type_code") != EXCLUDED_ATTACH_TYPE)
        .select(*CODE_KEY)
        .distinct()
    )


def get_fund_code_mappings(secu_map: DataFrame) -> DataFrame:
    """Return the distinct pairs of `fund_code` and non-null `related_code`."""
    mappings = secu_map.filter(col("related_code").isNotNull())
    return mappings.select(
        col("inner_code").alias("fund_code"), "related_code"
    ).distinct()


def get_listed_funds(fund_basic_info: DataFrame) -> DataFrame:
    """Return the distinct codes in `fund_basic_info` as `fund_code`."""
    return fund_basic_info.select(col("inner_code").alias("fund_code")).distinct()


def get_eligible_funds(
    fund_basic_info: DataFrame,
    secu_map: DataFrame,
    fund_archives: DataFrame,
    fund_attach: DataFrame,
) -> DataFrame:
    """Return each listed `fund_code` paired with every `related_code` of it that has an eligible type and class."""
    eligible_by_type = fund_archives.filter(has_eligible_type()).select(*CODE_KEY)
    eligible_codes = eligible_by_type.join(
        get_codes_with_eligible_class(fund_attach), list(CODE_KEY), "semi"
    ).toDF("related_code")
    listed_funds = get_listed_funds(fund_basic_info)
    funds = lookup_join(
        get_fund_code_mappings(secu_map),
        listed_funds,
        ["fund_code"],
        "semi",
        skewed_like=secu_map,
        skewed_by=CODE_KEY,
    )
    return lookup_join(
        funds, eligible_codes, ["related_code"], "semi", skewed_like=secu_map
    ).select("fund_code", "related_code")


def get_substitute_codes(
    fund_archives: DataFrame, code_relationship: DataFrame
) -> DataFrame:
    """Map each `fund_archives` code with a null establishment date to its smallest related code (`substitute`)."""
    undated_codes = fund_archives.filter(col("establishment_date").isNull())
    substitutes = code_relationship.groupBy(*CODE_KEY).agg(
        F.min("related_inner_code").alias("substitute")
    )
    return substitutes.filter(col("substitute").isNotNull()).join(
        undated_codes, list(CODE_KEY), "semi"
    )


def with_source_code(
    funds: DataFrame,
    fund_archives: DataFrame,
    code_relationship: DataFrame,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add the `code` used for value lookups: the substitute for `related_code`, falling back to `related_code`."""
    substitutes = get_substitute_codes(
        fund_archives, code_relationship
    ).withColumnRenamed("inner_code", "related_code")
    joined = lookup_join(
        funds, substitutes, ["related_code"], "left", skewed_like=skewed_like
    )
    return joined.select(
        *funds.columns, coalesce("substitute", "related_code").alias("code")
    )


def resolve_fund_codes(tables: FundTables) -> DataFrame:
    """Return the distinct pairs of an eligible `fund_code` and a `code` used to look up its values."""
    funds = get_eligible_funds(
        tables.fund_basic_info,
        tables.secu_map,
        tables.fund_archives,
        tables.fund_attach,
    )
    resolved_funds = with_source_code(
        funds, tables.fund_archives, tables.code_relationship, tables.secu_map
    )
    return resolved_funds.drop("related_code").distinct()


def fund_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible funds and their related codes."""
    return get_eligible_funds(*read_tables(spark, data_dir, *UNIVERSE_INPUTS))


def code_substitution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code used to look up each eligible fund's values, flagging substituted codes."""
    basic_info, secu_map, archives, attach, relationships = read_tables(
        spark, data_dir, *UNIVERSE_INPUTS, "code_relationship"
    )
    funds = with_source_code(
        get_eligible_funds(basic_info, secu_map, archives, attach),
        archives,
        relationships,
        secu_map,
    )
    return funds.withColumn("substituted", col("code") != col("related_code"))
