"""Resolve code substitutions transitively. The main job follows only one hop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from yieldmill.history.series import CODE_KEY
from yieldmill.operators.graph import resolve_terminal_nodes
from yieldmill.plans.joins import lookup_join
from yieldmill.returns.universe import get_substitute_codes
from yieldmill.sources.tables import read_tables


def resolve_substitution_chains(
    fund_archives: DataFrame, code_relationship: DataFrame
) -> DataFrame:
    """Resolve each code without an establishment date to its chain's `final_code` and count the `hops`.

    `outcome` is 'dated' if the final code has an establishment date, 'no_archive' if it is unknown, 'dead_end'
    if it has neither a date nor an outgoing link, and 'loop' if the chain contains a cycle.
    """
    paths = resolve_terminal_nodes(
        get_substitute_codes(fund_archives, code_relationship).toDF("node", "next")
    )
    undated_codes = fund_archives.filter(col("establishment_date").isNull()).select(
        *CODE_KEY
    )
    is_unlinked = col("node").isNull()
    chains = undated_codes.join(paths, col("inner_code") == col("node"), "left").select(
        *CODE_KEY,
        when(is_unlinked, col("inner_code")).otherwise(col("end")).alias("final_code"),
        when(is_unlinked, 0).otherwise(col("hops")).cast("int").alias("hops"),
    )
    archive_lookup = fund_archives.selectExpr(
        "inner_code AS final_code", "establishment_date IS NOT NULL AS dated"
    )
    outcome = (
        when(col("final_code").isNull(), "loop")
        .when(col("dated").isNull(), "no_archive")
        .when(col("dated"), "dated")
        .otherwise("dead_end")
    )
    resolved_chains = lookup_join(chains, archive_lookup, ["final_code"], "left")
    return resolved_chains.select(
        *CODE_KEY, "final_code", "hops", outcome.alias("outcome")
    )


def substitution_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the final substitute for each code without an establishment date, flagging dead ends and cycles."""
    return resolve_substitution_chains(
        *read_tables(spark, data_dir, "fund_archives", "code_relationship")
    )
