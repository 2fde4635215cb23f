"""Code families: connected components of codes linked by a relationship or mapped to the same fund."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from yieldmill.operators.graph import connected_components
from yieldmill.plans.joins import lookup_join
from yieldmill.plans.lineage import union_all
from yieldmill.returns.universe import get_fund_code_mappings
from yieldmill.sources.tables import read_tables


def assign_code_families(
    fund_archives: DataFrame, code_relationship: DataFrame, secu_map: DataFrame
) -> DataFrame:
    """Label every known `code` with the smallest code in its family and the family size."""
    mappings = get_fund_code_mappings(secu_map)
    # Link each of a fund's codes to its smallest code to connect them without generating all pairwise edges.
    min_codes = mappings.groupBy("fund_code").agg(
        F.min("related_code").alias("smallest")
    )
    fund_edges = lookup_join(
        mappings, min_codes, ["fund_code"], sized_by=secu_map
    ).select("related_code", "smallest")
    relationship_edges = code_relationship.select(
        "inner_code", "related_inner_code"
    ).toDF("a", "b")
    roots = connected_components(relationship_edges.union(fund_edges)).toDF(
        "code", "root"
    )

    code_sources = [
        (fund_archives, "inner_code"),
        (secu_map, "related_code"),
        (relationship_edges, "a"),
        (relationship_edges, "b"),
    ]
    codes = (
        union_all(table.select(col(name).alias("code")) for table, name in code_sources)
        .dropna()
        .distinct()
    )
    members = codes.join(roots, "code", "left").select(
        "code", coalesce("root", "code").alias("family_code")
    )
    family_sizes = roots.groupBy(col("root").alias("family_code")).agg(
        (count("*") + 1).alias("family_size")
    )
    members_with_size = lookup_join(
        members, family_sizes, ["family_code"], "left", sized_by=roots
    )
    return members_with_size.select(
        "code", "family_code", coalesce("family_size", lit(1)).alias("family_size")
    )


def code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the family of every code referenced in the input tables."""
    return assign_code_families(
        *read_tables(spark, data_dir, "fund_archives", "code_relationship", "secu_map")
    )
