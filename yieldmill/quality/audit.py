"""Counts of rows that fail data quality checks. All checks on a table run in a single scan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from yieldmill.history.series import CODE_KEY
from yieldmill.plans.lineage import union_all
from yieldmill.sources.tables import read_tables

# Time series tables map to their date and value columns; link tables map to their target column.
DATED_TABLES = {
    "net_value": ("end_date", "unit_nv"),
    "adjusting_factor": ("ex_divi_date", "growth_rate_factor"),
}
LINK_TABLES = {"secu_map": "related_code", "code_relationship": "related_inner_code"}


def audit_series(
    df: DataFrame, date_col: str, value_col: str, fund_archives: DataFrame
) -> DataFrame:
    """Count rows with a null date, a null or non-positive value, an unknown code, or a duplicate code and date."""
    per_date = df.groupBy(*CODE_KEY, date_col).agg(
        F.count("*").alias("n"),
        count_if(col(value_col).isNull()).alias("null_number"),
        count_if(col(value_col) <= 0).alias("not_positive"),
    )
    is_null_date = col(date_col).isNull()
    per_code = per_date.groupBy(*CODE_KEY).agg(
        *(F.sum(name).alias(name) for name in ("n", "null_number", "not_positive")),
        F.sum(when(is_null_date, col("n"))).alias("null_date"),
        F.sum(when(~is_null_date, col("n") - 1)).alias("surplus_row"),
    )
    checks = {
        name: col(name)
        for name in ("null_date", "null_number", "not_positive", "surplus_row")
    }
    return _summarize_checks(
        per_code,
        fund_archives,
        {**checks, "unknown_code": when(col("archived").isNull(), col("n"))},
    )


def audit_links(df: DataFrame, target_col: str, fund_archives: DataFrame) -> DataFrame:
    """Count links whose target code is null or missing from `fund_archives`."""
    per_code = df.groupBy(col(target_col).alias("inner_code")).agg(
        F.count("*").alias("n")
    )
    is_null_target = col("inner_code").isNull()
    checks = {
        "null_target": when(is_null_target, col("n")),
        "unknown_target": when(~is_null_target & col("archived").isNull(), col("n")),
    }
    return _summarize_checks(per_code, fund_archives, checks)


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of failing rows per table and check, including checks with no failures."""
    names = ["fund_archives", *DATED_TABLES, *LINK_TABLES]
    tables = dict(zip(names, read_tables(spark, data_dir, *names)))
    archives = tables["fund_archives"]
    reports = {
        **{
            name: audit_series(tables[name], *columns, archives)
            for name, columns in DATED_TABLES.items()
        },
        **{
            name: audit_links(tables[name], target_col, archives)
            for name, target_col in LINK_TABLES.items()
        },
    }
    return union_all(
        report.select(lit(name).alias("table_name"), "*")
        for name, report in reports.items()
    )


def _summarize_checks(
    per_code: DataFrame, fund_archives: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    def sum_or_zero(count: Column, name: str) -> Column:
        return coalesce(F.sum(count), lit(0)).alias(name)

    results = (
        struct(
            lit(name).alias("check_name"),
            sum_or_zero(col("n"), "n_rows"),
            sum_or_zero(n_failed, "n_failed"),
        )
        for name, n_failed in checks.items()
    )
    joined = per_code.join(
        fund_archives.select(*CODE_KEY, lit(True).alias("archived")),
        list(CODE_KEY),
        "left",
    )
    return joined.agg(array(*results).alias("results")).select(inline("results"))
