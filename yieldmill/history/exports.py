"""Exports for consumers outside Spark: value histories as hashes, and master data as text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index

from yieldmill.history.closes import compute_monthly_closes, compute_period_closes
from yieldmill.history.trading_days import get_last_daily_values
from yieldmill.plans.lineage import create_scratch_folder
from yieldmill.sinks.database import sync_table
from yieldmill.sinks.folder_store import FolderStore
from yieldmill.sinks.hashes import HashStore, publish
from yieldmill.sinks.text import read_lines, format_as_tsv, write_lines
from yieldmill.sources.database import as_subquery
from yieldmill.sources.dbapi import DbApiDatabase
from yieldmill.sources.ranges import balanced_scan
from yieldmill.sources.tables import read_table

HISTORY_KEY_PREFIX = "nv:"


def publish_history(
    net_value: DataFrame, store: HashStore, prefix: str = HISTORY_KEY_PREFIX
) -> None:
    """Publish one hash per fund code, mapping each day to its last unit value."""
    hash_entries = get_last_daily_values(net_value).select(
        concat(lit(prefix), col("inner_code").cast("string")).alias("hash_name"),
        col("value_day").alias("field"),
        col("unit_nv").alias("value"),
    )
    publish(hash_entries, store)


def value_history_hash_export(
    spark: SparkSession, data_dir: str, store: HashStore | None = None
) -> DataFrame:
    """Publish each code's daily values for lookup by day and return the store's contents."""
    store = store or FolderStore(spark, create_scratch_folder(spark, "hashes"))
    publish_history(read_table(spark, data_dir, "net_value"), store)
    return store.read()


def text_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the master data as TSV, then read it back and return each line with its fund code."""
    folder = (
        f"{create_scratch_folder(spark, 'text')}/fund_archives"
        if folder is None
        else folder
    )
    write_lines(format_as_tsv(read_table(spark, data_dir, "fund_archives")), folder)
    code = substring_index("line", "\t", 1).cast("bigint")
    return read_lines(spark, folder).select(code.alias("inner_code"), "line")


def upsert_calendar_returns(
    net_value: DataFrame,
    adjusting_factor: DataFrame,
    database: DbApiDatabase,
    table: str,
    delivery_no: int,
) -> DataFrame:
    """Sync monthly, quarterly and yearly returns to a database table and return its contents.

    `first_delivery` records the `delivery_no` that inserted the row and is never updated.
    """
    period_returns = compute_period_closes(
        compute_monthly_closes(net_value, adjusting_factor)
    ).withColumn("first_delivery", lit(delivery_no))
    sync_table(
        period_returns,
        ["inner_code", "grain", "first_day"],
        database,
        table,
        insert_only=["first_delivery"],
    )
    subquery = as_subquery(f"SELECT {', '.join(period_returns.columns)} FROM {table}")
    return balanced_scan(database, subquery, "inner_code", period_returns.schema)
