"""Partitioning for the streaming jobs' stored tables, so each batch reads and rewrites only affected partitions."""

from pyspark.sql import DataFrame

from yieldmill.history.series import CODE_KEY
from yieldmill.plans.joins import lookup_join
from yieldmill.sinks.table import StoredTable

BY_CODE = "pmod(hash(inner_code), 32)"


def month_partition_expr(column: str) -> str:
    """Return a SQL expression for the sequential month index of a non-null date or timestamp column."""
    return f"year(date({column})) * 12 + month(date({column})) - 1"


def read_codes(table: StoredTable, batch_df: DataFrame) -> DataFrame:
    """Read the rows for the codes in `batch_df` from a table partitioned with `BY_CODE`."""
    codes = batch_df.select(*CODE_KEY).distinct()
    return table.read(
        lambda df: lookup_join(df, codes, CODE_KEY, "semi"),
        table.partitions_of(batch_df),
    )
