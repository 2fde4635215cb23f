"""Write a full, resumable snapshot of the return job's tables to files."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from yieldmill.ingest.extract import scan_with_source_schema, resolve_table_source
from yieldmill.plans.concurrency import run_concurrently
from yieldmill.plans.files import validate_folder
from yieldmill.plans.lineage import union_all
from yieldmill.sinks.table import StoredTable
from yieldmill.sources.database import Database
from yieldmill.sources.tables import RETURN_INPUTS

logger = logging.getLogger(__name__)


class IncompleteCopyError(RuntimeError):
    """Raised when a copied table's row count does not match the source database."""


def copy_tables(
    database: Database,
    folder: str,
    tables: Iterable[str] = tuple(RETURN_INPUTS),
    queries: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Copy each table that has no committed snapshot in `folder` yet, and return all snapshots by table name.

    A snapshot preserves all source columns, including their names and types. It is committed only after its row
    count has been validated against the database.
    """

    def copy_table(table: str) -> DataFrame:
        def validate_row_count(written_df: DataFrame) -> None:
            [(expected,)] = database.fetch(
                f"SELECT COUNT(*) AS n_rows FROM {resolve_table_source(table, queries)}"
            )
            if (actual := written_df.count()) != expected:
                raise IncompleteCopyError(
                    f"copied {actual} rows of {table}, but the database has {expected}"
                )

        target = StoredTable(database.spark, f"{validate_folder(folder)}/{table}")
        if target.exists():
            logger.info("%s has been copied already", table)
        else:
            target.replace(
                scan_with_source_schema(database, table, queries),
                before_commit=validate_row_count,
            )
        return target.read()

    tables = list(tables)
    return dict(zip(tables, run_concurrently(database.spark, copy_table, tables)))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row, null and distinct counts per table and column. Each column is scanned separately."""

    def profile_column(table: str, column: str) -> DataFrame:
        counts_df = (
            tables[table]
            .groupBy(col(f"`{column}`").alias("value"))
            .agg(count("*").alias("n"))
        )
        return counts_df.select(
            lit(table).alias("table_name"),
            lit(column.lower()).alias("column_name"),
            expr("coalesce(sum(n), 0) AS n_rows"),
            expr("coalesce(sum(n) FILTER (WHERE value IS NULL), 0) AS n_null"),
            expr("count(value) AS n_distinct"),
        )

    return union_all(
        profile_column(table, column)
        for table, df in tables.items()
        for column in df.columns
    )
