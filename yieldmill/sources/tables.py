"""Load input tables as schema-validated DataFrames.

Each table in a folder is either `<table>.parquet` or a `StoredTable` named `<table>`, written by a snapshot or an
extract.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from yieldmill.plans import files
from yieldmill.plans.concurrency import run_concurrently
from yieldmill.sinks.table import StoredTable
from yieldmill.sources.schemas import SchemaError, conform_to_schema

# Input tables and required columns for the returns job. Other declared columns may be absent from the source.
RETURN_INPUTS = {
    "fund_basic_info": ("inner_code",),
    "secu_map": ("inner_code", "related_code"),
    "fund_archives": ("inner_code", "fund_type", "establishment_date"),
    "fund_attach": ("inner_code", "type_code"),
    "net_value": ("inner_code", "end_date", "unit_nv"),
    "adjusting_factor": ("inner_code", "growth_rate_factor", "ex_divi_date"),
    "code_relationship": ("inner_code", "related_inner_code"),
    "issue_listing": ("inner_code", "par_value"),
}


def read_table(
    spark: SparkSession, folder: str, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a table. Raises `SchemaError` if the table or a column is missing, or a column has the wrong type."""
    path = f"{files.validate_folder(folder)}/{table}"
    if files.exists(spark, f"{path}.parquet"):
        return conform_to_schema(
            spark.read.parquet(files.literal(f"{path}.parquet")), table, columns
        )
    stored_table = StoredTable(spark, path)
    if not stored_table.exists():
        raise SchemaError(f"table {table} is missing from {folder}")
    return conform_to_schema(stored_table.read(), table, columns)


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read tables concurrently and return them in the order given."""
    return run_concurrently(
        spark, lambda table: read_table(spark, folder, table), tables
    )


@dataclass(frozen=True)
class FundTables:
    """The eight input tables of the returns job. If any are derived, `origin` holds the underlying stored tables."""

    fund_basic_info: DataFrame
    secu_map: DataFrame
    fund_archives: DataFrame
    fund_attach: DataFrame
    net_value: DataFrame
    adjusting_factor: DataFrame
    code_relationship: DataFrame
    issue_listing: DataFrame
    origin: "FundTables | None" = None

    @property
    def stored(self) -> "FundTables":
        """The underlying stored tables, used for hot key detection."""
        return self.origin or self

    def derived(self, **overrides: DataFrame) -> "FundTables":
        """Return a copy with the given tables replaced by their filtered or corrected versions."""
        return replace(self, origin=self.stored, **overrides)

    @classmethod
    def load(
        cls, spark: SparkSession, read_fn: Callable[[str, Sequence[str]], DataFrame]
    ) -> "FundTables":
        """Load all tables concurrently using `read_fn(table, columns)`."""
        dfs = run_concurrently(
            spark, lambda table: read_fn(table, RETURN_INPUTS[table]), RETURN_INPUTS
        )
        return cls(**dict(zip(RETURN_INPUTS, dfs)))

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, **overrides: DataFrame
    ) -> "FundTables":
        """Load the tables from a Parquet folder. Tables passed in `overrides` need not exist in the folder."""

        def load_table(table: str, columns: Sequence[str]) -> DataFrame:
            return (
                overrides[table]
                if table in overrides
                else read_table(spark, folder, table, columns)
            )

        return cls.load(spark, load_table)
