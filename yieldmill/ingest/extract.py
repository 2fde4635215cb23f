"""Parallel full extracts of fund tables from the SQL database, with schema validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from yieldmill.plans.lineage import materialize
from yieldmill.sources.database import Database, as_subquery
from yieldmill.sources.ranges import balanced_scan
from yieldmill.sources.schemas import SCHEMAS, conform_to_schema, require_columns
from yieldmill.sources.tables import FundTables

# Columns to partition a scan by, in order of preference. A unique column also splits a hot code's rows.
SPLIT_KEY_COLUMNS = ("row_id", "change_id", "request_id", "pair_id", "inner_code")

# Without a unique column, a hot code's rows are split by date.
SPLIT_DATE_COLUMNS = ("end_date", "ex_divi_date")


def resolve_table_source(table: str, queries: Mapping[str, str] | None = None) -> str:
    """Return the table's custom query as a subquery, or the table name if it has none."""
    return as_subquery(queries[table]) if queries and table in queries else table


def scan_table(
    database: Database,
    table: str,
    columns: Sequence[str] | None = None,
    queries: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the given columns of a table, defaulting to all columns in its declared schema.

    If the database uses different names, `queries` maps the table to a query that returns its declared columns.
    """
    source = resolve_table_source(table, queries)
    source_columns = [name.lower() for name in database.column_names(source)]
    require_columns(table, source_columns, columns)
    split_key = _get_split_key_column(table, source_columns)
    schema = StructType(
        [
            field
            for field in SCHEMAS[table]
            if columns is None or field.name in (split_key, *columns)
        ]
    )
    subquery = as_subquery(f"SELECT {', '.join(schema.names)} FROM {source}")
    return conform_to_schema(
        balanced_scan(
            database, subquery, split_key, schema, _get_split_date_column(schema.names)
        ),
        table,
        columns,
    )


def scan_with_source_schema(
    database: Database, table: str, queries: Mapping[str, str] | None = None
) -> DataFrame:
    """Read all columns of a table, including undeclared ones, using the source names and types.

    If the database reports no types, fall back to the declared types, provided every column is declared.
    """
    source = resolve_table_source(table, queries)
    source_columns = [name.lower() for name in database.column_names(source)]
    require_columns(table, source_columns, ["inner_code"])
    declared_schema = (
        StructType([SCHEMAS[table][name] for name in source_columns])
        if set(source_columns) <= {*SCHEMAS[table].names}
        else None
    )
    return balanced_scan(
        database,
        source,
        _get_split_key_column(table, source_columns),
        declared_schema,
        _get_split_date_column(source_columns),
    )


def extract_return_inputs(
    database: Database, queries: Mapping[str, str] | None = None
) -> FundTables:
    """Extract and materialize each input of the return job once, so every pass sees the same rows."""
    return FundTables.load(
        database.spark,
        lambda table, columns: materialize(
            scan_table(database, table, columns, queries)
        ),
    )


def _get_split_key_column(table: str, columns: Sequence[str]) -> str:
    return next(
        name
        for name in SPLIT_KEY_COLUMNS
        if name in columns and name in SCHEMAS[table].names
    )


def _get_split_date_column(columns: Sequence[str]) -> str | None:
    return next((name for name in SPLIT_DATE_COLUMNS if name in columns), None)
