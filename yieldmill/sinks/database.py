"""Sync a SQL database table with a DataFrame.

Tasks load a staging table in parallel, and a single transaction then merges it into the target. The update is atomic:
readers see either the old or the new contents, even if the job fails partway.

Rows are inserted into both tables in key order. Otherwise, each insert would cost an index page read and write once
the index outgrows the database's cache.
"""

import sqlite3
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import closing
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import StringType, StructType

from yieldmill.plans.lineage import materialize_and_count
from yieldmill.sources.database import ALL_ROWS, NO_ROWS
from yieldmill.sources.dbapi import DbApiDatabase

# Approximate number of cells (rows x columns) each task buffers as Python objects and writes in one transaction.
TASK_CELLS = 1_000_000
# Every supported database accepts at least this many bind parameters per statement.
MAX_STATEMENT_PARAMETERS = 999


class TableSyncError(ValueError):
    """Raised when a DataFrame cannot be synced to its target table. The table is left unchanged."""


def sync_table(
    df: DataFrame,
    keys: Sequence[str],
    database: DbApiDatabase,
    table: str,
    insert_only: Collection[str] = (),
) -> None:
    """Upsert `df` into `table` on `keys` and delete the rows whose keys are not in `df`.

    The `insert_only` columns are set on insert and never updated. Null keys, duplicate keys or columns that do not
    match the table raise `TableSyncError`. The sync is idempotent.
    """
    source_columns, target_columns = (
        sorted(map(str.lower, names))
        for names in (df.columns, database.column_names(table))
    )
    if source_columns != target_columns or not keys or not set(keys) <= set(df.columns):
        raise TableSyncError(
            f"{table} has the columns {target_columns}, but the result has {source_columns} and the keys {list(keys)}"
        )
    materialized, n_rows = materialize_and_count(df)
    is_invalid_key = " OR ".join([*(f"{key} IS NULL" for key in keys), "_n > 1"])
    if (
        invalid_key := materialized.groupBy(*keys)
        .agg(count("*").alias("_n"))
        .filter(is_invalid_key)
        .drop("_n")
        .first()
    ):
        raise TableSyncError(f"the key {invalid_key.asDict()} is null or repeated")

    staging = f"{table}_{uuid.uuid4().hex[:8]}"
    index_prefix = staging.rpartition(".")[2]
    database.execute(
        f"CREATE TABLE {staging} AS SELECT 0 AS task_no, t.* FROM {table} t WHERE {NO_ROWS}"
    )
    try:
        database.execute(
            f"CREATE INDEX {index_prefix}_task ON {staging} (task_no)",
            f"CREATE UNIQUE INDEX {index_prefix}_key ON {staging} ({', '.join(keys)})",
        )
        n_partitions = n_rows * len(df.columns) // TASK_CELLS + 1
        _write_staging_table(
            materialized.repartitionByRange(n_partitions, *keys).sortWithinPartitions(
                *keys
            ),
            database,
            staging,
        )
        if database.fetch(f"SELECT COUNT(*) FROM {staging}") != [(n_rows,)]:
            raise TableSyncError(
                f"not all of the {n_rows} rows have reached the database"
            )
        database.execute(
            *_generate_sync_statements(table, staging, df.schema, keys, insert_only)
        )
    finally:
        database.execute(f"DROP TABLE {staging}")


def _write_staging_table(df: DataFrame, database: DbApiDatabase, staging: str) -> None:
    """Write `df` to the staging table. Each task replaces its own rows in one transaction, so retries are safe.

    Tasks prepare all bind parameters up front, because in some databases an open transaction blocks other tasks.
    """
    connect = database.connect
    n_columns = len(df.columns)
    placeholders = ", ".join([database.placeholder] * n_columns)
    chunk_size = max(MAX_STATEMENT_PARAMETERS // n_columns, 1) * n_columns
    insert_prefix = f"INSERT INTO {staging} (task_no, {', '.join(df.columns)})"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        with closing(connect()) as connection, closing(connection.cursor()) as cursor:
            params = []
            for batch in batches:
                params += chain.from_iterable(
                    zip(
                        *(
                            _to_bind_parameters(column, connection)
                            for column in batch.columns
                        )
                    )
                )
            chunks = [
                tuple(params[start : start + chunk_size])
                for start in range(0, len(params), chunk_size)
            ]
            cursor.execute(f"DELETE FROM {staging} WHERE task_no = {partition_id}")
            for chunk in chunks:
                cursor.execute(
                    f"{insert_prefix} VALUES {', '.join([f'({partition_id}, {placeholders})'] * (len(chunk) // n_columns))}",
                    chunk,
                )
            connection.commit()
        return iter(())

    df.mapInArrow(write_partition, "unused int").write.format("noop").mode(
        "append"
    ).save()


def _to_bind_parameters(column: pa.Array, connection: Any) -> list:
    """Convert an Arrow column to Python objects for use as bind parameters.

    Dates are expensive to construct and to serialize for SQLite, so each distinct date is converted only once.
    """
    if not pa.types.is_temporal(column.type):
        return (
            column.to_pylist()
            if column.null_count or not pa.types.is_primitive(column.type)
            else _to_python_list(column)
        )
    encoded = column.dictionary_encode(null_encoding="encode")
    dates = encoded.dictionary.to_pylist()
    if isinstance(connection, sqlite3.Connection):
        dates = [sqlite3.adapt(date, sqlite3.PrepareProtocol, date) for date in dates]
    return [dates[index] for index in _to_python_list(encoded.indices)]


def _to_python_list(array: pa.Array) -> list:
    return array.to_numpy(zero_copy_only=False).tolist()


def _generate_sync_statements(
    table: str,
    staging: str,
    schema: StructType,
    keys: Sequence[str],
    insert_only: Collection[str],
) -> Iterator[str]:
    columns = schema.names
    keys_match = " AND ".join(f"{staging}.{key} = {table}.{key}" for key in keys)
    yield f"DELETE FROM {table} WHERE NOT EXISTS (SELECT 1 FROM {staging} WHERE {keys_match})"
    if update_columns := [
        name for name in columns if name not in keys and name not in insert_only
    ]:
        assignments = (
            f"{name} = (SELECT {staging}.{name} FROM {staging} WHERE {keys_match})"
            for name in update_columns
        )
        column_pairs = (
            (f"{staging}.{name}", f"{table}.{name}") for name in update_columns
        )
        values_match = " AND ".join(
            f"({new} = {old} OR ({new} IS NULL AND {old} IS NULL))"
            for new, old in column_pairs
        )
        is_changed = f"NOT EXISTS (SELECT 1 FROM {staging} WHERE {keys_match} AND {values_match})"
        # The database's collation may ignore case or padding, so update every row if any updated column is a string.
        has_string_column = any(
            isinstance(schema[name].dataType, StringType) for name in update_columns
        )
        yield f"UPDATE {table} SET {', '.join(assignments)} WHERE {ALL_ROWS if has_string_column else is_changed}"
    is_new = f"NOT EXISTS (SELECT 1 FROM {table} WHERE {keys_match})"
    new_rows_sql = f"SELECT {', '.join(columns)} FROM {staging} WHERE {is_new} ORDER BY {', '.join(keys)}"
    yield f"INSERT INTO {table} ({', '.join(columns)}) {new_rows_sql}"
