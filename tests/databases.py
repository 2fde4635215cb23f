"""Embedded SQL databases for tests. No database server is required."""

import sqlite3
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from yieldmill.sources import settings
from yieldmill.sources.dbapi import DbApiDatabase
from yieldmill.sources.jdbc import JdbcDatabase
from yieldmill.sources.schemas import SCHEMAS


def copy_to_duckdb(
    file: Path, data_dir: str, tables: Iterable[str] = SCHEMAS, where: str = "true"
) -> Path:
    """Load the Parquet tables in `data_dir` into a DuckDB database file."""
    with duckdb.connect(str(file)) as connection:
        for table in tables:
            source_sql = f"read_parquet('{data_dir}/{table}.parquet/*.parquet')"
            connection.execute(
                f"CREATE TABLE {table} AS SELECT * FROM {source_sql} WHERE {where}"
            )
    return file


def open_duckdb(spark: SparkSession, file: Path) -> DbApiDatabase:
    """Return a read-only data source for a DuckDB database file."""
    return DbApiDatabase(spark, lambda: duckdb.connect(str(file), read_only=True))


def copy_to_derby(
    spark: SparkSession, name: str, tables: Mapping[str, DataFrame]
) -> JdbcDatabase:
    """Load tables into an in-memory Derby database in Spark's JVM. Derby uppercases unquoted identifiers."""
    url = f"jdbc:derby:memory:{name}"
    for table, df in tables.items():
        df.toDF(*map(str.upper, df.columns)).coalesce(1).write.jdbc(
            f"{url};create=true", table
        )
    return JdbcDatabase(spark, url)


def duckdb_settings(file: Path) -> dict[str, str]:
    """Return session settings for a DuckDB file. The credentials are placeholders, as it has no authentication."""
    return {
        settings.ADDRESS: f"dbapi:duckdb:{file.parent}",
        settings.DATABASE_NAME: file.name,
        settings.USER: "reader",
        settings.PASSWORD: "unused",
    }


class LoggedConnection(sqlite3.Connection):
    """SQLite connection that logs open and close events and SQL statements to a file next to the database."""

    def __init__(self, file: str, *args, **kwargs):
        super().__init__(file, *args, **kwargs)
        self.log_file = f"{file}.log"
        self.log("open")
        self.set_trace_callback(self.log)

    def log(self, event: str) -> None:
        with open(self.log_file, "a") as log:
            print(" ".join(event.split()), file=log)

    def close(self) -> None:
        self.log("close")
        super().close()
