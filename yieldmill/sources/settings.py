"""Database connections configured through the Spark session, so jobs contain no URLs or passwords.

The URL scheme determines how to connect:

- `jdbc:...` uses Spark's JDBC source with `<url>;<database name>`.
- `dbapi:<module>:<host>` uses that DB-API module. For `sqlite3` and `duckdb`, the host is a directory accessible to
  all executors and the database name is a file in it, opened read-only unless the job needs to write.

Each `spark.jdbc.option.<name>` setting is passed as a JDBC source option or as a keyword argument to the module's
`connect`, such as `port`. For `connect`, integer strings, `true` and `false` are parsed into `int` and `bool` values.

Spark's JDBC source supports neither bind parameters nor transactional writes. For those, `get_dbapi_database`
connects to the same JDBC URL through the matching DB-API module.
"""

import importlib
import json
import os
import re
from contextlib import closing
from datetime import date, datetime
from decimal import Decimal
from functools import cache, partial
from pathlib import Path
from typing import Any

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from yieldmill.sources.database import Database
from yieldmill.sources.dbapi import DbApiDatabase, default_cursor
from yieldmill.sources.jdbc import JdbcDatabase
from yieldmill.sources.ranges import build_balanced_predicates

# Spark config keys for the connection URL, database name, user and password.
ADDRESS = "spark.jdbc.driver"
DATABASE_NAME = "spark.jdbc.databasename"
USER = "spark.jdbc.user"
PASSWORD = "spark.jdbc.password"
OPTION_PREFIX = "spark.jdbc.option."

# DB-API module for each JDBC subprotocol.
JDBC_MODULES = {
    "duckdb": "duckdb",
    "mariadb": "pymysql",
    "mysql": "pymysql",
    "postgresql": "psycopg2",
    "sqlite": "sqlite3",
    "sqlserver": "pymssql",
}
_JDBC_ADDRESS = re.compile(r"jdbc:(\w+):(?://([^:/;?]+)(?::(\d+))?/?)?([^;?]*)(.*)")


class SettingError(ValueError):
    """Raised when a session setting is missing or invalid."""


def get_required_settings(spark: SparkSession, *keys: str) -> list[str]:
    """Return the values of the given session settings, or raise `SettingError` listing all missing keys."""
    values = {key: spark.conf.get(key, None) for key in keys}
    missing_keys = [key for key, value in values.items() if value is None]
    if missing_keys:
        raise SettingError(f"missing session settings: {', '.join(missing_keys)}")
    return list(values.values())


def get_session_database(spark: SparkSession) -> Database:
    """Return the database configured in the session settings."""
    url, db_name, credentials, options = _get_connection_settings(spark)
    if url.startswith("jdbc:"):
        return JdbcDatabase(
            spark, f"{url};{db_name}" if db_name else url, credentials | options
        )
    return get_dbapi_database(spark)


def get_dbapi_database(spark: SparkSession, writable: bool = False) -> DbApiDatabase:
    """Return the session's database via DB-API. Any options in a JDBC URL must be supported by the DB-API module."""
    url, db_name, credentials, options = _get_connection_settings(spark)
    scheme, driver, host = [*url.split(":", 2), "", ""][:3]
    if scheme == "jdbc" and driver in JDBC_MODULES:
        _, server, port, path, url_suffix = _JDBC_ADDRESS.fullmatch(
            f"{url};{db_name}"
        ).groups()
        url_options = dict(re.findall(r"[;?&]([^;&=]+)=([^;&]*)", url_suffix)) | (
            {"port": port} if port else {}
        )
        url_db_names = [
            url_options.pop(key)
            for key in list(url_options)
            if key.lower() in ("database", "databasename")
        ]
        db_name = (server and path) or next(
            iter(url_db_names), "" if "=" in db_name else db_name
        )
        driver, host, options = (
            JDBC_MODULES[driver],
            server or path,
            url_options | options,
        )
    elif scheme != "dbapi" or not driver or not host:
        raise SettingError(
            f"{ADDRESS} must look like 'dbapi:<module>:<host>' or 'jdbc:{'|'.join(JDBC_MODULES)}:...'"
        )
    placeholder = (
        "%s"
        if importlib.import_module(driver).paramstyle in ("format", "pyformat")
        else "?"
    )
    connect_kwargs = {key: _parse_option_value(value) for key, value in options.items()}
    connect = partial(
        _connect, driver, host, db_name, credentials, connect_kwargs, writable
    )
    return DbApiDatabase(
        spark, connect, placeholder, partial(_open_streaming_cursor, driver)
    )


def read_sql(
    spark: SparkSession,
    sql: str,
    split_by: str | None = None,
    schema: StructType | None = None,
    split_like: str | None = None,
) -> DataFrame:
    """Run a SQL query on the session's database and return the result as a DataFrame.

    The result is read in a single task unless `split_by` names one of its integer columns. In that case the rows are
    counted first, and a large result is range-partitioned on that column and read in parallel.
    For an expensive query, set `split_like` to a table with the same column to count that table instead.
    Use `schema` for databases that do not report column types.
    """
    if not split_by:
        return get_session_database(spark).query(sql, schema)
    database, source = get_session_database(spark).prepare(sql)
    return database.scan(
        source,
        build_balanced_predicates(database, split_like or source, split_by),
        schema,
    )


def _get_connection_settings(
    spark: SparkSession,
) -> tuple[str, str, dict[str, str], dict[str, str]]:
    url, db_name, user, password = get_required_settings(
        spark, ADDRESS, DATABASE_NAME, USER, PASSWORD
    )
    conf_items = spark.conf.getAll.items()
    options = {
        key.removeprefix(OPTION_PREFIX): value
        for key, value in conf_items
        if key.startswith(OPTION_PREFIX)
    }
    return url, db_name, {"user": user, "password": password}, options


def _parse_option_value(value: str) -> str | int | bool:
    return (
        json.loads(value)
        if re.fullmatch(r"true|false|0|-?[1-9][0-9]*", value)
        else value
    )


def _connect(
    module_name: str, host: str, name: str, login: dict, options: dict, writable: bool
) -> Any:
    module = importlib.import_module(module_name)
    if module_name == "sqlite3":
        for python_type in (date, datetime, Decimal):
            module.register_adapter(python_type, str)
        mode = "rw" if writable else "ro"
        return module.connect(
            f"{Path(host, name).absolute().as_uri()}?mode={mode}", uri=True, **options
        )
    if module_name == "duckdb":
        return module.connect(
            str(Path(host, name)),
            read_only=not writable,
            config=_get_duckdb_task_limits(options) | options,
        )
    return module.connect(host=host, database=name, **login, **options)


def _get_duckdb_task_limits(options: dict) -> dict[str, int | str]:
    """Return options that limit DuckDB to the current Spark task's resources, if running inside a task.

    By default, each connection starts threads for all cores and uses unbounded read-ahead, so Python worker memory
    grows with the table size. It also spills next to the database file instead of to the executor's local disk.
    """
    context = TaskContext.get()
    limits = (
        {
            "threads": context.cpus(),
            "async_threads": context.cpus(),
            "read_ahead_depth": 0,
        }
        if context
        else {}
    )
    # DuckDB rejects a custom temp directory when external access is disabled.
    if (
        context
        and "enable_external_access" not in options
        and (local_dirs := os.environ.get("SPARK_LOCAL_DIRS"))
    ):
        limits["temp_directory"] = str(
            Path(local_dirs.split(",")[0], f"duckdb-{os.getpid()}")
        )
    return {
        name: value
        for name, value in limits.items()
        if name in _get_duckdb_option_names()
    }


@cache
def _get_duckdb_option_names() -> frozenset[str]:
    with closing(
        importlib.import_module("duckdb").connect(config={"threads": 1})
    ) as connection:
        return frozenset(
            name
            for (name,) in connection.execute(
                "SELECT name FROM duckdb_settings()"
            ).fetchall()
        )


def _open_streaming_cursor(module_name: str, connection: Any) -> Any:
    """Open a cursor that fetches rows lazily. The default MySQL and PostgreSQL cursors buffer the entire result."""
    if module_name in ("pymysql", "MySQLdb"):
        return connection.cursor(
            importlib.import_module(f"{module_name}.cursors").SSCursor
        )
    if module_name in ("psycopg", "psycopg2"):
        return connection.cursor(name="scan")
    return default_cursor(connection)
