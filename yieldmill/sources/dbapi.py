"""Read SQL databases through the Python DB-API, which unlike Spark's JDBC source supports bind parameters.

Each slice is a task that opens its own connection and streams its rows to Spark in Arrow batches, so a slice
may be larger than memory. Arrow-native cursors (ADBC, DuckDB) skip conversion to Python objects entirely.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from importlib import import_module
from itertools import chain, count, islice
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from yieldmill.sources.database import NO_ROWS, SLICE_INDEX, Database, as_subquery
from yieldmill.sources.schemas import SchemaError

logger = logging.getLogger(__name__)

BATCH_ROWS = 20_000

# Bytes of lookup rows that a task buffers before running them as one batch; about a million narrow rows.
LOOKUP_BYTES = 24 << 20

# Initial memory limit per DuckDB thread in a task; raised if a statement needs more.
DUCKDB_THREAD_BYTES = 256 << 20

_LOOKUP_VIEW = "_bound_lookups"
# Matches placeholders, plus quoted text and comments so that question marks inside them are skipped.
_PLACEHOLDER_TOKEN_PATTERN = re.compile(
    r"""'[^']*'|"[^"]*"|(\$\w*\$).*?\1|--[^\n]*|/\*.*?\*/|\?(?!\d)""", re.DOTALL
)

# Type mapping for drivers that use Python classes as type codes in `cursor.description`, as ODBC drivers do.
_PYTHON_TO_ARROW_TYPES = {
    bool: pa.bool_(),
    int: pa.int64(),
    float: pa.float64(),
    str: pa.string(),
    bytes: pa.binary(),
    bytearray: pa.binary(),
    date: pa.date32(),
    datetime: pa.timestamp("us"),
}

# Opens a cursor on a connection.
CursorFactory = Callable[[Any], Any]

# Converts a slice's named parameters to the form `cursor.execute` expects for the query's placeholders.
ParameterBinder = Callable[[Mapping[str, Any]], Sequence[Any] | Mapping[str, Any]]


@dataclass(frozen=True)
class Slice:
    """One execution of a parameterised query. Executions that share an `index` form one logical slice."""

    index: int
    parameters: Mapping[str, Any] = field(default_factory=dict)


def bind_by_position(*names: str) -> ParameterBinder:
    """Return a binder that maps the named parameters to positional placeholders in the given order."""
    return lambda parameters: [parameters[name] for name in names]


def default_cursor(connection: Any) -> Any:
    """Open the database driver's default cursor."""
    return connection.cursor()


class DbApiDatabase(Database):
    """A database accessed through a DB-API driver.

    `connect` opens a new connection. It is sent to the executors and must be picklable.
    `placeholder` is the driver's positional parameter marker. `open_cursor` creates the cursors
    that read rows; pass one if the driver's default cursor would buffer the entire result in memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        connect: Callable[[], Any],
        placeholder: str = "?",
        open_cursor: CursorFactory = default_cursor,
    ):
        super().__init__(spark)
        self.connect = connect
        self.placeholder = placeholder
        self.open_cursor = open_cursor

    def scan(
        self,
        source: str,
        predicates: Sequence[str],
        schema: StructType | None = None,
        labelled: bool = False,
    ) -> DataFrame:
        base_query = f"SELECT * FROM {source}"
        partitions = [
            _Run(index, f"{base_query} WHERE {predicate}")
            for index, predicate in enumerate(predicates)
        ]
        df = self._read(partitions, self._result_schema(base_query, None, schema))
        return df if labelled else df.drop(SLICE_INDEX)

    def query(self, sql: str, schema: StructType | None = None) -> DataFrame:
        return self._read([_Run(0, sql)], self._result_schema(sql, None, schema)).drop(
            SLICE_INDEX
        )

    def bound_scan(
        self,
        sql: str,
        slices: Sequence[Slice],
        bind: ParameterBinder = dict,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Run a parameterised query once per slice. Parameters are bound as values, never interpolated into SQL."""
        partitions = [
            _Run(query_slice.index, sql, bind(query_slice.parameters))
            for query_slice in slices
        ]
        if not partitions and schema is None:
            raise ValueError("a scan without slices needs a schema")
        return self._read(
            partitions,
            (
                self._result_schema(sql, partitions[0].parameters, schema)
                if partitions
                else schema
            ),
        )

    def bound_join(
        self,
        sql: str,
        lookups_df: DataFrame,
        parameters: Sequence[str],
        schema: StructType | None = None,
    ) -> DataFrame:
        """Run a query once per row of `lookups_df`, binding the `parameters` columns to the placeholders in order.

        This acts as a left lateral join: each lookup row appears once per result row, followed by the result columns,
        or once with nulls if unmatched. Lookups are repartitioned across all cores, with one connection per task.

        DuckDB scans the table for every statement, so a task's lookups are registered as one table of typed values
        and the query runs as a lateral join against it. Other databases run one query per lookup and need an index.
        """
        result_schema = self._result_schema(sql, [None] * len(parameters), schema)
        connect = self.connect
        open_cursor = self.open_cursor
        arrow_schema = to_arrow_schema(result_schema)
        output_schema = _build_positional_schema([*lookups_df.schema, *result_schema])
        lateral_sql = self._lateral_form(
            sql, to_arrow_schema(lookups_df.schema).empty_table().select(parameters)
        )

        def fetch_matches(connection: Any, values: list) -> Iterator[list[pa.Array]]:
            is_empty = True
            with closing(open_cursor(connection)) as cursor:
                for batch in filter(
                    len, _fetch_batches(cursor, sql, values, arrow_schema)
                ):
                    is_empty = False
                    yield batch.columns
            if is_empty:
                yield [pa.nulls(1, data_type) for data_type in arrow_schema.types]

        def join_per_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as connection:
                for lookup in (
                    batch.slice(i, 1) for batch in batches for i in range(len(batch))
                ):
                    for matches in fetch_matches(
                        connection, [lookup[name][0].as_py() for name in parameters]
                    ):
                        lookup_columns = (
                            pa.repeat(column[0], len(matches[0]))
                            for column in lookup.columns
                        )
                        yield pa.record_batch(
                            [*lookup_columns, *matches], output_schema.names
                        )

        def join_per_batch(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with _managed_cursor(connect, open_cursor) as cursor:
                for batch in _coalesce_batches(batches):
                    for indices, matches in _run_lateral_lookups(
                        cursor, lateral_sql, batch.select(parameters), arrow_schema
                    ):
                        yield pa.record_batch(
                            [*batch.take(indices).columns, *matches],
                            output_schema.names,
                        )

        repartitioned_df = lookups_df.repartition(
            self.spark.sparkContext.defaultParallelism
        )
        joined_df = repartitioned_df.mapInArrow(
            join_per_batch if lateral_sql else join_per_row, output_schema
        )
        return joined_df.toDF(*lookups_df.columns, *result_schema.names)

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with closing(self.connect()) as connection, closing(
            connection.cursor()
        ) as cursor:
            for statement in statements:
                cursor.execute(statement)
            connection.commit()

    def fetch(self, sql: str) -> list[tuple]:
        with _managed_cursor(self.connect) as cursor:
            cursor.execute(sql)
            return [tuple(row) for row in cursor.fetchall()]

    def column_names(self, source: str) -> list[str]:
        with _managed_cursor(self.connect) as cursor:
            cursor.execute(f"SELECT * FROM {source} WHERE {NO_ROWS}")
            return [column[0] for column in cursor.description]

    def _result_schema(
        self, sql: str, parameters: Any, declared_schema: StructType | None
    ) -> StructType:
        """Resolve the schema from an Arrow cursor, falling back to `declared_schema`, then `cursor.description`."""
        with _managed_cursor(self.connect, self.open_cursor) as cursor:
            reader = _try_execute_arrow(
                cursor, f"SELECT * FROM {as_subquery(sql)} WHERE {NO_ROWS}", parameters
            )
            if reader is not None:
                return from_arrow_schema(reader.schema, prefer_timestamp_ntz=True)
            if declared_schema is not None:
                return declared_schema
            # Not every query is valid as a subquery. Closing the cursor before the first fetch abandons the query.
            _execute(cursor, sql, parameters)
            return _schema_from_description(cursor.description or ())

    def _lateral_form(self, sql: str, empty_lookups: pa.Table) -> str | None:
        """Rewrite the query as a lateral join against `_LOOKUP_VIEW`, or return None if the database cannot run it."""
        counter = count()
        correlated_sql = _PLACEHOLDER_TOKEN_PATTERN.sub(
            lambda token: (
                f" {_LOOKUP_VIEW}._bound_{next(counter)} "
                if token[0] == "?"
                else token[0]
            ),
            sql,
        )
        statement = f"SELECT {_LOOKUP_VIEW}._bound_place, scanned.* FROM {_LOOKUP_VIEW}, LATERAL {as_subquery(correlated_sql)}"
        with _managed_cursor(self.connect, self.open_cursor) as cursor:
            if not _is_duckdb(cursor) or next(counter) != empty_lookups.num_columns:
                return None
            try:
                _register_lookups(cursor, empty_lookups)
                cursor.execute(f"EXPLAIN {statement}")
            except import_module("duckdb").Error as error:
                logger.warning("the lookups are answered one at a time: %s", error)
                return None
        return statement

    def _read(self, partitions: Sequence["_Run"], schema: StructType) -> DataFrame:
        # Data source options must be strings, so each scan registers its own source that closes over its reader.
        reader = _Reader(
            self.connect, self.open_cursor, partitions, to_arrow_schema(schema)
        )
        source_name = f"dbapi_{uuid.uuid4().hex}"
        positional_schema = _build_positional_schema(
            [StructField(SLICE_INDEX, IntegerType()), *schema]
        )

        class Scan(DataSource):
            @classmethod
            def name(cls) -> str:
                return source_name

            def reader(self, schema: StructType) -> DataSourceReader:
                return reader

        self.spark.dataSource.register(Scan)
        return (
            self.spark.read.format(source_name)
            .schema(positional_schema)
            .load()
            .toDF(SLICE_INDEX, *schema.names)
        )


@dataclass
class _Run(InputPartition):
    index: int
    sql: str
    parameters: Any = None


@dataclass
class _Reader(DataSourceReader):
    connect: Callable[[], Any]
    open_cursor: CursorFactory
    runs: Sequence[_Run]
    schema: pa.Schema

    def partitions(self) -> Sequence[InputPartition]:
        return list(self.runs)

    def read(self, partition: _Run | None) -> Iterator[pa.RecordBatch]:
        """Yield batches with the slice index prepended. Columns are named by position, as result names may repeat."""
        if partition is None:
            return
        slice_index = pa.scalar(partition.index, pa.int32())
        names = [f"_{i}" for i in range(len(self.schema) + 1)]
        with _managed_cursor(self.connect, self.open_cursor) as cursor:
            for batch in _fetch_batches(
                cursor, partition.sql, partition.parameters, self.schema
            ):
                yield pa.record_batch(
                    [pa.repeat(slice_index, len(batch)), *batch.columns], names=names
                )


def _build_positional_schema(fields: Sequence[StructField]) -> StructType:
    return StructType(
        [
            StructField(f"_{i}", struct_field.dataType)
            for i, struct_field in enumerate(fields)
        ]
    )


@contextmanager
def _managed_cursor(
    connect: Callable[[], Any], open_cursor: CursorFactory = default_cursor
) -> Iterator[Any]:
    """Yield a cursor on a new connection, closing both on exit."""
    with closing(connect()) as connection, closing(open_cursor(connection)) as cursor:
        yield cursor


def _execute(cursor: Any, sql: str, parameters: Any) -> None:
    # Some drivers treat a percent sign as a placeholder whenever a parameter list is passed, even an empty one.
    cursor.execute(*((sql, parameters) if parameters else (sql,)))


def _is_duckdb(cursor: Any) -> bool:
    return hasattr(cursor, "sql") and hasattr(cursor, "to_arrow_reader")


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= LOOKUP_BYTES:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, n_bytes = [], 0
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _register_lookups(cursor: Any, lookups: pa.RecordBatch | pa.Table) -> None:
    columns = {f"_bound_{i}": column for i, column in enumerate(lookups.columns)}
    cursor.register(
        _LOOKUP_VIEW, pa.table({"_bound_place": np.arange(len(lookups)), **columns})
    )


def _run_lateral_lookups(
    cursor: Any, statement: str, lookups: pa.RecordBatch, result_schema: pa.Schema
) -> Iterator[tuple[np.ndarray, list[pa.Array]]]:
    """Yield (lookup row indices, result columns) per batch, followed by null results for unmatched lookups."""
    _register_lookups(cursor, lookups)
    is_unmatched = np.ones(len(lookups), bool)
    for batch in _fetch_batches(
        cursor,
        statement,
        None,
        result_schema.insert(0, pa.field("_bound_place", pa.int64())),
    ):
        indices = batch.column(0).to_numpy()
        is_unmatched[indices] = False
        yield indices, batch.columns[1:]
    if len(indices := np.flatnonzero(is_unmatched)):
        yield indices, [
            pa.nulls(len(indices), data_type) for data_type in result_schema.types
        ]


def _try_execute_arrow(
    cursor: Any, sql: str, parameters: Any
) -> pa.RecordBatchReader | None:
    """Return the query result as an Arrow stream, or None if the cursor does not support Arrow."""
    if _is_duckdb(cursor):
        # DuckDB streams a relation, whereas its `execute` materialises the entire result first.
        return cursor.sql(sql, params=parameters or None).to_arrow_reader(BATCH_ROWS)
    if hasattr(cursor, "fetch_record_batch"):
        _execute(cursor, sql, parameters)
        return cursor.fetch_record_batch()
    return None


def _get_memory_settings(cursor: Any) -> tuple[str, bool, int]:
    names = ("memory_limit", "lock_configuration", "threads")
    return cursor.execute(
        "SELECT " + ", ".join(f"current_setting('{name}')" for name in names)
    ).fetchall()[0]


@cache
def _get_default_memory_limit() -> str:
    with closing(import_module("duckdb").connect(config={"threads": 1})) as connection:
        return _get_memory_settings(connection)[0]


def _stream_duckdb_result(
    cursor: Any, sql: str, parameters: Any
) -> Iterator[pa.RecordBatch]:
    """Stream the result under a reduced memory limit, unless the connection has a custom or locked limit.

    DuckDB caches every table block it reads until it reaches its limit, by default most of the machine's memory.
    Under the reduced limit it evicts blocks and spills sorts, joins and aggregations. A statement that cannot spill,
    such as an exact median, is retried under the default limit. Once rows have been emitted, only a Spark task retry
    can restart it, so the limit quadruples with each task attempt.
    """
    memory_limit, is_locked, n_threads = _get_memory_settings(cursor)
    if is_locked or memory_limit != _get_default_memory_limit():
        yield from _try_execute_arrow(cursor, sql, parameters)
        return
    attempt = task_context.attemptNumber() if (task_context := TaskContext.get()) else 0
    cursor.execute(
        f"SET memory_limit = '{DUCKDB_THREAD_BYTES * n_threads * 4**attempt}B'"
    )
    try:
        reader = _try_execute_arrow(cursor, sql, parameters)
        prefetched = list(islice(reader, 1))
    except (import_module("duckdb").OperationalError, OSError) as error:
        logger.warning(
            "the statement starts again with up to %s of memory: %s",
            memory_limit,
            error,
        )
        cursor.execute("RESET memory_limit")
        reader, prefetched = _try_execute_arrow(cursor, sql, parameters), []
    yield from chain(prefetched, reader)
    cursor.execute("RESET memory_limit")


def _fetch_batches(
    cursor: Any, sql: str, parameters: Any, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    reader = (_stream_duckdb_result if _is_duckdb(cursor) else _try_execute_arrow)(
        cursor, sql, parameters
    )
    if reader is not None:
        yield from (batch.rename_columns(schema.names).cast(schema) for batch in reader)
        return
    _execute(cursor, sql, parameters)
    while rows := cursor.fetchmany(BATCH_ROWS):
        columns = zip(zip(*rows), schema.types, strict=True)
        yield pa.record_batch(
            [pa.array(values).cast(data_type) for values, data_type in columns],
            schema=schema,
        )


def _schema_from_description(description: Sequence[Sequence]) -> StructType:
    """Build a schema from `cursor.description`. Types are never inferred from rows, since later rows could differ."""
    fields = [
        (
            name,
            (
                pa.decimal128(precision, scale)
                if type_code is Decimal
                else _PYTHON_TO_ARROW_TYPES.get(type_code)
            ),
        )
        for name, type_code, _, _, precision, scale, _ in description
    ]
    untyped = [name for name, data_type in fields if data_type is None]
    if untyped or not fields:
        raise SchemaError(
            f"the database reports no type for {', '.join(untyped) or 'the result'}; declare a schema"
        )
    return from_arrow_schema(pa.schema(fields), prefer_timestamp_ntz=True)
