"""Tests for SQL database sources, using SQLite for DB-API and Spark's bundled Derby for JDBC."""

import sqlite3
import sys
from collections import Counter
from contextlib import closing
from datetime import timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct, upper, when
from pyspark.sql.types import StructType

from tests.compare import sort_rows, collect_sorted_rows
from tests.databases import LoggedConnection, open_duckdb
from tests.samples import FIRST_DAY, EDGE_CASE_TIMESTAMPS, at
from yieldmill.ingest.report import export_report
from yieldmill.sources import settings
from yieldmill.sources.dbapi import DbApiDatabase, Slice, bind_by_position
from yieldmill.sources.jdbc import MYSQL_STREAMING_FETCH_SIZE, JdbcDatabase
from yieldmill.sources.mapping import map_rows, map_rows_in_python
from yieldmill.sources.ranges import (
    KeyRange,
    build_balanced_predicates,
    build_range_predicates,
    get_key_bounds,
    range_scan,
)
from yieldmill.sources.schemas import SchemaError

# The last title is test data that mimics a SQL injection.
TITLES = ["plain", "", "100%?", "x'; DROP TABLE books; --"]
IDS = [*range(1, 21), *range(10**6, 10**6 + 180), 2**62, None]
BOOKS = [(book_id, TITLES[index % 4]) for index, book_id in enumerate(IDS)]
LOANS = [
    *((book_id, FIRST_DAY) for book_id in IDS[:50]),
    *((7, FIRST_DAY + timedelta(milliseconds=7 * n**3)) for n in range(300)),
    *(
        (7, timestamp)
        for timestamp in [None, *EDGE_CASE_TIMESTAMPS[:2], EDGE_CASE_TIMESTAMPS[-1]]
    ),
]
DERBY_URL = "jdbc:derby:memory:books"

# SQLite does not report column types, so its scans need explicit schemas.
BOOK_SCHEMA = StructType().add("id", "long").add("title", "string")
LOAN_SCHEMA = StructType().add("id", "long").add("lent_at", "timestamp_ntz")
NUMBERS_SCHEMA = StructType().add("n", "long").add("other", "long")


@pytest.fixture
def sqlite(spark, tmp_path):
    db_path = str(tmp_path / "books.db")
    with closing(sqlite3.connect(db_path)) as connection, connection:
        connection.execute("CREATE TABLE books (id INTEGER, title TEXT)")
        connection.executemany("INSERT INTO books VALUES (?, ?)", BOOKS)
        connection.execute("CREATE TABLE loans (id INTEGER, lent_at TEXT)")
        connection.executemany(
            "INSERT INTO loans VALUES (?, ?)",
            [(book_id, lent_at and str(lent_at)) for book_id, lent_at in LOANS],
        )
    return DbApiDatabase(
        spark, partial(sqlite3.connect, db_path, factory=LoggedConnection)
    )


@pytest.fixture
def events(sqlite, tmp_path):
    return lambda: Path(tmp_path / "books.db.log").read_text().splitlines()


@pytest.fixture(scope="module")
def derby(spark):
    books_df = spark.createDataFrame(BOOKS, "ID long, TITLE string").coalesce(1)
    books_df.write.option("createTableColumnTypes", "TITLE varchar(50)").jdbc(
        f"{DERBY_URL};create=true", "books"
    )
    spark.createDataFrame(LOANS, "ID long, LENT_AT timestamp_ntz").coalesce(
        1
    ).write.jdbc(DERBY_URL, "loans")
    return JdbcDatabase(spark, DERBY_URL)


@pytest.fixture(params=["sqlite", "derby"])
def database(request):
    return request.getfixturevalue(request.param)


def test_query_is_pushed_down_to_database(database):
    df = database.query(
        "SELECT COUNT(*) AS n, MAX(id) AS top FROM books;", NUMBERS_SCHEMA
    )
    assert collect_sorted_rows(df) == [(len(BOOKS), 2**62)]


def test_scan_reads_one_slice_per_predicate_even_if_empty_or_overlapping(database):
    df = database.scan(
        "books",
        ["id <= 2", "id < 0", "id = 2 OR id IS NULL"],
        BOOK_SCHEMA,
        labelled=True,
    )
    assert collect_sorted_rows(df.drop(df.columns[-1])) == [
        (0, 1),
        (0, 2),
        (2, None),
        (2, 2),
    ]


def test_range_scan_reads_only_within_bounds(database):
    df = range_scan(database, "books", "id", KeyRange(1, 20), 2, BOOK_SCHEMA)
    expected = [(0, 1, 10, n) if n <= 10 else (1, 11, 20, n) for n in range(1, 21)]
    assert collect_sorted_rows(df.drop(df.columns[-1])) == expected
    assert get_key_bounds(database, "books", "id") == KeyRange(1, 2**62)


def test_balanced_predicates_cover_each_row_once_with_skewed_keys(database):
    predicates = build_balanced_predicates(database, "books", "id", slice_rows=40)
    rows = collect_sorted_rows(
        database.scan("books", predicates, BOOK_SCHEMA, labelled=True)
    )
    assert sort_rows(row[1:] for row in rows) == sort_rows(BOOKS)
    assert max(Counter(index for index, *_ in rows).values()) <= 60


def test_balanced_predicates_split_hot_key_by_date(database):
    predicates = build_balanced_predicates(
        database, "loans", "id", slice_rows=40, date="lent_at"
    )
    rows = collect_sorted_rows(
        database.scan("loans", predicates, LOAN_SCHEMA, labelled=True)
    )
    assert sort_rows(row[1:] for row in rows) == collect_sorted_rows(
        database.query("SELECT * FROM loans", LOAN_SCHEMA)
    )
    assert (
        len(rows) == len(LOANS)
        and max(Counter(index for index, *_ in rows).values()) <= 60
    )


def test_balanced_predicates_use_one_query_per_level(sqlite, events):
    assert (
        len(
            build_balanced_predicates(
                sqlite, "(SELECT * FROM books WHERE id < 2e6) t", "id", slice_rows=1
            )
        )
        == 200
    )
    assert sum("GROUP BY" in event for event in events()) == 3


def test_range_predicates_use_split_points_as_inclusive_upper_bounds(sqlite):
    df = sqlite.scan(
        "books", build_range_predicates("id", [20, 5, 5]), BOOK_SCHEMA, labelled=True
    )
    assert collect_sorted_rows(df.groupBy("slice_index").count()) == [
        (0, 6),
        (1, 15),
        (2, 181),
    ]


@given(st.integers(-(2**63), 2**63 - 1), st.integers(0, 2**64), st.integers(1, 50))
def test_split_ranges_are_contiguous_and_evenly_sized(low, width, n_splits):
    subranges = KeyRange(low, low + width - 1).split(n_splits)
    assert [subrange.low for subrange in subranges] + [low + width] == [low] + [
        subrange.high + 1 for subrange in subranges
    ]
    assert {subrange.high - subrange.low + 1 for subrange in subranges} <= {
        width // n_splits,
        width // n_splits + 1,
    }


@pytest.mark.parametrize(
    ("placeholder", "bind"), [("?", bind_by_position("title")), (":title", dict)]
)
def test_parameters_are_bound_as_values(sqlite, placeholder, bind):
    slices = [Slice(index, {"title": title}) for index, title in enumerate(TITLES)]
    df = sqlite.bound_scan(
        f"SELECT id, title FROM books WHERE title = {placeholder}",
        slices,
        bind,
        BOOK_SCHEMA,
    )
    assert collect_sorted_rows(df) == sort_rows(
        (TITLES.index(title), book_id, title) for book_id, title in BOOKS
    )


def test_scan_issues_one_query_per_slice(sqlite, events):
    sqlite.scan("books", ["id = 1", "id = 2"], BOOK_SCHEMA).collect()
    expected = [
        "SELECT * FROM books WHERE id = 1",
        "SELECT * FROM books WHERE id = 2",
        *["close", "open"] * 3,
    ]
    assert sorted(events()) == sorted(expected)


def test_connections_are_closed_after_failure(sqlite, events):
    with pytest.raises(sqlite3.OperationalError):
        sqlite.fetch("SELECT nothing FROM books")
    with pytest.raises(PySparkException, match="no such column"):
        sqlite.scan("books", ["missing = 1"], BOOK_SCHEMA).collect()
    assert events().count("open") == events().count("close") > 1


def test_slice_larger_than_batch_size_is_streamed(sqlite):
    sequence_sql = "WITH RECURSIVE r(n) AS (SELECT 1 UNION ALL SELECT n + 1 FROM r WHERE n < 50000) SELECT n, n FROM r"
    df = sqlite.query(sequence_sql, NUMBERS_SCHEMA).toDF("n", "again")
    assert collect_sorted_rows(df.agg(count("*"), F.sum("again"))) == [
        (50_000, 50_000 * 50_001 // 2)
    ]


def test_column_with_leading_nulls_is_not_inferred_as_string(sqlite):
    sequence_cte = "WITH RECURSIVE r(n) AS (SELECT 1 UNION ALL SELECT n + 1 FROM r WHERE n < 30000)"
    leading_nulls_sql = (
        f"{sequence_cte} SELECT n, CASE WHEN n > 29998 THEN n END AS other FROM r"
    )
    with pytest.raises(SchemaError, match="no type for n, other; declare a schema"):
        sqlite.query(leading_nulls_sql)
    assert collect_sorted_rows(
        sqlite.query(leading_nulls_sql, NUMBERS_SCHEMA).select("other").dropna()
    ) == [(29_999,), (30_000,)]


def test_custom_cursor_provides_schema_and_rows(spark):
    def open_cursor(_connection):
        batches = iter([[(None, Decimal("1.5"))], [(7, Decimal("0.0001"))], []])
        description = [
            ("id", int, None, 8, 19, 0, True),
            ("price", Decimal, None, 9, 12, 4, True),
        ]
        return SimpleNamespace(
            description=description,
            execute=str,
            fetchmany=lambda _: next(batches),
            close=str,
        )

    df = DbApiDatabase(
        spark, lambda: SimpleNamespace(close=str), open_cursor=open_cursor
    ).query("any text")
    assert df.dtypes == [("id", "bigint"), ("price", "decimal(12,4)")]
    assert collect_sorted_rows(df) == [(None, Decimal("1.5")), (7, Decimal("0.0001"))]


@pytest.mark.parametrize(
    ("module_name", "address", "name"),
    [
        ("pymssql", "jdbc:sqlserver://db:1444;timeout=5", "DatabaseName=funds"),
        ("pymssql", "jdbc:sqlserver://db:1444;timeout=5", "funds"),
        ("psycopg2", "jdbc:postgresql://db:1444/funds?timeout=5", ""),
    ],
)
def test_jdbc_url_is_converted_to_dbapi_connection_args(
    spark, configure, monkeypatch, module_name, address, name
):
    # Mock the driver module; the host and credentials are dummy values.
    mock_driver = Mock(paramstyle="pyformat")
    monkeypatch.setitem(sys.modules, module_name, mock_driver)
    configure(
        {
            settings.ADDRESS: address,
            settings.DATABASE_NAME: name,
            settings.USER: "me",
            settings.PASSWORD: "pw",
        }
    )
    settings.get_dbapi_database(spark).connect()
    mock_driver.connect.assert_called_once_with(
        host="db", database="funds", user="me", password="pw", port=1444, timeout=5
    )


def test_bound_join_binds_values_per_row_and_keeps_unmatched_rows(
    spark, sqlite, events
):
    lookup_rows = [(title, 9) for title in [*TITLES, TITLES[0], "unknown", None]]
    lookups_df = spark.createDataFrame(lookup_rows, "wanted string, below long")
    joined_df = sqlite.bound_join(
        "SELECT * FROM books WHERE id < ? AND title = ?",
        lookups_df,
        ["below", "wanted"],
        BOOK_SCHEMA,
    )
    matches = {
        title: [book for book in BOOKS[:8] if book[1] == title] or [(None, None)]
        for title, _ in lookup_rows
    }
    assert collect_sorted_rows(joined_df) == sort_rows(
        (*lookup, *book) for lookup in lookup_rows for book in matches[lookup[0]]
    )
    assert events().count("open") == events().count("close")


@pytest.fixture
def column_store(spark, tmp_path):
    with duckdb.connect(str(tmp_path / "books.duckdb")) as connection:
        connection.execute("CREATE TABLE books (id BIGINT, title TEXT)")
        connection.executemany("INSERT INTO books VALUES (?, ?)", BOOKS[:8])
    return open_duckdb(spark, tmp_path / "books.duckdb")


def test_duckdb_batches_lookups_into_one_statement_per_task(spark, column_store):
    sql = "SELECT title, txid_current()::BIGINT AS statement FROM books WHERE id = ? AND title <> 'why?' -- or else?"
    rows = column_store.bound_join(
        sql, spark.range(800).selectExpr("id % 8 + 1 AS wanted"), ["wanted"]
    ).collect()
    assert Counter((row.wanted, row.title) for row in rows) == dict.fromkeys(
        BOOKS[:8], 100
    )
    assert len({row.statement for row in rows}) == 1


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT * FROM books WHERE title = ? AND id < ?;",
        "SELECT COUNT(*) AS n, MAX(id) AS top FROM books WHERE title = ? AND id < ?",
        "WITH own AS (SELECT * FROM books WHERE title = ?) SELECT id FROM own WHERE id < ? ORDER BY id DESC LIMIT 1",
        "SELECT id FROM books WHERE title = ? ORDER BY id LIMIT ?",
    ],
)
def test_batched_lookups_match_individual_queries(spark, column_store, sql):
    lookup_rows = [
        (title, upper_bound)
        for title in [*TITLES, TITLES[0], "unknown", None]
        for upper_bound in (1, 9, None)
    ]
    lookups_df = spark.createDataFrame(lookup_rows, "wanted string, below long")
    joined_df = column_store.bound_join(sql, lookups_df, lookups_df.columns)
    null_result = [(None,) * (len(joined_df.columns) - 2)]
    with column_store.connect() as connection:
        expected = [
            (*params, *row)
            for params in lookup_rows
            for row in connection.execute(sql, params).fetchall() or null_result
        ]
    assert collect_sorted_rows(joined_df) == sort_rows(expected)


def test_export_report_runs_sql_unchanged_and_preserves_row_order(
    sqlite, events, tmp_path
):
    sql = "WITH few AS (SELECT * FROM books WHERE id <= ?) SELECT * FROM few ORDER BY id DESC"
    export_report(sqlite, sql, str(tmp_path / "report"), [[9]], BOOK_SCHEMA)
    report_df = export_report(
        sqlite, sql, str(tmp_path / "report"), [[3], [0], [1]], BOOK_SCHEMA
    )
    assert collect_sorted_rows(report_df) == [
        (0, 1, *BOOKS[2]),
        (0, 2, *BOOKS[1]),
        (0, 3, *BOOKS[0]),
        (2, 1, *BOOKS[0]),
    ]
    assert sql.replace("?", "3") in events()


def test_settings_forward_driver_options_and_use_streaming_cursor(
    spark, configure, monkeypatch
):
    # Mock the driver module; the host and credentials are dummy values.
    mock_driver = Mock(paramstyle="pyformat")
    monkeypatch.setitem(sys.modules, "pymysql", mock_driver)
    monkeypatch.setitem(sys.modules, "pymysql.cursors", mock_driver.cursors)
    options = {"port": 3307, "ssl_verify_cert": True, "charset": "utf8mb4"}
    configure(
        {
            settings.OPTION_PREFIX + name: str(value).lower()
            for name, value in options.items()
        }
    )
    configure(
        {
            settings.DATABASE_NAME: "funds",
            settings.USER: "reader",
            settings.PASSWORD: "1234",
        }
    )
    configure({settings.ADDRESS: "dbapi:pymysql:db"})
    database = settings.get_session_database(spark)
    database.open_cursor(database.connect())
    mock_driver.connect.assert_called_once_with(
        host="db", database="funds", user="reader", password="1234", **options
    )
    mock_driver.connect().cursor.assert_called_once_with(mock_driver.cursors.SSCursor)
    configure({settings.ADDRESS: "jdbc:mysql://db:3307"})
    assert settings.get_session_database(spark).options["charset"] == "utf8mb4"


def test_filter_is_pushed_down_to_jdbc_database(derby, capsys):
    df = derby.scan("books", ["id < 10", "id >= 10"]).filter("ID = 7")
    df.explain("formatted")
    assert "*EqualTo(ID,7)" in capsys.readouterr().out and collect_sorted_rows(df) == [
        BOOKS[6]
    ]


def test_with_clause_precedes_spark_generated_select(derby, sqlite):
    with_clause = "/* select ( */ with a(n) AS (SELECT id FROM books WHERE title <> ') SELECT'), [select] AS (SELECT 1)\n"
    prepared, source = derby.prepare(
        f"{with_clause}SELECT n FROM a WHERE n < 3 UNION SELECT 9;"
    )
    assert prepared.options["prepareQuery"] == with_clause
    assert sqlite.fetch(f"{with_clause} SELECT * FROM {source}") == [(1,), (2,), (9,)]
    # Derby does not support WITH, but the syntax error position shows that the clause comes first.
    with pytest.raises(Exception, match='Encountered "WITH" at line 1, column 1\\.'):
        derby.query("WITH a AS (SELECT id FROM books) SELECT * FROM a")


@pytest.mark.parametrize(
    ("sql", "needs_offset"),
    [
        ("SELECT id FROM books ORDER BY id", True),
        ("SELECT TOP 3 id FROM books ORDER BY id", False),
        ("SELECT RANK() OVER (ORDER BY id) AS place FROM books", False),
    ],
)
def test_prepare_appends_offset_to_bare_order_by_for_sql_server(
    spark, sql, needs_offset
):
    _, source = JdbcDatabase(spark, "jdbc:sqlserver://host").prepare(sql)
    assert ("OFFSET 0 ROWS" in source) == needs_offset


def test_jdbc_timestamps_do_not_depend_on_time_zone(derby, as_if_large):
    timestamp = at("2023-07-12 02:30:00.000123")
    assert derby.fetch(
        f"SELECT {derby.timestamp(timestamp)} AS moment FROM books WHERE id = 1"
    ) == [(timestamp,)]


def test_only_mysql_uses_streaming_fetch_size(spark):
    assert JdbcDatabase(spark, "jdbc:mysql://host/funds").options["fetchsize"] == str(
        MYSQL_STREAMING_FETCH_SIZE
    )
    assert int(JdbcDatabase(spark, DERBY_URL).options["fetchsize"]) > 0


def test_database_is_resolved_from_session_settings(spark, derby, configure):
    configure({settings.ADDRESS: DERBY_URL, settings.DATABASE_NAME: "create=false"})
    with pytest.raises(
        settings.SettingError, match=f"{settings.USER}, {settings.PASSWORD}"
    ):
        settings.read_sql(spark, "SELECT id FROM books")
    # Use a dummy password; the embedded database does not check it.
    configure({settings.USER: "APP", settings.PASSWORD: "unused"})
    assert collect_sorted_rows(
        settings.read_sql(spark, "SELECT id FROM books WHERE id < 3", split_by="id")
    ) == [(1,), (2,)]
    configure({settings.ADDRESS: "somewhere"})
    with pytest.raises(settings.SettingError, match="must look like"):
        settings.get_session_database(spark)


def test_unmappable_rows_are_dropped(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, title string")
    schema = "key long, shout string"

    def map_columns(row):
        return when(row["title"].isNotNull(), struct(row["id"], upper(row["title"])))

    python_mapped_df = map_rows_in_python(
        df, lambda row: row.title and (row.id, row.title.upper()), schema
    )
    for mapped_df in (map_rows(df, map_columns, schema), python_mapped_df):
        assert mapped_df.schema.simpleString() == "struct<key:bigint,shout:string>"
        assert collect_sorted_rows(mapped_df) == [(1, "A")]
