"""Tests for the table, hash and text sinks, including partial write failures."""

import re
import sqlite3
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tests.compare import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.samples import EDGE_CASE_STRINGS
from yieldmill.ingest.changes import apply_changes
from yieldmill.plans.lineage import materialize
from yieldmill.returns.period import fund_returns
from yieldmill.returns.plain_sql import PUBLISHED_RETURNS
from yieldmill.returns.publish import ReturnHash
from yieldmill.returns.refresh import PublishedReturns
from yieldmill.sinks import table as table_module
from yieldmill.sinks.database import TableSyncError, sync_table
from yieldmill.sinks.folder_store import FolderStore
from yieldmill.sinks.hashes import FIELD_SCHEMA, publish
from yieldmill.sinks.redis_store import RedisStore
from yieldmill.sinks.table import StoredTable
from yieldmill.sinks.text import read_lines, format_as_tsv, write_lines
from yieldmill.sources.dbapi import DbApiDatabase
from yieldmill.sources.settings import SettingError
from yieldmill.sources.tables import FundTables, read_table


class FileRedis:
    """Fake Redis client that implements the hash commands on a SQLite file shared by all tasks."""

    def __init__(self, file):
        self.db = sqlite3.connect(file, timeout=60)
        self.db.execute(
            "CREATE TABLE IF NOT EXISTS hashes (name, field, value, PRIMARY KEY (name, field))"
        )
        self.execute, self.close = self.db.commit, self.db.close

    def pipeline(self, transaction):
        return self

    def hset(self, name, mapping):
        self.db.executemany(
            "REPLACE INTO hashes VALUES (?, ?, ?)",
            [(name, *entry) for entry in mapping.items()],
        )

    def hdel(self, name, *fields):
        self.db.executemany(
            "DELETE FROM hashes WHERE name = ? AND field = ?",
            [(name, field) for field in fields],
        )

    def scan_iter(self, **_):
        return [name for (name,) in self.db.execute("SELECT name FROM hashes")]

    def hscan_iter(self, name, **_):
        return self.db.execute(
            "SELECT field, value FROM hashes WHERE name = ?", [name]
        ).fetchall()


class FlakyStore:
    """Store wrapper that makes each task fail after writing on its first `n_failures` attempts."""

    def __init__(self, store, n_failures):
        self.store, self.n_failures = store, n_failures

    def connector(self):
        connect = self.store.connector()
        n_failures = self.n_failures

        @contextmanager
        def flaky_connect():
            with connect() as write:
                yield write
            if TaskContext.get().attemptNumber() < n_failures:
                raise ConnectionError("lost")

        return flaky_connect


@pytest.fixture(params=["folder", "redis"])
def store(request, spark, tmp_path):
    if request.param == "folder":
        return FolderStore(spark, str(tmp_path / "hashes"))
    return RedisStore(spark, partial(FileRedis, str(tmp_path / "redis.db")))


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "k int, v int").coalesce(1)


def test_publish_sets_and_deletes_only_given_fields(spark, store):
    assert collect_sorted_rows(store.read()) == []
    initial_rows = [
        ("a", "1", "x"),
        ("a", "2", "y"),
        ("a", "3", "z"),
        ("b", "1", "other"),
    ]
    publish(spark.createDataFrame(initial_rows, FIELD_SCHEMA), store)
    publish(
        spark.createDataFrame([("a", "1", ""), ("a", "2", None)], FIELD_SCHEMA), store
    )
    assert collect_sorted_rows(store.read()) == [
        ("a", "1", ""),
        ("a", "3", "z"),
        ("b", "1", "other"),
    ]
    assert collect_sorted_rows(store.read("b")) == [("b", "1", "other")]


def test_publish_is_idempotent_across_task_retries_and_reruns(spark, store):
    rows = [("a", str(n), "x") for n in range(9)]
    fields_df = spark.createDataFrame(rows, FIELD_SCHEMA).coalesce(2)
    publish(fields_df, FlakyStore(store, n_failures=1))
    assert collect_sorted_rows(store.read()) == rows
    with pytest.raises(PySparkException, match="lost"):
        publish(fields_df, FlakyStore(store, n_failures=9))
    publish(fields_df, store)
    assert collect_sorted_rows(store.read()) == rows


def test_redis_store_requires_host_setting(spark):
    with pytest.raises(SettingError, match="spark.redis.host"):
        RedisStore.from_session(spark)


def test_published_returns_round_trip_through_text(spark, tmp_path):
    rows = [
        (1, 5, 0.25),
        (1, 6, 9.0),
        (2, 5, None),
        (2, 6, 9.0),
        (3, 5, -0.0001),
        (4, 5, 0.1 + 0.2),
    ]
    return_hash = ReturnHash(FolderStore(spark, str(tmp_path)), "returns")
    return_hash.write(
        spark.createDataFrame(rows, "fund_code long, code long, ret double")
    )
    assert collect_sorted_rows(return_hash.read().drop("hash_name")) == [
        ("1", "0.25", 0.25),
        ("2", "", None),
        ("3", "-1.0E-4", -0.0001),
        ("4", "0.30000000000000004", 0.1 + 0.2),
    ]


def test_repair_resolves_all_drift(spark, store):
    before_df, after_df = (
        spark.createDataFrame(rows, "fund_code long, code long, ret double")
        for rows in (
            [(1, 1, 0.5), (2, 1, 0.5), (3, 1, 0.5)],
            [(1, 1, 0.5), (2, 1, None), (4, 1, 0.25)],
        )
    )
    return_hash = ReturnHash(store)
    return_hash.write(before_df)
    drift_df = materialize(return_hash.drift(after_df))
    assert collect_sorted_rows(drift_df) == [
        ("2", "stale", "0.5", ""),
        ("3", "orphaned", "0.5", None),
        ("4", "missing", None, "0.25"),
    ]
    return_hash.repair(drift_df)
    assert return_hash.drift(after_df).isEmpty()


def test_repeated_refresh_matches_full_recompute(spark, odd_dir, tmp_path):
    tables = FundTables.from_folder(spark, odd_dir)
    changes_df = read_table(spark, odd_dir, "net_value_change")
    published = PublishedReturns.in_folder(spark, str(tmp_path))
    published.rebuild(tables)
    assert_matches_sql(
        published.hash.read().select("field", "ret"), odd_dir, PUBLISHED_RETURNS
    )
    published.apply(tables, changes_df)
    published.apply(tables, changes_df)
    expected_df = materialize(
        fund_returns(
            replace(tables, net_value=apply_changes(tables.net_value, changes_df))
        )
    )
    assert collect_sorted_rows(published.table.read()) == collect_sorted_rows(
        expected_df
    )
    assert published.hash.drift(expected_df).isEmpty()


def test_table_merges_changes_and_compacts_segments(
    spark, pairs, tmp_path, monkeypatch, at_either_size
):
    monkeypatch.setattr(table_module, "MAX_SEGMENTS", 3)
    table = StoredTable(spark, str(tmp_path / "odd [name]"), ["k"])
    table.merge(pairs((1, 1), (2, 2), (None, 3)))
    table.merge(pairs((None, 4), (5, 5)), delete=pairs((1, 0), (5, 0)))
    assert collect_sorted_rows(table.read()) == [(None, 4), (2, 2), (5, 5)]
    table.merge(pairs((1, 6)), delete=pairs((2, 0)))
    table.merge(pairs((5, 7)), note={"run": 4})
    assert collect_sorted_rows(StoredTable(spark, table.folder).read()) == [
        (None, 4),
        (1, 6),
        (5, 7),
    ]
    assert table.note() == {"run": 4}
    assert len(table.read().inputFiles()) <= 3


def test_delete_survives_compaction_that_skips_oldest_segment(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_SEGMENTS", 2)
    table = StoredTable(spark, str(tmp_path), ["k"], partition_by="k % 2")
    for key in (0, 2, 4, 1):
        table.merge(pairs((key, key)))
    initial_files = set(table.read().inputFiles())
    table.merge(pairs(), delete=pairs((2, 0)))
    table.merge(pairs((6, 6)))
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1), (4, 4), (6, 6)]
    assert (
        collect_sorted_rows(table.read(partitions={1})) == [(1, 1)]
        and collect_sorted_rows(table.read(partitions=())) == []
    )
    assert (
        initial_files < set(table.read().inputFiles())
        and len(table.read().inputFiles()) == 3
    )


def test_precedence_columns_override_write_order(spark, pairs, tmp_path):
    table = StoredTable(spark, str(tmp_path), ["k"], precedence=["v"])
    table.merge(pairs((1, 5), (2, 5)))
    table.merge(pairs((1, 4), (2, 6)))
    assert collect_sorted_rows(table.read()) == [(1, 5), (2, 6)]
    with pytest.raises(ValueError, match="has the keys"):
        StoredTable(spark, str(tmp_path), ["v"]).merge(pairs((1, 1)))


@pytest.mark.parametrize("write", [StoredTable.merge, StoredTable.replace])
def test_failed_write_leaves_table_unchanged(spark, pairs, tmp_path, write):
    table = StoredTable(spark, str(tmp_path), ["k"])
    table.replace(pairs((1, 1)))
    failing_df = spark.range(4, numPartitions=4).selectExpr(
        "int(id) AS k", "if(id = 3, raise_error('stop'), 0) AS v"
    )
    with pytest.raises(PySparkException, match="stop"):
        write(table, failing_df)
    assert collect_sorted_rows(table.read()) == [(1, 1)]


def test_sync_table_is_atomic(spark, pairs, tmp_path):
    database = DbApiDatabase(
        spark, partial(sqlite3.connect, str(tmp_path / "target.db"), timeout=60)
    )
    database.execute(
        "CREATE TABLE target (k INT PRIMARY KEY CHECK (k < 100), v INT, since INT)"
    )

    def sync_batch(batch_id, *rows):
        sync_table(
            pairs(*rows).withColumn("since", lit(batch_id)),
            ["k"],
            database,
            "target",
            insert_only=["since"],
        )

    sync_batch(1, (1, 10), (2, 20))
    sync_batch(2, (2, None), (3, 30))
    for invalid_rows in ([(4, 1), (4, 2)], [(None, 1)]):
        with pytest.raises(TableSyncError, match="null or repeated"):
            sync_batch(3, *invalid_rows)
    with pytest.raises(TableSyncError, match="has the columns"):
        sync_table(pairs((1, 1)), ["k"], database, "target")
    with pytest.raises(sqlite3.IntegrityError):
        sync_batch(3, (2, 5), (100, 1))
    assert database.fetch("SELECT * FROM target ORDER BY k") == [
        (2, None, 1),
        (3, 30, 2),
    ]
    assert database.fetch("SELECT name FROM sqlite_master WHERE type = 'table'") == [
        ("target",)
    ]


def test_sync_table_inserts_in_key_order_and_updates_only_changed_rows(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr("yieldmill.sinks.database.TASK_CELLS", 1500)
    database = DbApiDatabase(
        spark, partial(sqlite3.connect, str(tmp_path / "target.db"), timeout=60)
    )
    database.execute(
        "CREATE TABLE target (k INT PRIMARY KEY, v INT)",
        "CREATE TABLE rewritten (k INT)",
        "CREATE TRIGGER noting AFTER UPDATE ON target BEGIN INSERT INTO rewritten VALUES (new.k); END",
    )
    initial = {n * 7 % 1200: n for n in range(1200)} | {3: None, 4: None}
    updated = initial | {1: -1, 2: None, 3: 3}
    for snapshot in (initial, updated):
        sync_table(pairs(*snapshot.items()), ["k"], database, "target")
    assert database.fetch("SELECT * FROM target ORDER BY rowid") == sorted(
        updated.items()
    )
    assert database.fetch("SELECT k FROM rewritten ORDER BY k") == [(1,), (2,), (3,)]


def test_rows_round_trip_through_tsv(spark, tmp_path):
    def parse_field(text):
        escapes = {"t": "\t", "n": "\n", "r": "\r", "\\": "\\"}
        return (
            None
            if text == "\\N"
            else re.sub(r"\\(.)", lambda match: escapes[match[1]], text)
        )

    rows = list(zip(EDGE_CASE_STRINGS, reversed(EDGE_CASE_STRINGS)))
    write_lines(
        format_as_tsv(spark.createDataFrame(rows, "a string, b string")),
        str(tmp_path / "lines"),
    )
    lines = read_lines(spark, str(tmp_path / "lines")).collect()
    assert sort_rows(
        tuple(map(parse_field, line.split("\t"))) for (line,) in lines
    ) == sort_rows(rows)


def test_write_lines_rejects_empty_or_existing_path(spark, tmp_path):
    lines_df = spark.range(1).select(lit("text"))
    with pytest.raises(ValueError, match="folder name is empty"):
        write_lines(lines_df, "")
    with pytest.raises(PySparkException, match="already exists"):
        write_lines(lines_df, str(tmp_path))
