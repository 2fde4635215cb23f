"""Tests for the fund database ingestion jobs, using a database file loaded with the edge-case tables."""

from unittest.mock import Mock

import duckdb
import pytest

from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.databases import copy_to_derby, copy_to_duckdb, duckdb_settings, open_duckdb
from tests.samples import FIRST_DAY, build_net_value_rows, write_tables
from yieldmill.ingest import plain_sql, repair, scans
from yieldmill.ingest.changes import merge_changes, net_value_merge, get_values_table
from yieldmill.ingest.extract import scan_table
from yieldmill.ingest.incremental import extract_new_values
from yieldmill.ingest.load import load_values
from yieldmill.ingest.snapshot import IncompleteCopyError, copy_tables, profile_columns
from yieldmill.returns.plain_sql import PUBLISHED_RETURNS
from yieldmill.returns.publish import (
    DEFAULT_HASH_NAME,
    ReturnHash,
    publish_from_database,
)
from yieldmill.sinks.folder_store import FolderStore
from yieldmill.sinks.table import StoredTable
from yieldmill.sources import ranges
from yieldmill.sources.schemas import SchemaError
from yieldmill.sources.tables import RETURN_INPUTS, read_table

SCANS = {
    scans.requests_by_start_year: plain_sql.REQUESTS_BY_START_YEAR,
    scans.values_by_provider: plain_sql.VALUES_BY_PROVIDER,
    scans.factors_by_code_range: plain_sql.FACTORS_BY_CODE_RANGE,
    scans.value_records: plain_sql.VALUE_RECORDS,
    scans.archive_cells: plain_sql.ARCHIVE_CELLS,
}
UNTRACKED_UPDATES = [
    "end_date = end_date + INTERVAL 40 DAY",
    "end_date = end_date + INTERVAL 1 MICROSECOND",
    "update_time = update_time - INTERVAL 1 SECOND",
    "provider = provider || ' '",
    "provider = NULL",
    "unit_nv = unit_nv + 1.000003",
]


@pytest.fixture(scope="module")
def database_file(tmp_path_factory, odd_dir):
    return copy_to_duckdb(tmp_path_factory.mktemp("database") / "funds.duckdb", odd_dir)


@pytest.fixture
def database(spark, database_file, monkeypatch):
    monkeypatch.setattr(ranges, "MIN_SLICE_ROWS", 20)
    return open_duckdb(spark, database_file)


@pytest.mark.parametrize("scan", SCANS, ids=lambda scan: scan.__name__)
def test_scan(database, odd_dir, as_if_large, scan):
    assert_matches_sql(scan(database), odd_dir, SCANS[scan])


@pytest.mark.parametrize("scan", SCANS, ids=lambda scan: scan.__name__)
def test_scan_empty_table(spark, empty_dir, tmp_path, scan):
    empty_db = open_duckdb(spark, copy_to_duckdb(tmp_path / "empty.duckdb", empty_dir))
    assert_matches_sql(scan(empty_db), empty_dir, SCANS[scan])


def test_latest_dates(spark, database, database_file, odd_dir, configure, as_if_large):
    configure(duckdb_settings(database_file))
    assert_matches_sql(scans.fetch_latest_dates(spark), odd_dir, plain_sql.LATEST_DATES)


@pytest.mark.parametrize(
    ("query", "message"),
    [
        ("SELECT inner_code FROM issue_listing", "missing column par_value"),
        (
            "SELECT inner_code, 'one' AS par_value FROM issue_listing",
            "par_value is string",
        ),
    ],
)
def test_scan_raises_on_schema_mismatch(database, query, message):
    with pytest.raises(SchemaError, match=message):
        scan_table(database, "issue_listing", queries={"issue_listing": query})


def test_publishes_returns_from_database_to_hash(spark, database, odd_dir, tmp_path):
    target = ReturnHash(FolderStore(spark, str(tmp_path)))
    publish_from_database(database, target)
    fields = target.read()
    assert_matches_sql(fields.select("field", "ret"), odd_dir, PUBLISHED_RETURNS)
    assert collect_sorted_rows(
        fields.selectExpr("hash_name", "(value = '') = (ret IS NULL)").distinct()
    ) == [(DEFAULT_HASH_NAME, True)]


def test_publish_and_extract_support_jdbc(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(ranges, "MIN_SLICE_ROWS", 3000)
    columns = {**RETURN_INPUTS, "net_value": None}
    derby = copy_to_derby(
        spark,
        "funds",
        {name: read_table(spark, small_dir, name, columns[name]) for name in columns},
    )
    target = ReturnHash(FolderStore(spark, str(tmp_path / "hashes")))
    publish_from_database(derby, target)
    assert_matches_sql(
        target.read().select("field", "ret"), small_dir, PUBLISHED_RETURNS
    )

    extract_new_values(derby, str(tmp_path / "copy"))
    second_run = extract_new_values(derby, str(tmp_path / "copy"))
    assert_matches_sql(second_run, small_dir, "SELECT *, 1 AS run_no FROM net_value")


def test_snapshot_fails_on_row_count_mismatch_and_resumes(
    spark, database, odd_dir, tmp_path, monkeypatch
):
    fetch = database.fetch
    with monkeypatch.context() as patch:
        patch.setattr(
            database,
            "fetch",
            lambda sql: [(-1,)] if "(*) AS n_rows FROM secu_map" in sql else fetch(sql),
        )
        with pytest.raises(IncompleteCopyError, match="secu_map"):
            copy_tables(database, str(tmp_path))
    assert not StoredTable(spark, str(tmp_path / "secu_map")).exists()

    committed_paths = set(tmp_path.glob("net_value/data/*"))
    copies = copy_tables(database, str(tmp_path))
    assert set(tmp_path.glob("net_value/data/*")) == committed_paths
    assert_matches_sql(profile_columns(copies), odd_dir, plain_sql.COLUMN_PROFILE)
    assert_matches_sql(
        read_table(spark, str(tmp_path), "net_value"),
        odd_dir,
        "SELECT * FROM net_value",
    )


def test_snapshot_preserves_undeclared_columns_and_source_types(database, tmp_path):
    query = "SELECT 7::INT AS inner_code, 1.25::DECIMAL(10, 2) AS par_value, 'yen' AS currency"
    [snapshot] = copy_tables(
        database, str(tmp_path), ["issue_listing"], {"issue_listing": query}
    ).values()
    assert snapshot.dtypes == [
        ("inner_code", "int"),
        ("par_value", "decimal(10,2)"),
        ("currency", "string"),
    ]
    assert collect_sorted_rows(
        read_table(database.spark, str(tmp_path), "issue_listing")
    ) == [(7, 1.25)]


def test_extract_loads_rows_exactly_once_after_failed_commit(
    spark, database, odd_dir, tmp_path, monkeypatch
):
    predicate = "update_time < DATE '2024-01-01'"
    output_dir = str(tmp_path / "copy")
    initial_db = open_duckdb(
        spark,
        copy_to_duckdb(tmp_path / "earlier.duckdb", odd_dir, ["net_value"], predicate),
    )
    extract_new_values(initial_db, output_dir)

    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_commit", fail_commit)
        extract_new_values(database, output_dir)
    extract_new_values(database, output_dir)
    expected_sql = (
        f"SELECT *, CASE WHEN {predicate} THEN 1 ELSE 2 END AS run_no FROM net_value"
    )
    assert_matches_sql(extract_new_values(database, output_dir), odd_dir, expected_sql)


@pytest.mark.parametrize("n_blocks", [2, repair.N_BLOCKS])
def test_repair_reconciles_changes_missed_by_extract(
    spark, odd_dir, tmp_path, monkeypatch, caplog, n_blocks
):
    monkeypatch.setattr(ranges, "MIN_SLICE_ROWS", 20)
    monkeypatch.setattr(repair, "N_BLOCKS", n_blocks)
    db_path = copy_to_duckdb(tmp_path / "edited.duckdb", odd_dir, ["net_value"])
    output_dir = str(tmp_path / "copy")
    database = open_duckdb(spark, db_path)
    extract_new_values(database, output_dir)
    with duckdb.connect(str(db_path)) as connection:
        connection.execute("DELETE FROM net_value WHERE row_id IN (-50, 999950)")
        connection.execute(
            "UPDATE net_value SET unit_nv = coalesce(unit_nv, 0) + 0.000001 WHERE row_id = 50"
        )
        connection.execute(
            "INSERT INTO net_value SELECT * REPLACE (51 AS row_id) FROM net_value WHERE row_id = 50"
        )
        non_null_sql = "SELECT row_id FROM net_value WHERE row_id > 51 AND COLUMNS(*) IS NOT NULL ORDER BY 1"
        updates = dict(
            zip(
                [row_id for (row_id,) in connection.execute(non_null_sql).fetchall()],
                UNTRACKED_UPDATES,
            )
        )
        for row_id, set_clause in updates.items():
            connection.execute(
                f"UPDATE net_value SET {set_clause} WHERE row_id = {row_id}"
            )

    mismatches = repair.repair_extract(database, output_dir).select("row_id", "fault")
    altered = [(row_id, "altered") for row_id in (50, *updates)]
    assert collect_sorted_rows(mismatches) == sorted(
        [(-50, "deleted"), (51, "missing"), (999950, "deleted"), *altered]
    )
    assert_same_rows(
        extract_new_values(database, output_dir).drop("run_no"),
        scan_table(database, "net_value"),
    )
    with caplog.at_level("INFO", repair.__name__):
        assert repair.repair_extract(database, output_dir).isEmpty()
    assert "fetching 0 blocks of ids again" in caplog.messages


def test_repair_detects_swapped_values(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(repair, "N_BLOCKS", 1)

    def create_database(name, values):
        data_dir = write_tables(
            tmp_path / name,
            {"net_value": build_net_value_rows([(1, FIRST_DAY, nv) for nv in values])},
        )
        return open_duckdb(
            spark, copy_to_duckdb(tmp_path / f"{name}.duckdb", data_dir, ["net_value"])
        )

    extract_new_values(create_database("before", [1.5, 2.5]), str(tmp_path / "copy"))
    mismatches = repair.repair_extract(
        create_database("after", [2.5, 1.5]), str(tmp_path / "copy")
    )
    assert collect_sorted_rows(mismatches) == [
        (0, "altered", 1.5, 2.5),
        (1, "altered", 2.5, 1.5),
    ]


def test_repair_checksums_on_all_cores_and_fetches_adjacent_blocks_as_one_range(
    spark, tmp_path, monkeypatch
):
    def create_database(name, updated_ids):
        rows = build_net_value_rows(
            [
                (1, FIRST_DAY, 2.5 if row_id in updated_ids else 1.5)
                for row_id in range(500)
            ]
        )
        data_dir = write_tables(tmp_path / name, {"net_value": rows})
        return open_duckdb(
            spark, copy_to_duckdb(tmp_path / f"{name}.duckdb", data_dir, ["net_value"])
        )

    extract_new_values(create_database("before", []), str(tmp_path / "copy"))
    updated_ids = [*range(300), *range(301, 450)]
    database = create_database("after", updated_ids)
    monkeypatch.setattr(database, "scan", Mock(wraps=database.scan))
    assert collect_sorted_rows(
        repair.repair_extract(database, str(tmp_path / "copy")).select("row_id")
    ) == list(zip(updated_ids))
    checksum_predicates, fetch_predicates = (
        call.args[1] for call in database.scan.call_args_list
    )
    assert len(checksum_predicates) == spark.sparkContext.defaultParallelism
    assert fetch_predicates == [
        "(row_id >= 0 AND row_id <= 299) OR (row_id >= 301 AND row_id <= 449)"
    ]


def test_reload_overwrites_clean_and_quarantine_tables(spark, odd_dir, tmp_path):
    net_value = read_table(spark, odd_dir, "net_value")
    load_values(net_value, str(tmp_path))
    clean, quarantine = load_values(net_value.filter("inner_code = 3"), str(tmp_path))
    assert (clean.count(), collect_sorted_rows(quarantine.select("status"))) == (
        0,
        [("no_date",)],
    )


def test_change_log_merge_is_idempotent(spark, odd_dir, tmp_path):
    first_run = net_value_merge(spark, odd_dir, str(tmp_path))
    table = get_values_table(spark, str(tmp_path))
    merge_changes(table, read_table(spark, odd_dir, "net_value_change"))
    assert_same_rows(table.read(), first_run)
