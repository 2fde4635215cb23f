"""Tests for the CLI, run in-process on the shared test SparkSession."""

import shutil
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.databases import copy_to_duckdb, duckdb_settings
from yieldmill.cli import COMMANDS, main
from yieldmill.ingest.plain_sql import LATEST_CHANGES, MERGED_VALUES
from yieldmill.returns.plain_sql import FUND_UNIVERSE, PERIOD_RETURN, PUBLISHED_RETURNS
from yieldmill.returns.publish import ReturnHash
from yieldmill.sinks.folder_store import FolderStore
from yieldmill.sinks.table import StoredTable
from yieldmill.sinks.text import read_lines

PAIRS = ["1,3", "1,200", "1,100", "2,3", "2,4", "2,5"]
LISTED_CODES_SQL = "SELECT inner_code FROM issue_listing"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def database(spark, odd_dir, tmp_path, configure):
    configure(duckdb_settings(copy_to_duckdb(tmp_path / "funds.duckdb", odd_dir)))


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"usage: yieldmill {name}" in capsys.readouterr().out


def test_mean(spark, capsys):
    main(["mean", "--pairs", "0,1", "0,2", "0,3", "0,4", "0,5"])
    assert capsys.readouterr().out == "3.0\n"


@pytest.mark.parametrize(
    ("slices", "totals"),
    [("100", [(1, 304, 3), (2, 13, 3)]), ("1", [(1, 200, 1), (2, 5, 1)])],
)
def test_slice_max_sum(spark, output, slices, totals):
    main(["slice-max-sum", "--pairs", *PAIRS, "--slices", slices, "--output", output])
    assert collect_sorted_rows(StoredTable(spark, output).read()) == totals
    assert collect_sorted_rows(read_lines(spark, f"{output}/pairs")) == sorted(
        (f"({pair})",) for pair in PAIRS
    )


def test_rejects_empty_output_path(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["slice-max-sum", "--pairs", *PAIRS, "--output", ""])
    assert "the folder name is empty" in capsys.readouterr().err


def test_error_lists_missing_settings(spark, output, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["query", "SELECT 1", "--output", output])
    assert "missing session settings: spark.jdbc.driver" in capsys.readouterr().err


def test_returns_command_accepts_snapshot_as_input(
    spark, database, odd_dir, tmp_path, output
):
    main(["snapshot", "--output", str(tmp_path / "copy")])
    main(["returns", "--input", str(tmp_path / "copy"), "--output", output])
    assert_matches_sql(StoredTable(spark, output).read(), odd_dir, PERIOD_RETURN)


def test_reconcile_repairs_returns_published_for_different_period(
    spark, database, odd_dir, output, capsys
):
    main(["publish", "--store", output, "--hash-name", "returns", "--months", "12"])
    main(
        [
            "reconcile",
            "--store",
            output,
            "--hash-name",
            "returns",
            "--input",
            odd_dir,
            "--repair",
        ]
    )
    assert "stale" in capsys.readouterr().out
    fields_df = ReturnHash(FolderStore(spark, output), "returns").read()
    assert_matches_sql(fields_df.select("field", "ret"), odd_dir, PUBLISHED_RETURNS)


@pytest.mark.parametrize(
    "arguments",
    [
        [
            "scan-where",
            LISTED_CODES_SQL,
            "--where",
            "inner_code = 1",
            "--where",
            "inner_code = 2",
        ],
        [
            "scan-range",
            LISTED_CODES_SQL,
            "--key",
            "inner_code",
            "--bounds",
            "1",
            "2",
            "--slices",
            "2",
        ],
        [
            "scan-bound",
            f"{LISTED_CODES_SQL} WHERE inner_code = ?",
            '--slice={"c": 1}',
            '--slice={"c": 2}',
            "--bind",
            "c",
        ],
    ],
    ids=lambda arguments: arguments[0],
)
def test_scan_uses_requested_partitions(spark, database, output, arguments):
    main([*arguments, "--output", output])
    assert collect_sorted_rows(
        StoredTable(spark, output).read().select("slice_index", "inner_code")
    ) == [(0, 1), (1, 2)]


def test_lists_superseded_paths_and_shows_current_rows(spark, output, capsys):
    table = StoredTable(spark, output)
    table.replace(spark.range(1))
    [first_version_dir] = Path(output, "data").iterdir()
    table.replace(spark.range(4711, 4712))
    main(["superseded", output])
    assert capsys.readouterr().out == f"{first_version_dir}\n"
    main(["show", output])
    assert "4711" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "sql"),
    [(["report", "fund_universe"], FUND_UNIVERSE), (["merge"], MERGED_VALUES)],
    ids=["report", "merge"],
)
def test_command_writes_result_table(spark, odd_dir, output, arguments, sql):
    main([*arguments, "--input", odd_dir, "--output", output])
    assert_matches_sql(StoredTable(spark, output).read(), odd_dir, sql)


def test_stream_stops_after_processing_available_data(spark, odd_dir, tmp_path, output):
    shutil.copytree(
        f"{odd_dir}/net_value_change.parquet", tmp_path / "feeds" / "net_value_change"
    )
    main(["stream-changes", "--feeds", str(tmp_path / "feeds"), "--output", output])
    assert_matches_sql(
        StoredTable(spark, f"{output}/states").read(), odd_dir, LATEST_CHANGES
    )


def test_stream_returns_does_not_require_static_net_value_table(
    spark, odd_dir, tmp_path, output
):
    static_dir, feeds_dir, store_dir = (
        str(tmp_path / name) for name in ("static", "feeds", "hashes")
    )
    shutil.copytree(
        odd_dir, static_dir, ignore=shutil.ignore_patterns("net_value.parquet")
    )
    shutil.copytree(f"{odd_dir}/net_value.parquet", f"{feeds_dir}/net_value")
    main(
        [
            "stream-returns",
            "--input",
            static_dir,
            "--feeds",
            feeds_dir,
            "--store",
            store_dir,
            "--output",
            output,
        ]
    )
    assert_matches_sql(
        StoredTable(spark, f"{output}/returns").read(), odd_dir, PERIOD_RETURN
    )
