"""Streaming results match batch results despite out-of-order rows, a failed micro-batch and a restart."""

import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.samples import FIRST_DAY, create_df, build_net_value_rows
from yieldmill.ingest.plain_sql import LATEST_CHANGES
from yieldmill.operators import asof
from yieldmill.returns.period import LookBack, fund_returns
from yieldmill.returns.plain_sql import (
    PERIOD_RETURN,
    PUBLISHED_RETURNS,
    REQUEST_RETURNS,
)
from yieldmill.returns.refresh import PublishedReturns
from yieldmill.returns.requests import LOOKUP_INPUTS
from yieldmill.sinks import table as table_module
from yieldmill.sinks.folder_store import FolderStore
from yieldmill.sources.tables import FundTables, read_table, read_tables
from yieldmill.streaming.adjusted import AdjustedHistory
from yieldmill.streaming.changes import ChangeStates
from yieldmill.streaming.feeds import read_feed
from yieldmill.streaming.intake import DailyIntake
from yieldmill.streaming.latest import LatestValues
from yieldmill.streaming.plain_sql import ADJUSTED_HISTORY, DAILY_INTAKE, LATEST_VALUES
from yieldmill.streaming.requests import RequestResponder
from yieldmill.streaming.returns import LiveReturns


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def run_with_a_crash(spark, odd_dir, tmp_path, monkeypatch):
    """Stream each table's three files, one per batch. Fail the job after its second batch writes, then restart it."""
    monkeypatch.setattr(table_module, "MAX_SEGMENTS", 2)

    def run(job_factory, *tables):
        def stage_feeds(*parts):
            for table in tables:
                (tmp_path / table).mkdir(exist_ok=True)
                for part in parts:
                    shutil.copy(
                        Path(odd_dir, f"{table}.parquet", f"part-{part}.parquet"),
                        tmp_path / table,
                    )
            return [
                read_feed(spark, str(tmp_path / table), table, files_per_batch=1)
                for table in tables
            ]

        job = job_factory()
        original_process = type(job).process

        def process_then_fail(self, batch_df, batch_id):
            original_process(self, batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(type(job), "process", process_then_fail)
            job.start(*stage_feeds(0, 1)).awaitTermination()
        restarted_job = job_factory()
        restarted_job.start(*stage_feeds(2)).awaitTermination()
        return restarted_job

    return run


def test_latest_values(spark, odd_dir, folder, run_with_a_crash):
    job = run_with_a_crash(
        lambda: LatestValues(FolderStore(spark, f"{folder}/hashes"), folder),
        "net_value",
    )
    assert_matches_sql(job.read(), odd_dir, LATEST_VALUES)


def test_change_states(spark, odd_dir, folder, run_with_a_crash):
    job = run_with_a_crash(lambda: ChangeStates(spark, folder), "net_value_change")
    assert_matches_sql(job.read(), odd_dir, LATEST_CHANGES)


def test_daily_intake(spark, odd_dir, folder, run_with_a_crash):
    job = run_with_a_crash(lambda: DailyIntake(spark, folder), "net_value")
    assert_matches_sql(job.read(), odd_dir, DAILY_INTAKE)


def test_request_responses(spark, odd_dir, folder, run_with_a_crash):
    inputs = read_tables(spark, odd_dir, *LOOKUP_INPUTS)
    job = run_with_a_crash(lambda: RequestResponder(folder, *inputs), "return_request")
    assert_matches_sql(job.read(), odd_dir, REQUEST_RETURNS)


def test_adjusted_history(spark, odd_dir, folder, run_with_a_crash):
    job = run_with_a_crash(
        lambda: AdjustedHistory(spark, folder), "net_value", "adjusting_factor"
    )
    assert_matches_sql(job.read(), odd_dir, ADJUSTED_HISTORY)


def test_live_returns(spark, odd_dir, folder, run_with_a_crash):
    tables = FundTables.from_folder(spark, odd_dir)
    published = PublishedReturns.in_folder(spark, folder)
    job = run_with_a_crash(lambda: LiveReturns(folder, tables, published), "net_value")
    assert_matches_sql(job.read(), odd_dir, PERIOD_RETURN)
    assert_matches_sql(
        published.hash.read().select("field", "ret"), odd_dir, PUBLISHED_RETURNS
    )


@pytest.fixture
def partitions_read(monkeypatch):
    """Map each stored table's name to the partitions scanned since the mapping was last cleared."""
    scanned_partitions = {}
    original_scan = table_module.StoredTable._scan

    def record_scan(table, version, layout, selection):
        scanned_partitions.setdefault(Path(table.folder).name, set()).update(layout)
        return original_scan(table, version, layout, selection)

    monkeypatch.setattr(table_module.StoredTable, "_scan", record_scan)
    return scanned_partitions


def test_restart_with_longer_look_back_after_compaction(
    spark, odd_dir, folder, tmp_path, monkeypatch, partitions_read
):
    monkeypatch.setattr(table_module, "MAX_SEGMENTS", 1)
    tables = FundTables.from_folder(spark, odd_dir)
    published = PublishedReturns.in_folder(spark, folder)
    job = LiveReturns(folder, tables, published)
    one_row_df = tables.net_value.dropna().filter("inner_code = 1").limit(1)
    job.process(tables.net_value.dropna(), 0)
    partitions_read.clear()
    job.process(one_row_df, 1)
    assert len(partitions_read["closes"]) == 1 and len(partitions_read["values"]) <= 2

    yearly_job = LiveReturns(folder, tables, replace(published, look_back=LookBack(12)))
    (tmp_path / "feed").mkdir()
    yearly_job.start(
        read_feed(spark, str(tmp_path / "feed"), "net_value")
    ).awaitTermination()
    assert_same_rows(yearly_job.read(), fund_returns(tables, LookBack(12)))


def test_batch_prunes_unrelated_factors_and_earlier_history(
    spark, folder, partitions_read
):
    values_df = create_df(
        spark,
        "net_value",
        build_net_value_rows(
            [(code, FIRST_DAY + timedelta(31 * code), 2.0) for code in range(6)]
        ),
    )
    factors_df = create_df(
        spark,
        "adjusting_factor",
        [(code, 1.5, FIRST_DAY, FIRST_DAY) for code in range(6)],
    )
    job = AdjustedHistory(spark, folder)
    job.process(values_df.unionByName(factors_df, allowMissingColumns=True), 0)
    partitions_read.clear()
    late_factor_df = create_df(
        spark, "adjusting_factor", [(4, 3.0, FIRST_DAY + timedelta(31 * 4), FIRST_DAY)]
    )
    job.process(
        values_df.limit(0).unionByName(late_factor_df, allowMissingColumns=True), 1
    )
    assert {
        table: len(partitions) for table, partitions in partitions_read.items()
    } == {"factors": 1, "history": 2}
    assert collect_sorted_rows(job.read().select("inner_code", "adjusted")) == [
        (code, 3.0 + 3 * (code == 4)) for code in range(6)
    ]


def test_request_index_is_reused_until_inputs_change(
    spark, odd_dir, folder, monkeypatch, partitions_read
):
    monkeypatch.setattr(asof, "INDEX_PARTITION_ROWS", 300)
    net_value_df, *other_inputs = read_tables(spark, odd_dir, *LOOKUP_INPUTS)
    index_files = set(
        RequestResponder(folder, net_value_df, *other_inputs)
        .history.states.read()
        .inputFiles()
    )
    restarted_job = RequestResponder(folder, net_value_df, *other_inputs)
    assert (
        set(restarted_job.history.states.read().inputFiles()) == index_files
        and len(index_files) > 4
    )
    partitions_read.clear()
    restarted_job.process(
        read_table(spark, odd_dir, "return_request").dropna().limit(1), 0
    )
    assert (
        len(partitions_read["landmarks"]) <= 1 and len(partitions_read["states"]) <= 2
    )
    changed_input_job = RequestResponder(
        folder, net_value_df.filter("inner_code != 1"), *other_inputs
    )
    assert index_files.isdisjoint(changed_input_job.history.states.read().inputFiles())


def test_small_batches_prune_other_months_and_limit_write_amplification(
    spark, folder, partitions_read
):
    def create_arrivals_df(day, code_range):
        columns = (
            f"DATE '{day}' AS intake_day",
            "'bank' AS provider",
            "id AS inner_code",
            "false AS unusable",
        )
        return spark.range(*code_range, numPartitions=1).selectExpr(
            *columns, "true AS late"
        )

    job, n_batches = DailyIntake(spark, folder), 34
    job.process(create_arrivals_df("2024-01-31", (0, 1000)), 0)
    partitions_read.clear()
    for batch_id in range(1, n_batches + 1):
        job.process(
            create_arrivals_df("2024-02-01", (batch_id // 2, batch_id // 2 + 1)),
            batch_id,
        )
    assert len(partitions_read["arrivals"]) == 1
    n_written = sum(
        pq.read_metadata(file).num_rows
        for file in Path(folder).glob("arrivals/data/*/*/*.parquet")
    )
    assert n_written <= 1000 + 3 * n_batches
    assert collect_sorted_rows(job.read().select("n_rows", "n_codes", "n_late")) == [
        (34, 18, 34),
        (1000, 1000, 1000),
    ]


def test_batch_refresh_uses_closes_and_start_month_per_code(spark, odd_dir, folder):
    days = {
        code: [FIRST_DAY + timedelta(day) for day in range(n_days)]
        for code, n_days in ((2, 45), (3, 75))
    }
    values = [
        (code, day, -1.25 if day.month == 6 else 1.5)
        for code in days
        for day in days[code]
    ]
    batch_df = create_df(spark, "net_value", build_net_value_rows(values)).select(
        "inner_code", "end_date", "unit_nv"
    )
    published = Mock(table=Mock(spark=spark), look_back=LookBack())
    tables = FundTables.from_folder(
        spark, odd_dir, fund_archives=create_df(spark, "fund_archives", [])
    )
    LiveReturns(folder, tables, published).process(batch_df, 0)
    expected_days = {2: [*days[2][:30], days[2][-1]], 3: [*days[3][29:61], days[3][-1]]}
    refresh_input_df = published.refresh.call_args.args[0].net_value
    assert set(collect_sorted_rows(refresh_input_df)) == {
        (code, day, value) for code, day, value in values if day in expected_days[code]
    }


def test_adjusted_values_are_computed_on_read(spark, folder):
    values_df = create_df(
        spark, "net_value", build_net_value_rows([(1, FIRST_DAY, 2.0)])
    )
    factors_df = create_df(spark, "adjusting_factor", [(1, 1.5, FIRST_DAY, FIRST_DAY)])
    job = AdjustedHistory(spark, folder)
    job.process(values_df.unionByName(factors_df, allowMissingColumns=True), 0)
    assert collect_sorted_rows(job.history.read()) == [(1, FIRST_DAY, 2, 1.5)]
    assert collect_sorted_rows(job.read()) == [(1, FIRST_DAY, 2, 1.5, 3.0)]
