"""Tests that an embedded database stays within its Spark task's resource limits."""

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.compare import collect_sorted_rows
from tests.databases import duckdb_settings
from yieldmill.ingest import snapshot
from yieldmill.sources import settings
from yieldmill.sources.dbapi import Slice, bind_by_position

# An exact quantile keeps all its input in memory (more than 256 MB here) and cannot spill.
MEDIAN_SQL = "SELECT quantile_disc(range, 0.5) AS n FROM range(?::BIGINT)"
LARGE_SLICES = [Slice(0, {"n": 40_000_001})]


@pytest.fixture
def introspective(configure, tmp_path):
    """Configure a single-row database whose provider column reports the reader's thread and read-ahead settings."""
    limits = ", ".join(
        f"current_setting('{name}')"
        for name in ("threads", "async_threads", "read_ahead_depth")
    )
    columns = "1 AS row_id, 1 AS inner_code, TIMESTAMP '2024-01-02' AS end_date, 1.5 AS unit_nv"
    with duckdb.connect(str(tmp_path / "funds.duckdb")) as connection:
        connection.execute(
            f"CREATE VIEW net_value AS SELECT {columns}, concat_ws(' ', {limits}) AS provider"
        )
    configure(duckdb_settings(tmp_path / "funds.duckdb"))


def test_copy_task_uses_one_thread_and_disables_read_ahead(
    spark, introspective, tmp_path
):
    copies = snapshot.copy_tables(
        settings.get_session_database(spark), str(tmp_path / "copy"), ["net_value"]
    )
    assert collect_sorted_rows(copies["net_value"].select("provider")) == [("1 1 0",)]


def test_bound_scan_keeps_default_limits_unless_overridden(
    spark, introspective, configure
):
    configure({f"{settings.OPTION_PREFIX}threads": "2"})
    sql = "SELECT provider FROM net_value WHERE row_id = $id"
    slices = [Slice(0, {"id": 1})]
    assert collect_sorted_rows(
        settings.get_session_database(spark).bound_scan(sql, slices)
    ) == [(0, "2 1 0")]


def test_scan_task_does_not_cache_entire_table(spark, configure, tmp_path):
    with duckdb.connect(
        str(tmp_path / "wide.duckdb"), config={"force_compression": "uncompressed"}
    ) as connection:
        connection.execute(
            "CREATE TABLE wide AS SELECT lpad(range::TEXT, 1000, '0') AS digits FROM range(500000)"
        )
    configure(duckdb_settings(tmp_path / "wide.duckdb"))
    sql = """SELECT COUNT(*) AS n FROM wide WHERE suffix(digits, $last)
        UNION ALL SELECT memory_usage_bytes FROM duckdb_memory() WHERE tag = 'BASE_TABLE'"""
    matches, memory_usage = (
        settings.get_session_database(spark)
        .bound_scan(sql, [Slice(0, {"last": "7"})])
        .collect()
    )
    assert matches.n == 50_000
    assert 1 << 20 < memory_usage.n <= 256 << 20


def test_large_sort_spills_to_executor_local_dir(spark, introspective, tmp_path):
    sql = """(SELECT range AS n, NULL AS path FROM range(?::BIGINT) ORDER BY hash(range), -range)
        UNION ALL SELECT NULL, current_setting('temp_directory')"""
    df = settings.get_session_database(spark).bound_scan(
        sql, [Slice(0, {"n": 10**7})], bind_by_position("n")
    )
    n_rows, total, path = df.agg(count("n"), F.sum("n"), F.max("path")).first()
    assert (n_rows, total) == (10**7, 10**7 * (10**7 - 1) // 2)
    assert "blockmgr-" in path and not path.startswith(str(tmp_path))


def test_non_spillable_query_gets_enough_memory(spark, introspective):
    df = settings.get_session_database(spark).bound_scan(
        MEDIAN_SQL, LARGE_SLICES, bind_by_position("n")
    )
    assert collect_sorted_rows(df) == [(0, 20_000_000)]


def test_out_of_memory_mid_scan_does_not_duplicate_rows(spark, introspective):
    # The single large list is built only after many small ones have been emitted.
    sql = "SELECT len(list(range)) AS n FROM range(20000000) GROUP BY CASE WHEN range < $few THEN range ELSE -1 END"
    df = settings.get_session_database(spark).bound_scan(
        sql, [Slice(0, {"few": 2_000_000})]
    )
    assert collect_sorted_rows(df.groupBy("n").count()) == [
        (1, 2_000_000),
        (18_000_000, 1),
    ]


@pytest.mark.parametrize("option", ["memory_limit", "max_memory"])
def test_configured_memory_limit_is_not_overridden(
    spark, introspective, configure, option
):
    configure({settings.OPTION_PREFIX + option: "300MiB"})
    database = settings.get_session_database(spark)
    assert collect_sorted_rows(
        database.query("SELECT current_setting('memory_limit') AS most")
    ) == [("300.0 MiB",)]
    with pytest.raises(PySparkException, match="Out of Memory"):
        database.bound_scan(MEDIAN_SQL, LARGE_SLICES, bind_by_position("n")).collect()


@pytest.mark.parametrize(
    ("option", "value"),
    [("lock_configuration", "true"), ("enable_external_access", "false")],
)
def test_restricted_database_can_be_scanned(
    spark, introspective, configure, option, value
):
    configure({settings.OPTION_PREFIX + option: value})
    assert collect_sorted_rows(
        settings.read_sql(spark, "SELECT row_id FROM net_value")
    ) == [(1,)]
