"""Incremental extraction of `net_value` to files, using `update_time` as the high watermark."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from yieldmill.ingest.extract import scan_table, resolve_table_source
from yieldmill.sinks.table import StoredTable
from yieldmill.sources.database import ALL_ROWS, NO_ROWS, Database

logger = logging.getLogger(__name__)


def get_extract_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the `net_value` extract, keyed by `row_id`. Its metadata (`note`) holds `run_no` and `fetched_until`."""
    return StoredTable(spark, folder, keys=["row_id"])


def extract_new_values(
    database: Database, folder: str, queries: Mapping[str, str] | None = None
) -> DataFrame:
    """Upsert the rows written since the last run by `row_id` and return the updated table.

    `run_no` identifies the run that last wrote a row. Each run determines its high watermark up front, so
    all partitions and their retries use the same upper bound. The watermark is committed atomically with
    the rows, so an interrupted run leaves the table unchanged.
    """
    target = get_extract_table(database.spark, folder)
    state = target.note()
    run_no = state.get("run_no", 0) + 1
    watermark = state.get("fetched_until")
    source = resolve_table_source("net_value", queries)

    def build_time_predicate(operator: str, bound: str) -> str:
        return f"update_time {operator} {database.timestamp(datetime.fromisoformat(bound))}"

    new_rows_predicate = build_time_predicate(">", watermark) if watermark else ALL_ROWS
    [(max_update_time,)] = database.fetch(
        f"SELECT MAX(update_time) AS newest FROM {source} WHERE {new_rows_predicate}"
    )
    if max_update_time is not None:
        watermark = str(max_update_time)
    batch_predicate = (
        NO_ROWS
        if max_update_time is None
        else f"{new_rows_predicate} AND {build_time_predicate('<=', watermark)}"
    )

    logger.info("run %d fetches the values where %s", run_no, batch_predicate)
    batch = scan_table(
        database,
        "net_value",
        queries={"net_value": f"SELECT * FROM {source} WHERE {batch_predicate}"},
    )
    target.merge(
        batch.withColumn("run_no", lit(run_no)),
        note={"run_no": run_no, "fetched_until": watermark},
    )
    return target.read()
