"""Run a SQL report verbatim, once per parameter set, and save the results with their row order."""

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from yieldmill.sinks.table import StoredTable
from yieldmill.sources.database import SLICE_INDEX
from yieldmill.sources.dbapi import DbApiDatabase, Slice

MONTHLY_ACTIVITY_SQL = """WITH delivered AS (
    SELECT inner_code, end_date, unit_nv FROM net_value WHERE update_time >= ? AND update_time < ?)
SELECT inner_code, COUNT(*) AS n_rows, MAX(end_date) AS last_date, MIN(unit_nv) AS low_value, MAX(unit_nv) AS high_value
FROM delivered GROUP BY inner_code
ORDER BY n_rows DESC, inner_code"""

_ACTIVITY_SCHEMA = "inner_code bigint, n_rows bigint, last_date timestamp_ntz, low_value decimal(18, 6), high_value decimal(18, 6)"

# The lower bits of `monotonically_increasing_id` hold the row's index within its partition.
_ROW_BITS = 33


def export_report(
    database: DbApiDatabase,
    sql: str,
    folder: str,
    param_sets: Sequence[Sequence[Any]] = ((),),
    schema: StructType | None = None,
) -> DataFrame:
    """Overwrite the table in `folder` with the query results for all parameter sets, and return it.

    Each parameter set is bound separately and its result is streamed to its own file. Two columns are prepended:
    `slice_index`, the index of the parameter set, and `line_no`, the 1-based row number within its result.
    """
    slices = [
        Slice(index, {"values": values}) for index, values in enumerate(param_sets)
    ]
    results_df = database.bound_scan(
        sql, slices, lambda params: params["values"], schema
    )
    line_no = monotonically_increasing_id() % 2**_ROW_BITS + 1
    query_columns = (results_df[index] for index in range(1, len(results_df.columns)))
    table = StoredTable(database.spark, folder)
    table.replace(
        results_df.select(SLICE_INDEX, line_no.alias("line_no"), *query_columns)
    )
    return table.read()


def export_monthly_activity(database: DbApiDatabase, folder: str) -> DataFrame:
    """For each month with updates, export the codes ordered by row count, with their latest date and min/max values."""
    month_rows = database.fetch(
        "SELECT DISTINCT YEAR(update_time) * 12 + MONTH(update_time) - 1 FROM net_value"
    )
    month_ranges = [
        [datetime(n // 12, n % 12 + 1, 1) for n in (month, month + 1)]
        for (month,) in sorted(month_rows)
    ]
    sql = MONTHLY_ACTIVITY_SQL.replace("?", database.placeholder)
    report_df = export_report(
        database, sql, folder, month_ranges, StructType.fromDDL(_ACTIVITY_SCHEMA)
    )
    months = lit([start.date() for start, _ in month_ranges]).cast("array<date>")
    return report_df.withColumn(
        SLICE_INDEX, months[col(SLICE_INDEX)]
    ).withColumnRenamed(SLICE_INDEX, "month_start")
