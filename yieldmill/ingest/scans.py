"""Common extracts from the fund database, one per scan strategy."""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.types import StructType

from yieldmill.functions.dates import epoch_millis
from yieldmill.functions.text import format_rows_as_strings
from yieldmill.sources.database import SLICE_INDEX, Database, as_subquery
from yieldmill.sources.dbapi import DbApiDatabase, Slice, bind_by_position
from yieldmill.sources.mapping import map_rows
from yieldmill.sources.ranges import (
    KeyRange,
    balanced_scan,
    get_key_bounds,
    range_scan,
    compute_slice_size,
)
from yieldmill.sources.schemas import SCHEMAS
from yieldmill.sources.settings import read_sql

VALUE_RECORD_SCHEMA = (
    "row_id bigint, inner_code bigint, end_millis bigint, unit_value double"
)


def fetch_latest_dates(spark: SparkSession) -> DataFrame:
    """Return the latest `end_date` per code, pushing the aggregation down to the session's configured database."""
    sql = "SELECT inner_code, MAX(end_date) AS end_date FROM net_value GROUP BY inner_code"
    return read_sql(spark, sql, split_by="inner_code", split_like="net_value")


def requests_by_start_year(
    database: Database, years: Sequence[int] = (2022, 2023, 2024)
) -> DataFrame:
    """Read all return requests in slices starting at each of `years`, plus slices for earlier and null start dates."""
    boundaries = [database.timestamp(datetime(year, 1, 1)) for year in years]
    predicates = [
        f"start_date < {boundaries[0]}",
        *(
            f"start_date >= {lower} AND start_date < {upper}"
            for lower, upper in zip(boundaries, boundaries[1:])
        ),
        f"start_date >= {boundaries[-1]}",
        "start_date IS NULL",
    ]
    return database.scan(
        "return_request", predicates, SCHEMAS["return_request"], labelled=True
    )


def values_by_provider(database: DbApiDatabase) -> DataFrame:
    """Read the unit values with a non-null provider, one slice per provider in code point order.

    The provider is a bound parameter, so it may contain any characters. A provider too large for one task is
    split into `row_id` ranges.
    """
    provider_stats = database.fetch(
        "SELECT provider, COUNT(*), MIN(row_id), MAX(row_id) FROM net_value "
        "WHERE provider IS NOT NULL GROUP BY provider"
    )
    slice_size = compute_slice_size(
        database, sum(n_rows for _, n_rows, _, _ in provider_stats)
    )
    slices = [
        Slice(index, {"provider": provider, "low": id_range.low, "high": id_range.high})
        for index, (provider, n_rows, low, high) in enumerate(sorted(provider_stats))
        for id_range in KeyRange(low, high).split(math.ceil(n_rows / slice_size))
    ]
    sql, schema = _build_select(
        "net_value", "row_id", "provider", "inner_code", "end_date", "unit_nv"
    )
    provider_sql = f"{sql} WHERE provider = ? AND row_id >= ? AND row_id <= ?".replace(
        "?", database.placeholder
    )
    df = database.bound_scan(
        provider_sql, slices, bind_by_position("provider", "low", "high"), schema
    )
    return df.select("row_id", SLICE_INDEX, *schema.names[1:])


def fetch_values_in_changed_ranges(
    database: DbApiDatabase, changes_df: DataFrame
) -> DataFrame:
    """For each code in a change log, fetch only the values between its first and last changed dates, inclusive."""
    ranges_df = changes_df.groupBy("inner_code").agg(
        F.min("end_date").alias("from_date"), F.max("end_date").alias("to_date")
    )
    sql, schema = _build_select("net_value", "row_id", "end_date", "unit_nv")
    range_sql = (
        f"{sql} WHERE inner_code = ? AND end_date >= ? AND end_date <= ?".replace(
            "?", database.placeholder
        )
    )
    return database.bound_join(range_sql, ranges_df, ranges_df.columns, schema)


def factors_by_code_range(database: Database, n_slices: int = 16) -> DataFrame:
    """Read all adjustment factors in equal-width slices between the minimum and maximum code."""
    sql, schema = _build_select(
        "adjusting_factor", "inner_code", "growth_rate_factor", "ex_divi_date"
    )
    bounds = get_key_bounds(database, "adjusting_factor", "inner_code")
    return range_scan(
        database, as_subquery(sql), "inner_code", bounds, n_slices, schema
    )


def value_record(row: Column) -> Column:
    """Convert a unit value row to a numeric struct for `VALUE_RECORD_SCHEMA`, or null if `unit_nv` is null."""
    record = struct(
        row["row_id"], row["inner_code"], epoch_millis(row["end_date"]), row["unit_nv"]
    )
    return when(row["unit_nv"].isNotNull(), record)


def value_records(database: Database) -> DataFrame:
    """Read the unit values with a non-null `end_date` and map them to `VALUE_RECORD_SCHEMA`."""
    sql, schema = _build_select(
        "net_value", "row_id", "inner_code", "end_date", "unit_nv"
    )
    values_df = balanced_scan(
        database, as_subquery(f"{sql} WHERE end_date IS NOT NULL"), "row_id", schema
    )
    return map_rows(values_df, value_record, VALUE_RECORD_SCHEMA)


def archive_cells(database: Database) -> DataFrame:
    """Read the master data without an explicit schema, returning each row as a `cells` array of strings."""
    sql, _ = _build_select("fund_archives", *SCHEMAS["fund_archives"].names)
    df = format_rows_as_strings(balanced_scan(database, as_subquery(sql), "inner_code"))
    return df.select(col("cells")[0].cast("bigint").alias("inner_code"), "cells")


def _build_select(table: str, *columns: str) -> tuple[str, StructType]:
    return f"SELECT {', '.join(columns)} FROM {table}", StructType(
        [SCHEMAS[table][name] for name in columns]
    )
