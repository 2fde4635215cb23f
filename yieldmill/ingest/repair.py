"""Detect and repair changes that an incremental extract misses: deletes, and updates with an unchanged `update_time`.

The database and Spark each compute a checksum per block of ids by summing full-row hashes. Only blocks with
mismatched checksums are re-fetched, so validating an in-sync extract transfers no source rows.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, struct, when
from pyspark.sql.types import DecimalType, StructField, StructType

from yieldmill.ingest.extract import resolve_table_source
from yieldmill.ingest.incremental import get_extract_table
from yieldmill.plans.lineage import materialize
from yieldmill.sources.database import ALL_ROWS, Database, as_subquery
from yieldmill.sources.ranges import (
    KeyRange,
    build_balanced_predicates,
    build_range_predicates,
    get_key_bounds,
    compute_slice_size,
)
from yieldmill.sources.schemas import ID, SCHEMAS, conform_to_schema

logger = logging.getLogger(__name__)

# Approximate number of id blocks, regardless of table size. This bounds the data that is collected and broadcast.
N_BLOCKS = 16_384
RANGES_PER_QUERY = 200

# Database and Spark SQL templates that parse the first 15 hex digits of an MD5 as a number. The first is DuckDB SQL.
MD5_TO_BIGINT_SQL = "CAST('0x' || SUBSTR(MD5({}), 1, 15) AS BIGINT)"
_SPARK_MD5_TO_BIGINT_SQL = "CONV(SUBSTR(MD5({}), 1, 15), 16, 10)"

_BLOCK_CHECKSUM_SCHEMA = StructType(
    [StructField(name, ID) for name in ("block_id", "n_rows", "low_id", "high_id")]
).add("checksum", DecimalType(38))


def repair_extract(
    database: Database,
    folder: str,
    queries: Mapping[str, str] | None = None,
    md5_number: str = MD5_TO_BIGINT_SQL,
) -> DataFrame:
    """Reconcile the extract in `folder` with the database, up to its watermark, in a single merge.

    Returns each repaired `row_id` with its `copied_nv`, `true_nv` and `fault`: 'deleted' from the database,
    'missing' from the extract, or 'altered'. Changes are detected in every column.

    `md5_number` is the database's SQL template for hashing the text substituted for `{}`. If the database formats
    numbers or timestamps differently from Spark, every block is re-fetched, which is slow but still correct.
    """
    target = get_extract_table(database.spark, folder)
    schema = SCHEMAS["net_value"]
    target_df = target.read().select(*schema.names)
    progress = target.note()
    watermark = progress["fetched_until"]
    predicate = (
        f"update_time <= {database.timestamp(datetime.fromisoformat(watermark))}"
        if watermark
        else ALL_ROWS
    )
    source = as_subquery(
        f"SELECT {', '.join(schema.names)} FROM {resolve_table_source('net_value', queries)} WHERE {predicate}"
    )

    ids = _get_id_range(database, source, target_df)
    block_width = (ids.high - ids.low) // N_BLOCKS + 1
    block_expr = f"row_id - row_id % {block_width}"
    mismatched_blocks_df = materialize(
        _find_mismatched_blocks(
            database, source, target_df, ids, block_expr, md5_number
        )
    )
    blocks_to_fetch = (
        mismatched_blocks_df.filter(col("n_rows").isNotNull())
        .orderBy("low_id")
        .collect()
    )
    logger.info("fetching %d blocks of ids again", len(blocks_to_fetch))
    fetched_df = conform_to_schema(
        database.scan(
            source,
            list(
                _build_block_predicates(database, source, blocks_to_fetch, block_width)
            ),
            schema,
        ),
        "net_value",
    )
    candidates_df = target_df.join(
        broadcast(mismatched_blocks_df), expr(f"{block_expr} = block_id"), "semi"
    )

    def wrap_in_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select("row_id", struct("*").alias(name))

    joined_df = wrap_in_struct(candidates_df, "copied").join(
        wrap_in_struct(fetched_df, "fetched"), "row_id", "full"
    )
    diff_df = materialize(joined_df.filter("copied IS DISTINCT FROM fetched"))
    run_no = progress["run_no"] + 1
    is_deleted = col("fetched").isNull()
    upserts_df = diff_df.filter(~is_deleted).select(
        "fetched.*", lit(run_no).alias("run_no")
    )
    target.merge(
        upserts_df,
        delete=diff_df.filter(is_deleted),
        note={**progress, "run_no": run_no},
    )
    fault = (
        when(is_deleted, "deleted")
        .when(col("copied").isNull(), "missing")
        .otherwise("altered")
    )
    return diff_df.withColumn("fault", fault).selectExpr(
        "row_id", "fault", "copied.unit_nv AS copied_nv", "fetched.unit_nv AS true_nv"
    )


def _get_id_range(database: Database, source: str, target_df: DataFrame) -> KeyRange:
    source_range = get_key_bounds(database, source, "row_id")
    bounds = (
        source_range.low,
        source_range.high,
        *target_df.agg(F.min("row_id"), F.max("row_id")).first(),
    )
    ids = [bound for bound in bounds if bound is not None]
    return KeyRange(min(ids), max(ids))


def _find_mismatched_blocks(
    database: Database,
    source: str,
    target_df: DataFrame,
    ids: KeyRange,
    block_expr: str,
    md5_number: str,
) -> DataFrame:
    """Return blocks whose row count or checksum differs, with their source stats (null if the source has no rows)."""
    source_aggs = ", ".join(_build_checksum_exprs(md5_number, "VARCHAR"))
    checksum_query = as_subquery(
        f"SELECT {block_expr} AS block_id, {source_aggs} FROM {source} GROUP BY {block_expr}"
    )
    *id_ranges, _ = ids.split(database.spark.sparkContext.defaultParallelism)
    source_stats_df = database.scan(
        checksum_query,
        build_range_predicates("block_id", [id_range.high for id_range in id_ranges]),
        _BLOCK_CHECKSUM_SCHEMA,
    )
    target_aggs = struct(
        *map(expr, _build_checksum_exprs(_SPARK_MD5_TO_BIGINT_SQL, "STRING"))
    )
    target_stats_df = target_df.groupBy(expr(block_expr).alias("block_id")).agg(
        target_aggs.alias("ours")
    )
    is_mismatch = (
        "n_rows IS DISTINCT FROM ours.n_rows OR checksum IS DISTINCT FROM ours.checksum"
    )
    return (
        source_stats_df.join(target_stats_df, "block_id", "full")
        .filter(is_mismatch)
        .select("block_id", "low_id", "high_id", "n_rows")
    )


def _build_checksum_exprs(md5_number: str, string_type: str) -> list[str]:
    """Build the SQL aggregates for a block. Each row is hashed as its values cast to strings, with null markers."""
    columns = (
        "CAST(unit_nv AS DECIMAL(18, 6))" if name == "unit_nv" else name
        for name in SCHEMAS["net_value"].names
    )
    row_expr = " || ".join(
        f"COALESCE('|=' || CAST({column} AS {string_type}), '|')" for column in columns
    )
    checksum = f"SUM(CAST({md5_number.format(row_expr)} AS DECIMAL(28, 0))) AS checksum"
    return [
        "COUNT(*) AS n_rows",
        "MIN(row_id) AS low_id",
        "MAX(row_id) AS high_id",
        checksum,
    ]


def _build_block_predicates(
    database: Database, source: str, blocks: Sequence[Row], block_width: int
) -> Iterator[str]:
    """Yield scan predicates that batch small blocks, merge adjacent ones into one range, and split large ones."""

    def build_or_predicate(ranges: Sequence[KeyRange]) -> str:
        return " OR ".join(f"({key_range.condition('row_id')})" for key_range in ranges)

    slice_size = compute_slice_size(database, sum(block.n_rows for block in blocks))
    ranges, n_rows, next_block_id = [], 0, None
    for block in blocks:
        if block.n_rows > slice_size:
            block_predicate = KeyRange(block.low_id, block.high_id).condition("row_id")
            block_query = as_subquery(
                f"SELECT row_id FROM {source} WHERE {block_predicate}"
            )
            yield from (
                f"{block_predicate} AND ({predicate})"
                for predicate in build_balanced_predicates(
                    database, block_query, "row_id", slice_size
                )
            )
            continue
        low = (
            ranges.pop().low
            if ranges and block.block_id == next_block_id
            else block.low_id
        )
        ranges.append(KeyRange(low, block.high_id))
        n_rows = n_rows + block.n_rows
        next_block_id = block.block_id + block_width
        if n_rows >= slice_size or len(ranges) == RANGES_PER_QUERY:
            yield build_or_predicate(ranges)
            ranges, n_rows = [], 0
    if ranges:
        yield build_or_predicate(ranges)
