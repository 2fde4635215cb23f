"""Shard rows along a Hilbert curve over several metadata columns, so that a filter on any of them skips most files.

Each column is quantised into equal-frequency cells. The curve preserves locality, so a contiguous range of it has
a compact bounding box, which Parquet's per-file min/max statistics capture.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    call_function,
    col,
    count,
    crc32,
    greatest,
    grouping,
    lit,
    octet_length,
)

from yieldmill.functions.numbers import integer_divide
from yieldmill.llm.corpus import read_documents, text_or_empty
from yieldmill.plans.columns import unique_column_name
from yieldmill.plans.lineage import materialize
from yieldmill.plans.ordering import with_prefix_sums

N_SHARDS = 8
BITS_PER_DIMENSION = 8


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int = N_SHARDS,
    weight: Column | None = None,
    bits: int = BITS_PER_DIMENSION,
) -> DataFrame:
    """Add `curve_index` and split the rows into ranges by it, adding a zero-based `shard` and `slot` within the shard.

    Shard row counts differ by at most one. If `weight` is given (e.g. size in bytes), shards are instead balanced
    by total weight, to within the largest row weight. Weights that are null or below 1 are treated as 1.

    Dimensions may be numeric, date or string columns, and nulls sort first. Ties within a cell are broken by
    `doc_id`, so skewed cells and groups of duplicates can span shards. Duplicate rows each get their own slot.
    """
    if (
        n_shards < 1
        or not dimensions
        or not 1 <= bits <= min(16, 63 // len(dimensions))
    ):
        raise ValueError(
            "sharding needs a shard, a dimension, and 1 to 16 bits per dimension but at most 63 in all"
        )
    temp_cols = [
        unique_column_name(df, name)
        for name in ("heft", "position", "before", "run", "first")
    ]
    weight_col, position_col, prefix_weight_col, shard_key_col, shard_start_col = (
        temp_cols
    )
    indexed_df = df.withColumns(
        {
            "curve_index": _compute_curve_index(
                dimensions, _compute_cell_edges(df, dimensions, bits), bits
            ),
            weight_col: greatest(
                lit(1 if weight is None else weight).cast("bigint"), lit(1)
            ),
        }
    )
    ordered_df, totals = with_prefix_sums(
        indexed_df,
        ["curve_index", "doc_id", weight_col],
        {position_col: lit(1), prefix_weight_col: col(weight_col)},
    )
    shard = call_function(
        "div",
        col(prefix_weight_col).cast("decimal(20)") * n_shards,
        lit(max(totals[prefix_weight_col], 1)),
    )
    sharded_df = ordered_df.withColumn("shard", shard.cast("int"))
    shard_starts_df = broadcast(
        sharded_df.groupBy("shard")
        .agg(F.min(position_col))
        .toDF(shard_key_col, shard_start_col)
    )
    joined_df = sharded_df.join(shard_starts_df, col("shard") == col(shard_key_col))
    return joined_df.withColumn("slot", col(position_col) - col(shard_start_col)).drop(
        *temp_cols
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 250_000
) -> None:
    """Write `assign_shards` output to a new directory, partitioned by shard. Each file is a contiguous curve range."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(output_dir)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of equal row count, clustered by language, source and size.

    `size` is the text length in bytes plus one separator. `law` is the balancing criterion. `grown_shard` is null
    because changing the shard count recomputes all shard boundaries.
    """
    metadata_df = read_documents(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(materialize(metadata_df), ["lang", "source", "size"]).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
        "lang",
        "source",
    )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point in `cells`, an array of shape (n_dimensions, n_points).

    Uses the algorithm from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = np.array(cells, np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits are the Gray code of the index, so XOR each one with the previous decoded bit.
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _compute_cell_edges(
    df: DataFrame, dimensions: Sequence[str], bits: int
) -> list[tuple[pa.Array, np.ndarray]]:
    """Return the minimum value and id of each non-empty cell, per dimension. Values are binned by exact midrank."""
    value_cols = [f"value_{axis}" for axis in range(len(dimensions))]
    values_df = df.select(*dimensions).toDF(*value_cols)
    axis = reduce(
        Column.__add__, ((1 - grouping(name)) * i for i, name in enumerate(value_cols))
    )
    counts_df = values_df.groupingSets(
        [[name] for name in value_cols], *value_cols
    ).agg(axis.alias("axis"), count("*").alias("n"))
    ranked_df, totals = with_prefix_sums(
        counts_df, ["axis", *value_cols], {"before": col("n")}
    )
    n_rows = max(totals["before"] // len(value_cols), 1)
    cell = integer_divide(
        (2 * (col("before") % n_rows) + col("n")) * 2**bits, 2 * n_rows
    )
    edges_df = ranked_df.groupBy("axis", cell.alias("cell")).agg(
        *(F.min(name).alias(name) for name in value_cols)
    )
    table = edges_df.toArrow().sort_by("cell")
    edges_by_axis = (table.select([name, "cell"]).drop_null() for name in value_cols)
    return [
        (axis_edges[0].combine_chunks(), axis_edges["cell"].to_numpy())
        for axis_edges in edges_by_axis
    ]


def _compute_curve_index(
    dimensions: Sequence[str], edges: list[tuple[pa.Array, np.ndarray]], bits: int
) -> Column:
    def compute_index(*columns: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                np.array(
                    [
                        _assign_cells(values, *axis_edges)
                        for values, axis_edges in zip(columns, edges)
                    ]
                ),
                bits,
            )
        )

    return arrow_udf(compute_index, "bigint")(*dimensions)


def _assign_cells(values: pa.Array, edges: pa.Array, cells: np.ndarray) -> np.ndarray:
    """Map each value to the cell of the last edge at or below it. Ranking both together supports any data type."""
    combined = pa.concat_arrays([edges.cast(values.type), values])
    ranks = pc.rank(combined, null_placement="at_start", tiebreaker="dense").to_numpy()
    return np.append(0, cells)[
        np.searchsorted(ranks[: len(edges)], ranks[len(edges) :], side="right")
    ]
