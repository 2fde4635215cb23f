"""Range aggregation over many overlapping spans of an ordered series, without joining each span to all of its rows.

Each key's rows are pre-aggregated into a hierarchy of blocks, as in a segment tree. A span decomposes into at most
two contiguous ranges per level, so its cost is logarithmic in its length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from yieldmill.plans.joins import lookup_join
from yieldmill.plans.lineage import materialize, union_all

BLOCK_BITS = 5

# Merges the summaries of two adjacent ranges, given in order. Must be associative.
Combine = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class BlockedSeries:
    """Materialized `rows` from `group_into_blocks`, with compact members that `summarise` expands into summaries."""

    rows: DataFrame
    summarise: Callable[[Column], Column]


def group_into_blocks(
    series: DataFrame, keys: Sequence[str], bits: int = BLOCK_BITS
) -> DataFrame:
    """Group `series(keys, position, summary)` by key and `block`, collecting its `members` in position order."""
    return series.groupBy(*keys, shiftright("position", bits).alias("block")).agg(
        _collect_sorted_members("position")
    )


def fold_spans(
    spans: DataFrame,
    series: DataFrame | BlockedSeries,
    keys: Sequence[str],
    combine: Combine,
    bits: int = BLOCK_BITS,
) -> DataFrame:
    """Return the `id` and the `summary` of the rows in [start, stop) for each of `spans(id, keys, start, stop)`.

    Positions in `series(keys, position, summary)` must be consecutive from 0 within each key. `spans` is read several
    times and should be materialized. Empty spans are omitted.
    """
    spans = spans.filter("start < stop")
    [max_length] = spans.agg(F.max(col("stop") - col("start"))).first()
    n_levels = ((max_length or 1).bit_length() - 1) // bits + 1
    levels = [
        (
            series
            if isinstance(series, BlockedSeries)
            else _materialize_blocks(series, keys, bits)
        )
    ]

    def fold_members(blocks: BlockedSeries, members: Column) -> Column:
        return _fold(transform(members, blocks.summarise), combine)

    while len(levels) < n_levels:
        summaries = levels[-1].rows.select(
            *keys,
            col("block").alias("position"),
            fold_members(levels[-1], col("members"))
        )
        levels.append(_materialize_blocks(summaries, keys, bits))

    ranges = array(
        *(
            block_range
            for level in range(n_levels)
            for block_range in _partial_block_ranges(level, bits)
        )
    )
    lookups = materialize(
        spans.select("id", *keys, inline(ranges)).filter("length > 0")
    )
    partials = union_all(
        lookup_join(
            lookups.filter(col("level") == level),
            blocks.rows,
            [*keys, "block"],
            skewed_like=lookups,
        ).select(
            "id",
            "place",
            fold_members(blocks, F.slice("members", col("first") + 1, col("length"))),
        )
        for level, blocks in enumerate(levels)
    )
    return (
        partials.groupBy("id")
        .agg(_collect_sorted_members("place"))
        .select("id", _fold(col("members"), combine))
    )


def _materialize_blocks(
    series: DataFrame, keys: Sequence[str], bits: int
) -> BlockedSeries:
    return BlockedSeries(
        materialize(group_into_blocks(series, keys, bits)), lambda summary: summary
    )


def _partial_block_ranges(level: int, bits: int) -> list[Column]:
    """Return a span's leading and trailing node ranges at `level`, in the blocks that it only partially covers."""

    def shift_right_ceil(value: Column, shift: int) -> Column:
        return shiftright(value + (2**shift - 1), shift)

    def build_range(start: Column, stop: Column) -> Column:
        return struct(
            lit(level).alias("level"),
            shiftright(start, bits).alias("block"),
            (start % 2**bits).cast("int").alias("first"),
            (stop - start).cast("int").alias("length"),
            shiftleft(start, level * bits).alias("place"),
        )

    low = shift_right_ceil(col("start"), level * bits)
    high = shiftright("stop", level * bits)
    aligned_start = least(shiftleft(shift_right_ceil(low, bits), bits), high)
    return [
        build_range(low, aligned_start),
        build_range(greatest(high - high % 2**bits, aligned_start), high),
    ]


def _collect_sorted_members(position_col: str) -> Column:
    return sort_array(collect_list(struct(position_col, "summary")))["summary"].alias(
        "members"
    )


def _fold(summaries: Column, combine: Combine) -> Column:
    return aggregate(
        F.slice(summaries, 2, size(summaries)), summaries[0], combine
    ).alias("summary")
