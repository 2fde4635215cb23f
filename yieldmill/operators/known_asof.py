"""Bitemporal as-of join: find the latest observation as of an event time, among those written by a given time.

A single sort is not enough, because rows are not written in date order. Instead, each key's observations are
numbered in date order and grouped into a hierarchy of blocks, each of which records the earliest write time
it contains. A lookup traverses the hierarchy top-down and visits at most two blocks per level, regardless
of the length of the history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    last,
    lit,
    max_by,
    shiftright,
    struct,
    when,
)

from yieldmill.operators.asof import Series
from yieldmill.plans.joins import probe_join
from yieldmill.plans.lanes import Lane, last_value, plan_lanes, cumulative_frame
from yieldmill.plans.lineage import materialize, union_all
from yieldmill.plans.ordering import with_prefix_sums

# Each block has 2 ** BLOCK_BITS children.
BLOCK_BITS = 9


def bitemporal_asof_join(
    lookups: DataFrame,
    lookup_id: str,
    keys: Sequence[str],
    at: str,
    known_at: str,
    series: Series,
    written_at: str,
    lanes: Sequence[Lane] | None = None,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Return two nullable structs of the series' date and value for each unique `lookup_id`.

    `final` is the latest observation dated `at` or earlier, with ties resolved to the greatest value. `known` applies
    the same rule to the observations whose `written_at` is at or before the lookup's `known_at`.
    """
    asked = lookups.select(
        *keys, lookup_id, col(at).alias("_moment"), col(known_at).alias("_known_at")
    )
    observed = series.rows.dropna(
        subset=[*keys, series.date, series.value, written_at]
    ).select(
        *keys,
        col(series.date).alias("_moment"),
        col(series.value).alias("_value"),
        col(written_at).alias("_since"),
    )
    if lanes is None:
        lanes = plan_lanes(
            union_all([asked.select(*keys), observed.select(*keys)]), keys
        )
    asked, observed = asked.withColumn("_is_lookup", lit(True)), observed.withColumn(
        "_is_lookup", lit(False)
    )
    per_lane = (
        (_assign_positions_by_range if lane.is_hot else _assign_positions)(
            lane, asked, observed
        )
        for lane in lanes
    )
    indexed = materialize(union_all(per_lane))

    observation = struct(
        col("_date").alias(series.date), col("_value").alias(series.value)
    )
    results = indexed.filter("_is_lookup").withColumn(
        "final", when(col("_place") >= 0, observation)
    )
    is_resolved = col("final").isNull() | coalesce(
        col("_since") <= col("_known_at"), lit(False)
    )

    observations = indexed.filter(~col("_is_lookup")).select(
        *keys, "_place", "_since", "_date", "_value"
    )
    unresolved = results.filter(~is_resolved).select(
        *keys, lookup_id, "_known_at", col("_place").alias("_limit")
    )
    candidates = _search_observations(
        unresolved, observations, keys, block_bits
    ).groupBy(lookup_id)
    latest_known = candidates.agg(
        *(max_by(name, "_place").alias(name) for name in ("_date", "_value"))
    )
    return results.join(
        latest_known.select(lookup_id, observation.alias("_found")), lookup_id, "left"
    ).select(
        lookup_id,
        "final",
        when(is_resolved, col("final")).otherwise(col("_found")).alias("known"),
    )


def _assign_positions(lane: Lane, asked: DataFrame, observed: DataFrame) -> DataFrame:
    """Assign each observation its position (`_place`) within its key, and each lookup its latest observation."""
    window = cumulative_frame(
        Window.partitionBy(*lane.keys).orderBy("_moment", "_is_lookup", "_value")
    )
    observation = when(
        ~col("_is_lookup"), struct(col("_moment").alias("_date"), "_value", "_since")
    )
    indexed = lane.take(union_all([observed, asked])).withColumns(
        {
            "_place": count("_value").over(window) - 1,
            "_last": last(observation, ignorenulls=True).over(window),
        }
    )
    return indexed.select(*asked.drop("_moment").columns, "_place", "_last.*")


def _assign_positions_by_range(
    lane: Lane, asked: DataFrame, observed: DataFrame
) -> DataFrame:
    """Assign positions for hot keys. Unlike in `_assign_positions`, they continue across keys instead of restarting at 0.

    Observations are numbered in ranges of date and value, so any number of distinct values may share a date.
    Lookups then need only the last observation of each date.
    """
    deduplicated = lane.thin(lane.take(observed), {"_since": F.min("_since")})
    indexed = lane.keep(
        with_prefix_sums(
            deduplicated, [*lane.keys, "_moment", "_value"], {"_place": lit(1)}
        )[0]
    )
    observation = struct("_place", col("_moment").alias("_date"), "_value", "_since")
    merged = lane.window(
        indexed.select(*lane.keys, "_moment", "_is_lookup", observation.alias("_last")),
        ["_moment", "_is_lookup"],
        lambda window: {"_last": F.max("_last").over(cumulative_frame(window))},
        before={"_last": last_value},
        guests=lane.take(asked),
        merged={"_last": F.max("_last")},
    )
    results = merged.filter("_is_lookup").select(
        *asked.drop("_moment").columns, "_last.*"
    )
    return union_all([results, indexed.withColumnRenamed("_moment", "_date")])


def _search_observations(
    lookups: DataFrame, observations: DataFrame, keys: Sequence[str], bits: int
) -> DataFrame:
    """Join each lookup to a subset of the observations known to it up to its `_limit`, always including the latest."""
    max_position = observations.agg(F.max("_place")).first()[0] or 1
    frontier = materialize(lookups.withColumn("_block", lit(0).cast("bigint")))
    for shift in reversed(range(bits, max_position.bit_length(), bits)):
        blocks = observations.groupBy(
            *keys, shiftright("_place", shift).alias("_place")
        )
        known_blocks = _expand_known_blocks(
            frontier, blocks.agg(F.min("_since").alias("_since")), keys, bits, shift
        )
        # The known rows in the limit's block may all lie past the limit, so also visit the previous known block.
        position = col("_place")
        limit_block = shiftright("_limit", shift)
        next_blocks = array(
            F.max(when(position == limit_block, position)),
            F.max(when(position < limit_block, position)),
        )
        selected = known_blocks.groupBy(*lookups.columns).agg(
            next_blocks.alias("_block")
        )
        frontier = materialize(
            selected.withColumn("_block", explode(array_compact("_block")))
        )
    return _expand_known_blocks(frontier, observations, keys, bits, 0)


def _expand_known_blocks(
    frontier: DataFrame, children: DataFrame, keys: Sequence[str], bits: int, shift: int
) -> DataFrame:
    """Join each frontier block to its children that are known by `_known_at` and start at or before `_limit`."""
    joined = probe_join(
        frontier,
        children.withColumn("_block", shiftright("_place", bits)),
        [*keys, "_block"],
    )
    return joined.filter(
        f"_place <= shiftright(_limit, {shift}) AND _since <= _known_at"
    )
