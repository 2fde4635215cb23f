"""Skew-aware window functions.

A window sends all rows of a key to one task, which is ideal for regular keys but fails for a key that
holds a third of the table. A job therefore runs once per *lane* (a subset of the keys) and unions the results:

- Regular keys are shuffled once, and every later window or aggregate on the key reuses that shuffle.
- Hot keys are range-partitioned into segments by the window's ordering. Each segment gets a summary row that
  aggregates all preceding segments, and optionally one for all following segments, so the same window
  expressions give the same results as they would on the unsplit key.

Without hot keys there is one lane, and the plan is that of a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from yieldmill.plans.lineage import materialize, union_all
from yieldmill.plans.skew import (
    Cuts,
    HotKeys,
    get_min_task_count,
    get_shuffle_partitions,
    get_task_count,
)

_SEGMENT = "_segment"
_SIDE = "_side"

# Aggregates a column (first argument) over rows ordered by a position (second argument).
Summary = Callable[[Column, Column], Column]


def last_value(value: Column, position: Column) -> Column:
    """Summarize a segment for `lag` and `last` as its last non-null value, breaking ties by the greatest value."""
    return max_by(value, when(value.isNotNull(), struct(position, value)))


def first_value(value: Column, position: Column) -> Column:
    """Summarize a segment for `lead` as its first non-null value."""
    return min_by(value, when(value.isNotNull(), position))


def total(value: Column, _position: Column) -> Column:
    """Summarize a segment for a windowed `sum`."""
    return F.sum(value)


def highest(value: Column, _position: Column) -> Column:
    """Summarize a segment for a windowed `max`."""
    return F.max(value)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def whole(window: WindowSpec) -> WindowSpec:
    """Return the frame of all rows in the window partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True, eq=False)
class Lane:
    """Execution strategy for keys that each fit in one task, with about `n_rows` rows in total."""

    is_hot: ClassVar[bool] = False

    keys: tuple[str, ...]
    member: Column
    n_rows: int = 0

    def take(self, df: DataFrame) -> DataFrame:
        """Filter to the rows whose key belongs to this lane."""
        return df.filter(self.member)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by key to bound the rows per task. Data already partitioned this way is not reshuffled.

        By default Spark sizes tasks by compressed bytes, which are a poor predictor of sort memory.
        """
        if (n_tasks := get_min_task_count(self.n_rows)) == 1:
            return df
        # With fewer partitions than other shuffles use, a later join on the key would trigger another shuffle.
        return df.repartition(
            max(n_tasks, get_shuffle_partitions(df.sparkSession)), *self.keys
        )

    def join(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Inner join to a lookup table with one row per key."""
        return df.join(lookup, list(self.keys))

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive `window` input in the hot lane, which reads it repeatedly. Otherwise a no-op."""
        return df

    def thin(self, df: DataFrame, merged: Mapping[str, Column]) -> DataFrame:
        """Pre-aggregate the `merged` columns in the hot lane, grouping by all other columns. Otherwise a no-op."""
        return df

    def window(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        *,
        before: Mapping[str, Summary] | None = None,
        after: Mapping[str, Summary] | None = None,
        guests: DataFrame | None = None,
        merged: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add the window columns from `build_columns`, partitioned by key and sorted ascending by `order_by`.

        `before` and `after` map the input columns read from preceding and following rows to their summary
        functions. Rows that tie on `order_by[0]` stay in one partition; if there can be very many of them,
        `merged` gives the aggregates for `thin`. `guests` are extra probe rows that read from the window without
        contributing values. They must sort last among ties on `order_by[0]`, and any number may share a position.
        """
        all_rows = self.deal(df if guests is None else union_all([df, guests]))
        return all_rows.withColumns(
            dict(build_columns(Window.partitionBy(*self.keys).orderBy(*order_by)))
        )


@dataclass(frozen=True, eq=False)
class HotLane(Lane):
    """Execution strategy that splits hot keys, or an unkeyed table, of about `n_rows` total rows across tasks."""

    is_hot = True

    def join(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        return df.join(broadcast(self.take(lookup)), list(self.keys))

    def keep(self, df: DataFrame) -> DataFrame:
        return materialize(df)

    def thin(self, df: DataFrame, merged: Mapping[str, Column]) -> DataFrame:
        grouped = df.groupBy(*(name for name in df.columns if name not in merged))
        return self.keep(
            grouped.agg(*(agg.alias(name) for name, agg in merged.items()))
        )

    def window(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        *,
        before: Mapping[str, Summary] | None = None,
        after: Mapping[str, Summary] | None = None,
        guests: DataFrame | None = None,
        merged: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        probes = [] if guests is None else [self.keep(guests)]
        bounds = Cuts.measure(
            union_all(part.select(order_by[0]) for part in (df, *probes)),
            order_by[0],
            self.n_rows,
        )
        data = bounds.with_piece(
            self.thin(df, merged) if merged and bounds.is_crowded() else df, _SEGMENT
        )
        all_rows = union_all(
            [
                data,
                *(bounds.with_piece(part, _SEGMENT, scatter=True) for part in probes),
            ]
        )
        summary_rows = [
            self._stand_ins(data, bounds, aggs, side)
            for side, aggs in ((-1, before), (1, after))
            if aggs
        ]
        segments = union_all(
            [all_rows.withColumn(_SIDE, lit(0)), *summary_rows]
        ).repartition(
            get_task_count(df.sparkSession, self.n_rows), _SEGMENT, *self.keys
        )
        windowed = segments.withColumns(
            dict(
                build_columns(
                    Window.partitionBy(_SEGMENT, *self.keys).orderBy(_SIDE, *order_by)
                )
            )
        )
        return windowed.filter(col(_SIDE) == 0).drop(_SEGMENT, _SIDE)

    def _stand_ins(
        self, df: DataFrame, bounds: Cuts, aggs: Mapping[str, Summary], side: int
    ) -> DataFrame:
        """Build one summary row per key and segment, aggregating the preceding (side -1) or following (1) segments.

        Each segment with non-null values propagates its running aggregate up to and including the next such segment.
        """
        segment, direction = col(_SEGMENT), -side
        per_segment = (
            df.filter(" OR ".join(f"`{name}` IS NOT NULL" for name in aggs))
            .groupBy(_SEGMENT, *self.keys)
            .agg(
                *(
                    agg(col(name), col(bounds.column)).alias(name)
                    for name, agg in aggs.items()
                )
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(segment * direction)
        running_aggs = (
            agg(col(name), segment).over(cumulative_frame(window)).alias(name)
            for name, agg in aggs.items()
        )
        end_segment = lead(
            segment, default=len(bounds.values) + 1 if direction > 0 else -1
        ).over(window)
        propagated = per_segment.select(
            *self.keys,
            *running_aggs,
            sequence(segment + direction, end_segment).alias(_SEGMENT),
        )
        return propagated.withColumns({_SEGMENT: explode(segment), _SIDE: lit(side)})


def plan_lanes(df: DataFrame, keys: Sequence[str]) -> list[Lane]:
    """Plan lanes for windows on `keys` over tables skewed like `df`, hot lane last. Each key is in exactly one."""
    if not keys:
        return [plan_global_lane(df)]
    hot_keys = HotKeys.find(df, keys)
    regular_lane = Lane(hot_keys.keys, ~hot_keys.holds(), hot_keys.n_other_rows)
    return (
        [regular_lane, HotLane(hot_keys.keys, hot_keys.holds(), hot_keys.n_rows)]
        if hot_keys
        else [regular_lane]
    )


def plan_global_lane(df: DataFrame) -> HotLane:
    """Return the lane for an unpartitioned window. Its `n_rows` is exact."""
    return HotLane((), lit(True), df.count())
