"""As-of joins: find the latest observation at or before a lookup time.

Observations with a null key, date or value are ignored, and ties on date resolve to the greatest value. There are
four strategies for different workloads, none of which joins every lookup to every observation:

- `asof_lookup_per_key`: a few lookup times per key. Uses a single aggregation with a map-side combine.
- `asof_join`: any number of lookup times per key. Sorts lookups and observations into one timeline.
- `align`: the lookup times are the dates of one of the series.
- `AsOfIndex`: repeated batches of lookups against the same series, which are sorted only once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    explode,
    first,
    last,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from yieldmill.plans.bloom import bloom_might_contain
from yieldmill.plans.joins import fits_broadcast, lookup_join, probe_join
from yieldmill.plans.lanes import (
    Lane,
    first_value,
    last_value,
    plan_lanes,
    cumulative_frame,
)
from yieldmill.plans.lineage import (
    materialize,
    materialize_and_count,
    create_scratch_folder,
    union_all,
)
from yieldmill.sinks.table import StoredTable

# Roughly one in this many event times in an index is sampled as a landmark.
LANDMARK_SAMPLE_INTERVAL = 32
INDEX_PARTITION_ROWS = 500_000
MAX_INDEX_PARTITIONS = 4096

_EVENT_TIME = "_moment"
_IS_LOOKUP = "_is_lookup"
_IS_LAST = "_is_last"
_VALID_FROM = "_since"
_VALID_UNTIL = "_until"
_LANDMARK = "_landmark"


@dataclass(frozen=True)
class Series:
    """A time series. `date` and `value` are its column names in both the input and the output."""

    rows: DataFrame
    date: str
    value: str

    def named(self, date: str, value: str) -> "Series":
        """Return the series with its date and value columns renamed."""
        return Series(
            self.rows.withColumnsRenamed({self.date: date, self.value: value}),
            date,
            value,
        )


@dataclass(frozen=True)
class Landmarks:
    """An array `column` holding the last date of a series in each non-empty period, such as each month.

    `stretch_of` truncates a time to the start of its period.
    """

    column: str
    stretch_of: Callable[[Column], Column]


def asof_lookup_per_key(
    targets: DataFrame,
    keys: Sequence[str],
    lookup_times: Mapping[str, str],
    series: Sequence[Series],
    *,
    landmarks: Landmarks | None = None,
    sized_by: DataFrame | None = None,
    skewed_like: Sequence[DataFrame] | None = None,
) -> DataFrame:
    """Look up every series as of the times in `targets`, which has one row per key.

    `lookup_times` maps each output column name to the column holding its lookup time. Each output column is a
    struct with the date and value of each series, which are null if the series has no match. Keys with no match
    at any lookup time are dropped. `sized_by` and `skewed_like` are passed to `lookup_join`.

    `targets` may include `landmarks` for the first series. A match is then either the last landmark at or before
    the lookup time or in the lookup's own period, so the rest of a long history is pruned before any shuffle.
    """
    target_cols = (
        targets.drop(landmarks.column).columns if landmarks else targets.columns
    )
    lower_bounds = {
        f"_floor_{name}": _last_landmark(landmarks, at)
        for name, at in lookup_times.items()
    }

    def is_candidate(name: str, source: Series) -> Column:
        condition = col(source.value).isNotNull() & (
            col(_EVENT_TIME) <= col(lookup_times[name])
        )
        if source is series[0]:
            lower_bound = col(f"_floor_{name}")
            condition &= lower_bound.isNull() | (col(_EVENT_TIME) >= lower_bound)
        return condition

    def aggregate_latest(name: str) -> Column:
        fields = []
        for source in series:
            latest = F.max(
                when(candidates[name, source.value], struct(_EVENT_TIME, source.value))
            )
            fields += [
                latest[_EVENT_TIME].alias(source.date),
                latest[source.value].alias(source.value),
            ]
        return struct(*fields).alias(name)

    candidates = {
        (name, source.value): is_candidate(name, source)
        for name in lookup_times
        for source in series
    }
    bounded = targets.withColumns(lower_bounds).select(*target_cols, *lower_bounds)
    sources = series
    if landmarks and not fits_broadcast(bounded, sized_by):
        bounded, n_targets = materialize_and_count(bounded)
        sources = [
            _prune_series(
                series[0], keys, bounded, n_targets, lookup_times, landmarks.stretch_of
            ),
            *series[1:],
        ]
    return (
        lookup_join(
            _union_observations(keys, sources),
            bounded,
            keys,
            sized_by=sized_by,
            skewed_like=skewed_like,
        )
        .filter(reduce(or_, candidates.values()))
        .groupBy(*keys)
        .agg(
            *(first(name).alias(name) for name in target_cols if name not in keys),
            *map(aggregate_latest, lookup_times),
        )
        .select(*target_cols, *lookup_times)
    )


def asof_join(
    lookups: DataFrame,
    keys: Sequence[str],
    at: Column,
    series: Sequence[Series],
    lanes: Sequence[Lane] | None = None,
) -> DataFrame:
    """Return every row of `lookups` with the date and value of each series as of the lookup time `at`.

    The added columns are null if the key or lookup time is null, or if there is no match. Pass `lanes` when the
    inputs are expensive to sample and a cheaper table has the same hot keys.
    """
    tagged_lookups = lookups.withColumns({_EVENT_TIME: at, _IS_LOOKUP: lit(True)})
    timeline = _build_timeline(keys, series)
    if lanes is None:
        lanes = plan_lanes(
            union_all([tagged_lookups.select(*keys), timeline.select(*keys)]), keys
        )
    filled = union_all(
        lane.window(
            lane.take(timeline),
            [_EVENT_TIME, _IS_LOOKUP, *(source.value for source in series)],
            lambda window: _forward_fill(_get_column_names(series), window),
            before=dict.fromkeys(_get_column_names(series), last_value),
            guests=lane.take(tagged_lookups),
            merged=_max_aggregates(series),
        )
        for lane in lanes
    )
    return filled.filter(col(_IS_LOOKUP)).select(
        *lookups.columns, *_get_column_names(series)
    )


def align(
    primary: Series,
    keys: Sequence[str],
    others: Sequence[Series] = (),
    lanes: Sequence[Lane] | None = None,
    all_dates: bool = False,
) -> DataFrame:
    """Return one row per key and date of the `primary` series, with its value and the `others` as of that date.

    With `all_dates`, dates that appear only in the other series are also included, with a null primary value.
    """
    series = [primary, *others]
    timeline = _build_timeline(keys, series)

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        is_last = ~lead(_EVENT_TIME).over(window).eqNullSafe(col(_EVENT_TIME))
        return {**_forward_fill(_get_column_names(others), window), _IS_LAST: is_last}

    aligned = union_all(
        lane.window(
            lane.take(timeline),
            [_EVENT_TIME, *(source.value for source in series)],
            build_window_columns,
            before=dict.fromkeys(_get_column_names(others), last_value),
            merged=_max_aggregates(series),
        )
        for lane in (plan_lanes(timeline, keys) if lanes is None else lanes)
    )
    return aligned.filter(
        col(_IS_LAST) & (col(primary.value).isNotNull() | lit(all_dates))
    ).select(
        *keys,
        col(_EVENT_TIME).alias(primary.date),
        primary.value,
        *_get_column_names(others),
    )


class AsOfIndex:
    """A persisted table of the combined state of all series, each row valid from one event time until the next.

    Each state references its most recent landmark. A lookup therefore needs an as-of join against the landmarks
    only, then searches the few states that share its landmark, regardless of the length of the key's history. Both
    tables are partitioned, and a batch of lookups reads only the partitions it needs.

    An existing index in `folder` is reused as long as the checksum of the series is unchanged.
    """

    def __init__(
        self, keys: Sequence[str], series: Sequence[Series], folder: str | None = None
    ):
        self.keys = list(keys)
        self.names = _get_column_names(series)
        observations = _union_observations(keys, series)
        spark = observations.sparkSession
        self.asked_schema = observations.select(*keys, _EVENT_TIME).schema
        folder = folder or create_scratch_folder(spark, "index")
        n_rows, checksum = observations.agg(
            count("*"), F.sum(xxhash64("*").cast("decimal(20)"))
        ).first()
        n_partitions = min(n_rows // INDEX_PARTITION_ROWS + 1, MAX_INDEX_PARTITIONS)
        keys_sql = ", ".join(keys)
        self.states = StoredTable(
            spark,
            f"{folder}/states",
            partition_by=f"pmod(hash({keys_sql}, {_LANDMARK}), {n_partitions})",
        )
        self.landmarks = StoredTable(
            spark,
            f"{folder}/landmarks",
            partition_by=f"pmod(hash({keys_sql}), {n_partitions})",
        )
        metadata = {
            "checksum": str(checksum),
            "columns": self.names,
            "n_partitions": n_partitions,
        }
        if self.states.note() != metadata:
            self.states.replace(self._states(series), note=metadata)
        if self.landmarks.note() != metadata:
            landmarks = self.states.read().filter(col(_VALID_FROM) == col(_LANDMARK))
            self.landmarks.replace(
                landmarks.select(*keys, _VALID_FROM, _LANDMARK), note=metadata
            )

    def join(self, lookups: DataFrame, at: Column) -> DataFrame:
        """Return the `asof_join` result for the indexed series. `lookups` is read twice and should be cheap to compute."""
        timed_lookups = lookups.withColumn(_EVENT_TIME, at)
        event_time = col(_EVENT_TIME)
        keys = self.keys
        probes, n_probes = materialize_and_count(
            timed_lookups.to(self.asked_schema.toNullable()).dropna().distinct()
        )
        landmarks = self.landmarks.read(partitions=self.landmarks.partitions_of(probes))
        landmarks = Series(
            landmarks.filter(
                bloom_might_contain(probes.select(*keys), n_probes, *keys)
            ),
            _VALID_FROM,
            _LANDMARK,
        )
        located = materialize(
            asof_join(probes, keys, event_time, [landmarks]).drop(_VALID_FROM)
        )

        states = self.states.read(partitions=self.states.partitions_of(located))
        if not fits_broadcast(located):
            states = states.filter(
                bloom_might_contain(
                    located.select(*keys, _LANDMARK), n_probes, *keys, _LANDMARK
                )
            )
        is_effective = (col(_VALID_FROM) <= event_time) & coalesce(
            event_time < col(_VALID_UNTIL), lit(True)
        )
        matches = (
            probe_join(located, states, [*keys, _LANDMARK])
            .filter(is_effective)
            .select(*probes.columns, *self.names)
        )
        joined = lookup_join(
            timed_lookups, matches, probes.columns, "left", sized_by=located
        )
        return joined.select(*lookups.columns, *self.names)

    def _states(self, series: Sequence[Series]) -> DataFrame:
        keys = self.keys
        event_time = col(_EVENT_TIME)
        fill_cols = [*self.names, _LANDMARK]
        landmark = when(
            xxhash64(*keys, event_time) % LANDMARK_SAMPLE_INTERVAL == 0, event_time
        )
        timeline = _build_timeline(keys, series).withColumns(
            {_LANDMARK: landmark, _VALID_UNTIL: event_time}
        )
        states = union_all(
            lane.window(
                lane.take(timeline),
                [_EVENT_TIME, *(source.value for source in series)],
                lambda window: {
                    **_forward_fill(fill_cols, window),
                    _VALID_UNTIL: lead(_VALID_UNTIL).over(window),
                },
                before=dict.fromkeys(fill_cols, last_value),
                after={_VALID_UNTIL: first_value},
                merged=_max_aggregates(series),
            )
            for lane in plan_lanes(timeline, keys)
        )
        return states.filter(
            ~event_time.eqNullSafe(col(_VALID_UNTIL))
        ).withColumnRenamed(_EVENT_TIME, _VALID_FROM)


def _last_landmark(landmarks: Landmarks | None, at: str) -> Column:
    return (
        array_max(F.filter(landmarks.column, lambda date: date <= col(at)))
        if landmarks
        else lit(None)
    )


def _prune_series(
    series: Series,
    keys: Sequence[str],
    targets: DataFrame,
    n_targets: int,
    lookup_times: Mapping[str, str],
    period_start: Callable[[Column], Column],
) -> Series:
    """Bloom-filter the series to rows at a target's lower bound or in a searched period. A few false positives remain."""
    hashes = []
    for name, at in lookup_times.items():
        lower_bound = col(f"_floor_{name}")
        search_period = when(~lower_bound.eqNullSafe(col(at)), period_start(col(at)))
        hashes += [
            xxhash64(*keys, lower_bound),
            xxhash64(*keys, search_period, lit(True)),
        ]
    bloom_keys = targets.select(explode(array(*hashes)))
    n_keys = n_targets * len(hashes)
    date = col(series.date)
    is_lower_bound = bloom_might_contain(bloom_keys, n_keys, xxhash64(*keys, date))
    in_search_period = bloom_might_contain(
        bloom_keys, n_keys, xxhash64(*keys, period_start(date), lit(True))
    )
    return Series(
        series.rows.filter(is_lower_bound | in_search_period), series.date, series.value
    )


def _get_column_names(series: Sequence[Series]) -> list[str]:
    return [name for source in series for name in (source.date, source.value)]


def _union_observations(keys: Sequence[str], series: Sequence[Series]) -> DataFrame:
    """Union all series into one DataFrame with a separate value column for each."""
    return union_all(
        source.rows.select(
            *keys, col(source.date).alias(_EVENT_TIME), source.value
        ).filter(
            " AND ".join(
                f"`{name}` IS NOT NULL" for name in (*keys, _EVENT_TIME, source.value)
            )
        )
        for source in series
    )


def _build_timeline(keys: Sequence[str], series: Sequence[Series]) -> DataFrame:
    """Return the output of `_union_observations` with a date column added for each series."""
    dates = {
        source.date: when(col(source.value).isNotNull(), col(_EVENT_TIME))
        for source in series
    }
    return _union_observations(keys, series).withColumns(dates)


def _max_aggregates(series: Sequence[Series]) -> dict[str, Column]:
    return {name: F.max(name) for name in _get_column_names(series)}


def _forward_fill(names: Sequence[str], window: WindowSpec) -> dict[str, Column]:
    return {
        name: last(name, ignorenulls=True).over(cumulative_frame(window))
        for name in names
    }
