"""Parallel scans, range-partitioned on an integer key into slices of equal width or roughly equal row count."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from yieldmill.functions.dates import EPOCH
from yieldmill.sources.database import ALL_ROWS, SLICE_INDEX, Database, as_subquery

MIN_SLICE_ROWS = 50_000
MAX_SLICE_ROWS = 5_000_000

# Maximum number of subranges per oversized histogram bin, and the target total across all such bins in one query.
HISTOGRAM_PARTS = 32
PARTS_PER_QUERY = 1024


@dataclass(frozen=True)
class KeyRange:
    """An inclusive key range from `low` to `high`; empty if `high < low`."""

    low: int
    high: int

    def condition(self, key: str) -> str:
        """Return the range as a SQL predicate on `key`."""
        return f"{key} >= {self.low} AND {key} <= {self.high}"

    def split(self, n: int) -> list["KeyRange"]:
        """Split into `n` contiguous ranges whose widths differ by at most one, e.g. 1-20 into 1-10 and 11-20."""
        if n < 1:
            raise ValueError(f"the number of slices must be at least 1, not {n}")
        width = max(self.high - self.low + 1, 0)
        return [
            KeyRange(self.low + i * width // n, self.low + (i + 1) * width // n - 1)
            for i in range(n)
        ]


def get_key_bounds(database: Database, source: str, key: str) -> KeyRange:
    """Return the minimum and maximum key of a table, or an empty range if it has no non-null keys."""
    [(low, high)] = database.fetch(
        f"SELECT MIN({key}) AS low_key, MAX({key}) AS high_key FROM {source}"
    )
    return KeyRange(1, 0) if low is None else KeyRange(int(low), int(high))


def range_scan(
    database: Database,
    source: str,
    key: str,
    bounds: KeyRange,
    n_slices: int,
    schema: StructType | None = None,
) -> DataFrame:
    """Read the rows within `bounds` in slices of equal width, one query each. Rows outside `bounds` are not read.

    The columns `slice_index`, `range_low` and `range_high` are prepended to the result.
    """
    ranges = bounds.split(n_slices)
    df = database.scan(
        source, [r.condition(key) for r in ranges], schema, labelled=True
    )
    slice_bounds = {
        "range_low": [r.low for r in ranges],
        "range_high": [r.high for r in ranges],
    }
    bound_cols = (
        lit(values)[col(SLICE_INDEX)].cast("bigint").alias(name)
        for name, values in slice_bounds.items()
    )
    return df.select(
        SLICE_INDEX, *bound_cols, *(df[i] for i in range(1, len(df.columns)))
    )


def compute_slice_size(database: Database, n_rows: int) -> int:
    """Return rows per slice: one slice per core, clamped to amortise connection overhead and keep retries cheap."""
    rows_per_core = math.ceil(n_rows / database.spark.sparkContext.defaultParallelism)
    return min(max(rows_per_core, MIN_SLICE_ROWS), MAX_SLICE_ROWS)


def build_balanced_predicates(
    database: Database,
    source: str,
    key: str,
    slice_rows: int | None = None,
    date: str | None = None,
) -> list[str]:
    """Build predicates that partition a table into slices of at most about `slice_rows` rows, despite key skew.

    The database computes a histogram that is iteratively refined in dense ranges, and adjacent bins are then
    merged into slices. A hot key with too many rows is split in the same way on the timestamp column `date`,
    if given. Every row matches exactly one predicate, including rows written after the histogram was computed.
    """
    axes = [_Axis(key), _Axis.in_seconds(database, date)] if date else [_Axis(key)]
    return list(_generate_slice_predicates(database, source, axes, slice_rows))


def build_range_predicates(key: str, upper_bounds: Sequence[int]) -> list[str]:
    """Build one predicate per inclusive upper bound, plus one for the remaining keys. Null keys match the first."""
    return _Axis(key).conditions(sorted({upper + 1 for upper in upper_bounds}))


def balanced_scan(
    database: Database,
    source: str,
    key: str,
    schema: StructType | None = None,
    date: str | None = None,
) -> DataFrame:
    """Read an entire table or subquery in parallel, partitioned by `build_balanced_predicates`."""
    return database.scan(
        source, build_balanced_predicates(database, source, key, date=date), schema
    )


class _HistogramBin(NamedTuple):
    """The minimum value, maximum value and row count of a histogram bin."""

    low: int
    high: int
    n_rows: int


@dataclass(frozen=True)
class _Axis:
    """A partition column, with converters from its values to integers and from integers to SQL literals."""

    column: str
    number: Callable[[Any], int] = int
    literal: Callable[[int], str] = str

    @classmethod
    def in_seconds(cls, database: Database, column: str) -> "_Axis":
        second = timedelta(seconds=1)
        return cls(
            column,
            lambda value: (
                datetime.fromisoformat(str(value)).replace(tzinfo=None) - EPOCH
            )
            // second,
            lambda epoch_seconds: database.timestamp(EPOCH + epoch_seconds * second),
        )

    def between(self, start: int, end: int | None) -> str:
        lower_predicate = f"{self.column} >= {self.literal(start)}"
        return (
            lower_predicate
            if end is None
            else f"{lower_predicate} AND {self.column} < {self.literal(end)}"
        )

    def conditions(self, split_points: Sequence[int]) -> list[str]:
        """Build predicates for the half-open ranges defined by `split_points`. The first also matches nulls."""
        if not split_points:
            return [ALL_ROWS]
        first_predicate = (
            f"{self.column} < {self.literal(split_points[0])} OR {self.column} IS NULL"
        )
        return [
            first_predicate,
            *map(self.between, split_points, [*split_points[1:], None]),
        ]

    def part_number(self, lower_bounds: Sequence[int], offset: int = 0) -> str:
        """Build a SQL expression that finds a row's bin index by binary search over ascending `lower_bounds`."""
        if len(lower_bounds) == 1:
            return str(offset)
        mid = len(lower_bounds) // 2
        upper = self.part_number(lower_bounds[mid:], offset + mid)
        lower = self.part_number(lower_bounds[:mid], offset)
        return f"CASE WHEN {self.between(lower_bounds[mid], None)} THEN {upper} ELSE {lower} END"

    def bars(self, database: Database, from_sql: str) -> list[_HistogramBin]:
        """Fetch the non-empty histogram bins in ascending order. `from_sql` is everything after FROM in the query."""
        aggregates = f"MIN({self.column}) AS low_key, MAX({self.column}) AS high_key, COUNT({self.column}) AS n_rows"
        stats = database.fetch(f"SELECT {aggregates} FROM {from_sql}")
        return sorted(
            _HistogramBin(self.number(low), self.number(high), n_rows)
            for low, high, n_rows in stats
            if n_rows
        )


def _generate_slice_predicates(
    database: Database, source: str, axes: Sequence[_Axis], slice_rows: int | None
) -> Iterator[str]:
    axis, *remaining_axes = axes
    [root_bin] = axis.bars(database, source) or [_HistogramBin(0, 0, 0)]
    slice_rows = slice_rows or compute_slice_size(database, root_bin.n_rows)
    split_points, slice_sizes = [], [0]
    for bin_ in _build_histogram(database, source, axis, root_bin, slice_rows):
        if slice_sizes[-1] and slice_sizes[-1] + bin_.n_rows / 2 > slice_rows:
            split_points.append(bin_.low)
            slice_sizes.append(0)
        slice_sizes[-1] += bin_.n_rows
    for predicate, size in zip(axis.conditions(split_points), slice_sizes):
        if remaining_axes and size > 2 * slice_rows:
            skewed_source = as_subquery(f"SELECT * FROM {source} WHERE {predicate}")
            yield from (
                f"({predicate}) AND ({sub_predicate})"
                for sub_predicate in _generate_slice_predicates(
                    database, skewed_source, remaining_axes, slice_rows
                )
            )
        else:
            yield predicate


def _build_histogram(
    database: Database, source: str, axis: _Axis, root_bin: _HistogramBin, max_rows: int
) -> list[_HistogramBin]:
    """Build sorted bins that each hold a single value or at most `max_rows` rows, using one query per refinement."""
    bins = [root_bin]
    while oversized := {
        bin_ for bin_ in bins if bin_.n_rows > max_rows and bin_.low < bin_.high
    }:
        n_parts = min(max(PARTS_PER_QUERY // len(oversized), 2), HISTOGRAM_PARTS)
        subranges = (
            r
            for bin_ in bins
            for r in KeyRange(bin_.low, bin_.high).split(
                n_parts if bin_ in oversized else 1
            )
        )
        bin_expr = axis.part_number(sorted({r.low for r in subranges}))
        bins = axis.bars(
            database,
            f"(SELECT {axis.column}, {bin_expr} AS part_no FROM {source}) cut GROUP BY part_no",
        )
    return bins
