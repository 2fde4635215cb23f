"""Detection of hot keys that are too large for one task, and of the range boundaries at which to split them.

Both are estimated from samples. The estimates only affect partitioning, never the results.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    lit,
    percentile_approx,
    rand,
    sort_array,
    split,
    xxhash64,
)

logger = logging.getLogger(__name__)

HOT_ROWS_SETTING = "spark.yieldmill.hotKeyRows"
DEFAULT_HOT_ROWS = 20_000

# A task holds the memory of all its sorts until it ends, so window tasks are capped at roughly this many rows.
TASK_ROWS = 1_000_000

# Every key beyond the largest 1,024 holds less than a thousandth of the rows.
MAX_HOT_KEYS = 1024
MAX_SPLITS = 16_384
SPLITS_PER_TASK = 8
SAMPLE_ROWS_PER_SPLIT = 200
SAMPLE_SEED = 17

# Detected hot keys for each live DataFrame, indexed by key columns and settings.
_HOT_KEYS_CACHE: WeakKeyDictionary[DataFrame, dict[tuple, "HotKeys"]] = (
    WeakKeyDictionary()
)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count below which a key is not worth splitting."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def get_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for hot-key rows: the shuffle partition count, adjusted for small or large inputs."""
    return max(
        get_min_task_count(n_rows),
        min(
            get_shuffle_partitions(spark),
            math.ceil(2 * n_rows / get_hot_key_threshold(spark)),
        ),
    )


def get_min_task_count(n_rows: int) -> int:
    """Return the minimum number of tasks needed to stay within `TASK_ROWS` rows per task."""
    return max(1, math.ceil(n_rows / TASK_ROWS))


def get_split_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of splits for hot keys: several per task, so that hash partitioning stays balanced."""
    return min(SPLITS_PER_TASK * get_task_count(spark, n_rows), MAX_SPLITS)


@dataclass(frozen=True)
class HotKeys:
    """The hashes of at most `MAX_HOT_KEYS` hot keys, with about `n_rows` rows in total. Falsy if there are none.

    `n_other_rows` is the estimated row count of all remaining keys.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    n_rows: int
    n_other_rows: int = 0

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Find keys above the hot-key threshold that exceed an average shuffle partition or half of `TASK_ROWS`.

        Results are cached, so a DataFrame is sampled only once for the same keys across all joins and windows.
        """
        cache = _HOT_KEYS_CACHE.setdefault(rows, {})
        spark = rows.sparkSession
        cache_key = *keys, get_hot_key_threshold(spark), get_shuffle_partitions(spark)
        if cache_key not in cache:
            cache[cache_key] = cls._sample(rows, keys)
        return cache[cache_key]

    @classmethod
    def _sample(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        spark = rows.sparkSession
        min_rows = get_hot_key_threshold(spark)
        fraction = min(1.0, SAMPLE_ROWS_PER_SPLIT / min_rows)
        sample = (
            rows.select(*keys)
            .sample(fraction, SAMPLE_SEED)
            .select(xxhash64(*keys).alias("hash"))
        )
        top_keys = (
            sample.rollup("hash").count().orderBy(desc("count")).limit(MAX_HOT_KEYS + 1)
        )
        counts = dict(top_keys.collect())
        n_sampled = counts.pop(None, 0)
        threshold = max(
            min_rows * fraction,
            min(n_sampled / get_shuffle_partitions(spark), TASK_ROWS / 2 * fraction),
        )
        hot_counts = {key: count for key, count in counts.items() if count > threshold}
        n_rows = round(sum(hot_counts.values()) / fraction)
        if hot_counts:
            logger.info(
                "spreading %d hot keys of %s, with about %d rows",
                len(hot_counts),
                ", ".join(keys),
                n_rows,
            )
        return cls(
            tuple(keys),
            tuple(sorted(hot_counts)),
            n_rows,
            round(n_sampled / fraction) - n_rows,
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def holds(self) -> Column:
        """Return a predicate that is true for rows with a hot key and is never null."""
        return xxhash64(*self.keys).isin(*self.hashes) if self else lit(False)


@dataclass(frozen=True)
class Cuts:
    """Range boundaries that divide a column into `pieces` buckets of similar size.

    `values` holds the boundaries in ascending order, encoded as strings. Frequent values appear more than once.
    """

    column: str
    data_type: str
    values: tuple[str, ...]
    pieces: int

    @classmethod
    def measure(cls, rows: DataFrame, column: str, n_rows: int) -> "Cuts":
        """Compute approximate quantiles of a numeric, date or timestamp column with about `n_rows` rows."""
        n_buckets = get_split_count(rows.sparkSession, n_rows)
        sample = rows.select(column).sample(
            min(1.0, n_buckets * SAMPLE_ROWS_PER_SPLIT / max(n_rows, 1)), SAMPLE_SEED
        )
        probabilities = _array_literal(
            [repr(bucket / n_buckets) for bucket in range(1, n_buckets)], "double"
        )
        [bounds] = sample.agg(
            percentile_approx(column, probabilities, 10 * n_buckets).cast(
                "array<string>"
            )
        ).first()
        return cls(
            column,
            rows.schema[column].dataType.simpleString(),
            tuple(bounds or ()),
            n_buckets,
        )

    def is_crowded(self) -> bool:
        """Return whether a single value accounts for at least half of a task's rows."""
        return max(self._repeats(), default=0) >= SPLITS_PER_TASK / 2

    def with_piece(
        self, rows: DataFrame, name: str, scatter: bool = False
    ) -> DataFrame:
        """Add a bucket index column: the number of boundaries below each row's value, or 0 for null.

        With `scatter`, rows with a frequent value are randomly distributed across the buckets it spans, and nulls
        across buckets 0 and below. The input must then be materialized, so that task retries assign the same buckets.
        """
        tie_thresholds = [
            repr((i + 1) / (n + 1)) for n in self._repeats() for i in range(n)
        ]
        temp_columns = {
            "_cuts": sort_array(_array_literal(self.values, self.data_type)),
            "_odds": _array_literal(tie_thresholds, "double"),
            "_lot": rand(SAMPLE_SEED) if scatter else lit(0.0),
        }
        value = f"`{self.column}`"
        initial_bucket = expr(f"if({value} IS NULL, -int(_lot * {self.pieces}), 0)")
        bucketed = rows.withColumns(temp_columns).withColumn(name, initial_bucket)
        # A binary search with one projection per step supports whole-stage codegen, unlike a higher-order function.
        for step in (
            2**power for power in reversed(range(len(self.values).bit_length()))
        ):
            boundary, tie_threshold = (
                f"get({array}, {name} + {step - 1})" for array in ("_cuts", "_odds")
            )
            is_below = f"{boundary} < {value} OR ({boundary} = {value} AND {tie_threshold} < _lot)"
            bucketed = bucketed.withColumn(
                name, expr(f"if({is_below}, {name} + {step}, {name})")
            )
        return bucketed.drop(*temp_columns)

    def _repeats(self) -> list[int]:
        return [len(list(group)) for _, group in groupby(self.values)]


def _array_literal(values: Sequence[str], element_type: str) -> Column:
    """Build an array literal whose values are sent to the JVM in one call, regardless of length."""
    elements = split(lit(",".join(values)), ",") if values else F.array()
    return elements.cast(f"array<{element_type}>")
