"""Skew-aware equi-joins that stay balanced when one key holds a large share of the rows."""

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from yieldmill.plans.bloom import bloom_might_contain
from yieldmill.plans.skew import HotKeys, get_split_count

# Assumed broadcast size of a string value, such as a label or a fund type.
ESTIMATED_STRING_BYTES = 32

_SALT = "_salt"
_ROW_COUNT_CACHE: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def estimate_plan_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, which is accurate for files but far too high for joins and aggregates."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_type_bytes(data_type: DataType) -> float:
    """Estimate the size of a value in an uncompressed Spark row. Arrays and maps are unbounded."""
    if isinstance(data_type, StructType):
        return 16 + sum(estimate_type_bytes(field.dataType) for field in data_type)
    if isinstance(data_type, (ArrayType, MapType)):
        return math.inf
    is_wide_decimal = isinstance(data_type, DecimalType) and data_type.precision > 18
    return 8 + ESTIMATED_STRING_BYTES * (
        is_wide_decimal or isinstance(data_type, (StringType, BinaryType))
    )


def fits_broadcast(
    df: DataFrame, sized_by: DataFrame | None = None, times: int = 1
) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`.

    `sized_by` names a table that bounds their number: there are at most `times` as many. The size is then its row
    count times the uncompressed width of `rows`. Without it, Catalyst's estimate counts.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimate_plan_bytes(df if sized_by is None else sized_by) > threshold:
        return False
    if sized_by is None:
        return True
    return (
        max(_get_row_count(sized_by) * times, 1) * estimate_type_bytes(df.schema)
        <= threshold
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    sized_by: DataFrame | None = None,
    times: int = 1,
    skewed_like: DataFrame | Sequence[DataFrame] | None = None,
    skewed_by: Sequence[str] | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Join possibly skewed `facts` to a `lookup` with few rows per key (inner, left, semi or anti).

    The lookup is broadcast if it passes `fits_broadcast`. Otherwise both sides are shuffled, with hot keys salted
    in the facts and only those keys' lookup rows replicated. Spark's own skew handling cannot be relied
    on here: it skips joins that share their partitioning with an adjacent aggregate.

    Sampling unmaterialized facts would compute them twice. Use `skewed_like` to sample one or more materialized
    tables with the same hot keys instead, and `skewed_by` if their key columns have different names.
    """

    def join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
        return (
            null_safe_join(left, right, on, how)
            if null_safe
            else left.join(right, list(on), how)
        )

    if fits_broadcast(lookup, sized_by, times):
        return join(facts, broadcast(lookup), keys)
    tables_to_sample = (
        [skewed_like] if isinstance(skewed_like, DataFrame) else skewed_like or [facts]
    )
    skew_stats = [HotKeys.find(table, skewed_by or keys) for table in tables_to_sample]
    hot_keys = HotKeys(
        tuple(keys),
        sum((s.hashes for s in skew_stats), ()),
        sum(s.n_rows for s in skew_stats),
    )
    if not hot_keys:
        return join(facts, lookup, keys)
    # Both salt inputs are deterministic across task retries. The numeric and date columns spread a key that is
    # concentrated in one partition, and the input partition ID distinguishes duplicate rows.
    varlen_types = StringType, BinaryType, ArrayType, MapType
    salt_columns = (
        facts[i]
        for i, field in enumerate(facts.schema)
        if not isinstance(field.dataType, varlen_types)
    )
    n_salts = when(
        hot_keys.holds(), get_split_count(facts.sparkSession, hot_keys.n_rows)
    ).otherwise(1)
    salted_facts = facts.withColumn(
        _SALT, pmod(F.hash(spark_partition_id(), *salt_columns), n_salts)
    )
    replicated_lookup = lookup.withColumn(_SALT, explode(sequence(lit(0), n_salts - 1)))
    return join(salted_facts, replicated_lookup, [*keys, _SALT]).drop(_SALT)


def sparse_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a left or anti `lookup_join` with a materialized `lookup` that matches few of the facts.

    If the lookup is too large to broadcast, a Bloom filter limits the shuffle to the facts that may match,
    at the cost of reading the facts twice.
    """
    if fits_broadcast(lookup, lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    may_match = _build_bloom_predicate(facts, lookup, keys)
    joined = lookup_join(
        facts.filter(may_match),
        lookup,
        keys,
        how,
        sized_by=lookup,
        skewed_like=skewed_like or facts,
    )
    return joined.unionByName(facts.filter(~may_match), allowMissingColumns=True)


def prefilter_facts(facts: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter facts to those matching the materialized `keys_df`, without a shuffle. False positives may remain."""
    if fits_broadcast(keys_df, keys_df):
        return facts.join(broadcast(keys_df), keys_df.columns, "semi").select(
            *facts.columns
        )
    return facts.filter(_build_bloom_predicate(facts, keys_df, keys_df.columns))


def probe_join(probes: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a null-safe inner join of possibly skewed `probes` to a large `lookup` with few rows per key.

    The probes are broadcast if they pass `fits_broadcast`, so the lookup is scanned but not shuffled.
    """
    if fits_broadcast(probes):
        return null_safe_join(lookup, broadcast(probes), keys)
    return lookup_join(probes, lookup, keys, null_safe=True)


def _get_row_count(df: DataFrame) -> int:
    if df not in _ROW_COUNT_CACHE:
        _ROW_COUNT_CACHE[df] = df.count()
    return _ROW_COUNT_CACHE[df]


def _build_bloom_predicate(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> Column:
    cast_keys = lookup.select(
        *(col(key).try_cast(facts.schema[key].dataType).alias(key) for key in keys)
    )
    return bloom_might_contain(cast_keys, _get_row_count(lookup), *keys)
