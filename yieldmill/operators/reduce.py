"""Keyed aggregation with user-defined functions.

`aggregate_slices` takes Spark aggregates and stays in the JVM. `reduce_by_key`, `combine_by_key` and
`fold_slices` take Python functions. They stream through their partitions, so no key has to fit in memory.
"""

import copy
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Vectorized merge of row i of one batch with row i of another. Both batches hold the non-key columns.
MergeFunction = Callable[[pa.RecordBatch, pa.RecordBatch], pa.RecordBatch]

# Creates one combiner record per row from a batch of the non-key columns.
CreateFunction = Callable[[pa.RecordBatch], pa.RecordBatch]

# Approximate chunk size for the map-side combine.
CHUNK_BYTES = 16 << 20

_HASH = "_hash"


def aggregate_slices(
    df: DataFrame,
    keys: Sequence[str],
    slice_id: Column,
    initial: Any,
    slice_agg: Callable[[Column], Column],
    final_agg: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate each key in two stages, returning `n_slices` and `result`.

    `slice_agg(initial)` aggregates the rows of one key and slice, and `final_agg(results)` aggregates
    those partial results. Slices in which a key has no rows are ignored.
    """
    per_slice = df.groupBy(*keys, slice_id.alias("_slice")).agg(
        slice_agg(lit(initial)).alias("_result")
    )
    return per_slice.groupBy(*keys).agg(
        count("*").alias("n_slices"), final_agg(col("_result")).alias("result")
    )


def reduce_by_key(
    df: DataFrame, keys: Sequence[str], merge: MergeFunction
) -> DataFrame:
    """Reduce each key to one row using an associative and commutative `merge` function."""
    return combine_by_key(df, keys, lambda batch: batch, merge, df.drop(*keys).schema)


def combine_by_key(
    df: DataFrame,
    keys: Sequence[str],
    create: CreateFunction,
    merge: MergeFunction,
    record_schema: StructType,
) -> DataFrame:
    """Convert each row to a record of `record_schema` with `create`, then merge the records as in `reduce_by_key`.

    Each input chunk is combined on the map side, so it sends one record per key to the shuffle.
    """
    keys = list(keys)
    schema = StructType([*df.select(*keys).schema, *record_schema]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def reduce_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches):
            # Sorting by hash groups equal keys of any type. A collision only increases the amount of data shuffled.
            chunk = chunk.take(np.argsort(chunk[_HASH].to_numpy())).drop_columns(_HASH)
            columns = [
                *chunk.select(keys).columns,
                *create(chunk.drop_columns(keys)).select(record_schema.names).columns,
            ]
            yield _reduce_runs(
                pa.record_batch(columns, names=schema.names).cast(arrow_schema),
                keys,
                merge,
            )

    partial = df.withColumn(_HASH, xxhash64(lit(0), *keys)).mapInArrow(
        reduce_chunks, schema
    )
    ordered = (
        partial.repartition(*keys).sortWithinPartitions(*keys)
        if keys
        else partial.repartition(1)
    )
    return ordered.mapInArrow(
        lambda batches: _reduce_sorted(batches, keys, merge), schema
    )


def make_batch_merger(merge: Callable[[dict, dict], dict]) -> MergeFunction:
    """Wrap a row-at-a-time merge function as a `MergeFunction`. Convenient, but far slower than Arrow kernels."""

    def merge_batches(left: pa.RecordBatch, right: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            list(map(merge, left.to_pylist(), right.to_pylist())), left.schema
        )

    return merge_batches


def fold_slices(
    df: DataFrame,
    keys: Sequence[str],
    slice_id: Column,
    value: Column,
    initial: Any,
    accumulate: Callable[[Any, Any], Any],
    combine: Callable[[Any, Any], Any],
    result_type: str,
    merge_parts: Callable[[Any, Any], Any] | None = None,
) -> DataFrame:
    """Aggregate like `aggregate_slices` using Python functions. The `result` type may differ from the value type.

    `accumulate(result, value)` folds a key's values within one slice, starting from `initial`, in no particular
    order. `combine(result, result)` merges results across slices.

    `merge_parts(result, result)` merges two partial results for the same slice, each of which started from
    `initial`. If given, each task folds its own input and only partial results are shuffled, so a slice may be of
    any size. Otherwise the fold cannot be split, and each key's slice streams through a single task.
    """
    group_cols = [*keys, "_slice"]
    sliced = df.select(*keys, slice_id.alias("_slice"), value.alias("_value"))
    schema = sliced.select(
        *group_cols, lit(None).cast(result_type).alias("result")
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def fold_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_batch, results in _fold_sorted(
            batches, group_cols, initial, accumulate
        ):
            column = pa.array(results, arrow_schema.field("result").type)
            yield pa.RecordBatch.from_arrays(
                [*key_batch.columns, column], schema=arrow_schema
            )

    def fold_partitions(input_df: DataFrame) -> DataFrame:
        return input_df.sortWithinPartitions(*group_cols).mapInArrow(
            fold_batches, schema
        )

    if merge_parts is None:
        per_slice = fold_partitions(sliced.repartition(*group_cols))
    else:
        per_slice = reduce_by_key(
            fold_partitions(sliced), group_cols, _make_result_merger(merge_parts)
        )
    return reduce_by_key(per_slice.drop("_slice"), keys, _make_result_merger(combine))


def _make_result_merger(merge: Callable[[Any, Any], Any]) -> MergeFunction:
    return make_batch_merger(
        lambda left, right: {"result": merge(left["result"], right["result"])}
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= CHUNK_BYTES:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _reduce_sorted(
    batches: Iterable[pa.RecordBatch], keys: list[str], merge: MergeFunction
) -> Iterator[pa.RecordBatch]:
    """Reduce runs of equal keys. The last run of each batch is buffered, since it may continue in the next batch."""
    pending = []
    for batch in filter(len, batches):
        reduced = _reduce_runs(pa.concat_batches([*pending, batch]), keys, merge)
        pending = [reduced.slice(len(reduced) - 1)]
        yield reduced.slice(0, len(reduced) - 1)
    yield from pending


def _reduce_runs(
    batch: pa.RecordBatch, keys: list[str], merge: MergeFunction
) -> pa.RecordBatch:
    """Tree-reduce all runs at once by merging adjacent records. A run is finished once it has a single record."""
    starts = _find_run_starts(batch, keys)
    run_ids = np.arange(len(starts))
    lengths = np.diff(starts, append=len(batch))
    records = batch.drop_columns(keys)
    # Indices into `records` for the active runs, ordered by run.
    indices = np.arange(len(records))
    finished_run_ids, finished_batches = [], []
    while True:
        is_active = lengths > 1
        in_active_run = np.repeat(is_active, lengths)
        finished_run_ids.append(run_ids[~is_active])
        finished_batches.append(records.take(indices[~in_active_run]))
        run_ids = run_ids[is_active]
        lengths = lengths[is_active]
        indices = indices[in_active_run]
        if not len(run_ids):
            break
        records, indices = _merge_neighbours(records, indices, lengths, merge)
        lengths = (lengths + 1) // 2
    reduced = pa.concat_batches(finished_batches).take(
        np.argsort(np.concatenate(finished_run_ids), kind="stable")
    )
    return pa.record_batch(
        [*batch.select(keys).take(starts).columns, *reduced.columns],
        schema=batch.schema,
    )


def _merge_neighbours(
    records: pa.RecordBatch,
    indices: np.ndarray,
    lengths: np.ndarray,
    merge: MergeFunction,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Merge each run's records pairwise, keeping any unpaired last record. Return the new records and indices."""
    is_odd = lengths % 2 == 1
    unpaired = np.cumsum(lengths)[is_odd] - 1
    paired = np.delete(indices, unpaired)
    merged = merge(records.take(paired[0::2]), records.take(paired[1::2]))
    merged = merged.select(records.schema.names).cast(records.schema)
    new_indices = np.insert(
        np.arange(len(merged)),
        np.cumsum(lengths // 2)[is_odd],
        len(merged) + np.arange(len(unpaired)),
    )
    return pa.concat_batches([merged, records.take(indices[unpaired])]), new_indices


def _fold_sorted(
    batches: Iterable[pa.RecordBatch],
    keys: list[str],
    initial: Any,
    accumulate: Callable[[Any, Any], Any],
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Fold the values in each run of equal keys, yielding the keys and results of completed runs."""
    pending, results = [], []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        starts = _find_run_starts(batch, keys)
        values = batch["_value"].to_pylist()
        carryover, results = results[-1:], []
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            if start == 0 and carryover:
                results.append(reduce(accumulate, values[1:end], carryover[0]))
            else:
                results.append(
                    reduce(accumulate, values[start:end], copy.deepcopy(initial))
                )
        pending = [batch.slice(len(batch) - 1)]
        yield batch.take(starts[:-1]).select(keys), results[:-1]
    for last_row in pending:
        yield last_row.select(keys), results[-1:]


def _find_run_starts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """Return the indices of the rows whose key differs from the previous row's."""
    is_same_key = np.ones(len(batch) - 1, dtype=bool)
    for key in keys:
        is_same_key &= _null_safe_equal(batch[key][1:], batch[key][:-1])
    return np.flatnonzero(np.concatenate([[True], ~is_same_key]))


def _null_safe_equal(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compare element-wise with `groupBy` semantics: null equals null and NaN equals NaN."""
    if pa.types.is_nested(left.type):
        return np.array(
            [
                a == b or repr(a) == repr(b)
                for a, b in zip(left.to_pylist(), right.to_pylist())
            ],
            bool,
        )
    equal = pc.equal(left, right)
    if pa.types.is_floating(left.type):
        equal = pc.or_(equal, pc.and_(pc.is_nan(left), pc.is_nan(right)))
    return pc.coalesce(equal, pc.and_(left.is_null(), right.is_null())).to_numpy(
        zero_copy_only=False
    )
