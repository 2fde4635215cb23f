"""Utilities for processing batches of texts as flat arrays within a task.

Variable-length lists are stored as one flat array of elements plus an array of offsets, `bounds`: list i is
`elements[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from yieldmill.llm.corpus import text_or_empty

# To bound memory usage, a task processes this much text at a time, or a single text if that is larger.
CHUNK_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts: `codes` holds each occurrence's index into `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    text: Column | str = "text",
) -> Column:
    """Apply `func` as an Arrow UDF. It receives a chunk of non-null texts and must return one result per text."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_by_size(byte_lengths(texts))]
        )

    _limit_batch_size(SparkSession.active())
    return arrow_udf(process_batch, from_arrow_type(return_type))(text_or_empty(text))


def map_chunks(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `map_batches` with one chunk of text per batch. The `text` column must not contain nulls."""

    def process_chunks(batches: Batches) -> Batches:
        return func(
            batch[chunk]
            for batch in batches
            for chunk in chunk_by_size(byte_lengths(batch["text"]))
        )

    return map_batches(df, process_chunks, schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` with a bounded batch size, releasing unused memory at the end of each task."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Python workers are reused across tasks and would otherwise retain their peak memory, both in Arrow's
        # own pool and in the system pool, from which NumPy and the tokenizers allocate.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def chunk_by_size(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> list[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is less than `limit`."""
    starts = np.flatnonzero(mark_run_starts(lengths_to_bounds(sizes)[:-1] // limit))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in UTF-8 bytes."""
    return pc.binary_length(texts).to_numpy()


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes, along with their bounds."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return _dictionary_encode(
        word_lists.flatten(),
        lengths_to_bounds(word_lists.value_lengths().fill_null(0).to_numpy()),
    )


def split_at_word_starts(
    texts: pa.Array, starts_word: Callable[[np.ndarray], np.ndarray]
) -> EncodedWords:
    """Split texts into words without dropping any bytes. `starts_word` marks the first byte of each word."""
    data, bounds = as_bytes(texts)
    is_boundary = np.append(starts_word(data), True)
    is_boundary[bounds] = True
    word_bounds = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_bounds) - 1, pa.py_buffer(word_bounds), pa.py_buffer(data)
    )
    return _dictionary_encode(words, np.searchsorted(word_bounds, bounds))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, matching Spark's `xxhash64`."""
    digest = xxhash.xxh64_intdigest
    hashes = [
        digest(string, 42)
        for string in strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to bounds (cumulative offsets starting at 0)."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate every `range(start, start + length)` into one index array."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def sum_per_list(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(len(bounds) - 1, np.result_type(elements, np.int64))
    is_non_empty = np.diff(bounds) > 0
    totals[is_non_empty] = np.add.reduceat(
        elements, bounds[:-1][is_non_empty], dtype=totals.dtype
    )
    return totals


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def as_lists(elements: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat elements and bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(elements))


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat elements and bounds of a numeric Arrow list array. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def _limit_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to `CHUNK_BYTES`, unless the session already sets a limit.

    Spark's default is sixteen times larger, and several copies of each batch are held outside the JVM heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, CHUNK_BYTES)


def _dictionary_encode(words: pa.Array, bounds: np.ndarray) -> EncodedWords:
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), bounds)
