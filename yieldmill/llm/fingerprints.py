"""Document fingerprints: bottom-k sketches holding the k smallest hashes of a text's word shingles.

A bottom-k sketch is a uniform sample of the shingle set, and merging sketches gives exactly the sketch of the
union (Broder, "On the resemblance and containment of documents", 1997). Estimates are exact for sets with fewer
than k shingles; otherwise the error is about 1 / sqrt(k). A sketch is stored as an ascending `array<bigint>`, and
all functions must be called with the same `k` that was used to build it.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from yieldmill.llm.corpus import bind_once
from yieldmill.llm.shingles import SHINGLE_WORDS, build_shingle_sets
from yieldmill.llm.texts import as_lists, lengths_to_bounds, apply_text_udf, spans
from yieldmill.plans.columns import unique_column_name

SKETCH_SIZE = 64


def sketch(
    text: Column | str = "text", k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's sketch, ignoring ASCII case and spacing. The sketch is empty if the text is null or has no words."""
    if k < 2 or width < 1:
        raise ValueError(f"a sketch needs k >= 2 and width >= 1, not {k} and {width}")

    def compute_bottom_k(texts: pa.Array) -> pa.Array:
        hashes, bounds = build_shingle_sets(texts, width)
        lengths = np.minimum(np.diff(bounds), k)
        return as_lists(hashes[spans(bounds[:-1], lengths)], lengths_to_bounds(lengths))

    return apply_text_udf(compute_bottom_k, pa.list_(pa.int64()), text)


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Add `sketch`, its hex encoding `fingerprint`, and `est_shingles`. Identical texts get identical values."""
    sketch_col = col("sketch")
    derived_cols = {
        "fingerprint": sketch_to_hex(sketch_col),
        "est_shingles": estimate_cardinality(sketch_col, k),
    }
    return docs.withColumn("sketch", sketch("text", k, width)).withColumns(derived_cols)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union. Merging chunks that overlap by `width - 1` words gives the full text's sketch."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_sketches(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by `keys` and merge each group into one `sketch`, e.g. across the pages of a book or an entire source.

    Each task emits only the k smallest hashes per group, so groups can be any size. Null is a valid grouping key.
    """
    hash_col = unique_column_name(df, "hash")
    rank_col = unique_column_name(df, "rank")
    hashes = df.select(*keys, explode_outer("sketch").alias(hash_col)).distinct()
    window = Window.partitionBy(*keys).orderBy(asc_nulls_last(hash_col))
    bottom_k = hashes.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= k
    )
    return bottom_k.groupBy(*keys).agg(
        sort_array(collect_list(hash_col)).alias("sketch")
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, from 0 to 1. Two empty sets have similarity 1."""
    similarity = _overlap_ratio(merge(left, right, k), array_intersect(left, right))
    return when(size(left) + size(right) == 0, 1.0).otherwise(similarity)


def estimate_containment(query: Column, target: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of the shingles in `query` that also occur in `target`.

    If `target` is full, only hashes up to its maximum are comparable. Returns null if `query` has no comparable hashes.
    """

    def filter_comparable(bound: Column) -> Column:
        return F.filter(
            bound["part"],
            lambda value: bound["limit"].isNull() | (value <= bound["limit"]),
        )

    return _overlap_ratio(
        bind_once(
            struct(query.alias("part"), get(target, k - 1).alias("limit")),
            filter_comparable,
        ),
        target,
    )


def estimate_cardinality(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the set's cardinality as k - 1 divided by the fraction of the hash range up to the k-th smallest hash."""
    fraction = get(hashes, k - 1) / 2.0**64 + 0.5
    return coalesce(try_divide(lit(k - 1), fraction), size(hashes).cast("double"))


def sketch_to_hex(hashes: Column) -> Column:
    """Serialize a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def sketch_from_hex(fingerprint: Column) -> Column:
    """Parse a sketch serialized by `sketch_to_hex`."""
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda digits: conv(digits, 16, -10).cast("bigint"))


def _overlap_ratio(sample: Column, reference: Column) -> Column:
    return try_divide(size(array_intersect(sample, reference)), size(sample))
