"""First phase of the Jaccard join: build shingle sets from texts and prune those that cannot match.

A shingle exclusive to one set never appears in an intersection. A set with too many exclusive shingles therefore
has no links, and every other set is fully described by its size and its shared shingles.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    struct,
)

from yieldmill.functions.numbers import integer_divide
from yieldmill.llm.corpus import document_key, text_or_empty, with_struct_fields
from yieldmill.llm.shingles import SHINGLE_WORDS, build_shingle_sets
from yieldmill.llm.texts import (
    Batches,
    as_lists,
    map_chunks,
    apply_text_udf,
    mark_run_starts,
)
from yieldmill.plans.bloom import bloom_might_contain
from yieldmill.plans.joins import lookup_join
from yieldmill.plans.lineage import materialize

_SHINGLES_PER_BUCKET = 1 << 18
_MULTIPLE_OWNERS = 0
_SUMMARY_TYPE = pa.struct([("set_id", pa.int64()), ("size", pa.int64())])


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings: two sets of `width`-word shingles are linked if their Jaccard similarity is at least `percent`."""

    percent: int = 75
    width: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if self.percent not in range(1, 101) or self.width < 1:
            raise ValueError(
                "the similarity must be a whole percentage from 1 to 100, and shingles need a word"
            )

    def min_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share with any match."""
        return integer_divide(self.percent * size + 99, 100)


def summarise(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's document `key` with the `set_id` (a hash) and `size` of its shingle set."""

    def summarize_batch(texts: pa.Array) -> pa.Array:
        hashes, bounds = build_shingle_sets(texts, similarity.width)
        return pa.StructArray.from_arrays(
            [_compute_set_ids(hashes, bounds), np.diff(bounds)],
            fields=list(_SUMMARY_TYPE),
        )

    return with_struct_fields(
        docs.select(document_key().alias("key"), "text"),
        apply_text_udf(summarize_batch, _SUMMARY_TYPE),
    ).drop("text")


def deduplicate_sets(
    docs: DataFrame, summaries: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per non-empty `set_id` with its `size`, number of `copies`, smallest key (`first`) and `may_link`.

    `may_link` is false only if the set provably has too many exclusive shingles to reach the threshold. Probing a
    fraction of the hash range across the whole corpus is enough to find that many. Sets that are not ruled out
    proceed to the exact join.
    """
    probe_fraction = min(1.0, 0.05 + 1.5 * (1 - similarity.percent / 100))
    [n_shingles] = summaries.agg(F.sum("size")).first()
    n_buckets = math.ceil(probe_fraction * (n_shingles or 1) / _SHINGLES_PER_BUCKET)
    postings = map_chunks(
        docs.select(text_or_empty().alias("text")),
        partial(_build_postings, similarity.width, probe_fraction, n_buckets),
        "bucket bigint, hashes array<int>, owners array<bigint>",
    )
    exclusive_counts = (
        postings.groupBy("bucket")
        .applyInArrow(_find_exclusive_shingles, "set_id bigint")
        .groupBy("set_id")
        .count()
    )
    sets = (
        summaries.filter("size > 0")
        .groupBy("set_id")
        .agg(
            F.max("size").alias("size"),
            count("*").alias("copies"),
            F.min("key").alias("first"),
        )
    )
    may_link = col("size") - coalesce("count", lit(0)) >= similarity.min_overlap(
        col("size")
    )
    return (
        sets.join(exclusive_counts, "set_id", "left")
        .withColumn("may_link", may_link)
        .drop("count")
    )


def rank_shingles(
    docs: DataFrame, sets: DataFrame, n_sets: int, similarity: SimilarityConfig
) -> DataFrame:
    """Add `ranked` to rows from `deduplicate_sets`: each shared `shingle` with its frequency (`n_sets`), rarest first.

    Linked sets share at least one of their first `n_prefix` ranked shingles. Sets with too few shared shingles are
    dropped.
    """

    def shingle_batches(batches: Batches) -> Batches:
        for batch in batches:
            hashes, bounds = build_shingle_sets(batch["text"], similarity.width)
            yield pa.record_batch(
                {
                    "set_id": _compute_set_ids(hashes, bounds),
                    "shingles": as_lists(hashes, bounds),
                }
            )

    candidates = docs.filter(
        bloom_might_contain(
            sets.select("first.doc_id"), n_sets, col("doc_id").cast("bigint")
        )
    )
    shingle_sets = map_chunks(
        candidates.select(text_or_empty().alias("text")),
        shingle_batches,
        "set_id bigint, shingles array<bigint>",
    )
    candidate_sets = materialize(
        shingle_sets.dropDuplicates(["set_id"]).join(sets, "set_id", "semi")
    )
    occurrences = candidate_sets.select("set_id", explode("shingles").alias("shingle"))
    shared_shingles = materialize(
        occurrences.groupBy("shingle")
        .agg(count("*").alias("n_sets"))
        .filter("n_sets > 1")
    )
    return (
        lookup_join(occurrences, shared_shingles, ["shingle"])
        .repartition("set_id")
        .groupBy("set_id")
        .agg(sort_array(collect_list(struct("n_sets", "shingle"))).alias("ranked"))
        .join(sets.select("set_id", "size", "copies"), "set_id")
        .withColumn(
            "n_prefix",
            (F.size("ranked") - similarity.min_overlap(col("size")) + 1).cast("int"),
        )
        .filter("n_prefix > 0")
    )


def _compute_set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    digests = [
        xxhash.xxh3_64_intdigest(hashes[start:stop])
        for start, stop in pairwise(bounds.tolist())
    ]
    return np.array(digests, np.uint64).view(np.int64)


def _build_postings(
    width: int, share: float, n_buckets: int, batches: Batches
) -> Batches:
    """Yield bucketed postings for shingles in the lowest `share` of the hash range, deduplicated within each chunk.

    Truncating hashes to 32 bits within a bucket is safe: a collision only makes two shingles appear shared.
    """
    for batch in batches:
        hashes, bounds = build_shingle_sets(batch["text"], width)
        is_probed = hashes / 2.0**64 + 0.5 <= share
        set_ids = np.repeat(_compute_set_ids(hashes, bounds), np.diff(bounds))
        hashes, set_ids = _resolve_hash_owners(hashes[is_probed], set_ids[is_probed])
        buckets = ((hashes / 2.0**64 + 0.5) / share * n_buckets).astype(np.int64)
        offsets = np.append(np.flatnonzero(mark_run_starts(buckets)), len(buckets))
        short_hashes = as_lists(hashes.astype(np.int32), offsets)
        yield pa.record_batch(
            {
                "bucket": buckets[offsets[:-1]],
                "hashes": short_hashes,
                "owners": as_lists(set_ids, offsets),
            }
        )


def _find_exclusive_shingles(postings: pa.Table) -> pa.Table:
    """Return one `set_id` row for each shingle in the bucket that occurs in exactly one set."""
    _, set_ids = _resolve_hash_owners(
        *(
            postings[name].combine_chunks().flatten().to_numpy()
            for name in ("hashes", "owners")
        )
    )
    return pa.table({"set_id": set_ids[set_ids != _MULTIPLE_OWNERS]})


def _resolve_hash_owners(
    hashes: np.ndarray, set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes in ascending order, each with its owning set ID or `_MULTIPLE_OWNERS` if shared."""
    order = np.argsort(hashes)
    hashes, set_ids = hashes[order], set_ids[order]
    is_first = mark_run_starts(hashes)
    owners = set_ids[is_first]
    owners[np.cumsum(is_first)[mark_run_starts(set_ids) & ~is_first] - 1] = (
        _MULTIPLE_OWNERS
    )
    return hashes[is_first], owners
