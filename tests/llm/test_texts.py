"""Tests for the array helpers shared by the text operators."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, lit, xxhash64

from tests.llm import brute_force
from yieldmill.llm.shingles import build_shingle_sets
from yieldmill.llm.texts import chunk_by_size, hash_strings, split_words

TEXTS = st.lists(
    st.text("abAB é\u00a0\x1c\x85\t\n\x0b\x0c\r", max_size=30), min_size=1, max_size=8
)


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace(texts):
    distinct, codes, offsets = split_words(pa.array(["skipped", *texts])[1:])
    actual = [
        distinct.take(codes[start:stop]).to_pylist()
        for start, stop in pairwise(offsets)
    ]
    assert actual == [brute_force.words_of(text) for text in texts]


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashes, offsets = build_shingle_sets(pa.array(texts), width)
    hashed = [hashes[start:stop].tolist() for start, stop in pairwise(offsets)]
    shingles = [brute_force.get_shingles(text, width) for text in texts]
    assert all(doc_hashes == sorted(set(doc_hashes)) for doc_hashes in hashed)
    assert [len(set(a) & set(b)) for a in hashed for b in hashed] == [
        len(a & b) for a in shingles for b in shingles
    ]


def test_chunks_cover_all_items_and_end_after_oversized_item():
    assert chunk_by_size(np.array([4, 4, 4, 50, 0, 1, 1]), 10) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 7),
    ]
    assert chunk_by_size(np.array([], int)) == []


def test_hashes_match_spark_xxhash64(spark):
    strings = ["", " a", "é" * 40]
    [expected] = (
        spark.range(1)
        .select(array(*(xxhash64(lit(string)) for string in strings)))
        .first()
    )
    assert hash_strings(pa.array(strings)).tolist() == expected
