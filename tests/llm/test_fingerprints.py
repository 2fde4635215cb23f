"""Tests that compare bottom-k sketches with the exact shingle sets they approximate."""

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import collect_sorted_rows
from tests.llm.brute_force import get_shingles
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
    words,
)
from yieldmill.llm.fingerprints import (
    estimate_containment,
    estimate_cardinality,
    fingerprint_documents,
    sketch_from_hex,
    merge,
    merge_sketches,
    estimate_jaccard,
    sketch,
)


def get_estimated_and_exact_metrics(spark, pairs, k):
    pairs_df = spark.createDataFrame(
        [(" ".join(a), " ".join(b)) for a, b in pairs], "a string, b string"
    )
    sketches_df = pairs_df.select(
        "*", sketch("a", k).alias("x"), sketch("b", k).alias("y")
    )
    sketch_a = col("x")
    sketch_b = col("y")
    for row in sketches_df.select(
        "a",
        "b",
        estimate_jaccard(sketch_a, sketch_b, k),
        estimate_containment(sketch_a, sketch_b, k),
        estimate_cardinality(sketch_a, k),
    ).collect():
        left = get_shingles(row.a)
        right = get_shingles(row.b)
        yield row[2:], (
            len(left & right) / len(left | right),
            len(left & right) / len(left),
            len(left),
        )


def test_estimates_are_exact_for_small_sets(spark):
    text_words = words(0, 60)
    pairs = [
        (text_words[:30], text_words[start : start + 30]) for start in range(0, 31, 5)
    ] + [(text_words[:3], text_words[:3])]
    for estimates, exact_metrics in get_estimated_and_exact_metrics(spark, pairs, 64):
        assert estimates == pytest.approx(exact_metrics)


def test_estimates_are_within_tolerance_for_large_sets(spark):
    pairs = [
        (text_words[:2000], text_words[200 * seed :])
        for seed in range(10)
        for text_words in [words(seed, 4000)]
    ]
    for (
        jaccard,
        containment,
        cardinality,
    ), exact_metrics in get_estimated_and_exact_metrics(spark, pairs, 512):
        assert (jaccard, containment) == pytest.approx(exact_metrics[:2], abs=0.09)
        assert cardinality == pytest.approx(exact_metrics[2], rel=0.15)


def test_merged_sketches_of_overlapping_chunks_match_full_sketch(spark):
    words_by_doc = {None: words(1, 1000), 2: words(2, 40), 3: []}
    chunks = [
        (doc_id, " ".join(text_words[start : start + 104]))
        for doc_id, text_words in words_by_doc.items()
        for start in range(0, 1000, 100)
    ]
    expected_df = fingerprint_documents(
        create_documents_df(
            spark,
            [
                (doc_id, " ".join(text_words))
                for doc_id, text_words in words_by_doc.items()
            ],
        )
    )
    merged_df = merge_sketches(
        fingerprint_documents(create_documents_df(spark, chunks * 2)), ["doc_id"]
    )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        expected_df.select("doc_id", "sketch")
    )
    text_words = words_by_doc[None]
    first_sketch, second_sketch, full_sketch = (
        sketch(lit(" ".join(part)))
        for part in (text_words[:504], text_words[500:], text_words)
    )
    assert (
        spark.range(1)
        .select(merge(first_sketch, second_sketch) == full_sketch)
        .first()[0]
    )


def test_empty_sets(spark):
    empty = sketch(lit(None).cast("string"))
    nonempty = sketch(lit("word"))
    metrics = (
        estimate_jaccard(empty, empty),
        estimate_jaccard(empty, nonempty),
        estimate_containment(empty, nonempty),
        estimate_cardinality(empty),
    )
    assert tuple(spark.range(1).select(*metrics).first()) == (1.0, 0.0, None, 0.0)


def test_edge_cases_have_one_fingerprint_per_shingle_set(spark):
    result_df = fingerprint_documents(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)), k=256
    )
    rows = result_df.select(
        "text", "fingerprint", (sketch_from_hex(col("fingerprint")) == col("sketch"))
    ).collect()
    pairs = {
        (frozenset(get_shingles(text)), fingerprint) for text, fingerprint, _ in rows
    }
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        round_trips for _, _, round_trips in rows
    )
    assert (
        len(pairs)
        == len({shingles for shingles, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert_conflicting_columns_preserved(result_df, "sketch")


def test_empty_table(spark):
    assert (
        collect_sorted_rows(
            fingerprint_documents(create_documents_df(spark, [])).select(
                "sketch", "fingerprint", "est_shingles"
            )
        )
        == []
    )
