"""Tests for the boosted-tree quality model, its text features and its training data selection."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, expr, lit

from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from yieldmill.llm.boosted_trees import BoostingParams, fit_forest
from yieldmill.llm.corpus import read_labels
from yieldmill.llm.quality_model import (
    fit_quality_model,
    keep_good,
    quality_scores,
    score_quality,
)
from yieldmill.llm.text_statistics import compute_text_statistics

LABELS_SCHEMA = "doc_id bigint, quality int"

# Synthetic prose. Every third document is made low quality with uppercase text and exclamation marks.
LABELED_DOCS = [
    (
        i,
        (
            generate_text(i, 40 + i % 50)
            if i % 3
            else generate_text(i).upper().replace(" ", "!! ")
        ),
    )
    for i in range(100, 220)
]
LABEL_ROWS = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in LABELED_DOCS]


def forests_equal(a, b) -> bool:
    return np.array_equal(a.thresholds, b.thresholds) and np.array_equal(
        a.leaves, b.leaves
    )


def test_forest_learns_feature_interaction_and_matches_scalar_traversal():
    rows = np.random.default_rng(0).random((3000, 4))
    labels = ((rows[:, 0] > 0.4) ^ (rows[:, 2] > 0.7)).astype(float)
    forest = fit_forest(rows[:2000], labels[:2000], BoostingParams(n_trees=20, depth=3))
    assert np.mean((forest.probability(rows[2000:]) > 0.5) == labels[2000:]) > 0.98

    def predict_row(row):
        logit = forest.prior
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            logit += leaves[node - len(features)]
        return 1 / (1 + np.exp(-logit))

    assert forest.probability(rows[:50]) == pytest.approx(
        [predict_row(row) for row in rows[:50]]
    )


def test_statistics_match_hand_computed_values():
    actual = compute_text_statistics(pa.array(["GO", "GO GO #1.\n\nGO GO #1.\nÉté"]))
    expected = {
        "words": 7,
        "word_length": 17 / 7,
        "upper_case_words": 4 / 7,
        "symbols": 2 / 7,
        "echoed_words": 2 / 7,
    }
    expected |= {
        "distinct_words": 3 / 7,
        "distinct_pairs": 4 / 6,
        "distinct_lines": 2 / 3,
        "finished_lines": 2 / 3,
    }
    assert {name: actual[name][1] for name in expected} == pytest.approx(expected)


def test_statistics_are_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    per_text_stats = [compute_text_statistics(pa.array([text])) for text in texts]
    for name, values in compute_text_statistics(pa.array(texts)).items():
        assert np.isfinite(values).all() and values.tolist() == [
            stats[name][0] for stats in per_text_stats
        ]


def test_training_ignores_held_out_and_invalid_labels(spark):
    docs_df = create_documents_df(spark, LABELED_DOCS + EDGE_CASE_ROWS)
    model = fit_quality_model(
        docs_df, spark.createDataFrame(LABEL_ROWS, LABELS_SCHEMA), max_rows=60
    )
    flipped_labels = [
        (i, 1 - quality if zlib.crc32(b"%d" % i) % 5 == 0 else quality)
        for i, quality in LABEL_ROWS
    ]
    invalid_labels = [
        (1, None),
        (None, 0),
        (2, 7),
        (6, 0),
        (6, 1),
        *((i, 0) for i in range(1000, 1100)),
    ]
    dirty_labels_df = spark.createDataFrame(
        flipped_labels * 2 + invalid_labels, LABELS_SCHEMA
    )
    assert forests_equal(
        model,
        fit_quality_model(
            with_conflicting_columns(docs_df.union(docs_df)),
            dirty_labels_df,
            max_rows=60,
        ),
    )

    scored_df = score_quality(with_conflicting_columns(docs_df), model)
    actual = collect_sorted_rows(scored_df.select("doc_id", "score", "predicted"))
    assert len(actual) == len(LABELED_DOCS + EDGE_CASE_ROWS)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, score, predicted in actual
    )
    assert set(LABEL_ROWS) <= {(doc_id, predicted) for doc_id, _, predicted in actual}
    assert_conflicting_columns_preserved(scored_df, "score")


def test_invalid_utf8_is_replaced_in_training_and_scoring(spark):
    # Deliberately corrupt the texts with invalid UTF-8 bytes.
    docs_df = create_documents_df(spark, LABELED_DOCS)
    labels_df = spark.createDataFrame(LABEL_ROWS, LABELS_SCHEMA)
    corrupted_df = docs_df.withColumn(
        "text", concat("text", lit(b" A\xff b\xc3").cast("string"))
    )
    replaced_df = docs_df.withColumn("text", concat("text", lit(" A\ufffd b\ufffd")))
    model = fit_quality_model(corrupted_df, labels_df)
    assert forests_equal(model, fit_quality_model(replaced_df, labels_df))
    result_df, expected_df = (
        score_quality(df, model).drop("text") for df in (corrupted_df, replaced_df)
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_model_without_labels_keeps_all_documents(spark):
    docs_df = create_documents_df(spark, [(1, None), (2, "text")])
    model = fit_quality_model(
        create_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(score_quality(docs_df, model).select("score")) == [
        (0.5,),
        (0.5,),
    ]
    assert collect_sorted_rows(keep_good(docs_df, model)) == collect_sorted_rows(
        docs_df
    )
    assert (
        collect_sorted_rows(score_quality(create_documents_df(spark, []), model)) == []
    )


def test_recall_on_held_out_documents(spark, medium_dir):
    held_out_df = (
        quality_scores(spark, medium_dir)
        .filter("held_out")
        .join(read_labels(spark, medium_dir), "doc_id")
    )
    recall = dict(
        held_out_df.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert recall[1] >= 0.97 and recall[0] >= 0.85
