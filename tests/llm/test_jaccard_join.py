"""Tests that compare the Jaccard similarity join with a brute-force all-pairs reference."""

import random

import pytest

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    edited,
    create_documents_df,
    read_document_rows,
    with_conflicting_columns,
    words,
)
from yieldmill.llm import jaccard_links
from yieldmill.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_classes,
    similarity_classes,
)
from yieldmill.llm.jaccard_sets import SimilarityConfig


def generate_edge_case_corpus() -> list[tuple]:
    """Generate near-threshold clusters, a transitive chain, growing prefixes, boilerplate and exact boundary cases."""
    rng = random.Random(0)
    boilerplate = [" ".join(words(f"stock {i}", 25)) for i in range(6)]
    texts = [
        edited(words("tight", 200), seed, seed % 3, choices=2) for seed in range(150)
    ]
    texts += [
        edited(words("loose", 100), seed, seed % 5, choices=3) for seed in range(150)
    ]
    texts += [edited(words(seed // 3, 60), seed, seed % 3) for seed in range(90)]
    texts += [
        " ".join(words("chain", 600)[start : start + 100])
        for start in range(0, 500, 12)
    ]
    texts += [" ".join(words("growing", 130)[:length]) for length in range(1, 130, 3)]
    texts += [
        " ".join(rng.choices(boilerplate, k=rng.randint(1, 5))) for _ in range(150)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(3, 12))) for _ in range(150)]
    texts += [
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, short_length in (("at", 79), ("below", 78))
        for n in (short_length, 104)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("percent", "width", "tile_sets"),
    [(75, 5, 16), (50, 3, 1024), (90, 2, 4), (100, 5, 16)],
)
def test_components_and_link_counts_match_reference(
    spark, as_if_large, percent, width, tile_sets
):
    rows = generate_edge_case_corpus()
    result_df = similarity_classes(
        create_documents_df(spark, rows), SimilarityConfig(percent, width), tile_sets
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force.find_near_duplicate_groups(rows, percent, width)
    )


def test_skipping_already_connected_groups_preserves_components(spark):
    rows = generate_edge_case_corpus()
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, rows), tile_sets=2
    ).select("doc_id")
    assert collect_sorted_rows(deduplicated_df) == sorted(
        {
            (component_id,)
            for _, _, component_id, _ in brute_force.find_near_duplicate_groups(rows)
        }
    )


def test_large_groups_sharing_a_template_skip_tile_comparisons(spark, monkeypatch):
    def assert_no_batches(_percent, batches):
        assert not list(batches)
        return iter(())

    monkeypatch.setattr(jaccard_links, "_link_tiles", assert_no_batches)
    near_duplicate_rows = [
        (i, " ".join([*words("template", 100), f"own{i}"])) for i in range(1000)
    ]
    shared_passage_rows = [
        (i, " ".join([*words("passage", 100), *(f"own{i}.{n}" for n in range(24))]))
        for i in range(1000, 2000)
    ]
    result_df = similarity_classes(
        create_documents_df(spark, near_duplicate_rows + shared_passage_rows),
        tile_sets=8,
    )
    assert collect_sorted_rows(result_df) == [
        (i, 97, 0, 999) for i, _ in near_duplicate_rows
    ] + [(i, 120, i, 0) for i, _ in shared_passage_rows]


def test_edge_cases_and_conflicting_columns(spark):
    result_df = similarity_classes(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        brute_force.find_near_duplicate_groups(EDGE_CASE_ROWS)
    )


def test_keeps_exactly_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    )
    reference_rows = brute_force.find_near_duplicate_groups(EDGE_CASE_ROWS)
    expected = {
        row
        for row, (doc_id, _, component_id, _) in zip(EDGE_CASE_ROWS, reference_rows)
        if doc_id == component_id
    }
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        expected
    )
    assert_conflicting_columns_preserved(deduplicated_df)


def test_heavily_duplicated_rows_are_kept_once_or_dropped(spark, as_if_large):
    first_text, second_text = (
        " ".join(words(seed, 40)) for seed in ("first", "second")
    )
    rows = [
        (1, first_text),
        *[(2, f"{first_text} more")] * 300,
        *[(None, second_text)] * 300,
        *[(3, "")] * 2,
    ]
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "map('kind', 'extra') AS notes"
    )
    expected = [(None, second_text), (1, first_text), (3, ""), (3, "")]
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (*row, {"kind": "extra"}) for row in expected
    ]


def test_empty_table(spark):
    result_df = similarity_classes(create_documents_df(spark, []))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "n_shingles", "component_id", "n_links"],
        [],
    )


def test_rejects_fractional_threshold():
    with pytest.raises(ValueError, match="whole percentage"):
        SimilarityConfig(0.75)


def test_sample_dataset_matches_reference(spark, small_dir):
    expected = brute_force.find_near_duplicate_groups(read_document_rows(small_dir))
    assert collect_sorted_rows(near_duplicate_classes(spark, small_dir)) == sort_rows(
        expected
    )
