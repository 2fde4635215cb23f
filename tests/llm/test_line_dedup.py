"""Tests for deduplicating windows of consecutive lines."""

import random

import pytest

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    get_executed_plan,
    read_document_rows,
    with_conflicting_columns,
)
from yieldmill.llm.line_dedup import (
    deduplicated_lines,
    keep_first_passages,
    remove_repeated_lines,
)

RESULT_COLUMNS = ("doc_id", "text", "n_removed_lines")


def test_removes_duplicate_lines_and_reports_spans(spark):
    texts = {
        1: "a\nb\nc\nd\ne",
        2: "x\nb\nc\nd\ne\ny",
        3: "a\nb\nz\nc\nd",
        4: "a\n\nb\n \nc\n\nw\nc\nd\ne",
        5: "p\nq\nr\np\nq\nr\na\nb\nc\ns",
    }
    result_rows = collect_sorted_rows(
        remove_repeated_lines(create_documents_df(spark, texts.items()))
    )
    assert result_rows == [
        (1, texts[1], 0, []),
        (2, "x\ny", 4, [(1, 4)]),
        (3, texts[3], 0, []),
        (4, "\nw", 8, [(0, 4), (7, 9)]),
        (5, "p\nq\nr\ns", 6, [(3, 8)]),
    ]


@pytest.mark.parametrize("width", [1, 3])
def test_dense_duplicates_and_hot_key_match_reference(spark, as_if_large, width):
    rng = random.Random(width)
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choices(["a", "b", "c", "d", "e", "f", ""], k=rng.randrange(9))
            ),
        )
        for doc_id in range(300)
    ]
    rows += [(doc_id, f"own {doc_id}\none\ntwo\nthree") for doc_id in range(-150, 0)]
    result_df = remove_repeated_lines(create_documents_df(spark, rows), width)
    assert collect_sorted_rows(result_df.select(*RESULT_COLUMNS)) == sort_rows(
        brute_force.remove_duplicate_lines(rows, width)
    )


def test_edge_cases_and_conflicting_columns(spark):
    result_df = remove_repeated_lines(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert collect_sorted_rows(result_df.select(*RESULT_COLUMNS)) == sort_rows(
        brute_force.remove_duplicate_lines(EDGE_CASE_ROWS)
    )
    assert_conflicting_columns_preserved(result_df)


def test_removes_same_lines_from_heavily_duplicated_rows(spark, as_if_large):
    rows = [(1, "a\nb\nc\nd"), *[(None, "a\nb\nc\nd\nown")] * 500]
    result_df = remove_repeated_lines(create_documents_df(spark, rows))
    assert collect_sorted_rows(result_df) == [
        *[(None, "own", 4, [(0, 3)])] * 500,
        (*rows[0], 0, []),
    ]


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs = create_documents_df(
        spark,
        [(1, "a\nb\nc"), (2, "a\nb\nc\n "), (3, "a\nb\nc\nd"), (4, ""), (5, None)],
    )
    assert collect_sorted_rows(keep_first_passages(docs)) == [
        (1, "a\nb\nc"),
        (3, "d"),
        (4, ""),
        (5, None),
    ]


def test_empty_table(spark):
    result_df = remove_repeated_lines(create_documents_df(spark, []))
    assert (result_df.columns, result_df.count()) == (
        [*RESULT_COLUMNS, "removed_spans"],
        0,
    )


def test_deduplicates_sample_dataset_without_python_udfs(spark, small_dir):
    result_df = deduplicated_lines(spark, small_dir)
    assert collect_sorted_rows(result_df.select(*RESULT_COLUMNS)) == sort_rows(
        brute_force.remove_duplicate_lines(read_document_rows(small_dir))
    )
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)
