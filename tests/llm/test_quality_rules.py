"""Tests for the quality rule thresholds and the metrics they apply to."""

import random

import pytest
from pyspark.sql.functions import avg, col

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    get_executed_plan,
    generate_text,
    read_document_rows,
    with_conflicting_columns,
    words,
)
from yieldmill.llm.corpus import read_labels
from yieldmill.llm.quality_rules import (
    QualityRule,
    apply_rules,
    keep_passing,
    quality_rule_verdicts,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_counts(rows):
    return sort_rows(
        (doc_id, *brute_force.compute_rule_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_flags_only_its_target_case(spark):
    # Each synthetic text violates only the rule named by its key. The first violates none.
    text_by_rule = {
        "": generate_text(0),
        "words": "far too short",
        "repeat_word_share": " ".join(words(1, 30) * 2),
        "word_length": " ".join(word * 4 for word in words(2, 30)),
        "symbols_per_word": generate_text(3).replace(".", " ###"),
        "stop_word_share": " ".join(f"term{i}" for i in range(80)),
        "words_per_line": generate_text(4, 40, per_line=2),
        "dup_line_share": generate_text(5, 400, per_line=100) + "\nread more" * 7,
        "bullet_line_share": "\n".join(
            f" • {line}" for line in generate_text(6).split("\n")
        ),
        "ellipsis_line_share": generate_text(7).replace(".", "...\r"),
    }
    result_df = apply_rules(
        create_documents_df(spark, enumerate(text_by_rule.values()))
    ).select("doc_id", "failed_rules", "kept")
    assert collect_sorted_rows(result_df) == [
        (doc_id, rule, not rule) for doc_id, rule in enumerate(text_by_rule)
    ]


def test_base_thresholds_are_inclusive(spark):
    repeated = "a b c d e"
    texts = [" ".join(f"w{i}" for i in range(n)) for n in (9, 10)]
    texts += [
        " ".join([repeated, *(f"w{i}" for i in range(n)), repeated]) for n in (39, 40)
    ]
    result_df = apply_rules(
        create_documents_df(spark, enumerate(texts)), rules=()
    ).select("doc_id", "base_failed", "kept")
    assert collect_sorted_rows(result_df) == [
        (0, True, False),
        (1, False, True),
        (2, True, False),
        (3, False, True),
    ]


def test_counts_match_brute_force_on_random_and_edge_case_rows(spark):
    rng = random.Random(0)
    rows = [
        (100 + i, "".join(rng.choices("ab  \n#", k=rng.randrange(120))))
        for i in range(200)
    ]
    rows += [
        (400 + i, " ".join(rng.choices("ab", k=rng.randrange(25)))) for i in range(200)
    ] + EDGE_CASE_ROWS
    result_df = apply_rules(with_conflicting_columns(create_documents_df(spark, rows)))
    assert collect_sorted_rows(result_df.select(*BASE_COLUMNS)) == expected_counts(rows)
    assert_conflicting_columns_preserved(result_df, "kept", "n_words")


def test_custom_rules_and_stop_words(spark):
    docs_df = create_documents_df(
        spark, [(1, "Og " + " ".join(words(1, 11))), (2, " ".join(words(2, 12)))]
    )
    filtered_df = keep_passing(
        docs_df, [QualityRule("stop_word_share", low=0.05)], stop_words=["og"]
    )
    assert (filtered_df.columns, collect_sorted_rows(filtered_df.select("doc_id"))) == (
        docs_df.columns,
        [(1,)],
    )
    with pytest.raises(ValueError, match="unknown measure"):
        QualityRule("beauty")


def test_empty_table(spark):
    assert (
        collect_sorted_rows(
            apply_rules(create_documents_df(spark, [])).select(*BASE_COLUMNS, "kept")
        )
        == []
    )


def test_stored_documents_are_evaluated_in_one_pass_without_python_udfs(
    spark, medium_dir
):
    result_df = quality_rule_verdicts(spark, medium_dir)
    assert collect_sorted_rows(result_df.select(*BASE_COLUMNS)) == expected_counts(
        read_document_rows(medium_dir)
    )
    plan = get_executed_plan(result_df)
    assert plan.count("split(") == 1
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange", "Generate"))
    labeled_df = result_df.filter(~col("base_failed")).join(
        read_labels(spark, medium_dir), "doc_id"
    )
    pass_rate = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate[1] > 0.99 and pass_rate[0] < 0.1
