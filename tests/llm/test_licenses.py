"""Tests for license notices, SPDX tags and SPDX expressions. The notices are embedded in synthetic texts."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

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
from yieldmill.llm.license_expressions import (
    LicenseCategory,
    evaluate_expression,
    tokenize_expression,
    terms_of,
)
from yieldmill.llm.licenses import license_findings, scan_licenses

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def expected_base_notices(rows):
    return sort_rows(
        (doc_id, *brute_force.find_base_license_notices(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("expression", "terms"),
    [
        ("mit", LicenseCategory.PERMISSIVE),
        ("gpl-2.0+ or mit", LicenseCategory.PERMISSIVE),
        ("gpl-3.0-only and mit", LicenseCategory.COPYLEFT),
        ("cc0-1.0 or mit and gpl-3.0", LicenseCategory.PUBLIC_DOMAIN),
        ("(cc0-1.0 or mit) and gpl-3.0", LicenseCategory.COPYLEFT),
        ("mit and gpl-2.0 with classpath-exception-2.0", LicenseCategory.WEAK_COPYLEFT),
        ("gpl-2.0 with font-exception-2.0", LicenseCategory.COPYLEFT),
        ("cc-by-nc-sa-4.0", LicenseCategory.RESTRICTED),
        ("licenseref-own and mit", LicenseCategory.UNKNOWN),
        ("mitten", LicenseCategory.UNKNOWN),
        ("mit */ and gpl-3.0", LicenseCategory.PERMISSIVE),
        ("mit see the file copying", LicenseCategory.PERMISSIVE),
        pytest.param(
            "(" * 5000 + "mit" + ")" * 5000,
            LicenseCategory.PERMISSIVE,
            id="deep brackets",
        ),
    ],
)
def test_expression_evaluates_to_expected_category(expression, terms):
    assert evaluate_expression(tokenize_expression(expression)) == terms


@pytest.mark.parametrize(
    "expression", ["", "or mit", "mit and", "(mit", "mit)", "()", "(mit or isc) with x"]
)
def test_rejects_malformed_expression(expression):
    with pytest.raises(ValueError):
        evaluate_expression(tokenize_expression(expression))


@given(
    st.recursive(
        st.sampled_from(["cc0", "mit", "mpl", "gpl", "sspl"]),
        lambda children: st.lists(children, min_size=1),
    )
)
@settings(deadline=None)
def test_nested_expressions_respect_operator_precedence(tree):
    def render_and_evaluate(node, is_disjunction):
        if isinstance(node, str):
            return node, terms_of(node)
        operands, categories = zip(
            *(render_and_evaluate(child, not is_disjunction) for child in node)
        )
        return (
            (f"({' or '.join(operands)})", min(categories))
            if is_disjunction
            else (" and ".join(operands), max(categories))
        )

    expression, expected_category = render_and_evaluate(tree, True)
    assert evaluate_expression(tokenize_expression(expression)) == expected_category


def test_detects_notices_and_spdx_tags(spark):
    cases = {
        "Plain prose. Submit license forms, acc by hand.": ("", None, 0.0, []),
        "Licensed under CC BY-NC 4.0.": ("cc-by,cc-by-nc", "restricted", 0.8, []),
        "the GNU Lesser General\n * Public License": (
            "gpl,lgpl",
            "weak_copyleft",
            0.8,
            [],
        ),
        "MIT License. All rights reserved.": ("mit,reserved", "restricted", 0.96, []),
        "é // SPDX-License-Identifier: (MIT OR GPL-2.0 WITH Linux-syscall-note)\nand more": (
            "gpl-2.0,mit",
            "permissive",
            0.99,
            ["( mit or gpl-2.0 with linux-syscall-note )"],
        ),
        "SPDX-License-Identifier: MIT OR": ("mit", "unknown", 0.99, ["mit or"]),
        "what an SPDX license identifier is": ("", None, 0.0, []),
    }
    result_rows = (
        scan_licenses(create_documents_df(spark, enumerate(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.labels, row.terms, round(row.score, 6), row.expressions)
        for row in result_rows
    ] == list(cases.values())


def test_custom_notices_preserve_base_phrases(spark):
    result_df = scan_licenses(
        create_documents_df(spark, [(1, "For internal use; CC BY. MIT License")]),
        {"Internal use": "proprietary"},
    )
    assert collect_sorted_rows(result_df.select("labels", "terms")) == [
        ("cc-by,proprietary", "restricted")
    ]


def test_detects_base_phrases_in_random_and_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = [
        "cc by",
        "CC",
        "by",
        "all rights",
        "Reserved",
        "general public license",
        "é",
        "1",
        *" -_\n[.  ",
    ]
    rows = [
        (100 + i, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for i in range(400)
    ] + EDGE_CASE_ROWS
    result_df = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert collect_sorted_rows(
        result_df.select(*BASE_COLUMNS)
    ) == expected_base_notices(rows)
    assert_conflicting_columns_preserved(result_df, "n_words", "score")


def test_empty_table(spark):
    assert (
        collect_sorted_rows(
            scan_licenses(create_documents_df(spark, [])).select(
                *BASE_COLUMNS, "labels", "score"
            )
        )
        == []
    )


def test_scans_sample_dataset_in_one_pass_without_shuffle(spark, small_dir):
    result_df = license_findings(spark, small_dir)
    assert collect_sorted_rows(
        result_df.select(*BASE_COLUMNS)
    ) == expected_base_notices(read_document_rows(small_dir))
    assert get_executed_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result_df)
