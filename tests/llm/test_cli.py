"""Tests for the corpus CLI, run in-process on the shared Spark session."""

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.samples import create_documents_df, generate_text
from yieldmill.llm.cli import main

ROWS = [(1, generate_text(1)), (2, generate_text(1)), (3, "MIT License")]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    source_dir = str(tmp_path_factory.mktemp("corpus") / "documents")
    create_documents_df(spark, ROWS, 1).selectExpr("*", "1 AS quality").write.parquet(
        source_dir
    )
    return source_dir


@pytest.mark.parametrize(
    ("arguments", "expression", "expected"),
    [
        (["rules", "--filter"], "doc_id", [1, 2]),
        (["dedup-lines", "--lines", "2"], "n_removed_lines", [0, 0, 5]),
        (["near-duplicates", "--percent", "90"], "component_id", [1, 1, 3]),
        (["licenses"], "labels", ["", "", "mit"]),
        (["fingerprint", "--size", "4"], "size(sketch)", [1, 4, 4]),
        (["count-tokens"], "n_tokens > 100", [False, True, True]),
        (["pack"], "size(doc_ids)", [3]),
        (["shard", "--by", "doc_id", "--shards", "1"], "slot", [0, 1, 2]),
    ],
)
def test_command_writes_expected_output(
    spark, source, tmp_path, arguments, expression, expected
):
    command, *options = arguments
    main([command, source, str(tmp_path / "result"), *options])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")).selectExpr(expression)
    ) == [(value,) for value in expected]


def test_classify_encode_decode_round_trip(spark, source, tmp_path):
    filtered_dir, encoded_dir, decoded_dir = (
        str(tmp_path / name) for name in ("good", "ids", "texts")
    )
    main(["classify", source, filtered_dir, "--labels", source, "--filter"])
    main(["encode", filtered_dir, encoded_dir])
    main(["decode", encoded_dir, decoded_dir])
    assert collect_sorted_rows(spark.read.parquet(decoded_dir)) == ROWS


def test_invalid_argument_exits_with_one_line_error(source, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["dedup-lines", source, str(tmp_path / "result"), "--lines", "0"])
    assert (
        capsys.readouterr().err
        == "yieldmill: a window needs at least one line, not 0\n"
    )
