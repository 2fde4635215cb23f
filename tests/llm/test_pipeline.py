"""Tests for the corpus pipeline, stage by stage and end to end."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from corpus_pipeline import STAGES, run
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from yieldmill.llm.corpus import read_documents
from yieldmill.plans.lineage import materialize

# Synthetic corpus: clean prose, low-quality uppercase text for training, and one injected case per stage.
CLEAN_DOCS = {doc_id: generate_text(doc_id, 20 + 7 * doc_id) for doc_id in range(40)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id).upper().replace(" ", "!! ")
    for doc_id in range(40, 61)
}
UNLABELLED_JUNK = 60
TOO_SHORT = 61
COPY = 62
QUOTING = 63
ORIGINAL = 64
NEAR_COPY = 65
INJECTED_DOCS = {
    TOO_SHORT: generate_text("short", 8),
    COPY: CLEAN_DOCS[20],
    QUOTING: f"{generate_text('own')}\n{CLEAN_DOCS[10]}",
    ORIGINAL: generate_text("one line", 200, per_line=200),
    NEAR_COPY: generate_text("one line", 190, per_line=200),
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS
    documents = [
        {"doc_id": i, "text": t, "lang": "en", "source": "web", "n_chars": len(t)}
        for i, t in texts.items()
    ]
    labels = [
        {"doc_id": doc_id, "quality": int(doc_id in CLEAN_DOCS)}
        for doc_id in range(UNLABELLED_JUNK)
    ]
    pq.write_table(pa.Table.from_pylist(documents), folder / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), folder / "labels.parquet")
    return str(folder)


def test_each_stage_removes_only_its_target_case(spark, corpus_dir):
    docs_df, dropped_ids = read_documents(spark, corpus_dir), {}
    for name, stage in STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids[name] = {row.doc_id for row in input_df.collect()} - {
            row.doc_id for row in docs_df.collect()
        }
    assert dropped_ids == {
        "quality_classifier": set(LOW_QUALITY_DOCS),
        "quality_rules": {TOO_SHORT},
        "line_dedup": {COPY},
        "jaccard_join": {NEAR_COPY},
    }
    texts = CLEAN_DOCS | {
        QUOTING: generate_text("own"),
        ORIGINAL: INJECTED_DOCS[ORIGINAL],
    }
    assert collect_sorted_rows(docs_df) == [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
    ]
    packed_rows = collect_sorted_rows(STAGES[-1][1](spark, docs_df, corpus_dir))
    assert {row[0] for row in packed_rows} == texts.keys()
    assert collect_sorted_rows(run(spark, corpus_dir)) == packed_rows


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("stage", [stage for _, stage in STAGES])
def test_stage_handles_edge_case_and_empty_tables(spark, corpus_dir, stage, rows):
    metadata_types = {"lang": "string", "source": "string", "n_chars": "bigint"}
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows).withColumns(
            {name: lit(None).cast(dtype) for name, dtype in metadata_types.items()}
        )
    )
    result_df = materialize(stage(spark, docs_df, corpus_dir))
    if stage is STAGES[-1][1]:
        assert result_df.filter("piece = 0").count() == len(rows)
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert_conflicting_columns_preserved(result_df)


def test_invalid_utf8_passes_through_all_stages_unchanged(spark, corpus_dir):
    # Deliberately corrupt the text with an invalid UTF-8 byte.
    text = generate_text("corrupted").encode() + b" \xff"
    docs_df = create_documents_df(spark, [(1, None)]).withColumn(
        "text", lit(text).cast("string")
    )
    for _, stage in STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
    assert collect_sorted_rows(docs_df.select(col("text").cast("binary"))) == [(text,)]
    assert collect_sorted_rows(
        STAGES[-1][1](spark, docs_df, corpus_dir).select("doc_id", "piece")
    ) == [(1, 0)]
