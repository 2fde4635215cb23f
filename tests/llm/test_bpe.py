"""Tests that word-by-word BPE encoding matches the reference tokenizer's output on whole texts."""

import json
import re
from collections import Counter
from functools import cache
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when
from tokenizers import Tokenizer

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    get_executed_plan,
    read_document_rows,
    with_conflicting_columns,
)
from yieldmill.llm.bpe import (
    BYTE_BPE_FILE,
    MAX_FREQUENT_WORD_BYTES,
    bpe_round_trip,
    decode,
    encode,
    build_word_table,
)
from yieldmill.llm.packing import WORD_BPE_FILE
from yieldmill.llm.vocabulary import (
    BpeTokenizer,
    make_caching_encoder,
    get_tokenizer_path,
)

EDGE_CASE_CHARS = [
    *" \t\n\r\x0b\x1c\x85\u00a0\u1680\u2003\u2028\u205f\u3000.,'!aZ7éà\u0301中"
]
EDGE_CASE_CHARS += ["'s", "'ll", "  ", "<|endoftext|>"]


@cache
def library(name: str = BYTE_BPE_FILE) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def forgetful_encoder(name: str):
    return make_caching_encoder(
        BpeTokenizer.load(get_tokenizer_path(name)), memory_bytes=2_000
    )


def get_reference_token_ids(text: str | None, name: str = BYTE_BPE_FILE) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer() -> BpeTokenizer:
    return BpeTokenizer.load(get_tokenizer_path(BYTE_BPE_FILE))


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, WORD_BPE_FILE])
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=2), max_size=20
        ).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_reference(name, texts):
    assert forgetful_encoder(name)(pa.array(texts)).to_pylist() == [
        get_reference_token_ids(text, name) for text in texts
    ]


def test_word_table_has_one_row_per_word(spark, tokenizer):
    words_df = build_word_table(
        create_documents_df(
            spark, [(1, "to be, or not to be"), (2, "not to be."), (3, None)]
        ),
        tokenizer,
    )
    expected_counts = {
        "to": 1,
        " to": 2,
        " be": 3,
        ",": 1,
        ".": 1,
        " or": 1,
        " not": 1,
        "not": 1,
    }
    assert collect_sorted_rows(words_df) == sort_rows(
        (word, n, get_reference_token_ids(word)) for word, n in expected_counts.items()
    )


@pytest.mark.parametrize("frequent_word_bytes", [0, 500, MAX_FREQUENT_WORD_BYTES])
def test_edge_cases_round_trip_for_any_frequent_word_limit(
    spark, tokenizer, frequent_word_bytes
):
    encoded_df = encode(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)),
        tokenizer,
        frequent_word_bytes,
    )
    decoded_df = decode(encoded_df.withColumn("own_ids", col("ids")), tokenizer)
    assert collect_sorted_rows(decoded_df) == sort_rows(
        (doc_id, get_reference_token_ids(text), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_encode_handles_text_hash_collision_with_null_doc_ids(spark, tokenizer):
    texts = ["entry 242548", "entry 328794"]
    docs = create_documents_df(spark, [(None, text) for text in texts])
    assert docs.select(F.hash("text")).distinct().count() == 1
    assert collect_sorted_rows(encode(docs, tokenizer)) == sort_rows(
        (None, get_reference_token_ids(text)) for text in texts
    )


def test_heavily_duplicated_row_is_spread_across_partitions(
    spark, tokenizer, as_if_large, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    text = when(col("id") == 0, "the same but rarer").otherwise("the same again")
    docs = spark.range(801, numPartitions=16).select(
        lit(7).alias("doc_id"), text.alias("text")
    )
    result_rows = (
        encode(docs, tokenizer).withColumn("task", spark_partition_id()).collect()
    )
    expected = {
        (7, *get_reference_token_ids("the same again")): 800,
        (7, *get_reference_token_ids("the same but rarer")): 1,
    }
    assert Counter((row.doc_id, *row.ids) for row in result_rows) == expected
    assert max(Counter(row.task for row in result_rows).values()) < len(result_rows) / 2


def test_decodes_arbitrary_ids_in_small_batches_without_shuffle(
    spark, tokenizer, as_if_large
):
    # Synthetic token IDs, some of which split a multi-byte character or are out of vocabulary.
    id_lists = [list(range(start, 50_257, 331)) for start in range(5)] + [
        [],
        [127],
        [50_256, 60_000, 64],
    ]
    rows = [*enumerate(id_lists), (8, None), (9, [None, 64])]
    encoded_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text array<int>")
    )
    decoded_df = decode(encoded_df.withColumn("ids", col("text")), tokenizer)
    expected = [
        *(library().decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]
    assert collect_sorted_rows(decoded_df.select("doc_id", "text")) == list(
        enumerate(expected)
    )
    assert_conflicting_columns_preserved(decoded_df.withColumn("ids", lit("mine")))
    assert "BroadcastHashJoin" in get_executed_plan(
        decoded_df
    ) and "hashpartitioning" not in get_executed_plan(decoded_df)


def test_decodes_long_rows_using_whole_stage_codegen(spark, tokenizer):
    # Synthetic token ID lists that end just before, at and just after a row or chunk boundary.
    id_lists = [
        list(range(300, 300 + length)) for length in (15, 16, 17, 511, 512, 513, 1500)
    ]
    decoded_df = decode(
        spark.createDataFrame(
            list(enumerate(id_lists)), "doc_id bigint, ids array<int>"
        ),
        tokenizer,
    )
    assert collect_sorted_rows(decoded_df) == [
        (doc_id, library().decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(id_lists)
    ]
    assert re.search(
        r"\*\(\d+\) Generate",
        decoded_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_invalid_utf8_is_replaced(spark, tokenizer):
    # The text deliberately contains an invalid UTF-8 byte.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xff b").cast("string").alias("text")
    )
    assert collect_sorted_rows(encode(docs, tokenizer)) == [
        (0, get_reference_token_ids("a� b"))
    ]


def test_rejects_tokenizer_incompatible_with_per_word_encoding(tokenizer, tmp_path):
    definition = json.loads(tokenizer.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="word by word"):
        BpeTokenizer.load(get_tokenizer_path("other.json", str(tmp_path)))


def test_empty_table(spark, tokenizer):
    decoded_df = decode(encode(create_documents_df(spark, []), tokenizer), tokenizer)
    assert (decoded_df.columns, decoded_df.collect()) == (["doc_id", "text"], [])


def test_sample_dataset_round_trips(spark, small_dir):
    def build_expected_row(doc_id, text):
        ids = get_reference_token_ids(text)
        return (
            doc_id,
            len(ids),
            *(
                sha256(value.encode()).hexdigest()
                for value in (",".join(map(str, ids)), text)
            ),
        )

    assert collect_sorted_rows(bpe_round_trip(spark, small_dir)) == sort_rows(
        build_expected_row(*row) for row in read_document_rows(small_dir)
    )
