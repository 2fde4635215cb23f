"""Tests that compare shared-trie token counts with reference tokenizers that fully segment each text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    get_executed_plan,
    read_document_rows,
    with_conflicting_columns,
)
from yieldmill.llm.texts import split_at_word_starts, sum_per_list
from yieldmill.llm.token_counts import (
    MAX_TRIE_DEPTH,
    PIECE_MODEL_FILE,
    UnigramVocabulary,
    find_best_segmentations,
    count_tokens,
    document_token_counts,
    get_piece_scores,
)
from yieldmill.llm.vocabulary import get_tokenizer_path


@pytest.fixture(scope="module")
def model() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def unigram_counts(model):
    """Return a function that counts tokens with the `tokenizers` Unigram model, using the same pieces and scores."""
    fallback = [("<unk>", 0.0), *((f"<0x{byte:02X}>", 0.0) for byte in range(256))]
    unigram = Unigram([*fallback, *get_piece_scores(model).items()], 0, True)
    return lambda rows: sort_rows(
        (doc_id, len(unigram.tokenize(model.normalize(text or ""))))
        for doc_id, text in rows
    )


def viterbi(
    text: str, scores: dict[str, float], unknown_score: float
) -> tuple[float, int]:
    best = [(0.0, 0)]
    for stop in range(1, len(text) + 1):
        starts = (start for start in range(stop) if text[start:stop] in scores)
        candidates = [
            (best[start][0] + scores[text[start:stop]], best[start][1] + 1)
            for start in starts
        ]
        candidates.append(
            (best[-1][0] + unknown_score, best[-1][1] + len(text[stop - 1].encode()))
        )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1]


@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        max_size=25,
    ),
    st.lists(
        st.text("aabbé\U0001f600", min_size=1, max_size=12), min_size=1, max_size=20
    ),
)
@settings(deadline=None)
def test_trie_and_pre_tokenization_match_reference_viterbi_including_ties(
    scores, texts
):
    texts = [*texts, (texts[0] * (MAX_TRIE_DEPTH + 1))[: MAX_TRIE_DEPTH + 1]]
    vocabulary = UnigramVocabulary(scores)
    expected = [viterbi(text, scores, vocabulary.unknown_score) for text in texts]
    counts, totals = find_best_segmentations(pa.array(texts), vocabulary)
    assert list(zip(totals, counts)) == expected
    distinct, codes, offsets = split_at_word_starts(
        pa.array(texts), vocabulary.starts_pre_token
    )
    counts, totals = find_best_segmentations(distinct, vocabulary)
    assert (
        list(
            zip(
                sum_per_list(totals[codes], offsets),
                sum_per_list(counts[codes], offsets),
            )
        )
        == expected
    )


def test_edge_case_rows_and_conflicting_columns(spark, unigram_counts):
    result_df = count_tokens(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)),
        UnigramVocabulary.load(get_tokenizer_path(PIECE_MODEL_FILE)),
    )
    assert collect_sorted_rows(
        result_df.select("doc_id", "n_tokens")
    ) == unigram_counts(EDGE_CASE_ROWS)
    assert_conflicting_columns_preserved(result_df)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_or_null_input_has_no_tokens(spark, rows):
    result_df = count_tokens(
        create_documents_df(spark, rows), UnigramVocabulary({"a": -1.0})
    )
    assert collect_sorted_rows(result_df) == [(*row, 0, 0, 0.0) for row in rows]


def test_stored_document_counts_match_reference_without_shuffle(
    spark, small_dir, model, unigram_counts
):
    rows = read_document_rows(small_dir)
    result_df = document_token_counts(spark, small_dir)
    counts = collect_sorted_rows(result_df.select("doc_id", "n_tokens"))
    assert counts == unigram_counts(rows)
    assert sum(n for _, n in counts) == pytest.approx(
        sum(len(model.encode(text)) for _, text in rows), rel=0.03
    )
    assert "Exchange" not in get_executed_plan(result_df)
