"""Tests for document splitting, genetic bin packing and sequence assembly."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import sort_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    create_documents_df,
    read_document_rows,
    with_conflicting_columns,
)
from yieldmill.llm.bin_evolution import Island
from yieldmill.llm.packing import (
    WORD_BPE_FILE,
    EvolutionConfig,
    assemble_sequences,
    pack_documents,
    pack_pieces,
    packed_pieces,
)
from yieldmill.llm.vocabulary import BpeTokenizer, get_tokenizer_path
from yieldmill.plans.lineage import materialize

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


@pytest.fixture(scope="module")
def tokenizer() -> BpeTokenizer:
    return BpeTokenizer.load(get_tokenizer_path(WORD_BPE_FILE))


def expected_pieces(rows, capacity):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_BPE_FILE))
    for doc_id, text in rows:
        token_ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_tokens), zlib.crc32(
                piece_tokens
            ), piece_tokens.tobytes()


def validate_and_count_sequence_tokens(rows, capacity) -> list[int]:
    """Assert that each sequence fits the capacity with no gaps or overlaps, and return the token counts."""
    token_counts = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


@given(
    st.integers(1, 40).flatmap(
        lambda cap: st.tuples(st.just(cap), st.lists(st.integers(1, cap), min_size=1))
    )
)
@settings(deadline=None)
def test_genetic_operators_produce_valid_packings(case):
    capacity, lengths = case
    island = Island(np.array(lengths), capacity, np.random.default_rng(0))
    initial = island.first_population(3)
    evolved = island.evolve(initial, 3, 10)
    for packing in [
        *initial,
        island.crossover(initial[0], initial[1]),
        island.mutate(initial[2]),
        *evolved,
    ]:
        bin_loads = np.bincount(packing, lengths)
        assert 0 < bin_loads.min() and bin_loads.max() <= capacity
    assert island.cost(evolved[0]) <= min(map(island.cost, initial))


def test_crossover_injects_full_bins_and_reinserts_displaced_items():
    island = Island(np.array([4, 4, 3, 3, 3, 3]), 10, np.random.default_rng(0))
    greedy = island.best_fit(np.full(6, -1))
    optimal = np.array([0, 1, 0, 0, 1, 1])
    assert island.cost(greedy)[0] == 3
    assert island.cost(island.crossover(greedy, optimal)) == island.cost(optimal)


def test_evolution_improves_on_initial_population():
    island = Island(
        np.random.default_rng(0).integers(500, 1024, 1000),
        2048,
        np.random.default_rng(1),
    )
    initial = island.first_population(4)
    assert island.cost(island.evolve(initial, 4, 300)[0])[0] < min(
        island.cost(packing)[0] for packing in initial
    )


def test_packing_beats_best_fit_and_is_independent_of_partitioning(spark):
    lengths = np.random.default_rng(0).integers(20, 60, 1200)
    pieces_df = spark.createDataFrame(
        [(i, 0, length) for i, length in enumerate(lengths.tolist())], PIECES_SCHEMA
    )
    first, second = (
        pack_pieces(
            pieces_df.repartition(n), 120, EvolutionConfig(pool_size=500)
        ).collect()
        for n in (1, 5)
    )
    assert sorted(first) == sorted(second) and len(first) == len(lengths)
    island = Island(lengths, 120, np.random.default_rng(0))
    assert (
        len(validate_and_count_sequence_tokens(first, 120))
        < island.cost(island.first_population(1)[0])[0]
    )


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer):
    packed_df = materialize(
        pack_documents(
            with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)),
            tokenizer,
            capacity=256,
        )
    )
    pieces = packed_df.collect()
    assert sort_rows(row[:6] for row in pieces) == sort_rows(
        expected_pieces(EDGE_CASE_ROWS, 256)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(len(row.tokens) // 4 for row in sequences.values()) == sorted(
        validate_and_count_sequence_tokens(pieces, 256)
    )
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.tokens[4 * piece.offset :].startswith(piece.tokens)
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_full_pieces_get_separate_sequences(spark):
    packed_df = pack_pieces(
        spark.createDataFrame([(1, 0, 8), (1, 0, 8), (None, 1, 8)], PIECES_SCHEMA), 8
    )
    assert validate_and_count_sequence_tokens(packed_df.collect(), 8) == [8, 8, 8]


def test_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_pieces(spark.createDataFrame([(1, 0, 9)], PIECES_SCHEMA), 8)


def test_empty_table(spark, tokenizer):
    assert (
        assemble_sequences(
            pack_documents(create_documents_df(spark, []), tokenizer)
        ).collect()
        == []
    )


def test_stored_documents_pack_into_minimum_number_of_sequences(spark, small_dir):
    actual = packed_pieces(spark, small_dir).collect()
    expected = [
        piece[:5] for piece in expected_pieces(read_document_rows(small_dir), 2048)
    ]
    assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
    token_counts = validate_and_count_sequence_tokens(actual, 2048)
    assert len(token_counts) == math.ceil(sum(token_counts) / 2048)
