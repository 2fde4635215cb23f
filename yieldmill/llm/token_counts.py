"""Count tokens under a unigram vocabulary without materializing them.

A unigram tokenizer finds the highest-scoring segmentation with a Viterbi forward pass over the characters. That pass
depends only on the prefix read so far, so the distinct pre-tokens of a chunk of texts are inserted into a trie. Each
node's forward score is computed once for all pre-tokens sharing that prefix, and a pre-token's terminal node holds
its token count. The count for a text is the sum over its pre-tokens. No shuffle is required.
"""

from collections.abc import Callable, Mapping
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from yieldmill.llm.corpus import read_documents, sanitize_text, with_struct_fields
from yieldmill.llm.texts import (
    as_bytes,
    lengths_to_bounds,
    split_at_word_starts,
    apply_text_udf,
    mark_run_starts,
    spans,
    sum_per_list,
)
from yieldmill.llm.vocabulary import get_tokenizer_path

PIECE_MODEL_FILE = "piece_bpe_32k.model"

# As in SentencePiece, an out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

# Longer pre-tokens share few nodes, so looping over their characters is faster than a trie level per character.
MAX_TRIE_DEPTH = 96

_CHARACTER_BITS = 21
_COUNTS_TYPE = pa.struct(
    [
        ("n_pre_tokens", pa.int64()),
        ("n_tokens", pa.int64()),
        ("log_probability", pa.float64()),
    ]
)


class UnigramVocabulary:
    """Pieces and their log probabilities, stored as an automaton over piece prefixes with start state 0.

    An out-of-vocabulary character counts as one token per UTF-8 byte. `normalise` is applied to each text first.
    """

    def __init__(
        self, scores: Mapping[str, float], normalise: Callable[[str], str] = str
    ):
        self.normalise = normalise
        self.unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.moves: dict[int, int] = {}
        self.spanned_pairs = np.zeros((256, 256), bool)
        terminal_states = [self._insert(piece) for piece in scores]
        self.scores = np.full(len(self.moves) + 1, -np.inf)
        self.scores[terminal_states] = list(scores.values())

    @classmethod
    def load(cls, path: str) -> "UnigramVocabulary":
        """Load the pieces and normalisation of a SentencePiece model with byte fallback.

        A BPE model stores ranks instead of probabilities, so these are converted using Zipf's law. Token counts then
        come from the most likely segmentation, which approximates but does not equal the result of the BPE merges.
        """
        model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        return cls(get_piece_scores(model), lambda text: model.normalize(text))

    def follow(self, states: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return the next state for each state and code point, or 0 where there is no transition."""
        return (
            self._move_index.get_indexer((states << _CHARACTER_BITS) | code_points) + 1
        )

    def starts_pre_token(self, data: np.ndarray) -> np.ndarray:
        """Mark the character boundaries that no piece spans, where every segmentation must split."""
        is_start = (data & 0xC0) != 0x80
        is_start[1:] &= ~self.spanned_pairs.ravel()[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        return is_start

    @cached_property
    def _move_index(self) -> pd.Index:
        return pd.Index(list(self.moves), np.int64)

    def _insert(self, piece: str) -> int:
        data = list(piece.encode())
        self.spanned_pairs[data[:-1], data[1:]] = True
        state = 0
        for character in piece:
            state = self.moves.setdefault(
                (state << _CHARACTER_BITS) | ord(character), len(self.moves) + 1
            )
        return state


def get_piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the log probability of each piece, excluding control, unknown, byte and unused pieces."""
    special_checks = model.is_control, model.is_unknown, model.is_byte, model.is_unused
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, scores.round()):
        weights = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(weights / weights.sum())
    return dict(zip(model.id_to_piece(ids), scores.tolist()))


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add each text's `n_pre_tokens`, and the `n_tokens` and `log_probability` of its best segmentation.

    Ties are broken in favour of the longer last piece. All three columns are 0 for a null or empty text, and
    invalid UTF-8 is treated as U+FFFD.
    """

    def count_chunk_tokens(texts: pa.Array) -> pa.Array:
        normalised = pa.array(
            [vocabulary.normalise(text) for text in texts.to_pylist()],
            pa.large_string(),
        )
        distinct, codes, bounds = split_at_word_starts(
            normalised, vocabulary.starts_pre_token
        )
        counts, scores = find_best_segmentations(distinct, vocabulary)
        columns = (
            np.diff(bounds),
            sum_per_list(counts[codes], bounds),
            sum_per_list(scores[codes], bounds),
        )
        return pa.StructArray.from_arrays(columns, fields=list(_COUNTS_TYPE))

    return with_struct_fields(
        docs, apply_text_udf(count_chunk_tokens, _COUNTS_TYPE, sanitize_text())
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count of every document."""
    vocabulary = UnigramVocabulary.load(get_tokenizer_path(PIECE_MODEL_FILE))
    return count_tokens(
        read_documents(spark, data_dir).select("doc_id", "text"), vocabulary
    ).drop("text")


def find_best_segmentations(
    pre_tokens: pa.Array, vocabulary: UnigramVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token count and score of each non-empty pre-token, building and scoring the trie level by level."""
    text = as_bytes(pre_tokens)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)
    lengths = pc.utf8_length(pre_tokens).to_numpy()
    starts = lengths_to_bounds(lengths)
    counts = np.zeros(len(lengths), np.int64)
    scores = np.zeros(len(lengths))
    for i in np.flatnonzero(lengths > MAX_TRIE_DEPTH):
        counts[i], scores[i] = _segment_pre_token(
            text[starts[i] : starts[i + 1]], vocabulary
        )

    pending = np.flatnonzero(lengths <= MAX_TRIE_DEPTH)
    nodes = np.zeros(len(pending), np.int64)
    level = _Level.root()
    depth = 0
    while len(pending):
        nodes, edges = pd.factorize(
            (nodes << _CHARACTER_BITS) | code_points[starts[pending] + depth]
        )
        level = level.children(*np.divmod(edges, 1 << _CHARACTER_BITS), vocabulary)
        depth += 1
        is_done = lengths[pending] == depth
        counts[pending[is_done]], scores[pending[is_done]] = (
            level.counts[nodes[is_done]],
            level.scores[nodes[is_done]],
        )
        pending = pending[~is_done]
        nodes = nodes[~is_done]
    return counts, scores


class _PartialMatches(NamedTuple):
    """Partially matched pieces, ordered by node and longest first, with the best score and count before each."""

    nodes: np.ndarray
    states: np.ndarray
    scores: np.ndarray
    counts: np.ndarray


class _Level(NamedTuple):
    """The trie nodes at one depth, with the best score and token count of each node's prefix."""

    scores: np.ndarray
    counts: np.ndarray
    begun: _PartialMatches

    @classmethod
    def root(cls) -> "_Level":
        zero = np.zeros(1, np.int64)
        return cls(np.zeros(1), zero, _PartialMatches(zero, zero, np.zeros(1), zero))

    def children(
        self,
        parents: np.ndarray,
        code_points: np.ndarray,
        vocabulary: UnigramVocabulary,
    ) -> "_Level":
        """Build the next level, in which each node extends its parent by one character."""
        n_matches = np.bincount(self.begun.nodes)
        match_indices = spans(lengths_to_bounds(n_matches)[parents], n_matches[parents])
        child_nodes = np.arange(len(parents))
        nodes = np.repeat(child_nodes, n_matches[parents])
        states = vocabulary.follow(self.begun.states[match_indices], code_points[nodes])
        nodes, match_indices, states = (
            values[states > 0] for values in (nodes, match_indices, states)
        )
        active_matches = _PartialMatches(
            nodes,
            states,
            self.begun.scores[match_indices],
            self.begun.counts[match_indices],
        )

        scores = self.scores[parents] + vocabulary.unknown_score
        counts = (
            self.counts[parents]
            + 1
            + np.searchsorted([0x80, 0x800, 0x10000], code_points, side="right")
        )
        candidate_scores = active_matches.scores + vocabulary.scores[states]
        np.maximum.at(scores, nodes, candidate_scores)
        best_indices = np.flatnonzero(candidate_scores == scores[nodes])
        best_indices = best_indices[mark_run_starts(nodes[best_indices])]
        counts[nodes[best_indices]] = active_matches.counts[best_indices] + 1

        new_matches = _PartialMatches(
            child_nodes, np.zeros_like(child_nodes), scores, counts
        )
        order = np.argsort(np.append(nodes, child_nodes), kind="stable")
        return _Level(
            scores,
            counts,
            _PartialMatches(
                *(
                    np.append(old, new)[order]
                    for old, new in zip(active_matches, new_matches)
                )
            ),
        )


def _segment_pre_token(
    pre_token: str, vocabulary: UnigramVocabulary
) -> tuple[int, float]:
    """Return the token count and score of a single pre-token, using the same steps as `_Level.children`."""
    score, count, matches = 0.0, 0, []
    for character in pre_token:
        matches = [
            (next_state, prev_score, prev_count)
            for state, prev_score, prev_count in [*matches, (0, score, count)]
            if (
                next_state := vocabulary.moves.get(
                    (state << _CHARACTER_BITS) | ord(character)
                )
            )
        ]
        candidates = [
            (prev_score + vocabulary.scores[state], prev_count + 1)
            for state, prev_score, prev_count in matches
        ]
        byte_fallback = score + vocabulary.unknown_score, count + len(
            character.encode()
        )
        score, count = max(
            [*candidates, byte_fallback], key=lambda candidate: candidate[0]
        )
    return count, score
