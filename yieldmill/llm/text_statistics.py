"""Text statistics used as features by the quality classifier. None of them depends on a word list."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yieldmill.llm.shingles import sort_and_deduplicate, hash_windows
from yieldmill.llm.texts import (
    as_bytes,
    lengths_to_bounds,
    byte_lengths,
    mark_run_starts,
    split_words,
    sum_per_list,
)

# ASCII character classes whose frequency per word is measured.
CHARACTER_CLASSES = {
    "digits": b"0123456789",
    "symbols": b"#$%&*+<=>@\\^_`{|}~",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
}
SHORT_WORD, LONG_WORD = 3, 15


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return one array per statistic, with a finite value for each text. Ratios of 0/0 are reported as 0."""
    return _compute_word_statistics(texts) | _compute_line_statistics(texts)


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    distinct, codes, bounds = split_words(texts)
    n_words = np.diff(bounds)

    def average_over_words(word_values: np.ndarray | pa.Array) -> np.ndarray:
        return _safe_ratio(
            sum_per_list(np.asarray(word_values)[codes], bounds), n_words
        )

    def distinct_ngram_ratio(n: int) -> np.ndarray:
        ngram_hashes, ngram_bounds = hash_windows(codes.astype(np.int64) + 1, bounds, n)
        return _safe_ratio(
            np.diff(sort_and_deduplicate(ngram_hashes, ngram_bounds)[1]),
            np.diff(ngram_bounds),
        )

    lengths = pc.utf8_length(distinct).to_numpy()
    data, word_bounds = as_bytes(distinct)
    is_repeat = ~mark_run_starts(codes)
    is_repeat[bounds[bounds < len(codes)]] = False
    return {
        "words": n_words,
        "word_length": average_over_words(lengths),
        "short_words": average_over_words(lengths <= SHORT_WORD),
        "long_words": average_over_words(lengths >= LONG_WORD),
        "upper_case_words": average_over_words(pc.utf8_is_upper(distinct)),
        "capitalised_words": average_over_words(pc.utf8_is_title(distinct)),
        "letter_words": average_over_words(pc.utf8_is_alpha(distinct)),
        **{
            name: average_over_words(
                sum_per_list(np.isin(data, list(chars)), word_bounds)
            )
            for name, chars in CHARACTER_CLASSES.items()
        },
        "echoed_words": _safe_ratio(sum_per_list(is_repeat, bounds), n_words),
        "distinct_words": distinct_ngram_ratio(1),
        "distinct_pairs": distinct_ngram_ratio(2),
        "distinct_passages": distinct_ngram_ratio(5),
    }


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    is_non_empty = byte_lengths(lines) > 0
    n_lines = sum_per_list(
        is_non_empty, lengths_to_bounds(line_lists.value_lengths().to_numpy())
    )
    lines = lines.filter(is_non_empty)
    bounds = lengths_to_bounds(n_lines)
    n_distinct = np.diff(
        sort_and_deduplicate(lines.dictionary_encode().indices.to_numpy(), bounds)[1]
    )
    data, line_bounds = as_bytes(lines)
    return {
        "line_length": _safe_ratio(byte_lengths(texts), n_lines),
        "distinct_lines": _safe_ratio(n_distinct, n_lines),
        "finished_lines": _safe_ratio(
            sum_per_list(np.isin(data[line_bounds[1:] - 1], list(b'.!?"')), bounds),
            n_lines,
        ),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
