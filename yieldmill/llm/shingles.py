"""Convert texts to sets of hashed word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yieldmill.llm.texts import (
    lengths_to_bounds,
    hash_strings,
    mark_run_starts,
    spans,
    split_words,
    sum_per_list,
)

SHINGLE_WORDS = 5

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, and the per-text bounds.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than `width` words
    produces one shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    return sort_and_deduplicate(
        *hash_windows(hash_strings(words.distinct)[words.codes], words.bounds, width)
    )


def hash_windows(
    word_hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each sliding window of `width` words in each list. Shorter non-empty lists are padded to one window."""
    n_words = np.diff(bounds)
    n_padding = np.maximum(width - n_words, 0)
    padded = np.insert(word_hashes, np.repeat(bounds[1:], n_padding), 0).view(np.uint64)
    hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    n_windows = np.where(n_words > 0, n_words + n_padding - width + 1, 0)
    return hashes[spans(lengths_to_bounds(n_words + n_padding)[:-1], n_windows)].view(
        np.int64
    ), lengths_to_bounds(n_windows)


def sort_and_deduplicate(
    elements: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each list in ascending order and remove its duplicates."""
    elements = elements.copy()
    for start, stop in pairwise(bounds.tolist()):
        elements[start:stop].sort()
    is_first_occurrence = mark_run_starts(elements)
    is_first_occurrence[bounds[bounds < len(elements)]] = True
    return elements[is_first_occurrence], lengths_to_bounds(
        sum_per_list(is_first_occurrence, bounds)
    )
