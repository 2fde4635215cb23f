"""Brute-force reference implementations of the corpus operators in pure Python."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = words_of((text or "").translate(_LOWER))
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def id_order(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id


def find_near_duplicate_groups(
    rows: list[tuple], threshold_percent: int = 75, width: int = 5
) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id, n_links) for each row using all-pairs Jaccard similarity."""
    shingle_sets = [set(map(hash, get_shingles(text, width))) for _, text in rows]
    components = {i: {i} for i in range(len(rows))}
    n_links = Counter()
    for a, b in combinations(range(len(rows)), 2):
        if 100 * min(
            len(shingle_sets[a]), len(shingle_sets[b])
        ) < threshold_percent * max(len(shingle_sets[a]), len(shingle_sets[b])):
            continue
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links.update((a, b))
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingle_sets[i]),
            min((rows[member][0] for member in components[i]), key=id_order),
            n_links[i],
        )
        for i, (doc_id, _) in enumerate(rows)
    ]


def remove_duplicate_lines(rows: list[tuple], window_size: int = 3) -> list[tuple]:
    """Remove duplicate line windows in document ID order and return (doc_id, text, n_removed_lines) for each row."""
    seen_windows, results = set(), {}
    for doc_id, text in sorted(dict.fromkeys(rows), key=lambda row: id_order(row[0])):
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if words_of(line)]
        for start in range(len(nonblank_indices) - window_size + 1):
            window_indices = nonblank_indices[start : start + window_size]
            window = tuple(lines[i] for i in window_indices)
            if window in seen_windows:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen_windows.add(window)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            None if text is None else deduplicated_text,
            len(removed_indices),
        )
    return [results[row] for row in rows]


def compute_rule_metrics(text: str | None) -> tuple:
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed) for a text."""
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngram_starts = defaultdict(list)
    for start in range(len(words) - 4):
        ngram_starts[tuple(words[start : start + 5])].append(start)
    repeated_indices = {
        start + offset
        for starts in ngram_starts.values()
        if len(starts) > 1
        for start in starts
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_indices) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
        base_failed,
    )


def find_base_license_notices(text: str | None) -> tuple:
    """Return (n_words, n_base, first_word, last_word, base_labels) for a text."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )
    labels = {
        ("cc", "by"): "cc-by",
        ("general", "public", "license"): "gpl",
        ("all", "rights", "reserved"): "reserved",
    }
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in labels.items()
        if tuple(words[start : start + len(phrase)]) == phrase
    ]
    first_word, last_word = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        len(words),
        len(matches),
        first_word,
        last_word,
        ",".join(sorted({label for _, label in matches})),
    )
