"""Detect licence notices and identifier tags, and classify each document's licence terms.

A single Aho-Corasick automaton matches all phrases in one pass over each text's words, regardless of the number of
phrases. The expression following each tag is then evaluated. No shuffle is required.
"""

import math
import re
from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from yieldmill.llm.corpus import read_documents, with_struct_fields
from yieldmill.llm.license_expressions import (
    LicenseCategory,
    evaluate_expression,
    licenses_in,
    tokenize_expression,
    terms_of,
)
from yieldmill.llm.texts import apply_text_udf

# The three most common notices, mapped to their labels. Their match positions are also reported.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Licence names and boilerplate phrases, mapped to their labels.
NOTICE_PHRASES = {
    "affero general public license": "agpl",
    "apache license": "apache",
    "apache license, version 2.0": "apache-2.0",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "business source license": "busl",
    "creative commons attribution": "cc-by",
    "cc by-nc": "cc-by-nc",
    "creative commons attribution-noncommercial": "cc-by-nc",
    "cc by-nd": "cc-by-nd",
    "creative commons attribution-noderivatives": "cc-by-nd",
    "cc by-sa": "cc-by-sa",
    "creative commons attribution-sharealike": "cc-by-sa",
    "cc0 1.0": "cc0",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "gnu free documentation license": "gfdl",
    "general public licence": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "mit license": "mit",
    "permission is hereby granted, free of charge": "mit",
    "mozilla public license": "mpl",
    "open database license": "odbl",
    "proprietary and confidential": "proprietary",
    "dedicated to the public domain": "public-domain",
    "released into the public domain": "public-domain",
    "server side public license": "sspl",
}

# Tags that precede a licence expression in source files and package metadata, respectively.
LICENSE_TAGS = ("spdx-license-identifier", "license-expression")

# Confidence that a text declares its licence, given a single match.
TAG_CONFIDENCE, NOTICE_CONFIDENCE = 0.99, 0.8

_FINDINGS_TYPE = pa.struct(
    [
        *(
            (name, pa.int64())
            for name in ("n_words", "n_base", "first_word", "last_word")
        ),
        ("base_labels", pa.string()),
        ("labels", pa.string()),
        ("score", pa.float64()),
        ("terms", pa.string()),
        ("expressions", pa.list_(pa.string())),
    ]
)
_SEPARATORS_TO_SPACE = re.sub(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256))
)
_TAG_DELIMITER_PATTERN = re.compile(r"""["']?[ \t]*[:=][ \t]*["']?""")


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, str] = NOTICE_PHRASES
) -> DataFrame:
    """Add licence detection columns. `notices` maps phrases to labels, in addition to the base phrases.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. A phrase matches wherever
    its words appear consecutively. The added columns are:

    - `n_words`, `n_base`: the word count and the number of base phrase matches.
    - `first_word`, `last_word`: the zero-based word indices where the first and last base phrase matches start.
    - `base_labels`, `labels`: sorted, comma-separated labels of the base phrases, and of all phrases and tags.
    - `score`: the confidence, from 0 to 1, that the text declares a licence.
    - `terms`: the most restrictive category across all notices and tags. Phrases nested in a longer match are
      ignored, and malformed tags count as `unknown`.
    - `expressions`: the licence expressions extracted from tags.

    Rows are scanned independently. If nothing matches, as with null or empty text, the positions and `terms` are
    null, the labels are empty and the score is 0.
    """
    scanner = _LicenseScanner(notices)

    def scan_batch(texts: pa.Array) -> pa.Array:
        lowercased = pc.ascii_lower(texts).cast(pa.large_binary())
        return pa.array(
            [scanner.findings(text) for text in lowercased.to_pylist()], _FINDINGS_TYPE
        )

    return with_struct_fields(docs, apply_text_udf(scan_batch, _FINDINGS_TYPE))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence findings for each document."""
    return scan_licenses(read_documents(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )


class _LicenseScanner:
    """Aho-Corasick phrase matcher. Decodes UTF-8 bytes as Latin-1 so that character positions equal byte offsets."""

    def __init__(self, notices: Mapping[str, str]):
        self.automaton = ahocorasick.Automaton()
        for phrase, label in [
            *notices.items(),
            *dict.fromkeys(LICENSE_TAGS).items(),
            *BASE_PHRASES.items(),
        ]:
            normalized, word_ends = _normalize_separators(phrase.encode().lower())
            if not len(word_ends):
                raise ValueError(f"the phrase {phrase!r} has no words")
            self.automaton.add_word(
                normalized, (len(word_ends), label, phrase in BASE_PHRASES)
            )
        self.automaton.make_automaton()

    def findings(self, text: bytes) -> dict:
        normalized, word_ends = _normalize_separators(text)
        matches = list(self._phrases(normalized))
        base_matches = [
            (start, label) for start, _, label, is_base in matches if is_base
        ]
        notices = [
            (start, stop, label)
            for start, stop, label, _ in matches
            if label is not None
        ]
        tags = _extract_tag_expressions(
            text,
            [word_ends[stop - 1] for _, stop, label, _ in matches if label is None],
        )
        outermost_labels = set(_get_outermost_labels(notices))
        terms = max(
            [*map(terms_of, outermost_labels), *map(_classify_tag, tags)], default=None
        )
        error_probs = [1 - NOTICE_CONFIDENCE] * len(outermost_labels) + [
            1 - TAG_CONFIDENCE
        ] * len(tags)
        return {
            "n_words": len(word_ends),
            "n_base": len(base_matches),
            "first_word": min(base_matches)[0] if base_matches else None,
            "last_word": max(base_matches)[0] if base_matches else None,
            "base_labels": ",".join(sorted({label for _, label in base_matches})),
            "labels": ",".join(
                sorted(
                    {label for _, _, label in notices}.union(*map(licenses_in, tags))
                )
            ),
            "score": 1.0 - math.prod(error_probs),
            "terms": None if terms is None else terms.name.lower(),
            "expressions": sorted(" ".join(tokens) for tokens in tags),
        }

    def _phrases(self, normalized: str) -> Iterator[tuple[int, int, str | None, bool]]:
        """Yield `(start, stop, label, is_base)` for each match. Bounds are word indices; the label is None for tags."""
        n_words, cursor = 0, 1
        for end_index, (length, label, is_base) in self.automaton.iter(normalized):
            n_words += normalized.count(" ", cursor, end_index + 1)
            cursor = end_index + 1
            yield n_words - length, n_words, label, is_base


def _normalize_separators(text: bytes) -> tuple[str, np.ndarray]:
    """Return the words joined and surrounded by single spaces, and each word's end offset in the original text."""
    characters = np.frombuffer(
        b" " + text.translate(_SEPARATORS_TO_SPACE) + b" ", np.uint8
    )
    in_word = characters != ord(" ")
    collapsed = characters[1:][in_word[1:] | in_word[:-1]]
    return " " + collapsed.tobytes().decode("latin-1"), np.flatnonzero(
        in_word[:-1] > in_word[1:]
    )


def _get_outermost_labels(notices: list[tuple[int, int, str]]) -> Iterator[str]:
    """Yield the labels of notices that are not nested in a longer match."""
    max_stop = 0
    for _, stop, label in sorted(notices, key=lambda notice: (notice[0], -notice[1])):
        if stop > max_stop:
            max_stop = stop
            yield label


def _extract_tag_expressions(text: bytes, tag_ends: list[int]) -> set[tuple[str, ...]]:
    decoded = text.decode("latin-1") if tag_ends else ""
    delimiters = (_TAG_DELIMITER_PATTERN.match(decoded, end) for end in tag_ends)
    return {
        tuple(tokenize_expression(decoded, delimiter.end()))
        for delimiter in delimiters
        if delimiter
    }


def _classify_tag(tokens: tuple[str, ...]) -> LicenseCategory:
    try:
        return evaluate_expression(tokens)
    except ValueError:
        return LicenseCategory.UNKNOWN
