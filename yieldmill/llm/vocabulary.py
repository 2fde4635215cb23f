"""Byte-pair encoding (BPE) tokenizers, applied word by word to avoid re-encoding repeated words."""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from yieldmill.llm.texts import split_at_word_starts, from_lists, hash_strings

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
IDS_TYPE = pa.list_(pa.int32())

_WORDS_PER_CALL = 10_000
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
_PROBE_TEXT = "It's 42, we'll see!  Über\tcafé.\n\n  x.y,z... a\u00a0 b\u2003\n\nΣΑΣ, e\u0301. Plain Straße 中文 "

# Byte-level vocabularies map these bytes to their Latin-1 characters, and all others to U+0100, U+0101, ... in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_MULTIBYTE_SPACE_MARKERS = [0xC2, 0x9A, 0x80, 0x81]


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return str(Path(directory, name))


def starts_word(data: np.ndarray) -> np.ndarray:
    """Mark the bytes where a tokenizer's split pattern starts a new match, regardless of its Unicode version.

    These are the start of a whitespace run, and punctuation from `!` to `.` after an ASCII letter. The tokenizer may
    split a word between two such boundaries further, but never merges it with an adjacent word.
    """
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_non_space = data > ord(" ")
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    is_non_space[
        non_ascii_indices[
            np.isin(data[non_ascii_indices - 1], _MULTIBYTE_SPACE_MARKERS)
        ]
    ] = False
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_punctuation = (data >= ord("!")) & (data <= ord("."))
    is_start = np.zeros(len(data), bool)
    is_start[1:] = (is_space[1:] & is_non_space[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    return is_start


@dataclass(frozen=True)
class BpeTokenizer:
    """The contents of a `tokenizers` JSON file, serialized with the tasks so executors do not need the file."""

    definition: str

    @classmethod
    def load(cls, path: str) -> "BpeTokenizer":
        """Load a tokenizer file. Raises `ValueError` if word-by-word encoding differs from whole-text encoding."""
        tokenizer = cls(Path(path).read_text(encoding="utf-8"))
        special_tokens = (
            token["content"]
            for token in json.loads(tokenizer.definition)["added_tokens"]
        )
        probes = pa.array(
            [_PROBE_TEXT, *(f"a {special} b{special}c" for special in special_tokens)]
        )
        encode = tokenizer.encoder()
        words = split_at_word_starts(probes, starts_word)
        if not concat_word_ids(
            encode(words.distinct).take(words.codes), words.bounds
        ).equals(encode(probes)):
            raise ValueError(f"the tokenizer {path} cannot be applied word by word")
        return tokenizer

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes strings to token ids, without added special tokens, truncation or padding."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        can_use_fast_path, translation_table = _build_word_fast_path(tokenizer)
        merge_pairs = tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            if can_use_fast_path(word):
                return [
                    token.id for token in merge_pairs(word.translate(translation_table))
                ]
            return tokenizer.encode(word, add_special_tokens=False).ids

        def encode_batch(words: pa.Array) -> pa.ListArray:
            return pa.array(
                list(map(encode_word, words.to_numpy(zero_copy_only=False))), IDS_TYPE
            )

        def encode(words: pa.Array) -> pa.ListArray:
            starts = range(0, len(words) + 1, _WORDS_PER_CALL)
            return pa.concat_arrays(
                [encode_batch(words.slice(start, _WORDS_PER_CALL)) for start in starts]
            )

        return encode

    def pieces(self) -> pa.Table:
        """Return a table mapping each token `id` to its bytes (`piece`). Only byte-level tokenizers are supported."""
        if (json.loads(self.definition)["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError("the tokenizer has no byte-level decoder")
        non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(256 + i): byte for i, byte in enumerate(non_printable)
        }
        vocab = Tokenizer.from_str(self.definition).get_vocab(with_added_tokens=True)
        pieces = [
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token in vocab
        ]
        return pa.table({"id": pa.array(vocab.values(), pa.int32()), "piece": pieces})


def concat_word_ids(word_ids: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate per-word token ids, in order, into one list per text."""
    _, id_bounds = from_lists(word_ids)
    return pa.ListArray.from_arrays(
        pa.array(id_bounds[bounds], pa.int32()), word_ids.flatten()
    )


def make_caching_encoder(
    tokenizer: BpeTokenizer, memory_bytes: int = 32 << 20
) -> Callable[[pa.Array], pa.ListArray]:
    """Return a text encoder for use in one task. Its word cache is cleared when it exceeds `memory_bytes`."""
    encode = tokenizer.encoder()
    cached_hashes, cached_ids = empty_cache = np.empty(0, np.int64), pa.array(
        [], IDS_TYPE
    )

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        nonlocal cached_hashes, cached_ids
        if cached_hashes.nbytes + cached_ids.nbytes > memory_bytes:
            cached_hashes, cached_ids = empty_cache
        words = split_at_word_starts(texts, starts_word)
        hashes = hash_strings(words.distinct)
        cache_indices = pd.Index(cached_hashes).get_indexer(hashes)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(cached_hashes) + np.arange(len(misses))
        cached_hashes = np.append(cached_hashes, hashes[misses])
        cached_ids = pa.concat_arrays([cached_ids, encode(words.distinct.take(misses))])
        return concat_word_ids(
            cached_ids.take(cache_indices[words.codes]), words.bounds
        )

    return encode_texts


def _build_word_fast_path(
    tokenizer: Tokenizer,
) -> tuple[Callable[[str], object], dict[int, str]]:
    """Return a predicate for Latin-letter words with an optional leading space, and a translation table for them.

    For these words the table replaces normalisation and pre-tokenization, which saves most of the encoding time.
    """

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return (
            [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
            if tokenizer.pre_tokenizer
            else []
        )

    parts_by_letter = {letter: pre_tokenize(f"a{letter}a") for letter in _LATIN_LETTERS}
    symbols = {
        letter: parts[0][1:-1]
        for letter, parts in parts_by_letter.items()
        if len(parts) == 1
    }
    if (
        pre_tokenize("a") != ["a"]
        or len(space_parts := pre_tokenize(" a")) != 1
        or not symbols
    ):
        return lambda word: False, {}
    return re.compile(f" ?[{''.join(symbols)}]+").fullmatch, str.maketrans(
        symbols | {" ": space_parts[0][:-1]}
    )
