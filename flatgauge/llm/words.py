"""Vectorized word tokenization and hashing. A word is a run of bytes other than ASCII whitespace (0x09-0x0D, 0x20)."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flatgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    expand_ranges,
    mix64,
    lengths_to_offsets,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Bytes of text that word-level operations process at a time.
SLICE_BYTES = 2**21


class TokenizedWords(NamedTuple):
    """Each word's start, end and index into `vocabulary`, plus the offsets of each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(data: np.ndarray, offsets: np.ndarray) -> TokenizedWords:
    """Tokenize the concatenated texts in `data`, whose boundaries are given by `offsets`."""
    in_word = np.concatenate([[False], ~is_space(data), [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    encoded = pc.dictionary_encode(
        to_binary_array(data[in_word[1:-1]], lengths_to_offsets(ends - starts))
    )
    return TokenizedWords(
        starts,
        ends,
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(starts, offsets),
    )


def hash_words(
    words: TokenizedWords, normalise: Callable[[bytes], bytes] = bytes.lower
) -> np.ndarray:
    """Return a 64-bit hash of each normalised word. The default normalisation lowercases A-Z."""
    vocab_hashes = map(
        xxhash.xxh3_64_intdigest,
        map(normalise, words.vocabulary.to_numpy(zero_copy_only=False)),
    )
    return np.fromiter(vocab_hashes, np.uint64, len(words.vocabulary))[words.codes]


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every n-gram in each text, and the offsets of each text's hashes.

    A text with fewer than `n` tokens yields a single hash of all its tokens. An empty text yields none.
    """
    token_counts = np.diff(offsets)
    ngram_counts = np.maximum(token_counts - n + 1, np.minimum(token_counts, 1))
    # Zero-pad each text so that the n-gram of a short text does not extend into the next one.
    padded_starts = offsets[:-1] + n * np.arange(len(token_counts))
    padded = np.zeros(len(hashes) + n * len(offsets), np.uint64)
    padded[expand_ranges(padded_starts, token_counts)] = hashes
    ngram_hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for shift in range(n):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += padded[shift : shift + len(ngram_hashes)]
    return mix64(
        ngram_hashes[expand_ranges(padded_starts, ngram_counts)]
    ), lengths_to_offsets(ngram_counts)
