"""Hashed binary n-gram features for the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from flatgauge.llm.arrays import byte_view, mix64, find_run_starts
from flatgauge.llm.words import TokenizedWords, hash_ngrams, hash_words, split_words

# All features share one hash space: word shapes use the first N_SHAPE_FEATURES indices, and words use the rest.
FEATURE_BITS = 20
N_FEATURES = 2**FEATURE_BITS
N_SHAPE_FEATURES = 2**15
# Long texts contain nearly every shape, so a shape feature is set only when its relative frequency reaches a threshold.
SHAPE_FREQUENCY_THRESHOLDS = (0.02, 0.1, 0.4)

# Byte classes that define a word's shape. All non-ASCII bytes fall into one additional class.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "'\"()[]-",
    "#$%&*+/<=>@\\^_`{|}~",
)


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of feature indices, sorted within each text, and each text's offsets into it.

    Features are lowercased word unigrams and bigrams, plus frequent word-shape unigrams and bigrams. Shapes generalize
    to words and languages that are not in the training data.
    """
    words = split_words(*byte_view(texts))
    word_hashes = hash_words(words)
    shapes = _encode_word_shapes(words, word_hashes)
    keys = []
    for n in (1, 2):
        ngrams, offsets = hash_ngrams(word_hashes, words.offsets, n)
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.uint64), np.diff(offsets)
        )
        keys.append(
            text_indices << FEATURE_BITS
            | N_SHAPE_FEATURES + ngrams % (N_FEATURES - N_SHAPE_FEATURES)
        )

        shape_keys = np.sort(
            text_indices << 32 | hash_ngrams(shapes, words.offsets, n)[0] >> 32
        )
        run_starts = find_run_starts(shape_keys)
        text_indices = shape_keys[run_starts] >> 32
        ngrams = shape_keys[run_starts] << 32
        frequencies = (
            np.diff(run_starts, append=len(shape_keys)) / np.diff(offsets)[text_indices]
        )
        for level, threshold in enumerate(SHAPE_FREQUENCY_THRESHOLDS):
            keys.append(
                (
                    text_indices << FEATURE_BITS
                    | mix64(ngrams + level) % N_SHAPE_FEATURES
                )[frequencies >= threshold]
            )
    keys = np.sort(np.concatenate(keys)).view(np.int64)
    keys = keys[find_run_starts(keys)]
    return (keys % N_FEATURES).astype(np.int32), np.searchsorted(
        keys, np.arange(len(texts) + 1) << FEATURE_BITS
    )


def compute_feature_values(features: np.ndarray) -> np.ndarray:
    """Return one text's feature values, scaling shapes and words each to unit L2 norm regardless of text length."""
    n_shapes = np.searchsorted(features, np.int32(N_SHAPE_FEATURES))
    counts = np.array([n_shapes, len(features) - n_shapes])
    return np.repeat(np.maximum(counts, 1) ** -0.5, counts)


def _encode_word_shapes(words: TokenizedWords, word_hashes: np.ndarray) -> np.ndarray:
    """Hash each word's shape: its byte classes, the class of its last byte, and whether it ends a repeated bigram."""
    class_lookup = np.full(256, 1 << len(BYTE_CLASSES), np.uint8)
    for bit, chars in enumerate(BYTE_CLASSES):
        class_lookup[list(chars.encode())] = 1 << bit
    data, offsets = byte_view(words.vocabulary)
    class_bits = class_lookup[data]
    vocab_shapes = (
        np.bitwise_or.reduceat(class_bits, offsets[:-1]).astype(np.uint64) << 8
        | class_bits[offsets[1:] - 1]
    )

    # A word is a repeat if the same (previous word, word) bigram occurred earlier in the text.
    text_indices = np.repeat(
        np.arange(len(words.offsets) - 1, dtype=np.uint64), np.diff(words.offsets)
    )
    previous_hashes = np.roll(word_hashes, 1)
    previous_hashes[find_run_starts(text_indices)] = 0
    is_repeat = np.ones(len(word_hashes), np.uint64)
    is_repeat[
        np.unique(
            text_indices << 40 | mix64(mix64(previous_hashes) + word_hashes) >> 24,
            return_index=True,
        )[1]
    ] = 0
    return mix64(vocab_shapes[words.codes] << 1 | is_repeat)
