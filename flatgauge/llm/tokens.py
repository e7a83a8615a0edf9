"""Batch tokenization using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flatgauge.llm.arrays import (
    slice_by_weight,
    to_binary_array,
    byte_view,
    to_contiguous_array,
    expand_ranges,
    list_view,
    lengths_to_offsets,
    split_text_batches,
)
from flatgauge.llm.corpus import select_texts
from flatgauge.llm.words import is_space

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
SLICE_BYTES = 2**22
# Each worker caches token ids for this many text pieces. It keeps the first ones seen, which tend to be frequent.
REMEMBERED_PIECES = 450_000
# Bytes of text per tokenizer call, and the maximum number of pieces concatenated into each input string.
CALL_BYTES = 2**17
JOINED_PIECES = 128


def resolve_tokenizer_path(
    name: str = DEFAULT_TOKENIZER, directory: str | None = None
) -> str:
    """Return the path of a vocabulary file in `directory` (default: the `TOKENIZER_DIR` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def select_utf8_texts(documents: DataFrame) -> DataFrame:
    """Select ids and texts, replacing null texts with empty strings and invalid UTF-8 with U+FFFD."""
    return select_texts(documents).withColumn("text", F.make_valid_utf8("text"))


def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the CRC-32 of each row of token ids, encoded as little-endian unsigned 32-bit integers."""
    ids = ids.astype("<i4", copy=False)
    return np.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())],
        np.int64,
    )


@dataclass(frozen=True)
class SharedTokenizer:
    """A broadcast tokenizer. The vocabulary file is read on the driver, so executors do not need a local copy."""

    state: Broadcast
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> SharedTokenizer:
        """Load and broadcast a vocabulary file (a few megabytes). `end_id` is appended to every encoded text."""
        return cls(
            spark.sparkContext.broadcast({"definition": Path(path).read_text("utf-8")}),
            end_id,
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the `doc_id` values, flattened token ids and per-document offsets for each slice of documents."""
        # Workers reuse broadcast values across tasks, so storing the encoder there also preserves its cache.
        state = self.state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        for batch in split_text_batches(batches, SLICE_BYTES):
            ids, offsets = state["encoder"].encode(batch["text"])
            pa.default_memory_pool().release_unused()
            yield batch["doc_id"], np.insert(
                ids, offsets[1:], self.end_id
            ), offsets + np.arange(len(offsets))


class Encoder:
    """A caching encoder that exactly matches `Tokenizer.encode` without added special tokens, truncation or padding.

    Byte-level BPE never merges across word boundaries, so texts are split there and each distinct piece is tokenized
    once. This cuts tokenizer input by about 90% on typical prose. Other tokenizer types receive whole texts.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.works_by_piece = _is_plain_byte_level_bpe(json.loads(definition))
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.pieces = pa.array([], pa.large_binary())
        self.ids = np.zeros(0, np.int32)
        self.offsets = lengths_to_offsets([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Duplicate texts are encoded only once."""
        texts = pc.dictionary_encode(to_contiguous_array(texts), null_encoding="encode")
        ids, offsets = self._encode_each(texts.dictionary)
        if len(texts.dictionary) == len(texts):
            return ids, offsets
        return list_view(
            pa.LargeListArray.from_arrays(offsets, ids).take(texts.indices)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = byte_view(texts)
        if not self.works_by_piece:
            return self._tokenize(data, text_offsets)
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = pc.dictionary_encode(
            pa.concat_arrays([self.pieces, to_binary_array(data, boundaries)])
        )
        codes = encoded.indices.to_numpy()[len(self.pieces) :]

        new_ids, new_offsets = self._tokenize_pieces(
            encoded.dictionary[len(self.pieces) :]
        )
        ids = np.concatenate([self.ids, new_ids])
        offsets = np.concatenate([self.offsets, len(self.ids) + new_offsets[1:]])
        self.pieces, self.offsets = (
            encoded.dictionary[:REMEMBERED_PIECES],
            offsets[: REMEMBERED_PIECES + 1],
        )
        self.ids = ids[: self.offsets[-1]]

        starts = offsets[codes]
        counts = offsets[codes + 1] - starts
        return (
            ids[expand_ranges(starts, counts)],
            lengths_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)],
        )

    def _tokenize_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize pieces, concatenating them wherever the tokenizer is guaranteed to split them again.

        Per-piece offsets are recovered from the byte lengths of the tokens.
        """
        data, offsets = byte_view(pieces)
        needs_split = ~_find_word_boundaries(data)[offsets]
        needs_split[::JOINED_PIECES] = True
        ids, _ = self._tokenize(data, offsets[needs_split])
        return ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)

    def _tokenize(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        strings = to_binary_array(data, offsets).cast(pa.large_string())
        parts, counts = [np.zeros(0, np.int32)], []
        for chunk in slice_by_weight(np.diff(offsets), CALL_BYTES):
            encodings = self.tokenizer.encode_batch_fast(
                strings[chunk].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            parts.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
            counts += map(len, id_lists)
        return np.concatenate(parts), lengths_to_offsets(counts)


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check for plain byte-level BPE, where every byte belongs to exactly one token and tokens never span words."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[^!-~]|[.,]", token["content"])
            for token in definition.get("added_tokens", [])
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over the `len(data) + 1` byte offsets, marking where byte-level BPE splits regardless of context.

    It always splits between a letter and a following full stop or comma, and between a non-whitespace character and
    following whitespace. Only printable ASCII and two-byte characters from U+00C0 up are treated as non-whitespace.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_non_space = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    is_non_space[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = ((prev_bytes | 0x20) >= ord("a")) & ((prev_bytes | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_non_space & is_space(next_bytes)) | (
        is_letter & ((next_bytes == ord(".")) | (next_bytes == ord(",")))
    )
    return is_boundary
