"""Hash-based deduplication of lines, paragraphs and passages.

Each text is split into units, which are normalised, hashed and grouped by digest across the corpus. The earliest
occurrence is kept and the others are removed at their original offsets.

Line digests alone would miss a passage copied into the middle of a line, so every sliding window of words is also a
unit. Shuffling one digest per word would cost several times the size of the text, so the blocks first compare seeds. A
window's seed is the minimum hash over its shorter word n-grams (winnowing; Schleimer et al., 2003). Identical windows
have identical seeds, so computing digests only for those whose seed occurs in multiple documents never misses a match.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatgauge.llm.arrays import (
    MIX_MULTIPLIERS,
    slice_by_weight,
    columns,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    find_run_starts,
    sliding_min,
    repeat_run_values,
)
from flatgauge.llm.parcels import FAN_OUT, MESSAGE_SCHEMA, ShuffleRouter, unpack
from flatgauge.llm.text_blocks import (
    BLOCK_BYTES,
    TextBlock,
    remove_spans,
    partition_into_blocks,
    read_block,
    emit_spans,
)
from flatgauge.llm.words import TokenizedWords, hash_ngrams, hash_words, split_words

# Minimum number of line feeds between two words that marks a unit boundary.
LINE_FEEDS = {"line": 1, "paragraph": 2}
SLICE_BYTES = 2**20
# Overlapping windows repeat each word many times, so digests are computed in chunks of this many words.
DIGEST_CHUNK_WORDS = 2**16


@dataclass(frozen=True)
class UnitConfig:
    """Configuration for splitting texts into deduplication units.

    `kind` is `line` or `paragraph`. By default, each one with at least one word is a unit, since boilerplate is often
    short. Set `min_bytes` to exclude shorter ones; their size is measured with a single byte between words.

    Every window of `passage_words` words is also a unit, so duplicate passages of at least that length are removed at
    their exact boundaries. Up to `passage_stride` consecutive windows share a seed; this affects performance only.
    `passage_words=None` hashes whole lines or paragraphs only.
    """

    kind: str = "line"
    min_bytes: int = 0
    passage_words: int | None = 20
    passage_stride: int = 16

    def __post_init__(self) -> None:
        if self.kind not in LINE_FEEDS:
            raise ValueError(
                f"Unknown kind of unit {self.kind!r}; choose from {sorted(LINE_FEEDS)}"
            )


class TextBatch(NamedTuple):
    """Consecutive texts starting at byte offset `origin` of their block, with their words and word hashes."""

    origin: int
    doc_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    words: TokenizedWords
    hashes: np.ndarray


def remove_duplicate_units(
    documents: DataFrame,
    config: UnitConfig = UnitConfig(),
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Keep the earliest occurrence of every unit and remove its duplicates.

    Units are compared word by word after NFKC normalisation and case folding, ignoring whitespace. Lines and paragraphs
    are ranked by `doc_id` and then offset, and are removed along with their trailing whitespace. Passages overlap, so
    they are ranked by `doc_id` only. Tied occurrences, such as those in duplicate rows, are all kept or all removed.

    Returns `doc_id`, `n_bytes`, `removed_spans` (end-exclusive byte ranges in the original text) and the remaining
    `text` for each row. Null texts are treated as empty. `block_bytes` and `fan_out` affect performance only.
    """
    blocks, n_blocks = partition_into_blocks(documents, block_bytes)
    router = ShuffleRouter.between(n_blocks, fan_out)
    seeds = blocks.applyInArrow(
        lambda key, rows: _emit_seeds(read_block(key, rows), config, router),
        MESSAGE_SCHEMA,
    )
    shared_seeds = router.deliver(seeds).applyInArrow(
        lambda key, messages: router.send(
            _find_shared_seeds(unpack(messages)), key[0].as_py()
        ),
        MESSAGE_SCHEMA,
    )
    digests = blocks.cogroup(router.deliver(shared_seeds)).applyInArrow(
        lambda key, rows, messages: _emit_digests(
            read_block(key, rows), messages, config, router
        ),
        MESSAGE_SCHEMA,
    )
    spans = router.deliver(digests).applyInArrow(
        lambda key, messages: emit_spans(
            _find_duplicate_spans(unpack(messages)), key[0].as_py(), router
        ),
        MESSAGE_SCHEMA,
    )
    return (
        remove_spans(blocks, router.deliver(spans))
        .withColumn("text", F.col("kept").cast("string"))
        .drop("kept")
    )


def _normalise(word: bytes) -> bytes:
    if word.isascii():
        return word.lower()
    text = unicodedata.normalize("NFKC", word.decode(errors="surrogateescape"))
    return text.casefold().encode(errors="surrogateescape")


def _iter_text_batches(block: TextBlock) -> Iterator[TextBatch]:
    for row_slice in slice_by_weight(np.diff(block.offsets), SLICE_BYTES):
        bounds = block.offsets[row_slice.start : row_slice.stop + 1]
        data = block.data[bounds[0] : bounds[-1]]
        offsets = bounds - bounds[0]
        words = split_words(data, offsets)
        yield TextBatch(
            bounds[0],
            block.doc_ids[row_slice],
            data,
            offsets,
            words,
            hash_words(words, _normalise),
        )


def _compute_seed_runs(
    batch: TextBatch, config: UnitConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows by seed. Return each run's seed, first word index and window count."""
    if config.passage_words is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    offsets = batch.words.offsets
    stride = min(config.passage_stride, config.passage_words)
    ngram_hashes, ngram_offsets = hash_ngrams(
        batch.hashes, offsets, config.passage_words - stride + 1
    )
    counts = np.maximum(0, np.diff(offsets) - config.passage_words + 1)
    seeds = sliding_min(ngram_hashes, stride)[expand_ranges(ngram_offsets[:-1], counts)]
    first_words = expand_ranges(offsets[:-1], counts)
    run_starts = find_run_starts(seeds, np.repeat(np.arange(len(counts)), counts))
    return (
        seeds[run_starts],
        first_words[run_starts],
        np.diff(run_starts, append=len(seeds)),
    )


def _emit_seeds(
    block: TextBlock, config: UnitConfig, router: ShuffleRouter
) -> pa.Table:
    """Emit each distinct seed to its partition, flagging those that occur in multiple documents of the block."""
    parts = []
    for batch in _iter_text_batches(block):
        seeds, first_words, _ = _compute_seed_runs(batch, config)
        parts.append(
            (
                seeds,
                batch.doc_ids[
                    np.searchsorted(batch.words.offsets, first_words, "right") - 1
                ],
            )
        )
    seeds, doc_ids = map(np.concatenate, zip(*parts))
    order = np.argsort(seeds)
    seeds, doc_ids = seeds[order], doc_ids[order]
    run_starts = find_run_starts(seeds)
    records = {
        "target": (seeds[run_starts] % np.uint64(router.n_targets)).astype(np.int64),
        "seed": seeds[run_starts],
        "sender": np.full(len(run_starts), block.number),
        "is_shared": np.minimum.reduceat(doc_ids, run_starts)
        != np.maximum.reduceat(doc_ids, run_starts),
    }
    return router.send(pa.table(records), block.number)


def _find_shared_seeds(records: pa.Table) -> pa.Table:
    """Return the seeds that occur in multiple documents, addressed to each block that contains them.

    Relies on each `doc_id` belonging to exactly one block.
    """
    records = records.sort_by("seed")
    seeds, is_shared = columns(records, "seed", "is_shared")
    n_senders = np.diff(find_run_starts(seeds), append=len(seeds))
    shared_seeds = records.filter(is_shared | np.repeat(n_senders > 1, n_senders))
    return pa.table({"target": shared_seeds["sender"], "seed": shared_seeds["seed"]})


def _emit_digests(
    block: TextBlock, messages: pa.Table, config: UnitConfig, router: ShuffleRouter
) -> pa.Table:
    """Emit each unit to its digest's partition. Duplicates found within the block are routed back to it instead."""
    shared_seeds = (
        np.sort(unpack(messages)["seed"].to_numpy())
        if len(messages)
        else np.zeros(0, np.uint64)
    )
    records = pa.concat_tables(
        _build_digest_records(batch, block.number, shared_seeds, config)
        for batch in _iter_text_batches(block)
    )
    records = records.combine_chunks()
    is_duplicate = _flag_duplicates(records)
    partition_ids = (records["high"].to_numpy() % np.uint64(router.n_targets)).astype(
        np.int64
    )
    records = records.append_column("is_repeat", pa.array(is_duplicate))
    records = records.append_column(
        "target", pa.array(np.where(is_duplicate, block.number, partition_ids))
    )
    return router.send(records, block.number)


def _build_digest_records(
    batch: TextBatch, sender: int, shared_seeds: np.ndarray, config: UnitConfig
) -> pa.Table:
    batch_offset, doc_ids, data, offsets, words, hashes = batch
    line_first_words, line_word_counts = _find_line_units(data, words, config)
    passage_first_words = _find_candidate_passages(batch, shared_seeds, config)
    first_words = np.concatenate([line_first_words, passage_first_words])
    word_counts = np.concatenate(
        [line_word_counts, np.full(len(passage_first_words), config.passage_words or 0)]
    )
    is_line = np.arange(len(first_words)) < len(line_first_words)

    row_indices = np.searchsorted(words.offsets, first_words, "right") - 1
    starts = words.starts[first_words]
    next_starts = np.minimum(
        np.append(words.starts, len(data))[first_words + word_counts],
        offsets[row_indices + 1],
    )
    high, low = _compute_digests(hashes, first_words, word_counts)
    return pa.table(
        {
            "high": high,
            "low": low,
            "doc_id": doc_ids[row_indices],
            "rank": np.where(is_line, starts - offsets[row_indices], 0),
            "sender": np.full(len(first_words), sender),
            "start": batch_offset + starts,
            "size": np.where(
                is_line, next_starts, words.ends[first_words + word_counts - 1]
            )
            - starts,
            "is_line": is_line,
        }
    )


def _compute_digests(
    hashes: np.ndarray, first_words: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return the high and low halves of each unit's 128-bit digest, given its first word index and word count."""
    digests = np.empty((len(MIX_MULTIPLIERS), len(first_words)), np.uint64)
    for chunk in slice_by_weight(word_counts, DIGEST_CHUNK_WORDS):
        positions = expand_ranges(np.zeros_like(first_words[chunk]), word_counts[chunk])
        word_hashes, positions = (
            hashes[np.repeat(first_words[chunk], word_counts[chunk]) + positions],
            positions.astype(np.uint64) + 1,
        )
        starts = lengths_to_offsets(word_counts[chunk])[:-1]
        digests[:, chunk] = [
            np.add.reduceat(mix64(word_hashes + positions * multiplier), starts)
            for multiplier in MIX_MULTIPLIERS
        ]
    return digests


def _find_line_units(
    data: np.ndarray, words: TokenizedWords, config: UnitConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and word count of each line or paragraph of at least `config.min_bytes`."""
    n_words = len(words.starts)
    newlines_before = np.bincount(
        np.searchsorted(words.starts, np.flatnonzero(data == 0x0A)),
        minlength=n_words + 1,
    )
    is_unit_start = newlines_before >= LINE_FEEDS[config.kind]
    is_unit_start[words.offsets] = True
    bounds = np.flatnonzero(is_unit_start)
    meets_min_bytes = (
        np.diff(lengths_to_offsets(words.ends - words.starts + 1)[bounds]) - 1
        >= config.min_bytes
    )
    return bounds[:-1][meets_min_bytes], np.diff(bounds)[meets_min_bytes]


def _find_candidate_passages(
    batch: TextBatch, shared_seeds: np.ndarray, config: UnitConfig
) -> np.ndarray:
    """Return the first word index of each window whose seed is in `shared_seeds`, which must be sorted."""
    seeds, first_words, counts = _compute_seed_runs(batch, config)
    is_shared = np.searchsorted(shared_seeds, seeds, "right") > np.searchsorted(
        shared_seeds, seeds
    )
    return expand_ranges(first_words[is_shared], counts[is_shared])


def _flag_duplicates(records: pa.Table) -> np.ndarray:
    """Return a mask of the records that rank after another record with the same unit kind and digest."""
    sort_keys = columns(records, "rank", "doc_id", "is_line", "low", "high")
    order = np.lexsort(sort_keys)
    ranks, doc_ids, *group_keys = (sort_key[order] for sort_key in sort_keys)
    group_starts = find_run_starts(*group_keys)
    first_indices = repeat_run_values(group_starts, group_starts, len(order))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = (doc_ids != doc_ids[first_indices]) | (
        ranks != ranks[first_indices]
    )
    return is_duplicate


def _find_duplicate_spans(records: pa.Table) -> pa.Table:
    duplicates = records.filter(
        _flag_duplicates(records) | records["is_repeat"].to_numpy()
    )
    return pa.table(
        {
            "target": duplicates["sender"],
            "start": duplicates["start"],
            "size": duplicates["size"],
        }
    )
