"""Exact substring deduplication across documents, using sharded suffix arrays.

A window is the substring of `length` bytes at a given position. Its anchor (minimizer) is the minimum hash over its
substrings of about half that length. Identical windows have identical anchors, so sharding by anchor never misses a
match. Adjacent windows usually share an anchor and are shuffled together as one segment.

1. Each block emits its anchor counts and receives the anchors that occur in more than one document.
2. Only segments with a shared anchor are shuffled to the shards. To limit skew, windows of a hot anchor are routed
   individually by a hash of the full window. A block sends the bytes of identical segments only for the earliest
   document that contains them.
3. Each shard builds a suffix array and finds runs with a common prefix of `length` bytes. Hashes are used only for
   routing; matches are determined by comparing bytes.
4. Windows that are not from the earliest document in their run are sent back to their blocks and removed.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flatgauge.llm.arrays import (
    GOLDEN_RATIO_64,
    slice_by_weight,
    to_binary_array,
    byte_view,
    columns,
    to_contiguous_array,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    find_run_starts,
    sliding_min,
    repeat_run_values,
)
from flatgauge.llm.parcels import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    ShuffleRouter,
    empty_message_table,
    unpack,
)
from flatgauge.llm.suffix_sorting import (
    WORD_BYTES,
    compute_lcp_array,
    sort_suffixes,
    word_offsets,
    word_view,
)
from flatgauge.llm.text_blocks import (
    BLOCK_BYTES,
    TextBlock,
    remove_spans,
    partition_into_blocks,
    merge_spans,
    read_block,
    emit_spans,
)

HOT_KEY_DOC_THRESHOLD = 20_000
# Chunk size for per-byte operations, chosen to fit in the CPU cache.
CHUNK_BYTES = 2**15
# Target number of segment bytes per suffix array within a shard.
SUFFIX_ARRAY_BYTES = 2**21


class Segments(NamedTuple):
    """Runs of consecutive windows within a document. Each key packs the shard (high 32 bits) and a tag (low 32)."""

    starts: np.ndarray
    n_windows: np.ndarray
    keys: np.ndarray
    doc_ids: np.ndarray


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    hot_documents: int = HOT_KEY_DOC_THRESHOLD,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that also occurs in a document with a smaller id.

    Texts are processed as UTF-8 bytes, and duplicates are detected on the original input, before any removal. Returns
    `doc_id`, `n_bytes`, `removed_spans` (maximal byte ranges, end-exclusive) and `kept` for each row. `kept` is binary
    because a span boundary may fall inside a multi-byte character. Null texts are treated as empty, and texts shorter
    than `length` are unchanged. Substrings repeated only within a document, or across rows with the same id, are kept.

    The remaining arguments affect performance only: `block_bytes` sets the task size, `hot_documents` the document
    count at which an anchor is split as a hot key, and `fan_out` the maximum number of messages per task.
    """
    if length < WORD_BYTES:
        raise ValueError(f"length must be at least {WORD_BYTES}")
    blocks, n_blocks = partition_into_blocks(documents, block_bytes)
    router = ShuffleRouter.between(n_blocks, fan_out)

    anchor_counts = blocks.applyInArrow(
        lambda key, rows: _emit_anchor_counts(read_block(key, rows), length, router),
        MESSAGE_SCHEMA,
    )
    shared_anchors = router.deliver(anchor_counts).applyInArrow(
        lambda key, messages: _emit_shared_anchors(
            key[0].as_py(), unpack(messages), hot_documents, router
        ),
        MESSAGE_SCHEMA,
    )
    segments = blocks.cogroup(router.deliver(shared_anchors)).applyInArrow(
        lambda key, rows, messages: _emit_segments(
            read_block(key, rows), messages, length, router
        ),
        MESSAGE_SCHEMA,
    )
    spans = router.deliver(segments).applyInArrow(
        lambda key, messages: emit_spans(
            _find_duplicate_spans(unpack(messages), length), key[0].as_py(), router
        ),
        MESSAGE_SCHEMA,
    )
    return remove_spans(blocks, router.deliver(spans))


def _compute_shard_keys(hashes: np.ndarray, router: ShuffleRouter) -> np.ndarray:
    return (mix64(hashes) % np.uint64(router.n_targets << 32)).astype(np.int64)


def _build_anchor_segments(
    block: TextBlock, length: int, router: ShuffleRouter
) -> Segments:
    """Group all windows of a block into segments of consecutive windows that share an anchor."""
    anchor_bytes = max(WORD_BYTES, length // 2 // WORD_BYTES * WORD_BYTES)
    n_windows = max(0, len(block.data) - length + 1)
    is_start = np.zeros(len(block.data) + 1, bool)
    is_start[block.offsets] = is_start[np.maximum(0, block.offsets - length + 1)] = True

    words = word_view(block.data, "<u8")
    anchors = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, n_windows, CHUNK_BYTES):
        word_hashes = mix64(
            words[chunk_start : chunk_start + CHUNK_BYTES + length - WORD_BYTES].copy()
        )
        hashes = np.zeros(len(word_hashes) - anchor_bytes + WORD_BYTES, np.uint64)
        for offset in word_offsets(anchor_bytes):
            hashes *= GOLDEN_RATIO_64
            hashes += word_hashes[offset : offset + len(hashes)]
        minimizers = sliding_min(hashes, length - anchor_bytes + 1)
        is_start[chunk_start + find_run_starts(minimizers)] = True
        anchors.append(
            minimizers[is_start[chunk_start : chunk_start + len(minimizers)]]
        )

    starts = np.flatnonzero(is_start[:n_windows])
    row_indices = np.searchsorted(block.offsets, starts, "right") - 1
    keys = _compute_shard_keys(np.concatenate(anchors), router)
    segments = Segments(
        starts, np.diff(starts, append=n_windows), keys, block.doc_ids[row_indices]
    )
    return _select_segments(segments, starts + length <= block.offsets[row_indices + 1])


def _select_segments(segments: Segments, indexer: np.ndarray) -> Segments:
    return Segments(*(field[indexer] for field in segments))


def _split(segments: Segments, max_windows: int) -> Segments:
    n_parts = -(-segments.n_windows // max_windows)
    part_offsets = expand_ranges(np.zeros_like(n_parts), n_parts) * max_windows
    parts = _select_segments(segments, np.repeat(np.arange(len(n_parts)), n_parts))
    return parts._replace(
        starts=parts.starts + part_offsets,
        n_windows=np.minimum(parts.n_windows - part_offsets, max_windows),
    )


def _emit_anchor_counts(
    block: TextBlock, length: int, router: ShuffleRouter
) -> pa.Table:
    """Emit one record per distinct anchor in the block, with its document count."""
    segments = _build_anchor_segments(block, length, router)
    order = np.argsort(segments.keys, kind="stable")
    keys = segments.keys[order]
    keys, counts = np.unique(
        keys[find_run_starts(keys, segments.doc_ids[order])], return_counts=True
    )
    senders = np.full(len(keys), block.number)
    records = {
        "target": keys >> 32,
        "tag": keys.astype(np.uint32),
        "n_documents": counts,
        "sender": senders,
    }
    return router.send(pa.table(records), block.number)


def _emit_shared_anchors(
    shard: int, anchor_counts: pa.Table, hot_documents: int, router: ShuffleRouter
) -> pa.Table:
    """Send each block its shared anchors. A tag collision only causes extra segments to be shuffled."""
    tags, counts, senders = columns(anchor_counts, "tag", "n_documents", "sender")
    anchor_indices = np.unique_inverse(tags).inverse_indices
    totals = np.bincount(anchor_indices, counts)[anchor_indices]
    records = {
        "target": senders,
        "key": shard << 32 | tags.astype(np.int64),
        "is_hot": totals >= hot_documents,
    }
    return router.send(pa.table(records).filter(totals > 1), shard)


def _emit_segments(
    block: TextBlock, messages: pa.Table, length: int, router: ShuffleRouter
) -> pa.Table:
    if not len(messages):
        return empty_message_table()
    shared_keys, is_hot = columns(unpack(messages), "key", "is_hot")
    segments = _build_anchor_segments(block, length, router)
    segments = _split(
        _select_segments(segments, np.isin(segments.keys, shared_keys)), length
    )
    records = _build_segment_records(block, segments, length)

    needs_rehash = (
        np.isin(segments.keys, shared_keys[is_hot])
        & records["segment"].is_valid().to_numpy()
    )
    windows = _split(_select_segments(segments, needs_rehash), 1)
    words = word_view(block.data, "<u8")
    hashes = np.zeros(len(windows.starts), np.uint64)
    for offset in word_offsets(length):
        hashes = mix64(hashes + words[windows.starts + offset])
    rehashed_records = _build_segment_records(
        block, windows._replace(keys=_compute_shard_keys(hashes, router)), length
    )
    return router.send(
        pa.concat_tables([records.filter(~needs_rehash), rehashed_records]),
        block.number,
    )


def _build_segment_records(
    block: TextBlock, segments: Segments, length: int
) -> pa.Table:
    """Build a shuffle record with the bytes of each segment.

    A segment that also occurs in an earlier document of the block is routed back to the block without its bytes.
    """
    sizes = segments.n_windows + length - 1
    parts = [
        block.data[expand_ranges(segments.starts[chunk], sizes[chunk])]
        for chunk in slice_by_weight(sizes, CHUNK_BYTES)
    ]
    strings = to_binary_array(
        np.concatenate([block.data[:0], *parts]), lengths_to_offsets(sizes)
    )
    distinct, codes, min_doc_ids = _deduplicate_segments(strings, segments.doc_ids)
    is_duplicate = segments.doc_ids > min_doc_ids[codes]
    return pa.table(
        {
            "target": np.where(is_duplicate, block.number, segments.keys >> 32),
            "lane": segments.keys.astype(np.uint8),
            "sender": np.full(len(sizes), block.number),
            "doc_id": segments.doc_ids,
            "start": segments.starts,
            "size": sizes,
            "segment": distinct.take(pa.array(codes, mask=is_duplicate)),
        }
    )


def _deduplicate_segments(
    strings: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct strings, the dictionary code of each input, and the minimum `doc_id` per distinct string."""
    encoded = pc.dictionary_encode(strings)
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return encoded.dictionary, codes, min_doc_ids


def _to_full_spans(records: pa.Table) -> pa.Table:
    senders, starts, sizes = columns(records, "sender", "start", "size")
    return pa.table({"target": senders, "start": starts, "size": sizes})


def _find_duplicate_spans(records: pa.Table, length: int) -> pa.Table:
    """Find the spans to remove across all segments of a shard. Identical windows always have the same `lane`."""
    spans = [_to_full_spans(records.filter(records["segment"].is_null()))]
    records = records.drop_null()
    n_buckets = min(256, math.ceil(records["segment"].nbytes / SUFFIX_ARRAY_BYTES))
    bucket_ids = records["lane"].to_numpy().astype(np.int64) * n_buckets >> 8
    for bucket_id in np.unique(bucket_ids):
        spans += _find_duplicates_by_suffix_array(
            records.filter(bucket_ids == bucket_id), length
        )
    return pa.concat_tables(spans)


def _find_duplicates_by_suffix_array(records: pa.Table, length: int) -> list[pa.Table]:
    doc_ids, senders, segment_starts = columns(records, "doc_id", "sender", "start")
    distinct, codes, min_doc_ids = _deduplicate_segments(
        to_contiguous_array(records["segment"]), doc_ids
    )
    data, offsets = byte_view(distinct)
    sizes = np.diff(offsets)

    suffixes = sort_suffixes(
        data, expand_ranges(offsets[:-1], sizes - length + 1), length
    )
    run_starts = np.flatnonzero(compute_lcp_array(data, suffixes, length) < length)
    suffix_doc_ids = np.repeat(min_doc_ids, sizes)[suffixes]
    duplicate_starts = suffixes[
        suffix_doc_ids
        > repeat_run_values(
            np.minimum.reduceat(suffix_doc_ids, run_starts),
            run_starts,
            len(suffix_doc_ids),
        )
    ]
    starts, ends, span_offsets = merge_spans(
        duplicate_starts, duplicate_starts + length, offsets
    )

    # Remove only the matched spans from a segment's earliest document, and the whole segment from later documents.
    is_duplicate = doc_ids > min_doc_ids[codes]
    n_spans = np.where(is_duplicate, 0, np.diff(span_offsets)[codes])
    span_indices = expand_ranges(span_offsets[codes], n_spans)
    shifts = np.repeat(segment_starts - offsets[codes], n_spans)
    partial_spans = {
        "target": np.repeat(senders, n_spans),
        "start": starts[span_indices] + shifts,
        "size": (ends - starts)[span_indices],
    }
    return [pa.table(partial_spans), _to_full_spans(records.filter(is_duplicate))]
