"""Hash partitioning of documents into numbered blocks, and removal of byte spans from those blocks.

An operator makes several passes over the blocks: first to analyse their content, and finally to remove spans. Every
pass reuses the same shuffle output, so the texts are shuffled only once and records only need to reference a block and
an offset. Each text is compressed before that shuffle because Spark's default codec compresses prose poorly.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from flatgauge.llm.arrays import (
    to_binary_array,
    columns,
    to_list_array,
    lengths_to_offsets,
)
from flatgauge.llm.corpus import compute_corpus_size, select_texts
from flatgauge.llm.parcels import ShuffleRouter, unpack

BLOCK_BYTES = 8 * 2**20
# Small corpora are split into blocks smaller than `block_bytes` to use all cores, down to this minimum size.
MIN_BLOCK_BYTES = 2**18
TEXT_CODEC = "zstd"

CLEANED_TEXT_SCHEMA = "doc_id long, n_bytes long, removed_spans array<struct<start: long, end: long>>, kept binary"


class TextBlock(NamedTuple):
    """The concatenated texts of a block, in an order that is deterministic across passes."""

    number: int
    doc_ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def partition_into_blocks(
    documents: DataFrame, block_bytes: int
) -> tuple[GroupedData, int]:
    """Hash-partition texts by `doc_id` into blocks of about `block_bytes`. Return the blocks and their count."""
    texts = select_texts(documents)
    n_bytes = compute_corpus_size(texts).n_bytes
    min_parallel_blocks = min(
        2 * documents.sparkSession.sparkContext.defaultParallelism,
        n_bytes // MIN_BLOCK_BYTES,
    )
    n_blocks = max(1, math.ceil(n_bytes / block_bytes), min_parallel_blocks)
    block_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).alias("block")
    compressed = F.arrow_udf(_compress, "binary")(F.col("text").cast("binary")).alias(
        "packed"
    )
    return (
        texts.select(
            block_id, "doc_id", F.octet_length("text").alias("n_bytes"), compressed
        ).groupBy("block"),
        n_blocks,
    )


def _compress(texts: pa.Array) -> pa.Array:
    codec = pa.Codec(TEXT_CODEC)
    return pa.array(
        (codec.compress(text.as_buffer(), asbytes=True) for text in texts), pa.binary()
    )


def read_block(key: tuple, rows: pa.Table) -> TextBlock:
    """Sort and decompress one group from `partition_into_blocks` into a `TextBlock`."""
    rows = rows.sort_by([("doc_id", "ascending"), ("packed", "ascending")])
    doc_ids, sizes, compressed = columns(rows, "doc_id", "n_bytes", "packed")
    data = b"".join(map(pa.Codec(TEXT_CODEC).decompress, compressed, sizes.tolist()))
    return TextBlock(
        key[0].as_py(),
        doc_ids,
        np.frombuffer(data, np.uint8),
        lengths_to_offsets(sizes),
    )


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text. Return starts, ends and each text's offset into them."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.isin(starts, offsets)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
        is_new_span[1:] & (starts[1:] == max_ends[:-1])
    )
    is_new_span[:1] = True
    starts = starts[is_new_span]
    ends = max_ends[np.roll(is_new_span, -1)]
    return starts, ends, np.searchsorted(starts, offsets)


def emit_spans(spans: pa.Table, sender: int, router: ShuffleRouter) -> pa.Table:
    """Emit byte spans (`start`, `size`) as messages to their `target` blocks, sorted for better compression."""
    return router.send(
        spans.sort_by([("target", "ascending"), ("start", "ascending")]), sender
    )


def remove_spans(blocks: GroupedData, spans: GroupedData) -> DataFrame:
    """Remove the spans routed to each block. Return one `CLEANED_TEXT_SCHEMA` row per text."""
    return blocks.cogroup(spans).applyInArrow(_remove_block_spans, CLEANED_TEXT_SCHEMA)


def _remove_block_spans(key: tuple, rows: pa.Table, parcels: pa.Table) -> pa.Table:
    block = read_block(key, rows)
    starts, sizes = (
        columns(unpack(parcels), "start", "size")
        if len(parcels)
        else np.zeros((2, 0), np.int64)
    )
    starts, ends, span_offsets = merge_spans(starts, starts + sizes, block.offsets)
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    cleaned_texts = to_binary_array(
        block.data[keep_mask],
        block.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    text_starts = np.repeat(block.offsets[:-1], np.diff(span_offsets))
    removed_spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.offsets),
            "removed_spans": to_list_array(removed_spans, span_offsets),
            "kept": cleaned_texts.cast(pa.binary()),
        }
    )
