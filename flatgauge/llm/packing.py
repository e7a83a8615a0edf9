"""Pack documents into training sequences with bounded-space online best-fit bin packing (Csirik and Johnson, 2001).

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards of bounded size, and each
shard is packed independently, which wastes about half a sequence per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatgauge.llm.arrays import (
    to_binary_array,
    byte_view,
    expand_ranges,
    to_list_array,
    lengths_to_offsets,
)
from flatgauge.llm.corpus import compute_corpus_size, select_texts
from flatgauge.llm.tokens import SharedTokenizer, compute_checksums, select_utf8_texts

MAX_OPEN_BINS = 4096
PIECES_PER_SHARD = 8192
# Approximate maximum pieces per task, regardless of the session's shuffle partition count. Tasks receive whole shards.
TASK_PIECES = 4 * PIECES_PER_SHARD

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    sequence_length: int = 1024,
    keep_ids: bool = True,
    open_bins: int = MAX_OPEN_BINS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Tokenize each full text, append `eos_token_id`, and pack it into sequences of at most `sequence_length` tokens.

    Longer documents are split into full-length pieces, except that the first piece may be shorter. Returns one row per
    piece with `doc_id`, `piece` (0-based), `start` (within the document), `length`, `ids_crc32`, `ids` (if `keep_ids`),
    `sequence_id` and `offset` (within the sequence, with no gaps). If `keep_ids` is false, no tokens are shuffled.

    A null or empty text yields only the EOS token. Rows are not deduplicated, so a duplicate row is packed once per
    occurrence. The result depends only on the rows and the arguments, not on partitioning or cluster size.
    """
    if min(sequence_length, open_bins, shard_pieces) < 1:
        raise ValueError("sequence_length, open_bins and shard_pieces must be positive")
    tokenizer = SharedTokenizer.load(
        documents.sparkSession, tokenizer_path, eos_token_id
    )
    # Spark copies arrays element by element, so shuffle the token ids as one binary value per piece.
    shuffle_schema, output_schema = (
        f"{PIECE_SCHEMA}, ids {ids_type}" if keep_ids else PIECE_SCHEMA
        for ids_type in ("binary", "array<int>")
    )
    pieces = select_utf8_texts(documents).mapInArrow(
        lambda batches: _split_into_pieces(
            tokenizer.encode(batches), sequence_length, keep_ids
        ),
        shuffle_schema,
    )
    # Each token covers at least one byte, so the byte count bounds the number of pieces without tokenizing twice.
    corpus_size = compute_corpus_size(select_texts(documents))
    n_shards = max(
        1,
        math.ceil(
            (corpus_size.n_documents + corpus_size.n_bytes / sequence_length)
            / shard_pieces
        ),
    )
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        n_shards,
        parallelism * math.ceil(n_shards * shard_pieces / TASK_PIECES / parallelism),
    )
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards)).cast("int")
    shards = (
        pieces.withColumn("shard", shard)
        .repartitionById(n_tasks, "shard")
        .groupBy("shard")
    )
    return shards.applyInArrow(
        lambda table: _pack_shard(table, n_shards, sequence_length, open_bins),
        f"{output_schema}, sequence_id long, offset long",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces packed with `keep_ids` into one row per sequence, with `ids` and per-piece `doc_ids` and `offsets`."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class OpenBins:
    """Tracks up to `limit` open bins of equal capacity. Bit f of `bitset` is set if an open bin has f free slots."""

    def __init__(self, capacity: int, limit: int) -> None:
        self.capacity, self.limit = capacity, limit
        self.bitset = self.n_open = self.n_opened = 0
        self.by_free_space: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the fullest bin that fits it, or in a new bin. Return the bin id and the item's offset."""
        free_space = self._least_free_space(length)
        if free_space is not None:
            bin_id = self._take(free_space)
        else:
            if self.n_open == self.limit and length < self.capacity:
                self._take(self._least_free_space(0))
            bin_id, free_space = self.n_opened, self.capacity
            self.n_opened += 1
        if free_space > length:
            self.by_free_space.setdefault(free_space - length, []).append(bin_id)
            self.bitset |= 1 << (free_space - length)
            self.n_open += 1
        return bin_id, self.capacity - free_space

    def _least_free_space(self, min_space: int) -> int | None:
        fit_mask = self.bitset >> min_space
        return min_space + (fit_mask & -fit_mask).bit_length() - 1 if fit_mask else None

    def _take(self, free_space: int) -> int:
        bins = self.by_free_space[free_space]
        if len(bins) == 1:
            self.bitset ^= 1 << free_space
        self.n_open -= 1
        return bins.pop()


def _split_into_pieces(
    encoded_batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    sequence_length: int,
    keep_ids: bool,
) -> Iterator[pa.RecordBatch]:
    for doc_ids, ids, doc_offsets in encoded_batches:
        n_full, remainder = np.divmod(np.diff(doc_offsets) - 1, sequence_length)
        doc_indices = np.repeat(np.arange(len(n_full)), n_full + 1)
        piece_indices = expand_ranges(np.zeros_like(n_full), n_full + 1)
        lengths = np.where(
            piece_indices == 0, remainder[doc_indices] + 1, sequence_length
        )
        piece_offsets = lengths_to_offsets(lengths)
        pieces = {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_offsets[:-1] - doc_offsets[doc_indices],
            "length": lengths,
            "ids_crc32": compute_checksums(ids, piece_offsets),
        }
        yield pa.record_batch(
            {**pieces, "ids": _serialize_token_ids(ids, piece_offsets)}
            if keep_ids
            else pieces
        )


def _serialize_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize each piece's token ids as uint16 if all ids in the batch fit, otherwise as int32."""
    compact_ids = ids.astype("<u2" if 0 <= ids.min() and ids.max() < 2**16 else "<i4")
    return to_binary_array(
        compact_ids.view(np.uint8), offsets * compact_ids.itemsize
    ).cast(pa.binary())


def _deserialize_token_ids(
    serialized: pa.ChunkedArray, lengths: np.ndarray
) -> pa.ListArray:
    """Decode the output of `_serialize_token_ids`, inferring the integer width of each piece."""
    data, offsets = byte_view(serialized)
    layouts = zip(
        (np.diff(offsets) // lengths).tolist(), lengths.tolist(), offsets.tolist()
    )
    ids = [
        np.frombuffer(data, "<u2" if width == 2 else "<i4", length, start)
        for width, length, start in layouts
    ]
    return to_list_array(
        np.concatenate(ids, dtype=np.int32), lengths_to_offsets(lengths)
    )


def _pack_shard(
    pieces: pa.Table, n_shards: int, capacity: int, open_bins: int
) -> pa.Table:
    """Pack one shard in windows of `open_bins` pieces, each sorted by descending length.

    This lets long pieces open bins and short pieces fill them before the open-bin limit closes any of them.
    """
    pieces = pieces.sort_by(
        [
            (name, "ascending")
            for name in ("piece", "doc_id", "length", "ids_crc32", "start")
        ]
    )
    lengths = pieces["length"].to_numpy()
    order = np.lexsort((-lengths, np.arange(len(lengths)) // open_bins))
    bins = OpenBins(capacity, open_bins)
    placements = np.empty((len(order), 2), np.int64)
    placements[order] = [bins.place(length) for length in lengths[order].tolist()]
    sequence_ids = pa.array(placements[:, 0] * n_shards + pieces["shard"].to_numpy())
    if "ids" in pieces.column_names:
        pieces = pieces.drop_columns("ids").append_column(
            "ids", _deserialize_token_ids(pieces["ids"], lengths)
        )
    packed = pieces.drop_columns("shard").append_column("sequence_id", sequence_ids)
    return packed.append_column("offset", pa.array(placements[:, 1]))
