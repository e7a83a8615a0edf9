"""Near-duplicate document detection using circulant MinHash (Li and Li, 2022), LSH banding and exact verification.

Documents with identical shingle sets are deduplicated to one representative. Representatives whose signatures match in
a band share a bucket. Buckets are processed in two passes to avoid materializing all pairs:

1. Each member is verified against the bucket's pivot, the member with the most bucket collisions. This connects a
   duplicate cluster of any size with about one comparison per member.
2. Members outside the pivot's connected component are compared with the whole bucket, tile by tile, using a small
   bitmap that gives a lower bound on the symmetric difference. Only pairs that pass this prefilter are verified.

Every pair in a bucket is therefore already connected, provably dissimilar, or verified on its full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatgauge.llm.arrays import (
    slice_by_weight,
    byte_view,
    columns,
    expand_ranges,
    to_list_array,
    mix64,
    lengths_to_offsets,
    split_text_batches,
)
from flatgauge.llm.components import connected_components
from flatgauge.llm.corpus import broadcast_if_small, drop_null_ids, select_texts
from flatgauge.llm.skew import salted_join, group_into_tiles, with_group_aggregates
from flatgauge.llm.words import SLICE_BYTES, hash_ngrams, hash_words, split_words
from flatgauge.sources.scratch import materialize

# Size of the shingle hash space that both permutations act on. Even a book-length text occupies so little of it that
# unrelated texts do not collide in buckets by chance.
UNIVERSE_SIZE = 2**32
# The two multipliers of the 32-bit finaliser of MurmurHash3.
PERMUTATION_FACTORS = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))
TILE_ROWS = 512
# Chunk sizes for signature updates (in shingles) and bitmap comparisons (in 64-bit words).
CHUNK_SHINGLES = 512
CHUNK_WORDS = 2**19

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_hash binary, buckets array<long>"
SHINGLE_SET_SCHEMA = "doc_id long, n_shingles long, shingles binary, bitmap binary"
PAIR_SCHEMA = "doc_id long, other_id long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH parameters for near-duplicate detection.

    Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.
    Each band has `band_rows` signature values. The band count is chosen so that a pair exactly at the threshold shares
    no bucket with probability at most `miss_rate`; the false negative rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 5
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_rows) >= 1
        ):
            raise ValueError(
                "threshold must be in (0, 1], miss_rate in (0, 1), shingle_words and band_rows positive"
            )

    @property
    def n_bands(self) -> int:
        if self.threshold == 1:
            return 1
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.band_rows))
        )

    def allows(self, n_different: np.ndarray, sum_of_sizes: np.ndarray) -> np.ndarray:
        """Check whether two sets with a symmetric difference of `n_different` shingles meet the Jaccard threshold.

        The comparison uses exact integer arithmetic.
        """
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return denominator * (sum_of_sizes - n_different) >= numerator * (
            sum_of_sizes + n_different
        )


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` for each row.

    Texts are tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by a 64-bit hash. A text
    shorter than the shingle size forms a single shingle. Null texts and texts without words never match. Rows that
    share an id count as one document, which can match on any of their texts.
    """
    texts = select_texts(documents)
    signatures = materialize(
        texts.mapInArrow(
            lambda batches: _compute_signatures(batches, config), SIGNATURE_SCHEMA
        )
    )
    members = _find_bucket_collisions(signatures)
    candidates = texts.join(
        broadcast_if_small(materialize(members.select("doc_id").distinct())),
        "doc_id",
        "left_semi",
    )
    shingle_sets = materialize(
        candidates.distinct().mapInArrow(
            lambda batches: _build_shingle_batches(batches, config), SHINGLE_SET_SCHEMA
        )
    )

    pivot_components = connected_components(
        _link_to_pivots(members, shingle_sets, config)
    ).toDF("doc_id", "star")
    remaining_edges = _verify_pairs(
        _find_remaining_candidates(members, pivot_components, shingle_sets, config),
        shingle_sets,
        config,
    )
    components = connected_components(pivot_components.union(remaining_edges))

    # Join components to the distinct shingle sets first, so that only the join back to all documents needs salting.
    set_components = _deduplicate_signatures(signatures).select(
        "set_hash", F.col("doc_id").alias("node")
    )
    set_components = set_components.join(components, "node", "left")
    groups = salted_join(
        signatures.drop("buckets"), set_components, "set_hash", "doc_id"
    )
    component_id = F.when(
        F.col("n_shingles") > 0, F.coalesce("component_id", "node")
    ).otherwise(F.col("doc_id"))
    is_kept = component_id == F.col("doc_id")
    return groups.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the smallest id in each group from `find_near_duplicate_groups`, preserving all columns."""
    duplicate_ids = materialize(
        find_near_duplicate_groups(documents, config)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    keyed_docs = drop_null_ids(documents).select(
        "doc_id", F.struct("*").alias("document")
    )
    return keyed_docs.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    ).select("document.*")


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(*byte_view(texts))
    shingles, offsets = hash_ngrams(hash_words(words), words.offsets, shingle_words)
    sorted_hashes = [np.sort(hashes) for hashes in np.split(shingles, offsets[1:-1])]
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sorted_hashes
    ]


def permute(positions: np.ndarray, shift: np.ndarray) -> np.ndarray:
    """Apply a circularly shifted pseudo-random permutation of the hash space. Every step is invertible."""
    values = positions + shift
    values *= PERMUTATION_FACTORS[0]
    values ^= values >> 16
    values *= PERMUTATION_FACTORS[1]
    return values


class CirculantMinHash:
    """A MinHash variant that derives the whole signature from two permutations.

    The first permutation randomizes the set's positions in the hash space. Signature value k is the minimum of the
    second permutation, circularly shifted by k, over those positions. Both permutations are computed on the fly, so
    tasks need no lookup tables.
    """

    def __init__(self, n_hashes: int, seed: int) -> None:
        self.first, self.second = np.random.default_rng(seed).integers(
            UNIVERSE_SIZE, size=2, dtype=np.uint32
        )
        self.shifts = self.second + np.arange(n_hashes, dtype=np.uint32)[:, None]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a set of shingle hashes."""
        positions = permute(shingles.astype(np.uint32), self.first)
        min_hashes = np.full(len(self.shifts), UNIVERSE_SIZE - 1, np.uint32)
        for start in range(0, len(positions), CHUNK_SHINGLES):
            np.minimum(
                min_hashes,
                permute(positions[start : start + CHUNK_SHINGLES], self.shifts).min(
                    axis=1
                ),
                out=min_hashes,
            )
        return min_hashes


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    n_bands = config.n_bands
    minhash = CirculantMinHash(n_bands * config.band_rows, config.seed)
    for batch in split_text_batches(batches, SLICE_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], config.shingle_words)
        signatures = np.array(
            [minhash.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        buckets = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
        for band_row in range(config.band_rows):
            buckets = mix64(buckets + signatures[:, band_row :: config.band_rows])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "set_hash": pa.array(
                    (
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ),
                    pa.binary(),
                ),
                "buckets": to_list_array(
                    buckets.view(np.int64).ravel(),
                    np.arange(len(shingle_sets) + 1) * n_bands,
                ),
            }
        )


def _deduplicate_signatures(signatures: DataFrame) -> DataFrame:
    return signatures.groupBy("set_hash").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
    )


def _find_bucket_collisions(signatures: DataFrame) -> DataFrame:
    """Return the members of buckets that contain at least two documents.

    `size` is the bucket size, and `reach` is the total size of all such buckets that the document belongs to.
    """
    members = _deduplicate_signatures(signatures.filter("n_shingles > 0")).select(
        "doc_id", F.explode("buckets").alias("bucket")
    )
    collisions = with_group_aggregates(
        members, ["bucket"], "doc_id", size=F.count("*")
    ).filter("size > 1")
    return materialize(
        collisions.withColumn("reach", F.sum("size").over(Window.partitionBy("doc_id")))
    )


def _build_shingle_batches(
    batches: Iterable[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, SLICE_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], config.shingle_words)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "shingles": pa.array(
                    (shingles.tobytes() for shingles in shingle_sets), pa.binary()
                ),
                "bitmap": pa.array(
                    map(_build_parity_bitmap, shingle_sets), pa.binary()
                ),
            }
        )


def _build_parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference.
    """
    n_bits = max(64, 1 << (2 * len(shingles)).bit_length())
    return np.packbits(
        np.bincount((shingles % n_bits).astype(np.int64), minlength=n_bits) & 1
    ).tobytes()


def _link_to_pivots(
    members: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the verified edges between bucket members and their pivots."""
    with_pivots = with_group_aggregates(
        members, ["bucket"], "doc_id", pivot=F.max(F.struct("reach", "doc_id"))
    )
    pairs = with_pivots.select("doc_id", F.col("pivot.doc_id").alias("other_id"))
    return _verify_pairs(
        materialize(pairs.filter("doc_id != other_id").distinct()), shingle_sets, config
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    other_sets = shingle_sets.select(
        F.col("doc_id").alias("other_id"), F.col("shingles").alias("other_shingles")
    )
    joined = salted_join(pairs, other_sets.hint("merge"), "other_id", "doc_id")
    joined = joined.join(
        shingle_sets.select("doc_id", "shingles").hint("merge"), "doc_id"
    )
    schema = pairs.schema
    return joined.mapInArrow(
        lambda batches: (
            _filter_similar_pairs(batch, config).select(schema.names)
            for batch in batches
        ),
        schema,
    )


def _filter_similar_pairs(
    pairs: pa.RecordBatch, config: SimilarityConfig
) -> pa.RecordBatch:
    total_sizes, intersection_sizes = np.zeros((2, len(pairs)), np.int64)
    for i, set_pair in enumerate(zip(pairs["shingles"], pairs["other_shingles"])):
        merged = np.concatenate(
            [np.frombuffer(shingles.as_buffer(), np.uint64) for shingles in set_pair]
        )
        merged.sort(kind="stable")
        total_sizes[i], intersection_sizes[i] = len(merged), np.count_nonzero(
            merged[1:] == merged[:-1]
        )
    return pairs.filter(
        config.allows(total_sizes - 2 * intersection_sizes, total_sizes)
    )


def _find_remaining_candidates(
    members: DataFrame,
    pivot_components: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the pairs that share a bucket, are not yet connected, and pass the bitmap prefilter.

    `star` is a member's component id after the pivot pass, or its own id if it has no edges. Buckets of size two are
    skipped because the pivot pass already checked their only pair.
    """
    with_components = (
        members.filter("size > 2")
        .join(pivot_components, "doc_id", "left")
        .withColumn("star", F.coalesce("star", "doc_id"))
    )
    unresolved = with_group_aggregates(
        with_components,
        ["bucket"],
        "doc_id",
        pivot_star=F.max(F.struct("reach", "doc_id", "star"))["star"],
        is_mixed=F.min("star") < F.max("star"),
    ).filter("is_mixed")
    outside_pivot_component = (F.col("star") != F.col("pivot_star")).alias(
        "is_outsider"
    )
    with_bitmaps = unresolved.select(
        "bucket", "doc_id", "star", outside_pivot_component
    ).join(shingle_sets.drop("shingles"), "doc_id")
    probe_flags = F.explode(F.array_distinct(F.array(F.lit(False), "is_outsider")))
    member = F.struct("doc_id", "star", "is_outsider", "n_shingles", "bitmap")
    tiles = group_into_tiles(
        materialize(with_bitmaps).withColumn("is_probe", probe_flags),
        "bucket",
        "doc_id",
        TILE_ROWS,
    ).agg(
        F.collect_list(F.when(F.col("is_probe"), member)).alias("probes"),
        F.collect_list(F.when(~F.col("is_probe"), member)).alias("others"),
    )
    pairs = tiles.select("probes", "others").mapInArrow(
        lambda batches: _prefilter_tiles(batches, config), PAIR_SCHEMA
    )
    return materialize(pairs.distinct())


def _prefilter_tiles(
    batches: Iterable[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_probes, n_others = (side.value_lengths().to_numpy() for side in batch.columns)
        members = pa.RecordBatch.from_struct_array(
            pa.concat_arrays([side.flatten() for side in batch.columns])
        )
        doc_ids, component_ids, outside_pivot_component, sizes = columns(
            members, "doc_id", "star", "is_outsider", "n_shingles"
        )
        data, offsets = byte_view(members["bitmap"])
        bitmaps = data.view(np.uint64)
        offsets = offsets // 8
        candidate_starts = np.repeat(
            n_probes.sum() + lengths_to_offsets(n_others)[:-1], n_probes
        )
        n_candidates = np.repeat(n_others, n_probes)
        for chunk in slice_by_weight(
            n_candidates * np.diff(offsets)[: len(n_candidates)], CHUNK_WORDS
        ):
            left_idx = np.repeat(
                np.arange(chunk.start, chunk.stop), n_candidates[chunk]
            )
            right_idx = expand_ranges(candidate_starts[chunk], n_candidates[chunk])
            # A pair with both members outside the pivot's component appears in both orders, so keep only one.
            is_candidate = (component_ids[left_idx] != component_ids[right_idx]) & (
                ~outside_pivot_component[right_idx]
                | (doc_ids[left_idx] > doc_ids[right_idx])
            )
            is_candidate &= config.allows(
                np.abs(sizes[left_idx] - sizes[right_idx]),
                sizes[left_idx] + sizes[right_idx],
            )
            left_idx = left_idx[is_candidate]
            right_idx = right_idx[is_candidate]
            passes_prefilter = config.allows(
                _compute_hamming_distances(bitmaps, offsets, left_idx, right_idx),
                sizes[left_idx] + sizes[right_idx],
            )
            id_pairs = np.unique(
                np.sort(
                    [
                        doc_ids[left_idx[passes_prefilter]],
                        doc_ids[right_idx[passes_prefilter]],
                    ],
                    axis=0,
                ),
                axis=1,
            )
            yield pa.record_batch({"doc_id": id_pairs[1], "other_id": id_pairs[0]})


def _compute_hamming_distances(
    bitmaps: np.ndarray,
    offsets: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
) -> np.ndarray:
    """Compute the Hamming distance of each bitmap pair, XOR-folding the wider bitmap to the narrower one's width."""
    widths = np.diff(offsets)
    swap = widths[left_idx] > widths[right_idx]
    narrow_idx = np.where(swap, right_idx, left_idx)
    wide_idx = np.where(swap, left_idx, right_idx)
    width_keys = widths[narrow_idx] << 32 | widths[wide_idx]
    distances = np.zeros(len(left_idx), np.int64)
    for width_key in np.unique(width_keys).tolist():
        pair_idx, (width, full_width) = np.flatnonzero(width_keys == width_key), divmod(
            width_key, 2**32
        )
        segments = sliding_window_view(bitmaps, full_width)[
            offsets[wide_idx[pair_idx]]
        ].reshape(len(pair_idx), -1, width)
        diff_bits = (
            np.bitwise_xor.reduce(segments, axis=1)
            ^ sliding_window_view(bitmaps, width)[offsets[narrow_idx[pair_idx]]]
        )
        distances[pair_idx] = np.bitwise_count(diff_bits).sum(axis=1)
    return distances
