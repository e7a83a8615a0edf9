"""Distributed boosting scans: tasks build residual histograms, which are aggregated to find the best splits.

A scan is a pure function of the checkpointed blocks and the broadcast trees, so losing an executor only reruns its
tasks. Histograms are not cached between scans.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from flatgauge.functions.numbers import constant
from flatgauge.models.batches import (
    as_binary,
    from_binary,
    enable_memory_reuse,
    pick,
    records,
)
from flatgauge.models.bins import Bins, find_best_splits
from flatgauge.models.blocks import BLOCK_SCHEMA, Block, PackedSets, seeded_hash
from flatgauge.models.boosting_tree import SPLIT_CANDIDATE_DTYPE, Fit, GrowingTree
from flatgauge.models.bundles import FeatureBundles
from flatgauge.models.row_sets import pack_bits, iter_bit_planes
from flatgauge.sources.scratch import materialize

# Target number of counters per split search task. With fewer, task startup overhead would dominate.
SEARCHED_COUNTERS = 500_000
# A fit's requested leaves are assigned round-robin to at least this many batches, which are searched independently.
MIN_SEARCH_BATCHES = 2

# A leaf that splits on a category also splits on the feature's other categories that exceed this fraction of the best
# gain. One category per wave would make trees slow to grow, since location needs many such splits.
EXTRA_SPLIT_GAIN_RATIO = 0.15

# Within a block, a counter is packed into one integer: the row count in this many low bits, the residual sum above.
COUNT_BITS = 18

# Blocks are merged up to BUNDLED_ROWS rows, which share feature bundles, and processed in slices that fit in CPU cache.
BUNDLED_ROWS = 2 ** (COUNT_BITS - 1)
SLICE_ROWS = 16_384

# Held-out errors are quantized to this step size, in euros, before they are summed.
ERROR_STEP = 2.0**-16

# Each row is one task's sparse histogram for one `leaf` of a split request: the non-empty `bins` and their `counters`.
# An extra `leaf` index after the histograms holds the leaf counters.
HISTOGRAM_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("fit_no", "leaf")]
    + [StructField(name, BinaryType()) for name in ("bins", "counters")]
)


class SplitRequest(NamedTuple):
    """One fit's request for splits and `n_leaves` leaf counters. `seeds` holds the tree seed of each leaf to split."""

    fit: Fit
    seeds: np.ndarray
    n_leaves: int

    @property
    def n_counters(self) -> int:
        return len(self.seeds) * self.fit.summary.bins.count + self.n_leaves

    def answer(
        self, partials: Iterable[pa.RecordBatch], batch_no: int = 0, n_batches: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sum one search batch's `HISTOGRAM_SCHEMA` rows and return its split candidates and leaf counters."""
        enable_memory_reuse()
        bins = self.fit.summary.bins
        settings = self.fit.settings
        requested = np.arange(batch_no, len(self.seeds), n_batches)
        sums = np.zeros(len(requested) * bins.count + self.n_leaves, complex)
        for batch in partials:
            leaf, (bin_no, sizes) = batch["leaf"].to_numpy(), from_binary(
                batch["bins"], np.int32
            )
            starts = (
                np.where(leaf < len(self.seeds), leaf // n_batches, len(requested))
                * bins.count
            )
            np.add.at(
                sums,
                starts.repeat(sizes) + bin_no,
                from_binary(batch["counters"], complex)[0],
            )
        histograms, leaf_counters = np.split(sums, [len(requested) * bins.count])

        candidates = np.append(bins.candidates, 0)
        hashes = seeded_hash(bins.tickets[candidates], self.seeds[requested, None])
        inside = bins.insides(histograms.reshape(-1, bins.count), bins.candidates)
        is_sampled = hashes <= np.uint32(settings.input_share * (2**32 - 1))
        best = find_best_splits(
            inside, settings.min_leaf_rows, settings.l2_penalty, is_sampled
        )

        # A feature's categories are disjoint, so their counters remain valid when one of them is split off.
        leaves = np.arange(len(inside))
        columns = np.where(candidates > bins.n_ordered, bins.column_of[candidates], -1)
        min_score = np.where(
            columns[best.position] >= 0,
            EXTRA_SPLIT_GAIN_RATIO * best.scores[leaves, best.position],
            np.inf,
        )
        is_selected = (best.scores > min_score[:, None]) & (
            columns == columns[best.position, None]
        )
        is_selected[leaves, best.position] = True
        slots, positions = np.divmod(np.flatnonzero(is_selected), len(candidates))
        positions = positions[np.lexsort((-best.scores[slots, positions], slots))]
        fields = (
            requested[slots],
            best.gain[slots],
            candidates[positions],
            inside[slots, positions],
            inside[slots, -1],
        )
        splits = np.empty(len(slots), SPLIT_CANDIDATE_DTYPE)
        for name, values in zip(SPLIT_CANDIDATE_DTYPE.names, fields):
            splits[name] = values
        return splits, leaf_counters


class ScanRequest(NamedTuple):
    """The trees to apply and the statistics to compute for one fit during a scan.

    The arrays have one row per tree not yet applied to the stored residuals, oldest first. `unread` lists the
    (tree, leaf) pairs that need a histogram, and `due` is the index of the tree that needs leaf counters.
    """

    question: SplitRequest
    seeds: np.ndarray
    parents: np.ndarray
    bins: np.ndarray
    values: np.ndarray
    unread: np.ndarray
    due: int | None

    @classmethod
    def of(
        cls, fit: Fit, trees: Sequence[GrowingTree], tree_to_finalize: int | None = None
    ) -> ScanRequest:
        """Build a request from trees, padding the smaller ones with no-op splits of a nonexistent leaf."""
        width = max((len(tree.bins) for tree in trees), default=0)
        parents = np.full((len(trees), width), width + 1, np.min_scalar_type(width + 1))
        bins = np.zeros((len(trees), width), fit.summary.bins.dtype)
        values = np.zeros((len(trees), width + 1), np.int32)
        for row, tree in enumerate(trees):
            size = len(tree.bins)
            parents[row, :size], bins[row, :size], values[row, : size + 1] = (
                tree.parents,
                tree.bins,
                tree.values,
            )
        seeds = np.array([tree.seed for tree in trees], np.uint32)
        pending = np.int32(
            [(row, leaf) for row, tree in enumerate(trees) for leaf in tree.unread]
        ).reshape(-1, 2)
        split_request = SplitRequest(
            fit,
            seeds[pending[:, 0]],
            0 if tree_to_finalize is None else len(trees[tree_to_finalize].values),
        )
        return cls(
            split_request, seeds, parents, bins, values, pending, tree_to_finalize
        )

    def leaf_digits(self, masks: Tests) -> np.ndarray:
        """Return each row's leaf index as bit planes, with one row bitset per bit position and tree.

        Small blocks are vectorized across trees. Large ones run tree by tree to keep the leaf bitsets in CPU cache.
        """
        (n_trees, n_splits), n_words = self.parents.shape, math.ceil(masks.n_rows / 64)
        bit_planes = np.empty((n_splits.bit_length(), n_trees, n_words), np.uint64)
        mask_indices = masks.bins.searchsorted(self.bins)
        if not bit_planes.size:
            return bit_planes
        if masks.n_rows <= SLICE_ROWS:
            bitsets = np.zeros((n_splits + 2, n_trees, n_words), np.uint64)
            bitsets[0], bitsets[1:-1] = ~bitsets[-1], np.take(
                masks.insides, mask_indices.T, axis=0
            )
            by_leaf_and_tree = bitsets.reshape(-1, n_words)
            for child_rows, parents in zip(
                bitsets[1:],
                self.parents.T.astype(np.intp) * n_trees + np.arange(n_trees),
            ):
                parent_rows = by_leaf_and_tree.take(parents, axis=0)
                child_rows &= parent_rows
                by_leaf_and_tree[parents] = parent_rows ^ child_rows
            return np.stack(list(iter_bit_planes(bitsets[:-1])), out=bit_planes)

        bitsets = np.zeros((n_splits + 2, n_words), np.uint64)
        by_leaf = list(bitsets)
        for tree in range(n_trees):
            bitsets[0] = ~bitsets[-1]
            for child_rows, parent, idx in zip(
                by_leaf[1:], self.parents[tree].tolist(), mask_indices[tree].tolist()
            ):
                by_leaf[parent] ^= np.bitwise_and(
                    by_leaf[parent], masks.insides[idx], child_rows
                )
            np.stack(list(iter_bit_planes(bitsets[:-1])), out=bit_planes[:, tree])
        return bit_planes

    def leaves(self, masks: Tests) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each row slice with its rows' leaf indices in every tree."""
        bit_planes = self.leaf_digits(masks).view(np.uint8)
        for start in range(0, masks.n_rows, SLICE_ROWS):
            leaves = np.zeros(
                (len(self.seeds), min(SLICE_ROWS, masks.n_rows - start)),
                self.parents.dtype,
            )
            for plane in bit_planes[::-1, :, start // 8 : (start + SLICE_ROWS) // 8]:
                leaves += leaves
                leaves += np.unpackbits(
                    plane, axis=1, count=leaves.shape[1], bitorder="little"
                )
            yield slice(start, start + SLICE_ROWS), leaves

    def residuals(self, masks: Tests, stored: np.ndarray) -> np.ndarray:
        """Return the residuals after applying all trees in the request."""
        return np.concatenate(
            [
                stored[rows] - sum(map(pick, self.values, leaves))
                for rows, leaves in self.leaves(masks)
            ]
        )

    def count(
        self,
        codes: np.ndarray,
        row_hashes: np.ndarray,
        bundles: FeatureBundles | None,
        masks: Tests,
        stored: np.ndarray,
    ) -> np.ndarray:
        """Compute the packed histograms and leaf counters for one block."""
        n_bins = self.question.fit.summary.bins.count
        columns, width = (
            (bundles.cells, bundles.starts[-1]) if bundles else (codes.T, n_bins)
        )
        counters = np.zeros((len(self.unread), width), np.int64)
        leaf_counters = np.zeros(self.question.n_leaves, np.int64)
        for rows, leaves in self.leaves(masks):
            self._add(
                counters,
                leaf_counters,
                columns[:, rows],
                row_hashes[rows],
                leaves,
                stored[rows],
            )
        return np.append(
            bundles.histograms(counters, n_bins) if bundles else counters, leaf_counters
        )

    def _add(
        self, counters: np.ndarray, leaf_counters: np.ndarray, *row_arrays: np.ndarray
    ) -> None:
        """Accumulate a slice of rows. Each tree uses its own row sample and the residuals left by earlier trees."""
        columns, row_hashes, leaves_by_tree, stored = row_arrays
        leaf_offsets = np.full(self.values.shape, -1)
        leaf_offsets[*self.unread.T] = np.arange(len(self.unread)) * counters.shape[1]
        sample_rate = self.question.fit.settings.row_share
        hash_threshold = np.uint32(sample_rate * (2**32 - 1))

        residuals = stored.astype(np.int64) << COUNT_BITS | 1
        deltas = self.values.astype(np.int64) << COUNT_BITS
        growing_trees, entries = set(self.unread[:, 0].tolist()), []
        for tree, leaves in enumerate(leaves_by_tree):
            leaves = leaves.astype(np.intp)
            use_sampling = sample_rate < 1 and (
                tree in growing_trees or tree == self.due
            )
            in_sample = (
                use_sampling
                and seeded_hash(row_hashes, self.seeds[tree]) <= hash_threshold
            )
            if tree == self.due:
                np.add.at(
                    leaf_counters,
                    leaves,
                    residuals * in_sample if use_sampling else residuals,
                )
            elif tree in growing_trees:
                offsets = pick(leaf_offsets[tree], leaves)
                is_included = (
                    (offsets >= 0) & in_sample if use_sampling else offsets >= 0
                )
                if is_included.all():
                    entries.append((None, offsets, residuals.copy()))
                else:
                    rows = is_included.nonzero()[0]
                    entries.append((rows, pick(offsets, rows), pick(residuals, rows)))
            residuals -= pick(deltas[tree], leaves)
        if entries and len(stored) < SLICE_ROWS // 4:
            indexed_entries = [
                (np.arange(len(stored)) if rows is None else rows, *rest)
                for rows, *rest in entries
            ]
            entries = [tuple(map(np.concatenate, zip(*indexed_entries)))]
        for column in columns:
            column = column.astype(np.intp)
            for rows, offsets, packed in entries:
                np.add.at(
                    counters.ravel(),
                    offsets + (column if rows is None else pick(column, rows)),
                    packed,
                )


class Tests(NamedTuple):
    """Split masks for a block: for each split bin in `bins`, a bitset of the rows that satisfy the split condition."""

    bins: np.ndarray
    insides: Sequence[np.ndarray]
    n_rows: int

    @classmethod
    def of(
        cls,
        codes: np.ndarray,
        bundles: FeatureBundles | None,
        orders: Sequence[ScanRequest],
    ) -> Tests:
        layout = orders[0].question.fit.summary.bins
        bins = (
            np.bincount(np.concatenate([req.bins.ravel() for req in orders]))
            .nonzero()[0]
            .astype(layout.dtype)
        )
        if bundles:
            return cls(
                bins,
                list(bundles.insides(layout, bins.tolist())),
                bundles.cells.shape[1],
            )
        values = np.ascontiguousarray(codes.T)[layout.column_of[bins]]
        n_ranges = bins.searchsorted(layout.n_ordered)
        ranges = values[:n_ranges] <= bins[:n_ranges, None]
        categories = values[n_ranges:] == bins[n_ranges:, None]
        return cls(
            bins, np.concatenate([pack_bits(ranges), pack_bits(categories)]), len(codes)
        )


class ResidualTable:
    """A checkpointed, cached table of blocks and the residuals of the fits that train on them.

    Each partition holds one part of the rows. If the cluster can run several tasks per part, the fits are assigned
    round-robin to that many groups (the `team` column), each with its own replica of the part.
    """

    def __init__(self, packed: PackedSets, fits: Sequence[Fit]):
        self.n_parts = packed.n_parts
        n_groups = max(
            1,
            min(
                len(fits),
                packed.spark.sparkContext.defaultParallelism // packed.n_parts,
            ),
        )
        assignments = [defaultdict(list) for _ in packed.summaries]
        for rank, fit_no in enumerate(
            sorted(range(len(fits)), key=lambda fit_no: fits[fit_no].settings.rounds)
        ):
            assignments[fits[fit_no].set_no][rank % n_groups].append(fit_no)
        groups = [
            [dict(team=group, fit_nos=fit_nos) for group, fit_nos in by_group.items()]
            for by_group in assignments
        ]
        set_groups = F.get(
            constant(groups, "array<array<struct<team: int, fit_nos: array<int>>>>"),
            "set_no",
        )
        bins = [summary.bins for summary in packed.summaries]
        bundle_blocks = partial(
            _merge_and_bundle_blocks,
            bins=bins,
            n_blocks=BUNDLED_ROWS // packed.block_rows,
        )
        blocks_df = packed.blocks.mapInArrow(
            bundle_blocks, f"{BLOCK_SCHEMA}, bundles binary"
        )
        replicated_df = blocks_df.select(
            "*", F.inline(set_groups), F.lit(None).cast("binary").alias("residuals")
        )
        partitioned_df = replicated_df.repartitionById(
            packed.n_parts * n_groups, F.col("part") * n_groups + F.col("team")
        )
        self.table = self.scanned = materialize(partitioned_df).persist()
        # Scans read stored residuals instead of rents, and only need the row hashes (`tickets`) for row subsampling.
        self.needless = (
            ["rents"]
            if any(fit.settings.row_share < 1 for fit in fits)
            else ["rents", "tickets"]
        )

    def __enter__(self) -> ResidualTable:
        return self

    def __exit__(self, *_) -> None:
        self.table.unpersist()

    def answer(
        self, orders: Mapping[int, ScanRequest]
    ) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Run one scan and return the requested split candidates and leaf counters for each fit."""
        split_requests = {
            fit_no: request.question for fit_no, request in orders.items()
        }
        with _scan_histograms(
            self.scanned, partial(_count, orders=orders)
        ) as histograms_df:
            return _find_splits_on_executors(
                histograms_df, split_requests, self.n_parts
            )

    def store(self, orders: Mapping[int, ScanRequest]) -> None:
        """Subtract each request's tree predictions from its fit's stored residuals and truncate the lineage."""

        def update_residuals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                serialized = [
                    b"".join(_compute_current_residuals(record, orders)[1].values())
                    for record in records([batch])
                ]
                yield batch.drop_columns("residuals").append_column(
                    "residuals", pa.array(serialized, pa.binary())
                )

        updated_df = materialize(
            self.table.mapInArrow(update_residuals, self.table.schema)
        )
        self.table.unpersist()
        self.table = updated_df.persist()
        self.scanned = self.table.withColumns(dict.fromkeys(self.needless, F.lit(b"")))

    def held_out_maes(
        self, orders: Mapping[int, ScanRequest]
    ) -> dict[int, float | None]:
        """Return each fit's mean absolute error on its held-out rows after applying the trees in its request."""

        def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for record in records(batches):
                block, residuals = _compute_current_residuals(record, orders)
                errors = [
                    orders[fit_no].question.fit.held_out_errors(block, values)
                    for fit_no, values in residuals.items()
                ]
                quantized_sums = [
                    np.rint(fit_errors / ERROR_STEP).sum() for fit_errors in errors
                ]
                yield pa.record_batch(
                    {
                        "fit_no": list(residuals),
                        "steps": quantized_sums,
                        "n": list(map(len, errors)),
                    }
                )

        errors_df = self.table.mapInArrow(
            sum_errors, "fit_no long, steps double, n long"
        )
        return dict(
            errors_df.groupBy("fit_no")
            .agg(F.try_divide(F.sum("steps") * ERROR_STEP, F.sum("n")))
            .collect()
        )


@contextmanager
def _scan_histograms(
    table: DataFrame, count: Callable[[Iterator], Iterator]
) -> Iterator[DataFrame]:
    """Yield a DataFrame of per-task histograms. A search runs thousands of short scans, so fixed overhead matters.

    `count` captures at most a few dozen trees per fit, and is faster to broadcast than to embed in the query plan.
    """
    broadcast_fn = table.sparkSession.sparkContext.broadcast(cloudpickle.dumps(count))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers run garbage collection after every task. Freezing avoids traversing all imported modules each time.
        if not gc.get_freeze_count():
            gc.freeze()
        return pickle.loads(broadcast_fn.value)(batches)

    try:
        yield table.mapInArrow(scan_partition, HISTOGRAM_SCHEMA)
    finally:
        broadcast_fn.destroy()


def _find_splits_on_executors(
    histograms_df: DataFrame, requests: Mapping[int, SplitRequest], n_parts: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Sum the histograms of `n_parts` parts and search them in batches, collecting only splits and leaf counters."""
    tasks_per_fit = [
        n_parts * request.n_counters / SEARCHED_COUNTERS
        for request in requests.values()
    ]
    n_batches = max(MIN_SEARCH_BATCHES, math.ceil(max(tasks_per_fit)))

    def find_splits(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fit_no, batch_no = divmod(key[0].as_py(), n_batches)
        splits, leaf_counters = requests[fit_no].answer(batches, batch_no, n_batches)
        yield pa.record_batch(
            {
                "lot": [key[0]],
                "choices": [splits.tobytes()],
                "leaves": [leaf_counters.tobytes()],
            }
        )

    splits_df = (
        histograms_df.withColumn(
            "lot", F.expr(f"int(fit_no * {n_batches} + leaf % {n_batches})")
        )
        .repartitionById(max(n_batches, math.ceil(sum(tasks_per_fit))), "lot")
        .groupBy("lot")
        .applyInArrow(find_splits, "lot int, choices binary, leaves binary")
    )
    collected = {
        row["lot"]: (
            np.frombuffer(row["choices"], SPLIT_CANDIDATE_DTYPE),
            np.frombuffer(row["leaves"], complex),
        )
        for row in records(splits_df.toArrow().to_batches())
    }
    results = {}
    for fit_no, request in requests.items():
        # A search batch whose leaves are all empty emits no counters, but still needs a result.
        outputs = [
            collected.get(fit_no * n_batches + i) or request.answer([], i, n_batches)
            for i in range(n_batches)
        ]
        splits = np.concatenate([batch_splits for batch_splits, _ in outputs])
        results[fit_no] = splits[np.argsort(splits["slot"], kind="stable")], sum(
            counters for _, counters in outputs
        )
    return results


def _merge_and_bundle_blocks(
    batches: Iterable[pa.RecordBatch], bins: Sequence[Bins], n_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Merge blocks, training rows first. Replace `codes` with `bundles` in blocks large enough to benefit."""
    for (set_no, part), group in groupby(
        records(batches), itemgetter("set_no", "part")
    ):
        for chunk in batched(group, max(1, n_blocks)):
            block = Block.join(chunk, bins[set_no])
            block = block[np.argsort(~block.is_train, kind="stable")]
            serialized = {
                name: array.tobytes() for name, array in vars(block).items()
            } | {"bundles": b""}
            if len(block.rents) > SLICE_ROWS:
                serialized |= {
                    "codes": b"",
                    "bundles": pickle.dumps(tuple(FeatureBundles.of(block.codes))),
                }
            keys = {"set_no": np.int32([set_no]), "part": np.int32([part])}
            yield pa.record_batch(
                keys | {name: [value] for name, value in serialized.items()}
            )


def _unpack_block(
    record: Mapping, orders: Mapping[int, ScanRequest]
) -> tuple[Block, FeatureBundles | None, dict[int, np.ndarray]]:
    """Deserialize a block, its feature bundles (if any) and the stored residuals of its fits that have a request."""
    enable_memory_reuse()
    fits = {
        fit_no: orders[fit_no].question.fit
        for fit_no in record["fit_nos"]
        if fit_no in orders
    }
    block = Block.unpack(record, next(iter(fits.values())).summary.bins)
    bundles = None
    if not len(block.codes):
        bundles = FeatureBundles(*pickle.loads(record["bundles"]))
    if record["residuals"] is None:
        return (
            block,
            bundles,
            {fit_no: fit.first_residuals(block) for fit_no, fit in fits.items()},
        )
    stored = np.frombuffer(record["residuals"], np.int32).reshape(
        len(record["fit_nos"]), -1
    )
    return (
        block,
        bundles,
        {
            fit_no: residuals
            for fit_no, residuals in zip(record["fit_nos"], stored)
            if fit_no in fits
        },
    )


def _compute_current_residuals(
    record: Mapping, orders: Mapping[int, ScanRequest]
) -> tuple[Block, dict[int, np.ndarray]]:
    block, bundles, stored = _unpack_block(record, orders)
    masks = Tests.of(block.codes, bundles, [orders[fit_no] for fit_no in stored])
    return block, {
        fit_no: orders[fit_no].residuals(masks, residuals)
        for fit_no, residuals in stored.items()
    }


def _count(
    batches: Iterable[pa.RecordBatch], orders: Mapping[int, ScanRequest]
) -> Iterator[pa.RecordBatch]:
    """Aggregate histograms over the task's blocks and emit one row per histogram, omitting empty bins."""
    sums, counts = defaultdict(int), defaultdict(int)
    for record in records(batches):
        if not orders.keys().isdisjoint(record["fit_nos"]):
            block, bundles, stored = _unpack_block(record, orders)
            train_rows = (
                slice(np.count_nonzero(block.is_train))
                if bundles
                else block.is_train.nonzero()[0]
            )
            codes = block.codes[train_rows]
            bundles = bundles and bundles.first(train_rows.stop)
            row_hashes = (
                block.tickets[train_rows] if len(block.tickets) else block.tickets
            )
            masks = Tests.of(codes, bundles, [orders[fit_no] for fit_no in stored])
            for fit_no, residuals in stored.items():
                packed = orders[fit_no].count(
                    codes, row_hashes, bundles, masks, residuals[train_rows]
                )
                sums[fit_no] += packed >> COUNT_BITS
                counts[fit_no] += packed & (2**COUNT_BITS - 1)
    for fit_no, n_rows in counts.items():
        split_request = orders[fit_no].question
        nonempty = n_rows.nonzero()[0]
        n_bins = split_request.fit.summary.bins.count
        leaves = np.minimum(nonempty // n_bins, len(split_request.seeds))
        starts = np.flatnonzero(np.diff(leaves, prepend=-1))
        arrays = (nonempty - leaves * n_bins).astype(np.int32), sums[fit_no][
            nonempty
        ] + 1j * n_rows[nonempty]
        fields = [
            np.full(len(starts), fit_no),
            leaves[starts],
            *(as_binary(array, starts) for array in arrays),
        ]
        yield pa.record_batch(fields, HISTOGRAM_SCHEMA.names)
