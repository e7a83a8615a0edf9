"""Executor-side random forest operations: bootstrap sampling, row routing and subtree training."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from flatgauge.models.batches import enable_memory_reuse, pick
from flatgauge.models.bins import LEAF, Bins
from flatgauge.models.blocks import Block, seeded_hash

# Sentinel split bin for a node whose subtree is stored separately.
OPEN_NODE = -2

# Histograms are built for batches of nodes that fit in this many counters, roughly the size of a CPU cache.
HISTOGRAM_CELLS = 32_768
# Rows are processed in chunks of this size, also for cache locality.
HISTOGRAM_ROWS = 4096

# A node's histogram is only worth caching for its children if it has at most this many bins per row.
BINS_PER_ROW = 4

# In a large bootstrap sample each row occurs Poisson(1) times. This is that CDF, scaled to the uint32 hash range.
POISSON_THRESHOLDS = np.cumsum(
    [2**32 / math.e / math.factorial(k) for k in range(11)]
).astype(np.uint32)


class BootstrapSample(NamedTuple):
    """The rows of a bootstrap sample: bin codes, quantized labels and the number of times each row was drawn."""

    codes: np.ndarray
    labels: np.ndarray
    copies: np.ndarray

    @classmethod
    def drawn(cls, block: Block, seed: int, unit: float) -> BootstrapSample:
        """Draw one tree's bootstrap sample from a block. The draw depends only on the row IDs and the seed."""
        counts = bootstrap_counts(block.tickets, seed)
        return cls(
            block.codes, np.rint(block.rents / unit).astype(np.int32), counts
        ).take(counts > 0)

    @classmethod
    def unpack(cls, chunks: Sequence[Mapping], bins: Bins) -> BootstrapSample:
        codes, labels, counts = (
            np.frombuffer(b"".join(chunk[name] for chunk in chunks), dtype)
            for name, dtype in zip(cls._fields, (bins.dtype, np.int32, np.uint8))
        )
        return cls(codes.reshape(len(labels), -1), labels, counts)

    def take(self, rows: np.ndarray) -> BootstrapSample:
        """Select rows by index or boolean mask."""
        rows = rows.nonzero()[0] if rows.dtype == bool else rows
        return BootstrapSample(*(pick(array, rows) for array in self))

    def counters(self) -> np.ndarray:
        """Return each row's histogram contribution: weighted label (real part) and draw count (imaginary part)."""
        return (self.labels + 1j) * self.copies


@dataclass(frozen=True)
class LevelOrderTrees:
    """Trees stored in level order: the roots first, then the inside (matching) and outside child of each split.

    Trees assembled from subtrees use `links` instead, which holds the index of each inside child.
    """

    bins: np.ndarray
    values: np.ndarray
    n_roots: int
    links: np.ndarray | None = None

    @classmethod
    def empty(cls, n_roots: int) -> LevelOrderTrees:
        return cls(np.zeros(0, np.int32), np.zeros(0), n_roots)

    @classmethod
    def unpack(cls, part: Mapping, n_roots: int = 1) -> LevelOrderTrees:
        return cls(
            np.frombuffer(part["bins"], np.int32),
            np.frombuffer(part["leaf_values"]),
            n_roots,
        )

    @classmethod
    def grown(
        cls, bins: Bins, sample: BootstrapSample, max_depth: int, min_rows: int
    ) -> LevelOrderTrees:
        """Fit one tree to the sample. The cost scales with the categories in the sample, not in the full table."""
        enable_memory_reuse()
        rows_per_bin = np.bincount(
            sample.codes.ravel(), sample.copies.repeat(bins.n_columns), bins.count
        )
        pruned_bins, retained_ids = bins.without_rare_inputs(rows_per_bin, min_rows)
        bin_mapping = np.full(bins.count, bins.n_ordered, pruned_bins.dtype)
        bin_mapping[retained_ids] = np.arange(len(retained_ids))
        tree = cls._grown(
            pruned_bins,
            sample._replace(codes=bin_mapping[sample.codes]),
            max_depth,
            min_rows,
        )
        return cls(
            np.append(retained_ids, LEAF)[tree.bins].astype(np.int32), tree.values, 1
        )

    @classmethod
    def _grown(
        cls, bins: Bins, sample: BootstrapSample, max_depth: int, min_rows: int
    ) -> LevelOrderTrees:
        """Grow level-wise, caching each large node's histogram for one level to get its larger child's by subtraction."""
        counters, rows, nodes = (
            sample.counters(),
            np.arange(len(sample.labels)),
            np.zeros(len(sample.labels), int),
        )
        tree = cls.empty(1)
        totals = counters.sum(keepdims=True)
        parent_hists = np.zeros((0, bins.count), complex)
        parent_idx = np.array([-1])
        needs_scan = np.array([True])
        for _ in range(max_depth):
            split_bins = np.full(len(totals), LEAF)
            inside = np.zeros_like(totals)
            cache_idx = np.full(len(totals), -1)
            order, cache = np.flatnonzero(pick(needs_scan, nodes)), []
            order = pick(
                order,
                pick(nodes, order)
                .astype(np.min_scalar_type(len(totals)))
                .argsort(kind="stable"),
            )
            sorted_arrays = (
                pick(array, pick(rows, order)) for array in (sample.codes, counters)
            )
            for node_ids, hists in histograms_by_node(
                bins, *sorted_arrays, pick(nodes, order)
            ):
                smaller = np.flatnonzero(parent_idx[node_ids] >= 0)
                if len(smaller):
                    sibling_hists = (
                        parent_hists[parent_idx[node_ids[smaller]]] - hists[smaller]
                    )
                    node_ids = np.append(node_ids, node_ids[smaller] ^ 1)
                    hists = np.concatenate([hists, sibling_hists])
                cacheable = np.flatnonzero(
                    totals.imag[node_ids] * BINS_PER_ROW >= bins.count
                )
                cache_idx[node_ids[cacheable]] = len(cache) + np.arange(len(cacheable))
                cache.extend(hists[cacheable])
                split_bins[node_ids], inside[node_ids], _ = bins.best_bins(
                    hists, min_rows
                )
            tree = tree.extended(split_bins, totals)
            splits = cls(split_bins, totals.real, 0)
            totals = child_counters(split_bins, inside, totals)
            if not len(totals):
                break

            parent_hists = np.array(cache)
            parent_idx = cache_idx[split_bins != LEAF].repeat(2)
            is_smaller = np.arange(len(totals)) % 2 == totals.imag.reshape(
                -1, 2
            ).argmin(axis=1).repeat(2)
            needs_scan = is_smaller | (parent_idx < 0)
            needs_rows = (totals.imag >= 2 * min_rows) | (parent_idx >= 0)
            children = splits.children(bins, sample.codes, rows, nodes)
            active = np.flatnonzero(
                pick(split_bins != LEAF, nodes) & pick(needs_rows, children)
            )
            rows, nodes = pick(rows, active), pick(children, active)
        return tree.extended(np.full(len(totals), LEAF), totals)

    def pack(self, node: int) -> pa.Table:
        """Serialize to a one-row table, keyed by the `node` of the top-level tree that this subtree attaches to."""
        return pa.table(
            {
                "node": [node],
                "bins": [self.bins.tobytes()],
                "leaf_values": [self.values.tobytes()],
            }
        )

    def extended(self, split_bins: np.ndarray, counters: np.ndarray) -> LevelOrderTrees:
        """Return a copy with one more level, built from the given split bins and counters."""
        means = np.rint(counters.real / np.maximum(counters.imag, 1))
        return LevelOrderTrees(
            np.append(self.bins, split_bins.astype(np.int32)),
            np.append(self.values, means),
            self.n_roots,
        )

    def grafted(self, subtrees: Mapping[int, LevelOrderTrees]) -> LevelOrderTrees:
        """Return a copy with each subtree attached at its node, so that one traversal covers the whole tree."""
        parts = [self, *subtrees.values()]
        starts = np.cumsum([0, *(len(part.bins) for part in parts[:-1])])
        reindexed = [
            (part.bins, part.values, np.int32(part.inside_child + start))
            for part, start in zip(parts, starts)
        ]
        bins, values, links = map(np.concatenate, zip(*reindexed))
        for array in (bins, values, links):
            array[list(subtrees)] = array[starts[1:]]
        return LevelOrderTrees(bins, values, self.n_roots, links)

    @cached_property
    def inside_child(self) -> np.ndarray:
        """The index of each split's inside child. The outside child is at the next index."""
        return (
            self.n_roots + 2 * (np.cumsum(self.bins >= 0) - 1)
            if self.links is None
            else self.links
        )

    @cached_property
    def parent_of(self) -> np.ndarray:
        """The index of each node's parent. A root is its own parent."""
        return np.r_[np.arange(self.n_roots), np.flatnonzero(self.bins >= 0).repeat(2)]

    @cached_property
    def root_of(self) -> np.ndarray:
        """The index of each node's root."""
        ancestors = self.parent_of
        while (ancestors >= self.n_roots).any():
            ancestors = ancestors[ancestors]
        return ancestors

    def children(
        self, bins: Bins, codes: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the child that each row is routed to from its current split node."""
        split_bins = pick(self.bins, nodes)
        row_bins = pick(
            codes.ravel(), rows * bins.n_columns + pick(bins.column_of, split_bins)
        )
        is_outside = (row_bins > split_bins) | (
            (row_bins < split_bins) & (split_bins > bins.n_ordered)
        )
        return pick(self.inside_child, nodes) + is_outside

    def descend(self, bins: Bins, codes: np.ndarray, root: int) -> np.ndarray:
        """Traverse the tree from `root` and return each row's terminal node."""
        terminal_nodes = np.full(len(codes), root)
        nodes = np.full(len(codes), root)
        rows = np.arange(len(codes))
        while len(rows):
            is_split = pick(self.bins, nodes) >= 0
            if not is_split.all():
                terminal_nodes[rows], active = nodes, is_split.nonzero()[0]
                rows = pick(rows, active)
                nodes = pick(nodes, active)
            nodes = self.children(bins, codes, rows, nodes).astype(np.intp, copy=False)
        return terminal_nodes

    def deal(
        self,
        bins: Bins,
        columns: np.ndarray,
        rows: np.ndarray,
        root: int,
        node_mask: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Route rows from `root` through the nodes in `node_mask`, yielding each terminal node reached and its rows."""
        stack = [(root, rows)]
        while stack:
            node, rows = stack.pop()
            split_bin = int(self.bins[node])
            child = int(self.inside_child[node])
            if split_bin >= 0:
                row_bins = columns[bins.column_of[split_bin]].take(rows)
                is_inside = (
                    row_bins <= split_bin
                    if split_bin < bins.n_ordered
                    else row_bins == split_bin
                )
                branches = (child, is_inside), (child + 1, ~is_inside)
                stack += [
                    (idx, rows.compress(mask))
                    for idx, mask in branches
                    if node_mask[idx] and mask.any()
                ]
            elif len(rows):
                yield node, rows


def bootstrap_counts(tickets: np.ndarray, seed: int) -> np.ndarray:
    """Return the number of times each row occurs in a tree's bootstrap sample."""
    return (
        (seeded_hash(tickets, seed) > POISSON_THRESHOLDS[:, None])
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
    )


def child_counters(
    split_bins: np.ndarray, inside: np.ndarray, total: np.ndarray
) -> np.ndarray:
    """Return the next level's counters, for the inside and outside child of each split node."""
    return np.column_stack([inside, total - inside])[split_bins != LEAF].ravel()


def histograms_by_node(
    bins: Bins, codes: np.ndarray, counters: np.ndarray, nodes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of non-empty nodes with their histograms. Rows must be sorted by node."""
    bounds = np.append(np.flatnonzero(np.diff(nodes, prepend=-1) > 0), len(nodes))
    start, n_nodes, batch_size = (
        0,
        len(bounds) - 1,
        max(1, HISTOGRAM_CELLS // bins.count),
    )
    slots = np.arange(n_nodes).repeat(np.diff(bounds))
    while start < n_nodes:
        stop = max(
            start + 1,
            min(
                start + batch_size,
                bounds.searchsorted(bounds[start] + HISTOGRAM_ROWS, "right") - 1,
            ),
        )
        chunk_bounds = [
            *range(bounds[start], bounds[stop], max(HISTOGRAM_ROWS, bins.count)),
            bounds[stop],
        ]
        slices = map(slice, chunk_bounds, chunk_bounds[1:])
        partials = (
            bins.histograms(
                codes[rows], counters[rows], slots[rows] - start, stop - start
            )
            for rows in slices
        )
        yield nodes[bounds[start:stop]], reduce(np.add, partials)
        start = stop
