"""Distributed random forests whose nodes are stored on the cluster.

A hundred trees of depth 20 have up to 200 million nodes, and `pyspark.ml` keeps them all in one process and scans the
data for every few thousand of them. This learner follows Panda et al., "PLANET" (VLDB 2009) instead. Each top tree
(a tree's upper levels and every node with many rows) is grown from histograms aggregated over all partitions. The rows
of each remaining node are shuffled to one task, which grows its subtree. Top trees and subtrees are stored as rows of
a table. Scoring broadcasts the trees in size-limited chunks, so the input rows are not shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatgauge.domain import SEED
from flatgauge.models.base import Learner, TrainingSet
from flatgauge.models.batches import as_numpy, enable_memory_reuse, records
from flatgauge.models.bins import LEAF, Bins
from flatgauge.models.blocks import Block, PackedSets, SetSummary, generate_tree_seeds
from flatgauge.models.deep_trees import (
    OPEN_NODE,
    LevelOrderTrees,
    BootstrapSample,
    child_counters,
    bootstrap_counts,
    histograms_by_node,
)
from flatgauge.models.forest import InputLayout
from flatgauge.operators.encoding import Encoding
from flatgauge.operators.reshape import union_all
from flatgauge.session import run_concurrently
from flatgauge.sources.scratch import materialize

# Maximum number of rows in a node whose subtree is grown by a single task.
SUBTREE_ROWS = 250_000

# Minimum number of top tree levels, even for small tables, so that no task receives a whole bootstrap sample.
TOP_TREE_LEVELS = 2

# Number of blocks a task routes through the top trees per batch. It emits one result per node for the whole batch.
DEALT_BLOCKS = 64

# Approximate size limit for each chunk of subtrees broadcast for scoring.
LOAD_BYTES = 64 * 2**20

# Trees are grown in groups. This is the approximate limit on the total number of top tree nodes per group.
MAX_CROWN_NODES = 1_000_000

# Sentinel `node` for a group's top trees in the parts table. Any other part is the subtree below that top tree node.
TOP_TREE_NODE = -1
PART_SCHEMA = "node long, bins binary, leaf_values binary"


@dataclass(frozen=True)
class StoredForest:
    """A fitted random forest. `parts` holds the top trees and subtrees of each `group` of trees."""

    parts: DataFrame
    group_sizes: list[int]
    cuts: list[list[float]]
    unit: float
    n_train: int
    rent_range: Sequence[float]
    inputs: list[int] | None = None

    def to_json(self) -> str:
        """Serialise every field except `parts` to JSON."""
        return json.dumps(
            {
                "random_forest": {
                    name: value for name, value in vars(self).items() if name != "parts"
                }
            }
        )

    def predict(self, encoded: DataFrame, encoding: Encoding, output: str) -> DataFrame:
        """Average the votes over all chunks. Rows are materialised between chunks, so a task needs only one chunk."""
        bins = Bins(
            [np.array(cuts) for cuts in self.cuts],
            InputLayout.of(encoding),
            self.inputs,
        )
        scored_df = encoded.withColumns({"_total": F.lit(0.0), "_n_votes": F.lit(0)})
        for chunk_index, (group, nodes) in enumerate(self._loads()):
            votes = self._votes(bins, group, nodes, list(encoding.columns.values()))
            running_totals = {
                "_total": F.expr("_total + _votes.total"),
                "_n_votes": F.expr("_n_votes + _votes.n"),
            }
            previous_df = materialize(scored_df) if chunk_index else scored_df
            scored_df = (
                previous_df.withColumn("_votes", votes)
                .withColumns(running_totals)
                .drop("_votes")
            )
        min_rent, max_rent = (F.lit(rent) for rent in self.rent_range)
        mean = F.least(
            F.greatest(F.try_divide("_total", "_n_votes") * self.unit, min_rent),
            max_rent,
        )
        return scored_df.withColumn(output, mean).drop("_total", "_n_votes")

    def _loads(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each group's top tree nodes in chunks whose subtrees take at most `LOAD_BYTES` plus one subtree.

        Nodes are ordered by tree, so that a row traverses only a few top trees per chunk.
        """
        size = F.octet_length("bins") + F.octet_length("leaf_values")
        for group in range(len(self.group_sizes)):
            parts = self.parts.filter(
                (F.col("group") == group) & (F.col("node") != TOP_TREE_NODE)
            ).select("node", size)
            top_trees = self._fetch(group, [])[TOP_TREE_NODE]
            nodes, node_size = (
                top_trees.root_of.argsort(kind="stable"),
                top_trees.bins.itemsize + top_trees.values.itemsize,
            )
            sizes = (
                node_size
                + np.bincount(*as_numpy(parts.toArrow().columns), minlength=len(nodes))[
                    nodes
                ]
            )
            chunk_starts = np.unique(sizes.cumsum() // LOAD_BYTES, return_index=True)[1]
            yield from ((group, chunk) for chunk in np.split(nodes, chunk_starts[1:]))

    def _fetch(self, group: int, nodes: Sequence[int]) -> dict[int, LevelOrderTrees]:
        """Collect a group's top trees and the subtrees below `nodes` to the driver."""
        predicate = (F.col("group") == group) & F.expr(
            f"node in ({', '.join(map(str, [TOP_TREE_NODE, *nodes]))})"
        )
        parts = records(self.parts.filter(predicate).toArrow().to_batches())
        n_roots = self.group_sizes[group]
        return {
            part["node"]: LevelOrderTrees.unpack(
                part, n_roots if part["node"] == TOP_TREE_NODE else 1
            )
            for part in parts
        }

    def _votes(
        self, bins: Bins, group: int, nodes: np.ndarray, columns: Sequence[str]
    ) -> Column:
        """Return the sum and count of leaf values over the trees in which a row exits the top tree at one of `nodes`.

        A tree whose bootstrap sample was empty ends in an open node without a subtree, and so has no vote.
        """
        subtrees = self._fetch(group, nodes.tolist())
        top_trees = subtrees.pop(TOP_TREE_NODE)
        roots = np.unique(top_trees.root_of[nodes])
        leaves = nodes[top_trees.bins[nodes] == LEAF]
        values = np.full(len(top_trees.values), np.nan)
        values[leaves] = top_trees.values[leaves]
        merged_trees = LevelOrderTrees(
            top_trees.bins, values, top_trees.n_roots
        ).grafted(subtrees)
        broadcast_trees = self.parts.sparkSession.sparkContext.broadcast(
            vars(merged_trees)
        )

        def sum_votes(*inputs: pa.Array) -> pa.Array:
            trees = LevelOrderTrees(**broadcast_trees.value)
            codes = bins.locate(as_numpy(inputs))
            total = np.zeros(len(codes))
            n_votes = np.zeros(len(codes), np.int32)
            for root in roots:
                votes = trees.values.take(trees.descend(bins, codes, root))
                has_vote = ~np.isnan(votes)
                total += np.where(has_vote, votes, 0)
                n_votes += has_vote
            return pa.StructArray.from_arrays([total, n_votes], ["total", "n"])

        # Marked nondeterministic so Spark does not inline the UDF into both running totals and later filters.
        return F.arrow_udf(sum_votes, "total double, n int").asNondeterministic()(
            *columns
        )


@dataclass(frozen=True)
class RandomForest(Learner):
    """Averages deep trees, each fitted by squared error to a bootstrap sample, without feature subsampling."""

    trees: int = 100
    max_depth: int = 20
    min_leaf_rows: int = 4
    seed: int = SEED
    subtree_rows: int = SUBTREE_ROWS

    def fit_predictors(self, sets: Sequence[TrainingSet]) -> list[StoredForest]:
        packed = PackedSets(sets, self.min_leaf_rows)
        blocks = materialize(packed.blocks)
        fit_jobs = [
            partial(self._fit_one, blocks.filter(F.col("set_no") == set_no), summary)
            for set_no, summary in enumerate(packed.summaries)
        ]
        return run_concurrently(packed.spark, *fit_jobs)

    def _fit_one(self, blocks: DataFrame, summary: SetSummary) -> StoredForest:
        seeds = generate_tree_seeds(self.seed, self.trees)
        # Each level of a tree has at most n_train / subtree_rows large nodes, each with two children.
        group_size = max(
            1,
            MAX_CROWN_NODES
            * self.subtree_rows
            // (2 * self.max_depth * summary.n_train),
        )
        groups = [
            seeds[start : start + group_size]
            for start in range(0, len(seeds), group_size)
        ]
        parts = []
        for group_index, group_seeds in enumerate(groups):
            top_trees, depths = self._grow_crown(blocks, summary, group_seeds)
            top_trees_df = blocks.sparkSession.createDataFrame(
                top_trees.pack(TOP_TREE_NODE), PART_SCHEMA
            )
            subtrees_df = self._grow_subtrees(
                blocks, summary, group_seeds, top_trees, depths
            )
            parts.append(
                materialize(
                    subtrees_df.union(top_trees_df).withColumn(
                        "group", F.lit(group_index)
                    )
                )
            )
        cuts = [thresholds.tolist() for thresholds in summary.bins.cuts]
        rent_range = summary.min_rent, summary.max_rent
        inputs = summary.bins.inputs.tolist()
        sizes = list(map(len, groups))
        return StoredForest(
            union_all(parts),
            sizes,
            cuts,
            summary.unit(),
            summary.n_train,
            rent_range,
            inputs,
        )

    def _grow_crown(
        self, blocks: DataFrame, summary: SetSummary, seeds: list[int]
    ) -> tuple[LevelOrderTrees, np.ndarray]:
        """Split the large nodes of all trees, one scan per level. Return the top trees and internal node depths."""
        top_trees = LevelOrderTrees.empty(len(seeds))
        depths = []
        # Label sum (real) and row count (imaginary) per node of this level. A bootstrap sample has about n_train rows.
        level = np.full(len(seeds), complex(0, summary.n_train))
        for depth in range(self.max_depth):
            is_subtree_root = (level.imag <= self.subtree_rows) & (
                depth >= TOP_TREE_LEVELS
            )
            split_bins = np.where(is_subtree_root, OPEN_NODE, LEAF)
            next_level = np.zeros(0, complex)
            if (split_bins == LEAF).any():
                level_start = len(top_trees.bins)
                unsplit = top_trees.extended(split_bins, level)
                nodes, best_bins, inside, total = self._split_large_nodes(
                    blocks, summary, seeds, unsplit, level_start
                )
                split_bins[:] = OPEN_NODE
                split_bins[nodes - level_start], level[nodes - level_start] = (
                    best_bins,
                    total,
                )
                next_level = child_counters(best_bins, inside, total)
            top_trees = top_trees.extended(split_bins, level)
            depths += [depth] * len(level)
            level = next_level
        return top_trees.extended(np.full(len(level), LEAF), level), np.array(
            depths, np.int8
        )

    def _split_large_nodes(
        self,
        blocks: DataFrame,
        summary: SetSummary,
        seeds: list[int],
        top_trees: LevelOrderTrees,
        level_start: int,
    ) -> tuple[np.ndarray, ...]:
        """Return the top tree leaves from `level_start` on, with each one's best bin, inside counter and total counter.

        Histograms are aggregated and searched on the executors; only the best splits are collected to the driver.
        """
        bins, min_rows = summary.bins, self.min_leaf_rows

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            is_large = (np.arange(len(top_trees.bins)) >= level_start) & (
                top_trees.bins == LEAF
            )
            for samples in _bootstrap_samples(
                batches, summary, seeds, top_trees, is_large
            ):
                histograms = [
                    _sparse_histogram(bins, node, sample) for node, sample in samples
                ]
                if histograms:
                    yield pa.record_batch(
                        list(map(np.concatenate, zip(*histograms))),
                        ["node", "bin", "total", "n"],
                    )

        def find_best_split(bin_stats: pa.Table) -> pa.Table:
            node, bin_index, total, n = as_numpy(bin_stats.columns)
            histogram = np.zeros((1, bins.count), complex)
            histogram[0, bin_index] = total + 1j * n
            best_bin, inside, node_total = bins.best_bins(histogram, min_rows)
            split_stats = dict(
                inside=inside.real,
                n_inside=inside.imag,
                total=node_total.real,
                n=node_total.imag,
            )
            return pa.table({"node": node[:1], "bin": best_bin} | split_stats)

        splits_df = (
            blocks.mapInArrow(
                build_histograms, "node long, bin long, total double, n double"
            )
            .groupBy("node", "bin")
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
            .groupBy("node")
            .applyInArrow(
                find_best_split,
                "node long, bin long, inside double, n_inside double, total double, n double",
            )
        )
        nodes, best_bins, inside, n_inside, total, n = as_numpy(
            splits_df.toArrow().sort_by("node").columns
        )
        return nodes, best_bins, inside + 1j * n_inside, total + 1j * n

    def _grow_subtrees(
        self,
        blocks: DataFrame,
        summary: SetSummary,
        seeds: list[int],
        top_trees: LevelOrderTrees,
        depths: np.ndarray,
    ) -> DataFrame:
        bins = summary.bins
        max_depth = self.max_depth
        min_rows = self.min_leaf_rows

        def route_to_open_nodes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for samples in _bootstrap_samples(
                batches, summary, seeds, top_trees, top_trees.bins == OPEN_NODE
            ):
                shards = [
                    (node, *(array.tobytes() for array in sample))
                    for node, sample in samples
                ]
                if shards:
                    yield pa.record_batch(
                        list(map(list, zip(*shards))),
                        ["node", *BootstrapSample._fields],
                    )

        def grow(shards: pa.Table) -> pa.Table:
            node = shards["node"][0].as_py()
            sample = BootstrapSample.unpack(shards.to_pylist(), bins)
            return LevelOrderTrees.grown(
                bins, sample, max_depth - int(depths[node]), min_rows
            ).pack(node)

        n_open = int((top_trees.bins == OPEN_NODE).sum())
        slots = blocks.sparkSession.sparkContext.defaultParallelism
        shards = blocks.mapInArrow(
            route_to_open_nodes, "node long, codes binary, labels binary, copies binary"
        )
        return (
            shards.repartition(max(n_open // 4, slots), "node")
            .groupBy("node")
            .applyInArrow(grow, PART_SCHEMA)
        )


def _bootstrap_samples(
    batches: Iterator[pa.RecordBatch],
    summary: SetSummary,
    seeds: list[int],
    top_trees: LevelOrderTrees,
    node_mask: np.ndarray,
) -> Iterator[Iterator[tuple[int, BootstrapSample]]]:
    """For each batch of blocks and each tree, yield the terminal nodes in `node_mask` with their bootstrap rows.

    Rows are routed only along branches that lead to a selected node.
    """
    enable_memory_reuse()
    is_on_path = node_mask.copy()
    nodes = np.flatnonzero(node_mask)
    while len(
        nodes := np.unique(top_trees.parent_of[nodes[nodes >= top_trees.n_roots]])
    ):
        is_on_path[nodes] = True
    for block_records in batched(records(batches), DEALT_BLOCKS):
        block = Block.join(block_records, summary.bins)
        columns = np.ascontiguousarray(block.codes.T)
        labels = np.rint(block.rents / summary.unit()).astype(np.int32)
        for root in np.flatnonzero(is_on_path[: len(seeds)]).tolist():
            sample = BootstrapSample(
                block.codes, labels, bootstrap_counts(block.tickets, seeds[root])
            )
            rows_by_node = top_trees.deal(
                summary.bins,
                columns,
                np.flatnonzero(sample.copies > 0),
                root,
                is_on_path,
            )
            yield ((node, sample.take(rows)) for node, rows in rows_by_node)


def _sparse_histogram(
    bins: Bins, node: int, sample: BootstrapSample
) -> tuple[np.ndarray, ...]:
    """Return the node, bin, label sum and row count for each non-empty bin of a node's sample."""
    ((_, (histogram,)),) = histograms_by_node(
        bins, sample.codes, sample.counters(), np.zeros(len(sample.codes), int)
    )
    nonempty = np.flatnonzero(histogram.imag)
    return (
        np.full(len(nonempty), node),
        nonempty,
        histogram.real[nonempty],
        histogram.imag[nonempty],
    )
