"""Incremental tree growth and per-model configuration for gradient boosting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from flatgauge.domain import SEED
from flatgauge.models.blocks import Block, SetSummary
from flatgauge.models.forest import Forest, Node, Tree

# Each wave (a batch of splits) splits every leaf whose gain is at least this fraction of the tree's best gain.
WAVE_GAIN_RATIO = 0.2


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. `row_share` and `input_share` are the per-tree row and feature subsampling rates."""

    rounds: int = 100
    learning_rate: float = 0.1
    leaves: int = 31
    min_leaf_rows: int = 20
    row_share: float = 1.0
    input_share: float = 1.0
    l2_penalty: float = 0.0
    max_depth: int = 20
    log_target: bool = False
    seed: int = SEED


class SplitCandidate(NamedTuple):
    """A candidate split for the leaf at index `slot` of a request, with counters for its matching and total rows.

    Each leaf's best candidate comes first, and all of its candidates carry that best `gain`.
    """

    slot: int
    gain: float
    bin: int
    inside: complex
    total: complex


SPLIT_CANDIDATE_DTYPE = np.dtype(
    list(zip(SplitCandidate._fields, (int, float, int, complex, complex)))
)


class GrowingTree:
    """A tree grown best-first, in waves, until it hits the leaf limit or no split within `max_depth` has positive gain.

    Split k moves the rows of leaf `parents[k]` that match `bins[k]` to the new leaf k + 1. The tree is complete once
    no leaf is awaiting a histogram in `unread`. Leaf `values` are provisional until `finish` is called.
    """

    def __init__(self, settings: BoostingSettings, seed: int):
        self.settings, self.seed = settings, seed
        self.parents: list[int] = []
        self.bins: list[int] = []
        self.values = [0]
        self.depths = [0]
        self.n_rows = [0]
        self.unread = [0] if settings.max_depth else []
        self.options: dict[int, list[SplitCandidate]] = {}

    def grow(self, candidates_per_leaf: Iterable[list[SplitCandidate]]) -> None:
        """Record the split candidates for the `unread` leaves and apply the next wave of splits."""
        for leaf, candidates in zip(self.unread, candidates_per_leaf):
            self.values[leaf] = self._value(candidates[0].total)
            if candidates[0].gain > 0:
                self.options[leaf] = candidates
        self.unread, max_leaves = [], self.settings.leaves
        # Split order does not matter when the tree is limited only by depth.
        min_gain_ratio = (
            WAVE_GAIN_RATIO if max_leaves < 2**self.settings.max_depth else 0
        )
        while self.options and not self.unread and len(self.values) < max_leaves:
            ranked = sorted(
                (
                    (candidates[0].gain, leaf)
                    for leaf, candidates in self.options.items()
                ),
                reverse=True,
            )
            for gain, leaf in ranked:
                if gain >= min_gain_ratio * ranked[0][0]:
                    self._split(leaf, self.options.pop(leaf))
        if len(self.values) >= max_leaves:
            self.unread, self.options = [], {}

    def finish(self, leaf_counters: np.ndarray) -> None:
        """Set each leaf value to its regularized mean residual, scaled by the learning rate."""
        self.values = list(map(self._value, leaf_counters.tolist()))
        self.n_rows = leaf_counters.imag.astype(int).tolist()

    def _value(self, counter: complex) -> int:
        return round(
            self.settings.learning_rate
            * counter.real
            / max(counter.imag + self.settings.l2_penalty, 1)
        )

    def _split(self, leaf: int, candidates: Sequence[SplitCandidate]) -> None:
        settings = self.settings
        remaining = candidates[0].total
        for candidate in candidates[
            : min(
                settings.leaves - len(self.values),
                settings.max_depth - self.depths[leaf],
            )
        ]:
            if (remaining - candidate.inside).imag >= settings.min_leaf_rows:
                remaining -= candidate.inside
                self.depths[leaf] += 1
                self.parents.append(leaf)
                self.bins.append(candidate.bin)
                self.values.append(0)
                self.depths.append(self.depths[leaf])
                self._reach(len(self.bins), candidate.inside)
        self._reach(leaf, remaining)

    def _reach(self, leaf: int, counter: complex) -> None:
        self.values[leaf] = self._value(counter)
        if (
            self.depths[leaf] < self.settings.max_depth
            and counter.imag >= 2 * self.settings.min_leaf_rows
        ):
            self.unread.append(leaf)


@dataclass(frozen=True)
class Fit:
    """The dataset and settings of one model. Residuals and leaf values are integer multiples of the dataset's unit."""

    set_no: int
    summary: SetSummary
    settings: BoostingSettings

    @property
    def unit(self) -> float:
        return self.summary.unit(self.settings.log_target)

    @property
    def start(self) -> int:
        """The base prediction before the first tree: the mean label."""
        return round(
            (
                self.summary.mean_log_rent
                if self.settings.log_target
                else self.summary.mean_rent
            )
            / self.unit
        )

    def first_residuals(self, block: Block) -> np.ndarray:
        """Return the initial residuals: the labels minus the base prediction."""
        labels = np.log1p(block.rents) if self.settings.log_target else block.rents
        return np.rint(labels / self.unit).astype(np.int32) - self.start

    def held_out_errors(self, block: Block, residuals: np.ndarray) -> np.ndarray:
        """Return the absolute errors, in euros, of the block's held-out rows."""
        preds = (self.first_residuals(block) - residuals + self.start) * self.unit
        return np.abs(
            block.rents - (np.expm1(preds) if self.settings.log_target else preds)
        )[~block.is_train]

    def forest(self, trees: Sequence[GrowingTree]) -> Forest:
        """Export the trees as a portable `Forest`, adding the base prediction to the first tree's leaves."""
        offsets = [self.start] + [0] * (len(trees) - 1)
        return Forest(
            [self._portable(tree, offset) for tree, offset in zip(trees, offsets)],
            self.settings.log_target,
        )

    def _portable(self, tree: GrowingTree, offset: int) -> Tree:
        """Build the node list bottom-up, in reverse split order. Split k is at index k, and the leaves come last."""
        bins, n_splits = self.summary.bins, len(tree.bins)
        leaves = [
            Node(n_rows, (value + offset) * self.unit)
            for n_rows, value in zip(tree.n_rows, tree.values)
        ]
        nodes = [None] * n_splits + leaves
        subtree_roots = list(range(n_splits, 2 * n_splits + 1))
        for position, (parent, bin_no) in reversed(
            list(enumerate(zip(tree.parents, tree.bins)))
        ):
            inside = subtree_roots[position + 1]
            outside = subtree_roots[parent]
            left, right = (
                (inside, outside) if bin_no < bins.n_ordered else (outside, inside)
            )
            nodes[position] = Node(
                nodes[left].n_rows + nodes[right].n_rows,
                None,
                bins.test(bin_no),
                left,
                right,
            )
            subtree_roots[parent] = position
        return nodes
