"""Gradient-boosted tree training for many fits at once.

`pyspark.ml.GBTRegressor` cannot limit the number of leaves, does not regularize leaf values, and scans the data once
per tree level of each model, which makes a search over 200 fits impractical. This learner addresses those limitations.

The data stays partitioned at any scale, and all decisions use aggregates over all rows. Two optimizations reduce the
number of scans. First, all fits, such as the folds and candidates of a hyperparameter search, share each scan. Second,
trees are pipelined: each scan starts a new tree while earlier ones are still growing, so a fit takes about one scan per
tree. A tree chooses its splits from the current residuals of the earlier trees, and its leaf values are computed once
those trees are finished.

Sums are integer-valued, so a forest is identical for any partitioning, and whether it is fitted alone or with others.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from flatgauge.models.base import Learner, TrainingSet
from flatgauge.models.blocks import PackedSets, generate_tree_seeds
from flatgauge.models.boosting_scans import ScanRequest, ResidualTable
from flatgauge.models.boosting_tree import (
    BoostingSettings,
    SplitCandidate,
    Fit,
    GrowingTree,
)
from flatgauge.models.forest import Forest
from flatgauge.session import run_concurrently

# Maximum number of trees growing concurrently in one fit.
OVERLAP = 12

# Scans between residual checkpoints. In between, tasks replay the trees finished since the last checkpoint.
SCANS_PER_CHECKPOINT = 16

# With at least this many fits, train two groups concurrently: executors scan for one while the other updates its trees.
MIN_FITS_TO_INTERLEAVE = 32


class FitResult(NamedTuple):
    """The result of one fit: its forest, if requested, and its holdout MAE in euros, if holdout rows were packed."""

    forest: Forest | None
    held_out_mae: float | None


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient-boosted regression trees with squared error loss on the rent or, with `log_target`, on ln(1 + rent)."""

    settings: BoostingSettings = BoostingSettings()

    def fit_predictors(self, sets: Sequence[TrainingSet]) -> list[Forest]:
        fit_specs = [(set_no, self.settings) for set_no in range(len(sets))]
        return [
            result.forest
            for result in boost(
                PackedSets(sets, self.settings.min_leaf_rows), fit_specs
            )
        ]


class FitState:
    """The training state of one fit.

    `stored` trees are included in the checkpointed residuals, `recent` trees finished after the last checkpoint, and
    `growing` trees are still being built.
    """

    def __init__(self, fit: Fit, keep_trees: bool = True, overlap: int = OVERLAP):
        self.fit = fit
        self.keep_trees = keep_trees
        self.overlap = overlap
        self.seeds = deque(generate_tree_seeds(fit.settings.seed, fit.settings.rounds))
        self.stored: list[GrowingTree] = []
        self.recent: list[GrowingTree] = []
        self.growing: deque[GrowingTree] = deque()

    @property
    def is_done(self) -> bool:
        return not self.seeds and not self.growing

    def next_order(self) -> ScanRequest:
        """Start a new tree if possible and build the next scan request.

        Requests histograms for all pending leaves, and the oldest growing tree's leaf counters once it is fully grown.
        """
        if self.seeds and len(self.growing) < self.overlap:
            self.growing.append(GrowingTree(self.fit.settings, self.seeds.popleft()))
        return ScanRequest.of(
            self.fit,
            [*self.recent, *self.growing],
            None if self.growing[0].unread else len(self.recent),
        )

    def receive(self, splits: np.ndarray, leaf_counters: np.ndarray) -> None:
        """Apply the results of the last scan request to the corresponding trees."""
        if not self.growing[0].unread:
            self.growing[0].finish(leaf_counters)
            self.recent.append(self.growing.popleft())
        by_leaf = (
            list(group)
            for _, group in groupby(
                map(SplitCandidate._make, splits.tolist()), attrgetter("slot")
            )
        )
        for tree in self.growing:
            if tree.unread:
                tree.grow(islice(by_leaf, len(tree.unread)))

    def settle(self) -> ScanRequest:
        """Flush the `recent` trees and return a request to apply them to the checkpointed residuals."""
        finished_trees, self.recent = self.recent, []
        self.stored += finished_trees if self.keep_trees else []
        return ScanRequest.of(self.fit, finished_trees)


def boost(
    packed: PackedSets,
    fit_specs: Sequence[tuple[int, BoostingSettings]],
    keep_forests: bool = True,
) -> list[FitResult]:
    """Fit a boosted model for each (set number, settings) pair in `fit_specs`."""
    fits = [
        Fit(set_no, packed.summaries[set_no], settings)
        for set_no, settings in fit_specs
    ]
    if len(fits) < MIN_FITS_TO_INTERLEAVE:
        return _boost_fit_group(packed, fits, keep_forests)
    groups = fits[: len(fits) // 2], fits[len(fits) // 2 :]
    first, second = run_concurrently(
        packed.spark,
        *(partial(_boost_fit_group, packed, group, keep_forests) for group in groups),
    )
    return first + second


def _boost_fit_group(
    packed: PackedSets, fits: Sequence[Fit], keep_forests: bool
) -> list[FitResult]:
    states = {fit_no: FitState(fit, keep_forests) for fit_no, fit in enumerate(fits)}
    with ResidualTable(packed, fits) as residuals:
        for scan_no in count(1):
            requests = {
                fit_no: state.next_order()
                for fit_no, state in states.items()
                if not state.is_done
            }
            if not requests:
                break
            for fit_no, scan_result in residuals.answer(requests).items():
                states[fit_no].receive(*scan_result)
            if scan_no % SCANS_PER_CHECKPOINT == 0:
                residuals.store(
                    {fit_no: state.settle() for fit_no, state in states.items()}
                )
        maes = residuals.held_out_maes(
            {fit_no: state.settle() for fit_no, state in states.items()}
        )
    return [
        FitResult(
            state.fit.forest(state.stored) if keep_forests else None, maes[fit_no]
        )
        for fit_no, state in states.items()
    ]
