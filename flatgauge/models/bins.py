"""Histogram binning and split finding for the tree learners.

Each feature of a row maps to exactly one bin, so a row updates 13 counters regardless of the number of one-hot inputs.
Histograms are additive across partitions, so a tree can train on all rows without shuffling them.

Each counter is a complex number: the real part is the label sum and the imaginary part is the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from flatgauge.models.forest import InputLayout

# Sentinel bin index for a node that is not split.
LEAF = -1

# Split threshold for one-hot inputs.
CATEGORY_THRESHOLD = 0.5

# Standard constant for multiplicative hashing of small integers.
GOLDEN_RATIO_32 = 0x9E3779B1


class BestSplits(NamedTuple):
    """The best split per node: its candidate index, its gain (non-positive if no split helps) and its inside counter.

    `scores` ranks all of a node's candidates, with 0 for invalid ones.
    """

    position: np.ndarray
    gain: np.ndarray
    inside: np.ndarray
    scores: np.ndarray


class Bins:
    """The bin layout of a training set: each numeric feature's bins, a "no input" bin, then one bin per one-hot input.

    The "inside" of a split is the rows that match it: those at or below a numeric bin, or with a one-hot input set.
    `cuts` holds each numeric feature's thresholds and `starts` its first bin. Numeric bins are the first `n_ordered` of
    all `count` bins. `input_of` and `column_of` map a bin to its input and feature, and `candidates` lists the bins
    eligible for a split. Only the one-hot inputs in `inputs` (all by default) get a bin; the rest map to "no input".
    """

    def __init__(
        self,
        cuts: Sequence[np.ndarray],
        layout: InputLayout,
        inputs: Sequence[int] | None = None,
    ):
        self.cuts = cuts
        self.inputs = np.array(
            range(len(cuts), len(layout.column_of_input)) if inputs is None else inputs,
            np.int64,
        )
        bins_per_feature = [len(thresholds) + 1 for thresholds in cuts]
        self.starts = np.cumsum([0, *bins_per_feature])
        self.n_ordered = int(self.starts[-1])
        self.n_columns = layout.n_columns
        self.input_of = np.r_[
            np.repeat(np.arange(len(cuts)), bins_per_feature), -1, self.inputs
        ]
        self.column_of = np.take(layout.column_of_input, self.input_of)
        self.count = len(self.input_of)
        self.dtype = np.min_scalar_type(self.count)
        self.candidates = np.setdiff1d(
            np.arange(self.count), [*(self.starts[1:] - 1), self.n_ordered]
        )

    @property
    def tickets(self) -> np.ndarray:
        """A 32-bit hash of each bin's input index, used for feature subsampling."""
        hashes = (self.input_of + 2).astype(np.uint32) * np.uint32(GOLDEN_RATIO_32)
        return (hashes ^ (hashes >> 15)) * np.uint32(GOLDEN_RATIO_32)

    def locate(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Map encoded columns to a matrix of bin indexes with shape (rows, features)."""
        numeric = [
            start + cuts.searchsorted(values)
            for start, cuts, values in zip(self.starts, self.cuts, columns)
        ]
        # Out-of-range input indexes are clipped to the first or last entry, both of which map to the "no input" bin.
        input_to_bin = np.full(
            self.inputs.max(initial=0) + 3, self.n_ordered, self.dtype
        )
        input_to_bin[self.inputs + 1] = np.arange(self.n_ordered + 1, self.count)
        categorical = [
            input_to_bin.take(indexes + 1, mode="clip")
            for indexes in columns[len(self.cuts) :]
        ]
        return np.column_stack(
            [codes.astype(self.dtype) for codes in numeric] + categorical
        )

    def without_rare_inputs(
        self, rows_per_bin: np.ndarray, min_rows: int
    ) -> tuple[Bins, np.ndarray]:
        """Drop one-hot bins with too few rows to split on. Return the remaining bins and their original indexes."""
        retained_bins = np.flatnonzero(
            (np.arange(self.count) <= self.n_ordered) | (rows_per_bin >= min_rows)
        )
        columns = [
            *range(len(self.cuts)),
            *self.column_of[retained_bins[self.n_ordered + 1 :]],
        ]
        return (
            Bins(self.cuts, InputLayout(columns, len(self.cuts), self.n_columns)),
            retained_bins,
        )

    def test(self, bin_no: int) -> tuple[int, float, bool]:
        """Return a bin's split condition in the portable forest format. Missing values are routed like the mean, 0."""
        index = int(self.input_of[bin_no])
        is_numeric = bin_no < self.n_ordered
        threshold = (
            float(self.cuts[index][bin_no - self.starts[index]])
            if is_numeric
            else CATEGORY_THRESHOLD
        )
        return index, threshold, threshold >= 0

    def histograms(
        self, codes: np.ndarray, counters: np.ndarray, nodes: np.ndarray, n_nodes: int
    ) -> np.ndarray:
        """Build one histogram per node by adding each row's counter to its bins."""
        totals = np.zeros(n_nodes * self.count, complex)
        offsets = nodes.astype(np.min_scalar_type(len(totals))) * self.count
        flat_idx = (
            codes.ravel() + offsets.repeat(self.n_columns)
            if n_nodes > 1
            else codes.ravel()
        )
        np.add.at(totals, flat_idx, counters.repeat(self.n_columns))
        return totals.reshape(n_nodes, self.count)

    def totals(self, histograms: np.ndarray) -> np.ndarray:
        """Return the total counter (label sum and row count) of each histogram."""
        return (
            histograms[:, : self.starts[1]].sum(axis=1)
            if self.cuts
            else histograms.sum(axis=1) / self.n_columns
        )

    def insides(self, histograms: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return each histogram's inside counter per candidate split, followed by its total. Mutates `histograms`."""
        total = self.totals(histograms)
        # Each feature's bins sum to the total, so subtracting it at a feature's first bin resets the cumulative sum.
        histograms[:, self.starts[1:-1]] -= total[:, None]
        numeric = histograms[:, : self.n_ordered]
        numeric.cumsum(axis=1, out=numeric)
        return np.concatenate(
            [histograms.take(candidates, axis=1), total[:, None]], axis=1
        )

    def best_bins(
        self, histograms: np.ndarray, min_rows: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each histogram's best split bin over all inputs (`LEAF` if none), its inside counter and the total.

        Empty bins are skipped: they split no better than the preceding bin, and most bins are empty deep in a tree.
        Mutates `histograms`.
        """
        total = self.totals(histograms)
        counters = histograms.ravel()
        flat_idx = np.flatnonzero(histograms.imag > 0)
        node = flat_idx // self.count
        bin_no = flat_idx - node * self.count
        inside = counters.take(flat_idx)
        node_total = total.take(node)
        numeric = np.flatnonzero(bin_no < self.n_ordered)
        feature_ends = np.flatnonzero(
            np.diff((node * self.n_columns + self.input_of.take(bin_no)).take(numeric))
            != 0
        )
        inside[numeric[feature_ends + 1]] -= node_total[numeric[feature_ends]]
        inside[numeric] = inside.take(numeric).cumsum()
        scores = np.zeros(histograms.shape)
        counters[flat_idx], scores.ravel()[flat_idx] = inside, _score_splits(
            inside, node_total, min_rows, 0.0, bin_no != self.n_ordered
        )
        best_bin = scores.argmax(axis=1)
        best_flat_idx = np.arange(len(best_bin)) * self.count + best_bin
        return (
            np.where(scores.take(best_flat_idx) > 0, best_bin, LEAF),
            counters[best_flat_idx],
            total,
        )


def find_best_splits(
    counters: np.ndarray,
    min_rows: int,
    l2_penalty: float = 0.0,
    is_eligible: np.ndarray | bool = True,
) -> BestSplits:
    """For each row of `Bins.insides`, find the split with the lowest L2-penalised squared error.

    A split must leave at least `min_rows` rows on each side. `is_eligible` can mask out further candidates.

    Given weights a and b (row count plus penalty) and label sums s and t for the two sides, s^2/a + t^2/b equals a
    per-node constant plus (a + b) / ab times the squared deviation of s from its weighted share of s + t. The product
    ab is also used to detect a side with too few rows.
    """
    scores = _score_splits(
        counters, counters[:, -1:], min_rows, l2_penalty, is_eligible
    )
    total = counters[:, -1]
    best = (np.arange(len(scores)), scores.argmax(axis=1))
    weight = np.maximum(total.imag, 1) + 2 * l2_penalty
    extra_leaf_penalty = total.real**2 * l2_penalty / (weight * (weight - l2_penalty))
    return BestSplits(
        best[1], scores[best] * weight - extra_leaf_penalty, counters[best], scores
    )


def _score_splits(
    counters: np.ndarray,
    total: np.ndarray,
    min_rows: int,
    l2_penalty: float,
    is_eligible: np.ndarray | bool,
) -> np.ndarray:
    min_weight = min_rows - 0.5 + l2_penalty
    weight = np.maximum(total.imag, 1) + 2 * l2_penalty
    inside_weight = counters.imag + l2_penalty
    weight_product = inside_weight * (weight - inside_weight)
    deviation = counters.real - inside_weight * (total.real / weight)
    has_min_rows = weight_product > np.where(
        weight > 2 * min_weight, min_weight * (weight - min_weight), np.inf
    )
    return (
        deviation
        * deviation
        / np.where(has_min_rows & is_eligible, weight_product, np.inf)
    )
