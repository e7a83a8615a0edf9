"""Feature bundling for faster histogram construction.

Low-cardinality or correlated features have few distinct value combinations. Aggregating each row once per bundle of
such features and then rolling the combinations up into bins gives the same histograms with far less work per row.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from flatgauge.models.batches import pick
from flatgauge.models.bins import Bins
from flatgauge.models.row_sets import pack_bits

# A feature is added to a bundle only if the bundle still averages at least this many rows per combination.
ROWS_PER_COMBINATION = 128


class FeatureBundles(NamedTuple):
    """Bundled features. `cells` holds the combination ID per bundle and row, and `starts` each bundle's first ID.

    For each feature, `bundle_of` gives its bundle and `bin_of` its bin in each combination of that bundle. `present`
    lists its non-empty bins, and `digits` stores each row's index into that list as bit planes.
    """

    cells: np.ndarray
    starts: np.ndarray
    bundle_of: np.ndarray
    bin_of: np.ndarray
    present: list[list[int]]
    digits: list[np.ndarray]

    @classmethod
    def of(cls, codes: np.ndarray) -> FeatureBundles:
        """Greedily add each feature, highest cardinality first, to the bundle that grows by the smallest factor."""
        max_size = len(codes) // ROWS_PER_COMBINATION
        columns = np.ascontiguousarray(codes.T)
        factorized = list(map(_factorize, columns))
        bundles = []
        bundle_of = np.zeros(len(columns), int)
        for feature in np.argsort([-size for _, size in factorized], kind="stable"):
            values, size = factorized[feature]
            merged = {
                idx: _factorize(ids * size + values)
                for idx, (ids, n) in enumerate(bundles)
                if n <= max_size
            }
            growth = {
                idx: n / bundles[idx][1]
                for idx, (_, n) in merged.items()
                if n <= max_size
            }
            bundle_of[feature] = idx = min(growth, key=growth.get, default=len(bundles))
            bundles[idx : idx + 1] = [merged.get(idx, factorized[feature])]
        starts = np.cumsum([0, *(size for _, size in bundles)])
        combination_ids = np.array(
            [ids + start for (ids, _), start in zip(bundles, starts)]
        )
        bin_of = np.zeros((len(columns), starts[-1]), codes.dtype)
        for lookup, bundle, column in zip(bin_of, bundle_of, columns):
            lookup[combination_ids[bundle]] = column
        present = [np.flatnonzero(np.bincount(column)).tolist() for column in columns]
        planes = [
            _to_bit_planes(indices.astype(codes.dtype), size)
            for indices, size in factorized
        ]
        return cls(
            combination_ids.astype(np.min_scalar_type(starts[-1])),
            starts,
            bundle_of,
            bin_of,
            present,
            planes,
        )

    def first(self, n_rows: int) -> FeatureBundles:
        """Return the first `n_rows` rows. Trailing bits in the last word of each bitset are undefined."""
        return self._replace(
            cells=self.cells[:, :n_rows],
            digits=[planes[:, : -(-n_rows // 64)] for planes in self.digits],
        )

    def insides(self, bins: Bins, splits: Sequence[int]) -> Iterator[np.ndarray]:
        """Yield a bitset of the rows matching each split. Compares indices bit by bit, memoizing shared low bits."""
        no_rows = np.zeros(self.digits[0].shape[1], np.uint64)
        cache = {}
        all_rows = ~no_rows
        inverted_planes = [~planes for planes in self.digits]
        for bin_no, feature in zip(splits, bins.column_of[splits].tolist()):
            idx = bisect_right(self.present[feature], bin_no) - 1
            is_range = bin_no < bins.n_ordered
            if idx < 0 or not (is_range or self.present[feature][idx] == bin_no):
                yield no_rows
                continue
            rows = all_rows
            for bit in range(len(inverted_planes[feature])):
                key = feature, bit, idx % (2 << bit)
                if key not in cache:
                    is_zero = inverted_planes[feature][bit]
                    is_one = self.digits[feature][bit]
                    cache[key] = (
                        (rows | is_zero if is_range else rows & is_one)
                        if idx >> bit & 1
                        else rows & is_zero
                    )
                rows = cache[key]
            yield rows

    def codes(self) -> np.ndarray:
        """Decode the bundles into a matrix of bin codes with shape (rows, features)."""
        ids = self.cells.astype(np.intp)
        return np.array(
            [
                pick(lookup, ids[bundle])
                for lookup, bundle in zip(self.bin_of, self.bundle_of)
            ]
        ).T

    def histograms(self, counters: np.ndarray, n_bins: int) -> np.ndarray:
        """Roll up each row of per-combination counters into a per-bin histogram."""
        totals = np.zeros(len(counters) * n_bins, counters.dtype)
        offsets = np.arange(len(counters))[:, None] * n_bins
        for lookup, bundle in zip(self.bin_of, self.bundle_of):
            span = slice(*self.starts[bundle : bundle + 2])
            np.add.at(
                totals, (offsets + lookup[span]).ravel(), counters[:, span].ravel()
            )
        return totals.reshape(len(counters), n_bins)


def _to_bit_planes(indices: np.ndarray, cardinality: int) -> np.ndarray:
    return pack_bits(
        indices
        & 1 << np.arange((cardinality - 1).bit_length(), dtype=indices.dtype)[:, None]
        > 0
    )


def _factorize(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each value's index among the sorted distinct values, and the distinct count."""
    is_present = np.bincount(values) > 0
    return pick(is_present.cumsum() - 1, values), int(is_present.sum())
