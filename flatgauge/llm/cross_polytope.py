"""Multiprobe cross-polytope locality-sensitive hashing (Andoni et al., 2015)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# For hashing, three rounds of random sign flips and a Hadamard transform approximate a uniformly random rotation.
ROTATION_STEPS = 3


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    width, n_columns = matrix.shape
    for level in range(width.bit_length() - 1):
        halves = matrix.reshape(1 << level, 2, -1)
        matrix = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return matrix.reshape(width, n_columns) / np.sqrt(width)


@dataclass(frozen=True)
class HashTables:
    """A set of `n_tables` LSH tables, each mapping a vector to one of 2 ** `bits` buckets.

    The vector dimension `width` must be a power of two. Each hash function rotates the vector and returns the nearest
    signed axis. A table concatenates enough hashes to fill `bits`; the last hash may use fewer axes.
    """

    width: int
    bits: int
    n_tables: int
    seed: int

    def probes(self, matrix: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the buckets most likely to contain each row's neighbours in each table, with its own bucket first.

        Bucket ids are unique across tables. The result has shape (rows, tables, probes).
        """
        table_buckets = [
            table_id << self.bits | self._probe(matrix, table_id, n_probes)
            for table_id in range(self.n_tables)
        ]
        return np.stack(table_buckets, axis=1)

    def _probe(self, matrix: np.ndarray, table_id: int, n_probes: int) -> np.ndarray:
        """Return the lowest-cost buckets for each row in one table.

        A bucket's cost is the sum of squared differences between the projections onto its axes and the nearest axes.
        """
        buckets = np.zeros((len(matrix), 1), np.int64)
        costs = np.zeros((len(matrix), 1))
        for bit_offset in range(0, self.bits, self.width.bit_length()):
            hash_bits = min(self.width.bit_length(), self.bits - bit_offset)
            rotated = matrix.T
            for signs in np.random.default_rng(
                [self.seed, table_id, bit_offset]
            ).choice([-1, 1], (ROTATION_STEPS, self.width)):
                rotated = hadamard_transform(rotated * signs[:, None])
            projections = rotated[: 2 ** (hash_bits - 1)].T
            projections = np.hstack([projections, -projections])
            axes, axis_costs = _select_lowest_costs(
                np.square(projections.max(axis=1, keepdims=True) - projections),
                n_probes,
            )
            best_idx, costs = _select_lowest_costs(
                (costs[:, :, None] + axis_costs[:, None]).reshape(len(matrix), -1),
                n_probes,
            )
            prefix_idx, axis_idx = np.divmod(best_idx, axes.shape[1])
            buckets = np.take_along_axis(
                buckets, prefix_idx, 1
            ) << hash_bits | np.take_along_axis(axes, axis_idx, 1)
        return buckets


def _select_lowest_costs(costs: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    indices = (
        costs.argmin(axis=1, keepdims=True)
        if k == 1
        else np.argsort(costs, axis=1, kind="stable")[:, :k]
    )
    return indices, np.take_along_axis(costs, indices, 1)
