"""Penalised least squares in a single scan, for any number of groups and categories.

The sums of products of the inputs are sufficient statistics for a linear fit. Spark aggregates them, so skewed group
sizes do not cause skewed tasks. A single task then solves each group's sparse system of equations, whose size depends
on which categories co-occur rather than on the row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatgauge.domain import TARGET
from flatgauge.functions.listing import category
from flatgauge.operators.reshape import explode_records
from flatgauge.sources.scratch import materialize

INTERCEPT = "intercept"
WEIGHT_COLUMNS = "feature string, category string, input_index long, weight double"

# Stopping tolerances, relative to the initial gradient norm. The L1 solver converges too slowly for a tighter one.
TOLERANCE, L1_TOLERANCE = 1e-13, 1e-9
MAX_STEPS = 100_000

# Maximum number of aggregated rows per group; this many take about 2 GB in the task that solves it.
MAX_GROUP_SUMS = 5_000_000


def fit_weights(
    df: DataFrame,
    keys: Sequence[str],
    numbers: Mapping[str, Column],
    texts: Sequence[str],
    l1: float,
    l2: float,
) -> DataFrame:
    """Minimise SSE / 2 + l1 * sum |w| + l2 / 2 * sum w^2 per group, with an unpenalised intercept.

    The inputs are the scaled `numbers`, followed by the one-hot encoded `texts` with each first category dropped.
    Returns one row per group and input, with the intercept at `input_index` -1.
    """
    features = [INTERCEPT, *numbers, *texts]
    n_dense = 1 + len(numbers)

    def solve_group(products: pd.DataFrame) -> pd.DataFrame:
        system = NormalEquations(products, n_dense, l2)
        return pd.DataFrame(
            {key: products[key].iloc[0] for key in keys}
            | {
                "feature": np.take(features, system.inputs.term),
                "category": system.inputs.category,
                "input_index": np.arange(len(system.inputs)) - 1,
                "weight": (
                    system.solve_sparse(l1, len(features)) if l1 else system.solve()
                ),
            }
        )

    products = materialize(
        _sums_of_products(df, keys, [F.lit(1.0), *numbers.values()], texts)
    )
    if (
        oversized := products.groupBy(*keys)
        .count()
        .filter(F.col("count") > MAX_GROUP_SUMS)
        .first()
    ):
        raise ValueError(
            f"A linear model may have {MAX_GROUP_SUMS:,} categories and pairs of them, not {oversized}"
        )
    schema = ", ".join(
        [*(" ".join(column) for column in df.select(*keys).dtypes), WEIGHT_COLUMNS]
    )
    return products.groupBy(*keys).applyInPandas(solve_group, schema)


def _sums_of_products(
    df: DataFrame, keys: Sequence[str], dense: Sequence[Column], texts: Sequence[str]
) -> DataFrame:
    """For each input and co-occurring category pair, sum its products with each dense term and the target."""
    dense_cols = [f"_dense_{term}" for term in range(len(dense))]
    categories = [
        (term, category(name)) for term, name in enumerate(texts, start=len(dense))
    ]

    def build_entry(
        first: tuple, second: tuple = (-1, ""), value: Column | float = 1.0
    ) -> dict:
        return dict(
            term=first[0],
            category=first[1],
            other_term=second[0],
            other_category=second[1],
            value=value,
        )

    entries = [
        build_entry((term, ""), value=F.col(col_name))
        for term, col_name in enumerate(dense_cols)
    ]
    entries += [build_entry(item) for item in categories] + [
        build_entry(*pair) for pair in combinations(categories, 2)
    ]
    sums = F.array(
        *[F.sum(F.col("value") * F.col(col_name)) for col_name in (*dense_cols, TARGET)]
    )
    return (
        df.withColumns(dict(zip(dense_cols, dense)))
        .select(*keys, *dense_cols, TARGET, explode_records(entries))
        .groupBy(*keys, "term", "category", "other_term", "other_category")
        .agg(sums.alias("sums"))
    )


class NormalEquations:
    """One group's normal equations: dense columns for numeric inputs and co-occurrence counts for category pairs."""

    def __init__(self, products: pd.DataFrame, n_dense: int, l2: float):
        single_terms = products[products.other_term < 0].sort_values(
            ["term", "category"]
        )
        self.inputs = single_terms[
            (single_terms.term < n_dense) | single_terms.term.duplicated()
        ]
        sums = np.stack(self.inputs.sums)
        self.n_dense = n_dense
        self.dense = sums[:, :n_dense]
        self.targets = sums[:, n_dense]

        input_keys = pd.MultiIndex.from_frame(self.inputs[["term", "category"]])
        rows = input_keys.get_indexer(
            pd.MultiIndex.from_frame(products[["term", "category"]])
        )
        cols = input_keys.get_indexer(
            pd.MultiIndex.from_frame(products[["other_term", "other_category"]])
        )
        is_pair = (rows >= 0) & (cols >= 0)
        self.one = rows[is_pair]
        self.other = cols[is_pair]
        self.together = np.stack(products.sums)[is_pair, 0]

        self.sparse_diagonal = np.r_[
            0.0, np.full(n_dense - 1, l2), self.dense[n_dense:, 0] + l2
        ]
        diagonal = (
            self.sparse_diagonal
            + np.r_[self.dense.diagonal(), np.zeros(len(sums) - n_dense)]
        )
        self.scale = np.where(diagonal > 0, diagonal, 1.0)

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the system matrix, including the L2 penalty, by a vector."""
        result = self.dense @ vector[: self.n_dense] + self.sparse_diagonal * vector
        result[: self.n_dense] += vector[self.n_dense :] @ self.dense[self.n_dense :]
        np.add.at(result, self.one, self.together * vector[self.other])
        np.add.at(result, self.other, self.together * vector[self.one])
        return result

    def size(self, gradient: np.ndarray) -> float:
        """Return the squared norm of a gradient, scaled by the diagonal preconditioner."""
        return gradient @ (gradient / self.scale)

    def solve(self) -> np.ndarray:
        """Solve for the weights without an L1 penalty, using preconditioned conjugate gradients."""
        weights = np.zeros(len(self.targets))
        residual = self.targets
        direction = self.targets / self.scale
        for _ in range(MAX_STEPS):
            squared_norm = self.size(residual)
            if squared_norm <= TOLERANCE**2 * self.size(self.targets):
                return weights
            matvec = self.times(direction)
            step_size = squared_norm / (direction @ matvec)
            weights = weights + step_size * direction
            residual = residual - step_size * matvec
            direction = (
                residual / self.scale + self.size(residual) / squared_norm * direction
            )
        raise ArithmeticError("The normal equations did not converge")

    def solve_sparse(self, l1: float, inputs_per_row: int) -> np.ndarray:
        """Solve for the weights with an L1 penalty, using FISTA (Beck and Teboulle, 2009)."""
        step_size = 1 / (inputs_per_row * self.scale)
        penalty = np.r_[0.0, np.full(len(self.targets) - 1, l1)]
        weights = np.zeros(len(self.targets))
        lookahead = np.zeros(len(self.targets))
        n_descents = 0
        for _ in range(MAX_STEPS):
            unthresholded = lookahead - step_size * (
                self.times(lookahead) - self.targets
            )
            new_weights = np.sign(unthresholded) * np.maximum(
                np.abs(unthresholded) - step_size * penalty, 0
            )
            gradient = (lookahead - new_weights) / step_size
            if self.size(gradient) <= L1_TOLERANCE**2 * self.size(self.targets):
                return new_weights
            n_descents = n_descents + 1 if gradient @ (new_weights - weights) < 0 else 0
            weights, lookahead = new_weights, new_weights + n_descents / (
                n_descents + 3
            ) * (new_weights - weights)
        raise ArithmeticError("The normal equations did not converge")
