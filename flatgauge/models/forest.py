"""Portable forests: additive tree ensembles that are stored as plain JSON and need no training library to score.

The JSON is `{"expm1": bool, "trees": [node]}`. A node is a leaf `{leaf_value, leaf_count}` or a split `{split_feature,
threshold, default_left, internal_count, left_child, right_child}`, where `split_feature` is an input index.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatgauge.models.batches import as_numpy
from flatgauge.operators.encoding import Encoding


class Node(NamedTuple):
    """A leaf with a `value`, or a split with a `test` (input index, threshold, default_left) and child indices."""

    n_rows: int
    value: float | None = None
    test: tuple[int, float, bool] | None = None
    left: int | None = None
    right: int | None = None


# Nodes are in topological order: the root first, and every child after its parent.
Tree = list[Node]


class InputLayout(NamedTuple):
    """Maps each model input to its encoded column. The first `n_numeric` columns are numeric."""

    column_of_input: list[int]
    n_numeric: int
    n_columns: int

    @classmethod
    def of(cls, encoding: Encoding) -> InputLayout:
        features = list(encoding.columns)
        return cls(
            [features.index(item.feature) for item in encoding.inputs],
            len(encoding.numbers),
            len(features),
        )


class SplitDecisionCache(dict):
    """Caches the mask of rows in a batch that go left at each split, so identical splits are evaluated only once."""

    def __init__(self, columns: Sequence[np.ndarray], layout: InputLayout):
        super().__init__()
        self.columns = columns
        self.layout = layout
        self.n_rows = len(columns[0])

    def __missing__(self, test: tuple[int, float, bool]) -> np.ndarray:
        input_index, threshold, default_left = test
        column_index = self.layout.column_of_input[input_index]
        values = self.columns[column_index]
        if column_index >= self.layout.n_numeric:
            one_hot = values == input_index
            self[test] = ~one_hot if 0 <= threshold < 1 else one_hot <= threshold
        else:
            self[test] = ~(values > threshold) if default_left else values <= threshold
        return self[test]


@dataclass(frozen=True)
class Forest:
    """Predicts the sum s of a row's leaf values, or exp(s) - 1 if the trees were fitted to ln(1 + rent)."""

    trees: list[Tree]
    expm1: bool = False

    @classmethod
    def from_document(cls, document: dict) -> Forest:
        """Build a forest from a parsed JSON document."""
        return cls(
            [_flatten_tree(root) for root in document["trees"]],
            bool(document.get("expm1")),
        )

    def to_json(self) -> str:
        """Serialise the forest to the portable JSON format."""
        return json.dumps(
            {"expm1": self.expm1, "trees": [_nest_tree(tree) for tree in self.trees]}
        )

    def evaluate(self, decisions: SplitDecisionCache) -> np.ndarray:
        """Score a batch. Leaves are selected with bitwise arithmetic to avoid per-row branching."""
        total = np.zeros(decisions.n_rows)
        for tree in self.trees:
            leaf_indices = list(
                np.arange(len(tree), dtype=np.min_scalar_type(len(tree)))
            )
            for index, node in reversed(list(enumerate(tree))):
                if node.test:
                    left = leaf_indices[node.left]
                    right = leaf_indices[node.right]
                    leaf_indices[index] = right ^ (
                        (left ^ right) * decisions[node.test].view(np.uint8)
                    )
                    leaf_indices[node.left] = leaf_indices[node.right] = None
            total += np.array([node.value or 0.0 for node in tree]).take(
                leaf_indices[0]
            )
        return np.expm1(total) if self.expm1 else total

    def prediction(
        self, encoding: Encoding, columns: Sequence[Column | str] | None = None
    ) -> Column:
        """Build the prediction expression over the encoded columns, or over `columns` if given."""
        layout = InputLayout.of(encoding)

        @F.arrow_udf("double")
        def forest_prediction(*inputs: pa.Array) -> pa.Array:
            return pa.array(self.evaluate(SplitDecisionCache(as_numpy(inputs), layout)))

        # Marked nondeterministic so Spark does not inline the UDF into later filters and score every row twice.
        return forest_prediction.asNondeterministic()(
            *(columns or encoding.columns.values())
        )

    def predict(self, encoded: DataFrame, encoding: Encoding, output: str) -> DataFrame:
        return encoded.withColumn(output, self.prediction(encoding))


def _flatten_tree(root: dict) -> Tree:
    tree, queue = [], [root]
    for node in queue:
        if "leaf_value" in node:
            tree.append(Node(node.get("leaf_count", 1), float(node["leaf_value"])))
        else:
            test = (
                node["split_feature"],
                float(node["threshold"]),
                node["default_left"],
            )
            tree.append(
                Node(
                    node["internal_count"],
                    test=test,
                    left=len(queue),
                    right=len(queue) + 1,
                )
            )
            queue += [node["left_child"], node["right_child"]]
    return tree


def _nest_tree(tree: Tree) -> dict:
    nested = {}
    for index, node in reversed(list(enumerate(tree))):
        if node.test:
            split = dict(
                zip(("split_feature", "threshold", "default_left"), node.test),
                internal_count=node.n_rows,
            )
            nested[index] = split | {
                "left_child": nested.pop(node.left),
                "right_child": nested.pop(node.right),
            }
        else:
            nested[index] = {"leaf_value": node.value, "leaf_count": node.n_rows}
    return nested[0]
