"""Exact near-duplicate vector detection using an epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity of at least c lie within epsilon = sqrt(2 - 2c) of each other, as do their
projections onto the leading principal axes. Vectors are sorted by their cell in an epsilon-wide grid over these axes,
which places similar vectors in nearby intervals of the sort order. Two intervals are joined by recursively joining
their subintervals, pruning pairs whose bounding boxes are more than epsilon apart. Spark joins run the recursion down
to the block level, and tasks continue it within each block pair. Instead of all matching pairs, a task returns a match
count and a single edge per vector.

No match is missed, but pruning depends on the data: few intervals can be pruned when the vectors are isotropic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatgauge.llm.arrays import columns, to_list_array, list_view
from flatgauge.llm.components import connected_components
from flatgauge.llm.skew import salted_join
from flatgauge.llm.vectors import (
    as_matrix,
    content_hash,
    is_valid_vector,
    deduplicate_by_id,
    compute_pair_cosines,
    normalise_rows,
)
from flatgauge.operators.ranking import number_rows
from flatgauge.sources.scratch import materialize

BLOCK_ROWS = 2048
LEAF_ROWS = 256
# Number of subintervals per interval above the block level.
FAN_OUT = 8
# Well above the floating-point error of a cosine similarity or a squared distance.
TOLERANCE = 1e-9

GROUP_KEYS = ["label", "n_components"]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    n_axes: int = 8,
    sample_rows: int = 4096,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Match all vectors with the same `label` and dimension whose cosine similarity is at least `min_cosine`.

    Returns one row per id with `vec_id`, `n_links` (the number of direct matches), `component_id` (the smallest id in
    the connected component) and `kept`. Vectors that are null or zero, contain a null or non-finite value, or have a
    null label never match. Otherwise, identical vectors always match. Rows are deduplicated by id, keeping the greatest
    by label and embedding.

    The `n_axes` principal axes are fitted on a sample of at most `sample_rows` vectors. These parameters and
    `block_rows` only affect pruning, not the result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    max_sq_dist = 2 - 2 * min_cosine + TOLERANCE
    content_key = F.when(
        is_valid_vector() & F.col("label").isNotNull(),
        content_hash("label", "embedding"),
    )
    vectors = materialize(
        deduplicate_by_id(embeddings, "label", "embedding").withColumn(
            "content", content_key
        )
    )
    valid_vectors = vectors.filter("content IS NOT NULL")
    distinct_vectors = valid_vectors.groupBy("content").agg(
        F.min("vec_id").alias("node"),
        F.count("*").alias("n_copies"),
        F.first("label").alias("label"),
        F.first("embedding").alias("embedding"),
    )

    axes = _fit_principal_axes(valid_vectors, n_axes, sample_rows)
    sorted_vectors = _assign_grid_blocks(
        materialize(distinct_vectors.withColumn("point", _project(axes))),
        math.sqrt(max_sq_dist),
        block_rows,
    )
    matches = materialize(
        _join_blocks(
            sorted_vectors,
            find_candidate_block_pairs(sorted_vectors, axes.shape[1], max_sq_dist),
            min_cosine,
            max_sq_dist,
        )
    )

    link_counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    per_content = sorted_vectors.join(link_counts, "node", "left")
    per_content = per_content.join(
        connected_components(matches.select("node", "root")), "node", "left"
    ).select(
        "content",
        (F.zeroifnull("n_links") + F.col("n_copies") - 1).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"),
    )
    valid_results = salted_join(
        valid_vectors.select("vec_id", "content"), per_content, "content", "vec_id"
    ).drop("content")
    invalid_results = vectors.filter("content IS NULL").select(
        "vec_id", F.lit(0), "vec_id"
    )
    return valid_results.union(invalid_results).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


def _fit_principal_axes(
    vectors: DataFrame, n_axes: int, sample_rows: int
) -> np.ndarray:
    """Run PCA on a sample of the normalised vectors and return the leading axes as orthonormal columns."""
    sample = (
        vectors.orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(sample_rows)
        .select("embedding")
        .toArrow()
    )
    if not len(sample):
        return np.ones((1, 1))
    unit_vectors = normalise_rows(as_matrix(sample["embedding"]))
    return (
        np.linalg.svd(unit_vectors - unit_vectors.mean(axis=0), full_matrices=False)
        .Vh[:n_axes]
        .T
    )


def _project(axes: np.ndarray) -> Column:
    def project(vectors: pa.Array) -> pa.Array:
        points = normalise_rows(as_matrix(vectors, len(axes)))[:, : len(axes)] @ axes
        return to_list_array(points.ravel(), np.arange(len(points) + 1) * axes.shape[1])

    return F.arrow_udf(project, "array<double>")("embedding")


def _assign_grid_blocks(
    points: DataFrame, epsilon: float, block_rows: int
) -> DataFrame:
    """Add each vector's row number (`place`) and `block` within its group, using a range-partitioned sort by cell."""
    cell = F.transform("point", lambda value: F.floor(value / epsilon))
    with_cells = points.withColumns({"n_components": F.size("embedding"), "cell": cell})
    numbered = number_rows(with_cells, GROUP_KEYS, ["cell", "node"], "place").drop(
        "cell"
    )
    return materialize(
        numbered.withColumn("block", F.floor((F.col("place") - 1) / block_rows))
    )


def find_candidate_block_pairs(
    sorted_vectors: DataFrame, n_axes: int, max_sq_dist: float
) -> DataFrame:
    """Return each group's block pairs (`one` <= `other`) with bounding boxes within squared distance `max_sq_dist`."""

    def compute_bounding_boxes(
        df: DataFrame, interval: Column, low_col: str, high_col: str
    ) -> DataFrame:
        return df.groupBy(*GROUP_KEYS, interval.alias("block")).agg(
            F.array(*(F.min(F.col(low_col)[axis]) for axis in range(n_axes))).alias(
                "low"
            ),
            F.array(*(F.max(F.col(high_col)[axis]) for axis in range(n_axes))).alias(
                "high"
            ),
        )

    def compute_axis_distance(axis: int) -> Column:
        gap_above, gap_below = (
            F.col(f"{a}_low")[axis] - F.col(f"{b}_high")[axis]
            for a, b in (sides, sides[::-1])
        )
        return F.greatest(gap_above, gap_below, F.lit(0.0))

    sides = ("one", "other")
    block_boxes = materialize(
        compute_bounding_boxes(sorted_vectors, F.col("block"), "point", "point")
    )
    last_block = block_boxes.agg(F.max("block")).first()[0] or 0
    pairs = block_boxes.filter("block = 0").select(
        *GROUP_KEYS, *(F.col("block").alias(side) for side in sides)
    )
    for span in reversed(
        [
            FAN_OUT**level
            for level in range(last_block.bit_length())
            if FAN_OUT**level <= last_block
        ]
    ):
        interval_boxes = compute_bounding_boxes(
            block_boxes, F.floor(F.col("block") / span), "low", "high"
        )
        for side in sides:
            subintervals = F.explode(
                F.sequence(F.col(side) * FAN_OUT, (F.col(side) + 1) * FAN_OUT - 1)
            )
            side_boxes = interval_boxes.toDF(
                *GROUP_KEYS, side, f"{side}_low", f"{side}_high"
            )
            pairs = pairs.withColumn(side, subintervals).join(
                side_boxes, [*GROUP_KEYS, side]
            )
        is_close = (
            sum(compute_axis_distance(axis) ** 2 for axis in range(n_axes))
            <= max_sq_dist
        )
        pairs = pairs.filter((F.col("one") <= F.col("other")) & is_close).select(
            *GROUP_KEYS, *sides
        )
    return pairs


def _join_blocks(
    sorted_vectors: DataFrame, pairs: DataFrame, min_cosine: float, max_sq_dist: float
) -> DataFrame:
    """Return the match count and local component `root` of each matched vector in each block pair."""
    tile_blocks = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("one", "other")))
    )
    tile_rows = (
        sorted_vectors.drop("content")
        .hint("merge")
        .join(tile_blocks, [*GROUP_KEYS, "block"])
    )
    return tile_rows.groupBy(*GROUP_KEYS, "one", "other").applyInArrow(
        lambda tile: _join_tile(tile.sort_by("place"), min_cosine, max_sq_dist),
        "node long, n_links long, root long",
    )


def _join_tile(tile: pa.Table, min_cosine: float, max_sq_dist: float) -> pa.Table:
    nodes, n_copies, blocks = columns(tile, "node", "n_copies", "block")
    matrix = as_matrix(tile["embedding"])
    points = list_view(tile["point"])[0].reshape(len(tile), -1)
    unit_vectors = normalise_rows(matrix)
    left_block = slice(0, int(np.searchsorted(blocks, blocks[0], "right")))
    right_block = (
        slice(left_block.stop, len(tile)) if left_block.stop < len(tile) else left_block
    )

    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in _iter_candidate_leaf_pairs(
        points, left_block, right_block, max_sq_dist
    ):
        cosines = unit_vectors[left] @ unit_vectors[right].T
        left_idx, right_idx = np.nonzero(cosines >= min_cosine - TOLERANCE)
        is_match = cosines[left_idx, right_idx] >= min_cosine + TOLERANCE
        borderline = np.flatnonzero(~is_match)
        is_match[borderline] = (
            compute_pair_cosines(
                matrix[left], matrix[right], left_idx[borderline], right_idx[borderline]
            )
            >= min_cosine
        )
        left_idx = left_idx + left.start
        right_idx = right_idx + right.start
        is_match &= left_idx < right_idx
        left_idx = left_idx[is_match]
        right_idx = right_idx[is_match]
        np.add.at(n_links, left_idx, n_copies[right_idx])
        np.add.at(n_links, right_idx, n_copies[left_idx])
        roots = _union_components(roots, left_idx, right_idx)

    min_node_ids = nodes.copy()
    np.minimum.at(min_node_ids, roots, nodes)
    return pa.table(
        {"node": nodes, "n_links": n_links, "root": min_node_ids[roots]}
    ).filter(n_links > 0)


def _iter_candidate_leaf_pairs(
    points: np.ndarray, left: slice, right: slice, max_sq_dist: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two intervals and yield the leaf pairs that cannot be pruned by bounding box distance.

    `left` must equal or precede `right`.
    """
    gap_above = points[left].min(axis=0) - points[right].max(axis=0)
    gap_below = points[right].min(axis=0) - points[left].max(axis=0)
    if np.square(np.maximum(np.maximum(gap_above, gap_below), 0)).sum() > max_sq_dist:
        return
    child_pairs = [
        (left_child, right_child)
        for left_child in _bisect_slice(left)
        for right_child in _bisect_slice(right)
        if left_child.start <= right_child.start
    ]
    if len(child_pairs) == 1:
        yield left, right
    else:
        for left_child, right_child in child_pairs:
            yield from _iter_candidate_leaf_pairs(
                points, left_child, right_child, max_sq_dist
            )


def _bisect_slice(rows: slice) -> list[slice]:
    middle = (rows.start + rows.stop) // 2
    return (
        [slice(rows.start, middle), slice(middle, rows.stop)]
        if rows.stop - rows.start > LEAF_ROWS
        else [rows]
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the union-find trees connected by each edge. `roots` is fully path-compressed on input and output."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
