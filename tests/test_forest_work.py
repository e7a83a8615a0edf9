"""Tests that random forest cost scales with the row count, not with rows times nodes."""

import numpy as np

from flatgauge.models import deep_trees, random_forest
from flatgauge.models.bins import LEAF, Bins
from flatgauge.models.deep_trees import LevelOrderTrees, BootstrapSample
from flatgauge.models.forest import InputLayout
from tests.test_tree_work import BINS, SUMMARY, make_random_block, stored

SEED = 987654321


def test_multiple_blocks_yield_one_sample_per_selected_node():
    block = make_random_block()
    sample = BootstrapSample.drawn(block, SEED, SUMMARY.unit())
    top_tree = LevelOrderTrees.grown(BINS, sample, 3, 4)
    is_selected = (top_tree.bins == LEAF) & (np.arange(15) % 3 == 0)
    leaf_ids = top_tree.descend(BINS, sample.codes, 0)
    (node_samples,) = map(
        list,
        random_forest._bootstrap_samples(
            stored(block), SUMMARY, [SEED], top_tree, is_selected
        ),
    )
    assert sorted(node for node, _ in node_samples) == [9, 12]
    assert all(
        all(map(np.array_equal, actual, sample.take(leaf_ids == node)))
        for node, actual in node_samples
    )


def test_single_traversal_covers_top_tree_and_attached_subtrees():
    sample = BootstrapSample.drawn(make_random_block(), SEED, SUMMARY.unit())
    top_tree, full_tree = (
        LevelOrderTrees.grown(BINS, sample, depth, 4) for depth in (3, 7)
    )
    leaf_ids = top_tree.descend(BINS, sample.codes, 0)
    merged_tree = top_tree.grafted(
        {
            node: LevelOrderTrees.grown(BINS, sample.take(leaf_ids == node), 4, 4)
            for node in np.unique(leaf_ids)
        }
    )
    assert np.array_equal(
        *(
            tree.values[tree.descend(BINS, sample.codes, 0)]
            for tree in (merged_tree, full_tree)
        )
    )


def test_histogram_subtraction_skips_larger_child_of_large_node(monkeypatch):
    sample = BootstrapSample.drawn(make_random_block(), SEED, SUMMARY.unit())
    row_counts = []
    histograms = Bins.histograms
    monkeypatch.setattr(
        Bins,
        "histograms",
        lambda *args: row_counts.append(len(args[1])) or histograms(*args),
    )
    tree = LevelOrderTrees.grown(BINS, sample, 7, 4)
    assert sum(row_counts) <= (1 + 6 / 2) * len(sample.labels)
    monkeypatch.setattr(deep_trees, "BINS_PER_ROW", 0)
    assert tree.pack(0) == LevelOrderTrees.grown(BINS, sample, 7, 4).pack(0)


def test_category_bin_lookup_avoids_search(monkeypatch):
    bins = Bins([], InputLayout([0] * 9, 0, 1), [0, 2, 5])
    monkeypatch.delattr(np, "isin")
    assert bins.locate([np.arange(-1, 9)]).ravel().tolist() == [
        0,
        1,
        0,
        2,
        0,
        0,
        3,
        0,
        0,
        0,
    ]
