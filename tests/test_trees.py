"""Tests for tree learners: parity with exhaustive search, consistency across execution modes, and holdout accuracy."""

import json
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from flatgauge.models import boosting_scans, random_forest
from flatgauge.models.boosting import OVERLAP, FitState
from flatgauge.models.boosting_tree import BoostingSettings
from flatgauge.models.random_forest import RandomForest
from flatgauge.models.registry import create_learner
from flatgauge.operators.lookup import local_frame
from flatgauge.operators.reshape import add_missing_columns
from flatgauge.plans import fits
from flatgauge.sources.schemas import MODELLING_TABLE

SMALL_SETTINGS = BoostingSettings(
    rounds=7, leaves=6, min_leaf_rows=5, max_depth=3, learning_rate=0.3
)
SUBSAMPLED_SETTINGS = replace(
    SMALL_SETTINGS,
    rounds=4,
    row_share=0.7,
    input_share=0.6,
    l2_penalty=3.0,
    log_target=True,
)


def boost_block(block, fit, overlap=OVERLAP):
    """Train boosted trees on a single block, without Spark or checkpointing."""
    record = {
        name: [getattr(block, name).tobytes()]
        for name in ("codes", "rents", "tickets", "is_train")
    }
    batch = pa.record_batch(record | dict(fit_nos=[[0]], residuals=[None]))
    state = FitState(fit, overlap=overlap)
    while not state.is_done:
        scan_request = state.next_order()
        state.receive(
            *scan_request.question.answer(
                boosting_scans._count([batch], {0: scan_request})
            )
        )
    return state.recent


def get_leaf_assignments(tree, block, bins):
    leaf_ids = np.zeros(len(block.rents), int)
    for new_leaf, (parent, bin_id) in enumerate(zip(tree.parents, tree.bins), start=1):
        feature_codes = block.codes[:, bins.column_of[bin_id]]
        leaf_ids[
            (leaf_ids == parent)
            & (
                feature_codes <= bin_id
                if bin_id < bins.n_ordered
                else feature_codes == bin_id
            )
        ] = new_leaf
    return leaf_ids


def predict_with_exhaustive_tree(bins, codes, labels, depth, min_rows, l2_penalty=0.0):
    """Return each row's leaf value from a tree built by evaluating every candidate split at each node."""

    def score(node_labels):
        return node_labels.sum() ** 2 / (len(node_labels) + l2_penalty)

    def get_split_mask(bin_id):
        feature_codes = codes[:, bins.column_of[bin_id]]
        return (
            feature_codes <= bin_id
            if bin_id < bins.n_ordered
            else feature_codes == bin_id
        )

    masks = map(get_split_mask, bins.candidates)
    valid_masks = (
        [mask for mask in masks if min_rows <= mask.sum() <= len(labels) - min_rows]
        if depth
        else []
    )
    gains = [
        score(labels[mask]) + score(labels[~mask]) - score(labels)
        for mask in valid_masks
    ]
    predictions = np.full(len(labels), labels.sum() / (len(labels) + l2_penalty))
    if gains and max(gains) > 0:
        best_mask = valid_masks[np.argmax(gains)]
        for mask in (best_mask, ~best_mask):
            predictions[mask] = predict_with_exhaustive_tree(
                bins, codes[mask], labels[mask], depth - 1, min_rows, l2_penalty
            )
    return predictions


def compute_holdout_mae(scored_pdf):
    return abs(scored_pdf.base_rent - scored_pdf.predicted_rent).mean()


def create_listings_df(spark, rows, feature_schema):
    return add_missing_columns(
        local_frame(
            spark, rows, f"listing_id long, {feature_schema}, base_rent double"
        ),
        MODELLING_TABLE,
    )


@pytest.mark.parametrize("max_depth, n_leaves", [(40, 31), (12, 13)])
def test_tree_size_is_bounded_only_by_leaf_and_depth_limits(spark, max_depth, n_leaves):
    """Each split isolates one postal code, so the tree is maximally unbalanced."""
    listings_df = create_listings_df(
        spark,
        [(i, f"{i % 40:05}", 500.0 + (i % 40) ** 2) for i in range(200)],
        "geo_plz string",
    )
    (tree,) = (
        create_learner("boosted", rounds=1, min_leaf_rows=5, max_depth=max_depth)
        .fit(listings_df)
        .predictor.trees
    )

    def get_depth(node):
        return (
            1 + max(get_depth(tree[node.left]), get_depth(tree[node.right]))
            if node.test
            else 0
        )

    assert (sum(not node.test for node in tree), get_depth(tree[0])) == (
        n_leaves,
        n_leaves - 1,
    )


def test_floor_outlier_does_not_prevent_splits_on_normal_floors(spark):
    rows = [(i, i % 8, 500.0 + 100 * (i % 8)) for i in range(80)]
    listings_df = create_listings_df(
        spark, [*rows, (80, 9_999_999, 1200.0)], "floor_no int"
    )
    model = create_learner("boosted", rounds=1, learning_rate=1, min_leaf_rows=5).fit(
        listings_df
    )
    scored_pdf = model.transform(listings_df).toPandas()
    assert np.allclose(scored_pdf.predicted_rent, scored_pdf.base_rent)


def test_identical_feature_rows_exceeding_subtree_limit_form_leaf_in_upper_tree(spark):
    rows = [(i, 60.0, 700.0 + i % 2 * 200) for i in range(400)]
    rows += [(i, 90.0, 1500.0) for i in range(400, 440)]
    listings_df = local_frame(
        spark, rows, "listing_id long, living_space double, base_rent double"
    )
    listings_df = add_missing_columns(listings_df, MODELLING_TABLE)
    scored_df = (
        RandomForest(trees=5, subtree_rows=100).fit(listings_df).transform(listings_df)
    )
    prediction_counts = (
        scored_df.groupBy("living_space", "predicted_rent")
        .count()
        .orderBy("living_space")
        .collect()
    )
    assert [tuple(row) for row in prediction_counts] == [
        (60, pytest.approx(800, abs=15), 400),
        (90, 1500, 40),
    ]


@pytest.mark.parametrize(
    "name, settings", [("log_boosted", {"rounds": 2}), ("random_forest", {"trees": 20})]
)
def test_prediction_equals_label_for_single_row_without_features(spark, name, settings):
    df = add_missing_columns(
        local_frame(spark, [(1, 640.1)], "listing_id long, base_rent double"),
        MODELLING_TABLE,
    )
    assert create_learner(name, **settings).fit(df).transform(
        df
    ).first().predicted_rent == pytest.approx(640.1)


def test_exported_forest_matches_trained_forest_predictions(spark, odd_dir):
    scored_pdf = fits.export_trained_forest(spark, odd_dir).toPandas()
    assert (
        list(scored_pdf.trained_rent) == list(scored_pdf.portable_rent)
        and scored_pdf.trained_rent.corr(scored_pdf.base_rent) > 0.8
    )
