"""Tests for forest scoring and feature attributions against their definitions."""

import numpy as np
import pandas as pd
import pytest
from flatgauge.models.forest import Forest
from flatgauge.plans import explanations
from flatgauge.plans.inputs import store
from flatgauge.sources.schemas import MODELLING_TABLE


def get_feature_input_mask(feature, input_names):
    return np.array(
        [
            name == f"num__{feature}" or name.startswith(f"cat__{feature}_")
            for name in input_names
        ]
    )


def make_random_tree(rng, depth, n_rows):
    if depth == 0 or n_rows < 2 or rng.random() < 0.1:
        return {"leaf_value": rng.normal(), "leaf_count": n_rows}
    n_left = int(rng.integers(1, n_rows))
    return {
        "split_feature": int(rng.integers(6)),
        "threshold": float(rng.choice([-1, 0, 0.5, 1])),
        "default_left": bool(rng.integers(2)),
        "internal_count": n_rows,
        "left_child": make_random_tree(rng, depth - 1, n_left),
        "right_child": make_random_tree(rng, depth - 1, n_rows - n_left),
    }


def test_model_agnostic_importance_is_deterministic(spark, odd_dir):
    first, second = (
        explanations.explain_model_agnostic(spark, odd_dir).collect() for _ in range(2)
    )
    assert first == second and len(first) == 13
