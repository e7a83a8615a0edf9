"""Brute-force reference implementations of the library's calculations, independent of Spark and the library's code."""

import itertools
import json
import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd

from flatgauge.domain import NUMERIC_FEATURES, TEXT_FEATURES


def fitted_inputs(training_df: pd.DataFrame, flats_df: pd.DataFrame) -> pd.DataFrame:
    """Build the dense feature matrix for `flats_df`, with preprocessing fitted on `training_df`."""
    features = {}
    for name in NUMERIC_FEATURES:
        median = training_df[name].dropna().median()
        imputed = training_df[name].fillna(median)
        scale = imputed.std(ddof=0) if imputed.nunique() > 1 else 1
        features[f"num__{name}"] = (
            (flats_df[name].fillna(median) - imputed.mean()) / scale
        ).fillna(0)
    for name in TEXT_FEATURES:
        for category in sorted(set(training_df[name].fillna("unknown")))[1:]:
            features[f"cat__{name}_{category}"] = (
                flats_df[name].fillna("unknown") == category
            )
    return pd.DataFrame(features).astype(float)


def ridge_predictions(
    training_df: pd.DataFrame, flats_df: pd.DataFrame, penalty: float = 1.0
) -> np.ndarray:
    features = fitted_inputs(training_df, training_df).to_numpy()
    rents = training_df.base_rent.to_numpy()
    means = features.mean(axis=0)
    n_features = features.shape[1]
    augmented_matrix = np.vstack(
        [features - means, math.sqrt(penalty) * np.eye(n_features)]
    )
    weights = np.linalg.lstsq(
        augmented_matrix, np.r_[rents - rents.mean(), np.zeros(n_features)]
    )[0]
    return (
        fitted_inputs(training_df, flats_df).to_numpy() - means
    ) @ weights + rents.mean()


def saved_inputs(data_dir: str, flats_df: pd.DataFrame) -> pd.DataFrame:
    """Build the dense feature matrix for `flats_df` using the preprocessing parameters saved in `data_dir`."""
    features = {}
    for row in pd.read_parquet(f"{data_dir}/saved_scaling.parquet").itertuples():
        scaled = (
            flats_df[row.feature].fillna(row.fill_value) - row.center
        ) / row.spread
        features[row.input_index] = scaled.rename(row.input_name)
    for row in pd.read_parquet(f"{data_dir}/saved_categories.parquet").itertuples():
        features[row.input_index] = (
            flats_df[row.feature].fillna("unknown") == row.category
        ).rename(row.input_name)
    return pd.concat([features[index] for index in sorted(features)], axis=1).astype(
        float
    )


def saved_document(data_dir: str, name: str) -> dict:
    return json.loads(
        pd.read_parquet(f"{data_dir}/saved_models.parquet")
        .set_index("model_name")
        .model_json[name]
    )


def forest_predictions(model: dict, features: np.ndarray) -> np.ndarray:
    def predict_node(node: dict) -> np.ndarray:
        if "leaf_value" in node:
            return np.full(len(features), node["leaf_value"])
        values = features[:, node["split_feature"]]
        left_mask = np.where(
            np.isnan(values), node["default_left"], values <= node["threshold"]
        )
        return np.where(
            left_mask,
            predict_node(node["left_child"]),
            predict_node(node["right_child"]),
        )

    raw_predictions = sum(map(predict_node, model["trees"]))
    return np.expm1(raw_predictions) if model["expm1"] else raw_predictions


def shapley_values(
    players: Sequence, value_fn: Callable[[frozenset], np.ndarray]
) -> dict:
    """Compute exact Shapley values by enumerating all subsets of players."""
    n = len(players)
    subsets = [
        frozenset(subset)
        for size in range(n + 1)
        for subset in itertools.combinations(players, size)
    ]
    subset_values = {subset: value_fn(subset) for subset in subsets}
    return {
        player: sum(
            (subset_values[subset | {player}] - subset_values[subset])
            / (n * math.comb(n - 1, len(subset)))
            for subset in subsets
            if player not in subset
        )
        for player in players
    }


def forest_attributions(model: dict, features: np.ndarray) -> np.ndarray:
    """Compute Shapley values per row and feature. They are additive across games, so each leaf is a separate game."""
    attributions = np.zeros(features.shape)

    def visit(node: dict, path: list[tuple[int, np.ndarray, float]]) -> None:
        if "leaf_value" in node:

            def value_fn(subset: frozenset) -> np.ndarray:
                return node["leaf_value"] * math.prod(
                    mask if index in subset else fraction
                    for index, mask, fraction in path
                )

            for index, values in shapley_values(
                list({split[0] for split in path}), value_fn
            ).items():
                attributions[:, index] += values
            return
        left_mask = features[:, node["split_feature"]] <= node["threshold"]
        for child, mask in (
            (node["left_child"], left_mask),
            (node["right_child"], ~left_mask),
        ):
            fraction = (
                child.get("leaf_count", child.get("internal_count"))
                / node["internal_count"]
            )
            visit(child, [*path, (node["split_feature"], mask, fraction)])

    for tree in model["trees"]:
        visit(tree, [])
    return attributions


def psi(training: np.ndarray, live: np.ndarray, quantiles: Sequence[float]) -> float:
    edges = sorted(set(quantiles))[1:-1]
    expected, actual = (
        np.maximum(
            np.bincount(
                np.searchsorted(edges, values, "right"), minlength=len(edges) + 1
            )
            / len(values),
            1e-4,
        )
        for values in (training, live)
    )
    return float(np.dot(actual - expected, np.log(actual) - np.log(expected)))


def is_within_rank_error(
    estimate: float, values: Sequence[float], quantile: float, error: float
) -> bool:
    sorted_values, n = sorted(values), len(values)
    min_rank = max(1, math.floor((quantile - error) * n))
    max_rank = min(n, math.ceil((quantile + error) * n) + 1)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def rate_per_m2_mae(training_df: pd.DataFrame, flats_df: pd.DataFrame) -> float:
    """Return the MAE of a baseline that applies the median rent per square metre to every flat."""
    rate = (training_df.base_rent / training_df.living_space).median()
    return (flats_df.base_rent - rate * flats_df.living_space).abs().mean()
