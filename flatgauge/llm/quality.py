"""NBSVM quality classifier: a support vector machine on Naive Bayes features (Wang and Manning, 2012).

Each binary n-gram feature is scaled by its log-count ratio between high- and low-quality texts. A linear model with
hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008), and Platt scaling on held-out rows converts its
margins to probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatgauge.llm.arrays import to_list_array, list_view, split_text_batches
from flatgauge.llm.corpus import drop_null_ids, select_texts
from flatgauge.llm.quality_features import (
    N_FEATURES,
    compute_feature_values,
    extract_features,
)
from flatgauge.sources.scratch import materialize

SLICE_BYTES = 2**20
# Every nth sampled row is held out from training to calibrate the probabilities.
CALIBRATION_STEP = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the quality classifier.

    Training uses a random sample of at most `max_rows` labelled texts with at most `max_indicators` non-zero features
    in total (four bytes each), which bounds memory usage. N-grams that occur in fewer than `min_count` of these texts
    are ignored. `cost` is the SVM's C parameter, which trades off hinge loss against the weight norm. Training stops
    after `max_epochs`, or when no row violates the optimality conditions by more than `tolerance`.
    """

    max_rows: int = 12_000
    max_indicators: int = 16_000_000
    min_count: int = 3
    smoothing: float = 1.0
    cost: float = 1.0
    max_epochs: int = 30
    tolerance: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Linear model in which the log-odds of high quality are `bias` plus the weighted sum of a text's features."""

    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text_col: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null and empty texts are scored by the bias alone."""
        weights = spark.sparkContext.broadcast(self.weights)
        bias = self.bias

        def predict_probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                chunks = split_text_batches(
                    [pa.record_batch({"text": texts})], SLICE_BYTES
                )
                margins = [
                    _compute_margins(
                        _rows(*extract_features(chunk["text"])), weights.value
                    )
                    for chunk in chunks
                ]
                yield pa.array(_sigmoid(np.concatenate([[], *margins]) + bias))

        return F.arrow_udf(predict_probabilities, "double")(text_col)


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the documents whose `doc_id` appears in `labels` with a `quality` of 0 (low) or 1 (high).

    Null and other label values are ignored, as are documents with conflicting labels. Duplicate rows count once.
    Features come from the text only. If only one class is present, every text is scored with the smoothed class prior;
    with no labels, every text scores 0.5.
    """
    feature_rows, is_positive = _sample_training_data(documents, labels, config)
    if is_positive.all() or not is_positive.any():
        return QualityModel(
            np.zeros(N_FEATURES, np.float32),
            float(np.log((is_positive.sum() + 1) / (sum(~is_positive) + 1))),
        )

    # Stratify the split by class. If a class is too small to hold out a row, calibrate on the training rows instead.
    rank_in_class = np.where(
        is_positive, np.cumsum(is_positive), np.cumsum(~is_positive)
    )
    is_calibration = rank_in_class % CALIBRATION_STEP == 0
    train_indices = np.flatnonzero(~is_calibration)
    calibration_indices = (
        np.flatnonzero(is_calibration)
        if len(set(is_positive[is_calibration])) == 2
        else train_indices
    )

    train_rows = [feature_rows[i] for i in train_indices]
    ratios = compute_log_count_ratios(train_rows, is_positive[train_indices], config)
    weights = (
        ratios
        * fit_linear_svm(train_rows, is_positive[train_indices], ratios, config)[0]
    )
    slope, bias = fit_platt_scaling(
        _compute_margins([feature_rows[i] for i in calibration_indices], weights),
        is_positive[calibration_indices],
    )
    return QualityModel((slope * weights).astype(np.float32), bias)


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score` for each row, in a single scan with no shuffle."""
    return select_texts(documents).select(
        "doc_id", model.score(documents.sparkSession).alias("score")
    )


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Keep the rows that score at least `min_score`, preserving all columns."""
    return drop_null_ids(documents).filter(
        model.score(documents.sparkSession) >= min_score
    )


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the features and labels of the sampled texts, in an order determined only by the data and the seed."""
    texts = select_texts(documents)
    valid_labels = labels.select("doc_id", F.col("quality").try_cast("double")).filter(
        F.col("quality").isin(0, 1)
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
    )
    sample_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    sampled_labels = (
        consistent_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(sample_hash, "doc_id")
        .limit(config.max_rows)
    )
    sort_key = F.struct(
        sample_hash.alias("draw"), F.xxhash64("text").alias("text_hash")
    ).alias("place")
    sampled_texts = texts.join(F.broadcast(sampled_labels), "doc_id").select(
        sort_key, (F.col("quality") == 1).alias("is_good"), "text"
    )
    schema = "place struct<draw: long, text_hash: long>, is_good boolean, features array<int>"
    featurized = materialize(
        sampled_texts.distinct().mapInArrow(_featurize_batches, schema)
    )

    feature_counts = (
        featurized.select("place", F.size("features").alias("size"))
        .orderBy("place")
        .take(config.max_rows)
    )
    n_rows = np.searchsorted(
        np.cumsum([row.size for row in feature_counts]), config.max_indicators, "right"
    )
    if not n_rows:
        return [], np.zeros(0, bool)
    cutoff_fields = feature_counts[n_rows - 1].place.asDict()
    cutoff_key = F.struct(
        *(
            F.lit(value).cast("long").alias(name)
            for name, value in cutoff_fields.items()
        )
    )
    sample = (
        featurized.filter(F.col("place") <= cutoff_key)
        .select("place.*", "is_good", "features")
        .toArrow()
    )
    feature_rows = [
        row for chunk in sample["features"].chunks for row in _rows(*list_view(chunk))
    ]
    order = np.lexsort((sample["text_hash"].to_numpy(), sample["draw"].to_numpy()))
    return [feature_rows[i] for i in order], sample["is_good"].to_numpy()[order]


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, SLICE_BYTES):
        yield batch.drop_columns("text").append_column(
            "features", to_list_array(*extract_features(batch["text"]))
        )


def _rows(features: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return np.split(features, offsets[1:])[:-1]


def _compute_margins(
    feature_rows: Sequence[np.ndarray], weights: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            (weights[features] * compute_feature_values(features)).sum()
            for features in feature_rows
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def compute_log_count_ratios(
    feature_rows: Sequence[np.ndarray], is_positive: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Compute the log ratio of each feature's smoothed relative frequency in the positive versus the negative class."""
    counts = np.zeros((2, N_FEATURES), np.int32)
    for features, label in zip(feature_rows, is_positive.astype(int)):
        counts[label, features] += 1
    meets_min_count = counts.sum(axis=0) >= min(
        config.min_count, len(feature_rows) // 2
    )
    frequencies = counts[:, meets_min_count] + config.smoothing
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    ratios = np.zeros(N_FEATURES)
    ratios[meets_min_count] = np.log(frequencies[1] / frequencies[0])
    return ratios


def fit_linear_svm(
    feature_rows: Sequence[np.ndarray],
    is_positive: np.ndarray,
    ratios: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM and return its weights and bias. Each step solves the dual problem exactly for one row."""
    rng = np.random.default_rng(config.seed)
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    weights, bias, duals = np.zeros(len(ratios)), 0.0, np.zeros(len(feature_rows))

    def run_descent_pass(indices: np.ndarray) -> float:
        nonlocal bias
        max_violation = 0.0
        for i in rng.permutation(indices).tolist():
            features = feature_rows[i].astype(np.intp)
            values = ratios[features] * compute_feature_values(feature_rows[i])
            gradient = signs[i] * ((weights[features] * values).sum() + bias) - 1
            if (gradient < 0 and duals[i] < config.cost) or (
                gradient > 0 and duals[i] > 0
            ):
                new_dual = min(
                    max(duals[i] - gradient / ((values * values).sum() + 1), 0),
                    config.cost,
                )
                step = (new_dual - duals[i]) * signs[i]
                weights[features] += step * values
                bias, duals[i], max_violation = (
                    bias + step,
                    new_dual,
                    max(max_violation, abs(gradient)),
                )
        return max_violation

    for _ in range(config.max_epochs):
        if run_descent_pass(np.arange(len(feature_rows))) <= config.tolerance:
            break
        # Between full passes, iterate over the support vectors only.
        for _ in range(len(feature_rows) // max(1, np.count_nonzero(duals))):
            if run_descent_pass(np.flatnonzero(duals)) <= config.tolerance / 2:
                break
    return weights, bias


def fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep both finite when the classes are separable."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix, coefficients = np.column_stack(
        [margins, np.ones(len(margins))]
    ), np.zeros(2)

    def log_loss(candidate: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, design_matrix @ candidate)
            - targets * (design_matrix @ candidate)
        )

    for _ in range(100):
        probabilities = _sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T @ (
            design_matrix * (probabilities * (1 - probabilities))[:, None]
        ) + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design_matrix.T @ (targets - probabilities))
        coefficients = min(
            (coefficients + step / 2**halvings for halvings in range(12)), key=log_loss
        )
        if np.abs(step).max() < 1e-6:
            break
    return float(coefficients[0]), float(coefficients[1])
