"""Tests for the quality classifier: components against hand-computed values, and accuracy on held-out rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from flatgauge.llm import quality, queries
from flatgauge.llm.quality import (
    TrainingConfig,
    fit_linear_svm,
    fit_quality_model,
    filter_by_quality,
    score_documents,
)
from flatgauge.llm.quality_features import extract_features
from flatgauge.operators.lookup import local_frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_frame,
    random_text,
    read_stored_rows,
)

LABELS = "doc_id long, quality int"


def test_log_count_ratios_and_svm_weights_match_hand_computed_values():
    rows = [np.array([0]), np.array([0]), np.array([1])]
    is_good = np.array([True, True, False])
    config = TrainingConfig(min_count=1, cost=100, tolerance=1e-9, max_epochs=1000)
    ratios = quality.compute_log_count_ratios(rows, is_good, config)
    assert ratios[:3] == pytest.approx(
        [np.log((3 / 4) / (1 / 3)), np.log((1 / 4) / (2 / 3)), 0]
    )
    weights, bias = fit_linear_svm(rows, is_good, np.array([2.0, -2.0]), config)
    assert [*weights, bias] == pytest.approx([0.5, 0.5, 0], abs=1e-6)


def test_features_are_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS, "a b a b", "b a b", random_text(random.Random(0), 50)]
    features, offsets = extract_features(pa.array(texts))
    expected = [
        extract_features(pa.array([text], pa.string()))[0].tolist() for text in texts
    ]
    assert [
        features[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def make_synthetic_rows():
    """Build 150 synthetic rows with every third text corrupted, followed by long and edge-case texts."""
    rng = random.Random(7)
    texts = [
        (
            random_text(rng, 40)
            if doc_id % 3
            else random_text(rng, 40).replace(" ", "### ")
        )
        for doc_id in range(150)
    ]
    return list(
        enumerate(
            [
                *texts,
                random_text(rng, 40_000),
                random_text(rng, 30) + " buy###" * 20_000,
                *EDGE_CASE_TEXTS,
            ]
        )
    )


def test_classifier_handles_edge_case_documents_and_labels(spark):
    rows = make_synthetic_rows()
    documents_df = make_documents_frame(spark, [*rows, rows[1], (None, "lost")])
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(100)]
    dirty_labels = [
        *labels,
        *labels[:5],
        (100, None),
        (101, 7),
        (102, 0),
        (102, 1),
        (None, 1),
        (9999, 0),
    ]
    model = fit_quality_model(documents_df, local_frame(spark, dirty_labels, LABELS))
    baseline_model = fit_quality_model(
        make_documents_frame(spark, rows).repartition(5),
        local_frame(spark, labels, LABELS),
    )
    assert (
        np.array_equal(model.weights, baseline_model.weights)
        and model.bias == baseline_model.bias
    )

    scores = score_documents(documents_df, model).collect()
    assert len(scores) == len(rows) + 1 and all(0 < row.score < 1 for row in scores)
    filtered_df = filter_by_quality(documents_df, model, 0.7)
    assert filtered_df.columns == documents_df.columns
    expected = sorted([1, 150, *(doc_id for doc_id in range(150) if doc_id % 3)])
    assert (
        sorted(row.doc_id for row in filtered_df.collect() if row.doc_id < 152)
        == expected
    )


def test_training_sample_respects_size_limits(spark):
    documents_df = make_documents_frame(spark, make_synthetic_rows()[:150])
    labels_df = local_frame(spark, [(doc_id, 1) for doc_id in range(150)], LABELS)
    assert (
        len(
            quality._sample_training_data(
                documents_df, labels_df, TrainingConfig(max_rows=20)
            )[0]
        )
        == 20
    )
    assert (
        800
        < sum(
            map(
                len,
                quality._sample_training_data(
                    documents_df, labels_df, TrainingConfig(max_indicators=1000)
                )[0],
            )
        )
        <= 1000
    )


@pytest.mark.parametrize(
    "n_rows, n_labels, score", [(0, 3, None), (5, 0, 0.5), (5, 3, 0.8)]
)
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, n_rows, n_labels, score
):
    documents_df = make_documents_frame(spark, make_synthetic_rows()[:n_rows])
    model = fit_quality_model(
        documents_df,
        local_frame(spark, [(doc_id, 1) for doc_id in range(n_labels)], LABELS),
    )
    assert [
        row.score for row in score_documents(documents_df, model).collect()
    ] == pytest.approx([score] * n_rows)


def test_classifier_query_is_accurate_on_held_out_rows(spark, medium_dir):
    labels = dict(read_stored_rows(medium_dir, "labels", "doc_id", "quality"))
    predictions = queries.quality_classifier(spark, medium_dir).toPandas()
    assert len(predictions) == len(read_stored_rows(medium_dir, "documents", "doc_id"))
    held_out = predictions[predictions.held_out & predictions.doc_id.isin(labels)]
    accuracy = (
        (held_out.predicted == held_out.doc_id.map(labels))
        .groupby(held_out.doc_id.map(labels))
        .mean()
    )
    assert len(held_out) > 80 and accuracy[1] >= 0.98 and accuracy[0] >= 0.9
