"""Tests that training sets from one table share value counts and give the same results as independent fits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatgauge.models import blocks
from flatgauge.models.base import build_training_sets
from flatgauge.operators.encoding import FeatureEncoder
from flatgauge.operators.lookup import local_frame

ENCODER = FeatureEncoder(["area", "rooms", "level", "absent"], ["place"])
N_ROWS = 300


@pytest.fixture(scope="module")
def table(spark):
    areas = [
        None,
        np.nan,
        np.inf,
        *np.random.default_rng(0).uniform(20, 90, 97).tolist(),
    ]
    places = [None, *"aabbbbccd"]
    rows = [
        (i % 3, areas[i * i % 100], i % 7, 0.1, None, places[i % 10])
        for i in range(N_ROWS)
    ]
    return local_frame(
        spark,
        rows,
        "fold int, area double, rooms int, level double, absent double, place string",
    )


def build_fold_training_sets(df):
    return build_training_sets(
        df, {fold: F.col("fold") != fold for fold in range(3)}, ENCODER
    )


def test_jointly_fitted_encoding_matches_standalone_fit(table):
    shared = build_fold_training_sets(table)[1].encoding
    standalone = ENCODER.fit(table.filter("fold != 1"))
    assert shared.categories == standalone.categories
    for actual, expected in zip(shared.numbers, standalone.numbers, strict=True):
        assert actual[:4] == expected[:4] and actual[4:] == pytest.approx(
            expected[4:], rel=1e-12
        )


def test_binning_all_folds_takes_one_numeric_and_one_categorical_scan(spark, table):
    rows_read = spark.sparkContext.accumulator(0)
    tracked_df = table.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        table.schema,
    )
    training_sets = list(build_fold_training_sets(tracked_df).values())
    rows_read_before = rows_read.value
    bins = blocks._fit_bins(training_sets, 30)[1]
    assert rows_read.value - rows_read_before == 2 * N_ROWS

    encoded_pdf = training_sets[1].encoding.transform(training_sets[1].rows).toPandas()
    for cuts, feature in zip(bins.cuts, ENCODER.numbers, strict=True):
        np.testing.assert_allclose(
            cuts,
            np.unique(encoded_pdf[f"num__{feature}"])[:-1],
            atol=2 * blocks.THRESHOLD_MARGIN,
        )
    assert [
        training_sets[1].encoding.inputs[index].category for index in bins.inputs
    ] == ["b", "c"]
