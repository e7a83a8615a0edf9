"""Tests for linear models against dense reference solutions."""

import datetime

import numpy as np
import pandas as pd
import pytest

from flatgauge.jobs.regions import train_per_region
from flatgauge.models import linear, normal_equations
from flatgauge.models.linear import Ridge
from flatgauge.models.registry import create_learner
from flatgauge.operators.encoding import FeatureEncoder
from flatgauge.operators.lookup import local_frame
from flatgauge.operators.reshape import add_missing_columns
from flatgauge.sources.schemas import MODELLING_TABLE
from flatgauge.sources.tables import read_table
from tests import brute_force


@pytest.fixture(params=["dense", "sparse"])
def either_solver(request, monkeypatch):
    if request.param == "sparse":
        monkeypatch.setattr(linear, "MAX_DENSE_INPUTS", 0)


def to_pandas_sorted_by_id(df):
    return df.toPandas().sort_values("listing_id", ignore_index=True)


def ridge_mae(train_pdf, test_pdf):
    return abs(
        test_pdf.base_rent - brute_force.ridge_predictions(train_pdf, test_pdf)
    ).mean()


def test_ridge_with_high_cardinality_categorical_and_no_numeric_features(spark):
    rng = np.random.default_rng(0)
    postal_codes = np.repeat(np.arange(4200), 2)
    rents = rng.normal(900, 300, 4200)[postal_codes] + rng.normal(
        0, 50, len(postal_codes)
    )
    df = local_frame(
        spark,
        zip((f"{code:04d}" for code in postal_codes), rents),
        "geo_plz string, base_rent double",
    )
    model = Ridge().fit(df, FeatureEncoder([], ["geo_plz"])).predictor
    means = rents.reshape(-1, 2).mean(axis=1)
    category_weights = np.r_[2, np.full(4199, 2 / 3)]
    intercept = np.average(means, weights=category_weights)
    assert model.intercept == pytest.approx(intercept, abs=0.05)
    assert np.allclose(model.weights, (means[1:] - intercept) * 2 / 3, atol=0.05)


@pytest.mark.parametrize("name", ["mean", "median", "lasso"])
def test_model_fitted_on_single_row_predicts_its_label(spark, name):
    df = add_missing_columns(
        local_frame(spark, [(1, 640.0)], "listing_id long, base_rent double"),
        MODELLING_TABLE,
    )
    assert create_learner(name).fit(df).transform(df).first().predicted_rent == 640


def test_unknown_model_or_empty_training_set_raises(spark):
    with pytest.raises(ValueError, match="Unknown model 'crystal_ball'"):
        create_learner("crystal_ball")
    with pytest.raises(ValueError, match="no training rows"):
        Ridge().fit(local_frame(spark, [], MODELLING_TABLE))


def test_linear_system_too_large_for_one_task_raises(spark, monkeypatch):
    monkeypatch.setattr(normal_equations, "MAX_GROUP_SUMS", 5)
    df = local_frame(
        spark,
        [(str(code), 500.0) for code in range(9)],
        "geo_plz string, base_rent double",
    )
    with pytest.raises(ValueError, match="categories and pairs"):
        normal_equations.fit_weights(df, [], {}, ["geo_plz"], 0.0, 1.0)
