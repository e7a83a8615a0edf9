"""Tests for the statistical guarantees of prediction intervals, quantile sketches and drift detection."""

import math

import numpy as np
import pandas as pd
import pytest
from flatgauge.operators.drift import (
    DriftProfile,
    explode_profile_bins,
    melt_finite_features,
)
from flatgauge.operators.lookup import local_frame
from flatgauge.plans.drift import drift_bins_approx
from flatgauge.plans.estimates import (
    conformal_calibration_approx,
    error_quantiles_approx,
)
from flatgauge.plans.sql import load_statement
from tests import brute_force
from tests.comparing import load_duckdb

SCORED_SCHEMA = "actual_rent double, predicted_rent double"


def assert_quantile_is_conservative(conformal_q, scores):
    sorted_scores, n = np.sort(scores), len(scores)
    rank = min(n, -(-9 * (n + 1) // 10))
    assert (
        sorted_scores[rank - 1] - 1e-9
        <= conformal_q
        <= sorted_scores[min(n, rank + 1 + math.ceil(0.002 * n)) - 1] + 1e-9
    )


def test_approx_quantiles_of_past_estimates_are_within_rank_error(spark, odd_dir):
    errors_pdf = load_duckdb(odd_dir).sql(load_statement("_estimate_errors")).df()
    calibration_pdf = errors_pdf.query(
        "stage == 'calibration' and actual_rent > -1 and predicted_rent > -1"
    )
    runs = calibration_pdf.groupby(["model_name", "split_name"])
    actual = conformal_calibration_approx(spark, odd_dir).collect()
    assert {
        (row.model_name, row.split_name): row.n for row in actual
    } == runs.size().to_dict()
    for row in actual:
        run = runs.get_group((row.model_name, row.split_name))
        assert_quantile_is_conservative(
            row.conformal_q,
            abs(np.log1p(run.actual_rent) - np.log1p(run.predicted_rent)),
        )

    error_groups = errors_pdf.miss.abs().groupby(
        [errors_pdf.model_name, errors_pdf.geo_plz]
    )
    actual = error_quantiles_approx(spark, odd_dir).collect()
    assert len(actual) == error_groups.ngroups
    for row in actual:
        abs_errors = error_groups.get_group((row.model_name, row.geo_plz))
        assert (row.n, row.mae) == (len(abs_errors), pytest.approx(abs_errors.mean()))
        assert all(
            brute_force.is_within_rank_error(row[f"q{p}"], abs_errors, p / 100, 0.005)
            for p in (25, 50, 75)
        )


def test_psi_distinguishes_drift_from_noise(spark):
    rng = np.random.default_rng(1)
    train_df = local_frame(
        spark,
        [(value, 1.0) for value in rng.normal(size=4000)],
        "x double, constant double",
    )
    profile = DriftProfile.fit(
        melt_finite_features(train_df, ["x", "constant", "absent"])
    )
    rows = [
        (shift, value + shift, 9.0)
        for shift in (0.0, 0.42, 1.5)
        for value in rng.normal(size=4000)
    ]
    requests_df = local_frame(spark, rows, "shift double, x double, constant double")
    live_df = melt_finite_features(requests_df, train_df.columns, ["shift"])
    drift_pdf = (
        profile.compare(live_df, ["shift"])
        .toPandas()
        .set_index(["feature", "shift"])
        .sort_index()
    )
    assert list(drift_pdf.verdict["x"]) == ["STABLE", "MODERATE", "SHIFTED"]
    assert list(drift_pdf.psi["constant"]) == [0, 0, 0]
    assert dict(
        explode_profile_bins(profile.table).groupBy("feature").count().collect()
    ) == {"x": 10, "constant": 1}
