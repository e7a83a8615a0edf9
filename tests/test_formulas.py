"""Tests for evaluation reports against hand-calculated values on small inputs."""

import datetime

import pytest

from flatgauge.operators import evaluation
from flatgauge.operators.lookup import local_frame
from flatgauge.operators.splits import audit_leakage
from tests.comparing import assert_same_rows


def scored(spark, rows, *extra_columns):
    return local_frame(
        spark,
        rows,
        ", ".join(["actual_rent double, predicted_rent double", *extra_columns]),
    )


def test_error_metrics(spark):
    """Residuals are -50, 0, 100 and 250. The residual sum of squares is 75,000; the total sum of squares is 200,000."""
    scored_df = scored(
        spark,
        [(400, 450), (600, 600), (800, 700), (1000, 750), (None, 1), (1, float("inf"))],
    )
    assert evaluation.compute_error_metrics(scored_df).first() == pytest.approx(
        (4, 100, 18_750**0.5, 0.625, 75, 50, 75, 75)
    )


def test_skewness_and_kurtosis(spark):
    """Residuals 0, 0, 0 and 4 have mean 1 and sample standard deviation 2, giving z-scores -1/2 (three times) and 3/2.

    The skewness is 4 / (3 * 2) * 3 and the excess kurtosis is 4 * 5 / (3 * 2 * 1) * 5.25 - 3 * 9 / (2 * 1).
    """
    profile = evaluation.profile_residuals(
        scored(spark, [(9, 9), (8, 8), (7, 7), (10, 6)])
    ).first()
    assert (
        profile.std_residual,
        profile.q75,
        profile.skewness,
        profile.kurtosis,
    ) == pytest.approx((3**0.5, 1, 2, 4))


def test_lift_and_leakage(spark):
    maes = {
        ("median", "random"): 200,
        ("median", "grouped"): 250,
        ("ridge", "random"): 50,
        ("ridge", "grouped"): 100,
    }
    rows = [(1000, 1000 - mae, *run) for run, mae in maes.items()]
    scored_df = scored(spark, rows, "model_name string, split_name string")
    actual_df = evaluation.lift_and_leakage(scored_df).select(
        "model_name", "leakage_gap", "lift_random", "lift_grouped"
    )
    assert_same_rows(
        actual_df.collect(), [("median", 50.0, 0.0, 0.0), ("ridge", 50.0, 0.75, 0.6)]
    )


def test_fairness_metrics(spark):
    """The overall MAE is 100. North is overpredicted by 100 on 2,000 euros, and south underpredicted by 40 on 500."""
    rows = [
        (1000, 1180, "m", "north"),
        (1000, 920, "m", "north"),
        (500, 460, "m", "south"),
        (0, 900, "m", "south"),
    ]
    actual_df = evaluation.compute_fairness_metrics(
        scored(spark, rows, "model_name string, geo_bln string"), ["model_name"]
    )
    expected = [
        ("m", "north", 2, 130.0, 1.3, 5.0, 0.5),
        ("m", "south", 1, 40.0, 0.4, -8.0, 0.0),
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_degradation_alerts_only_above_ten_percent(spark):
    maes = {1: 80, 2: 110, 3: 125}
    rows = [
        (1000, 1000 - mae, "m", datetime.datetime(2026, month, 28))
        for month, mae in maes.items()
    ]
    live_df = scored(spark, rows, "model_name string, scored_at timestamp_ntz")
    actual_df = evaluation.monthly_degradation(
        live_df, scored(spark, [(500, 600, "m")], "model_name string"), ["model_name"]
    )
    expected = [(1, -0.2, False), (2, 0.1, False), (3, 0.25, True)]
    assert_same_rows(
        actual_df.selectExpr("month(month_start)", "degradation", "alert").collect(),
        expected,
    )


def test_leakage_audit(spark):
    """Of four test rows, two share a postal code with a training row and three share a district."""
    train_locations = [("1", "a"), ("2", "a")]
    test_locations = [("1", "a"), ("1", "a"), ("3", "a"), ("4", "b")]
    rows = [(*location, False) for location in train_locations] + [
        (*location, True) for location in test_locations
    ]
    df = local_frame(spark, rows, "geo_plz string, geo_bln string, is_test boolean")
    audit_df = audit_leakage(
        df, {"given": df.is_test}, {"by_code": ["geo_plz"], "by_district": ["geo_bln"]}
    )
    assert tuple(audit_df.first()) == ("given", 2, 4, 2, 3)
