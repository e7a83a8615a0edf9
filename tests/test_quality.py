"""Tests for validation and cleaning operators on small DataFrames."""

from math import inf, nan

import numpy as np
import pandas as pd
import pytest

from flatgauge.operators import missing, outliers
from flatgauge.operators.cleaning import ListingCleaner
from flatgauge.operators.lookup import local_frame
from flatgauge.operators.ranges import RangeRule, count_affected_rows, enforce_ranges
from flatgauge.operators.requests import check_requests
from flatgauge.plans.cleaning import cap_outliers_approx
from flatgauge.sources.schemas import LISTINGS
from tests.brute_force import is_within_rank_error


def numbers(spark, *values):
    return local_frame(spark, [(value,) for value in values], "x double")


def test_imputer_breaks_ties_by_code_point_and_leaves_empty_columns_null(spark):
    rows = [
        (1.0, None, "b", None),
        (2.0, nan, "B", None),
        (10.0, inf, None, None),
        (3.0, None, None, None),
    ]
    df = local_frame(
        spark,
        [*rows, (-inf, None, None, None)],
        "x double, no_x double, t string, no_t string",
    )
    imputer = missing.fit_imputer(df, ["x", "no_x"], ["t", "no_t"])
    assert imputer.n_filled == {"x": 1, "no_x": 0, "t": 3, "no_t": 0}
    assert tuple(imputer.transform(df).collect()[-1]) == (2.5, None, "B", None)


def test_incomplete_row_is_counted_under_first_missing_column(spark):
    df = local_frame(spark, [(nan, None), (0.0, None), (0.0, "")], "x double, t string")
    assert missing.count_incomplete(df, ["x"], ["t"]) == {"x": 1, "t": 1}
    assert missing.drop_incomplete(df, ["x"], ["t"]).count() == 1


@pytest.mark.parametrize(
    "rule, expected, touched",
    [
        (RangeRule("x", lower=0), [5.0, inf], 3),
        (RangeRule("x", upper=5, action="cap"), [-1.0, 5.0, 5.0, None, None], 1),
        (RangeRule("x", 0, 5, "blank"), [None, 5.0, None, None, None], 2),
    ],
)
def test_range_rules(spark, rule, expected, touched):
    df = numbers(spark, -1, 5, inf, nan, None)
    rules = [RangeRule("absent", 0, 1), RangeRule("x"), rule, rule]
    assert [row.x for row in enforce_ranges(df, rules).collect()] == expected
    assert [row.n_touched for row in count_affected_rows(df, rules).collect()] == [
        0,
        0,
        touched,
        0,
    ]


def test_outliers_are_capped_or_removed(spark):
    df = numbers(spark, 1, 2, 3, 4, 100, None)
    fences = outliers.fit_fences(df, "x", width=1.5)
    assert [row.x for row in outliers.cap_outliers(df, "x", fences).collect()] == [
        1,
        2,
        3,
        4,
        7,
        None,
    ]
    assert [row.x for row in outliers.remove_outliers(df, "x", fences).collect()] == [
        1,
        2,
        3,
        4,
        None,
    ]


@pytest.mark.parametrize("values", [[0.1] * 10, [7.0]])
def test_constant_column_has_no_outliers(spark, values):
    df = numbers(spark, *values)
    assert outliers.remove_outliers(
        df, "x", outliers.fit_fences(df, "x", method="zscore")
    ).count() == len(values)


def test_approx_fences_are_within_rank_error_and_counts_are_exact(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("flatgauge.plans.cleaning.new_folder", lambda *_: str(tmp_path))
    listings = pd.read_parquet(f"{odd_dir}/listings.parquet")
    fences = cap_outliers_approx(spark, odd_dir).collect()
    assert len(fences) == 4
    for fence in fences:
        values = listings[fence.column_name][np.isfinite].to_numpy()
        assert all(
            is_within_rank_error(fence[f"q{quartile}"], values, quartile / 4, 0.001)
            for quartile in (1, 2, 3)
        )
        assert fence.upper_bound == pytest.approx(4 * fence.q3 - 3 * fence.q1)
        expected_counts = (
            len(values),
            (values < fence.lower_bound).sum(),
            (values > fence.upper_bound).sum(),
        )
        assert (fence.n, fence.n_below, fence.n_above) == expected_counts
        capped = pd.read_parquet(tmp_path / "v00000001")[fence.column_name][
            np.isfinite(listings[fence.column_name])
        ]
        assert np.array_equal(capped, values.clip(fence.lower_bound, fence.upper_bound))


def test_cleaning_empty_input_produces_full_audit(spark):
    cleaner = ListingCleaner(local_frame(spark, [], LISTINGS))
    audit = cleaner.audit().collect()
    assert [row.rows_after for row in audit] == [0] * 6 and audit[4].upper_bound is None
    assert cleaner.modelling_table().isEmpty()


def test_request_validation_handles_missing_columns(spark):
    df = local_frame(
        spark,
        [(1, 60.0, 2.0), (2, 5.0, 0.0)],
        "request_id long, living_space double, rooms double",
    )
    invalid_fields = {
        row.request_id: row.bad_fields for row in check_requests(df).collect()
    }
    assert invalid_fields == {1: [], 2: ["living_space", "rooms"]}
    assert check_requests(df.drop("rooms")).filter("accepted").isEmpty()


@pytest.mark.parametrize(
    "call",
    [
        lambda df: RangeRule("x", action="shrug"),
        lambda df: outliers.fit_fences(df, "x", method="shrug"),
        lambda df: missing.fit_imputer(df, ["x"], [], "shrug"),
    ],
)
def test_unknown_options_raise(spark, call):
    with pytest.raises(ValueError, match="shrug"):
        call(numbers(spark, 1))
