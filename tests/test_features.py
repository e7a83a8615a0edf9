"""Tests for derived features and fitted preprocessing."""

import itertools
import math

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from flatgauge.functions.listing import district_name
from flatgauge.operators import encoding as encoding_module
from flatgauge.operators.encoding import FeatureEncoder
from flatgauge.operators.features import derive_features, select_features, select_region
from flatgauge.operators.lookup import local_frame

TRAINING_SCHEMA = "size double, same int, never double, kind string, flag boolean"


@pytest.fixture(scope="module")
def flat(spark):
    schema = "year_constructed int, living_space int, rooms int, has_kitchen boolean, cellar boolean"
    return local_frame(spark, [(2000, 40, 5, True, None)], schema)


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (1.0, 7, None, "b", True),
        (3.0, 7, None, "a", True),
        (None, None, None, None, False),
    ]
    return local_frame(spark, rows, TRAINING_SCHEMA)


@pytest.fixture(scope="module")
def encoding(training):
    return Pipeline(stages=[FeatureEncoder.by_type(training)]).fit(training).stages[0]


def test_district_name_matches_reference_for_all_short_strings(spark):
    def get_expected_name(text):
        words = text.split("_")
        return " ".join(
            next(
                (words[:n] for n in range(len(words)) if words[:n] * 2 == words),
                words[:-1],
            )
        )

    texts = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product("a\U0001f3e0_", repeat=length)
    ]
    df = local_frame(spark, [(text,) for text in [*texts, None]], "text string")
    actual = dict(df.select("text", district_name("text")).collect())
    assert actual == {text: get_expected_name(text) for text in texts} | {None: None}


def test_derives_features_for_single_listing(flat):
    row = derive_features(flat).first()
    assert (row.building_age, row.age_bin, row.size_bin) == (26, "medium", "small")
    assert (row.log_size, row.rooms_per_m2, row.amenity_score) == (
        pytest.approx(math.log(41)),
        0.1,
        1,
    )


def test_feature_groups_are_skipped_when_disabled_or_missing_source_columns(flat):
    assert (
        derive_features(flat, age=False, size=False, amenities=False).columns
        == flat.columns
    )
    assert derive_features(flat.select("living_space")).columns == [
        "living_space",
        "size_bin",
        "log_size",
    ]


def test_selects_and_logs_configured_features(flat, reports):
    assert select_features(
        flat, {"a": ["rooms", "absent"], "b": ["cellar"]}
    ).columns == ["rooms", "cellar"]
    assert "rooms, cellar" in reports.text


def test_missing_region_column_keeps_all_rows_and_warns(flat, reports):
    assert (
        select_region(flat, "Velmark").count() == 1
        and "keeping all rows" in reports.text
    )


def test_input_names_list_numeric_features_first_and_drop_first_category(encoding):
    assert encoding.input_names == [
        "num__size",
        "num__same",
        "num__never",
        "cat__kind_b",
        "cat__kind_unknown",
    ]


@pytest.mark.parametrize("inline_limit", [256, 0])
def test_new_rows_are_encoded_with_training_statistics(
    spark, encoding, inline_limit, monkeypatch
):
    monkeypatch.setattr(encoding_module, "MAX_INLINE_CATEGORIES", inline_limit)
    rows = [
        (math.nan, 7, 5.0, "b", None),
        (4.0, 8, None, "unseen", None),
        (2.0, 9, None, None, None),
    ]
    encoded_df = encoding.with_vector(
        encoding.transform(local_frame(spark, rows, TRAINING_SCHEMA))
    )
    actual = (
        encoded_df.orderBy("same")
        .select("features", encoding.hot_input_names())
        .collect()
    )
    assert [row[1] for row in actual] == [["cat__kind_b"], [], ["cat__kind_unknown"]]
    expected = [[0, 0, 0, 1, 0], [2 / math.sqrt(2 / 3), 1, 0, 0, 0], [0, 2, 0, 0, 1]]
    assert [list(row[0].toArray()) for row in actual] == [
        pytest.approx(values) for values in expected
    ]


def test_categories_are_matched_on_full_string(spark):
    categories = ["", "x" * 60_000 + "a", "x" * 60_000 + "b"]
    df = local_frame(spark, [(category,) for category in categories], "kind string")
    assert [
        row.hot__kind
        for row in FeatureEncoder([], ["kind"]).fit(df).transform(df).collect()
    ] == [-1, 0, 1]


def test_fit_each_computes_statistics_per_subset(training):
    subset_filters = {
        "low": F.col("size") < 2,
        "high": F.col("size") > 2,
        "empty": F.lit(False),
    }
    encodings = FeatureEncoder(["size"], ["kind"]).fit_each(training, subset_filters)
    assert {
        name: encoding.numbers[0].center for name, encoding in encodings.items()
    } == {"low": 1, "high": 3}


def test_transform_before_fit_raises(training):
    with pytest.raises(RuntimeError, match="not fitted"):
        FeatureEncoder().transform(training)
