"""Tests for splits and folds: exact sizes, no group leakage, and independence from row order."""

import datetime
import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import settings
from pyspark.sql import functions as F

from flatgauge.operators import holdout, splits
from flatgauge.operators.lookup import local_frame
from flatgauge.operators.splits import (
    GroupedSplit,
    RandomSplit,
    SpatialSplit,
    TemporalSplit,
    create_split,
)
from flatgauge.plans import splits as queries
from tests.comparing import assert_same_rows


def held_out(split, df):
    return {
        row[split.column] for row in split.assign(df).filter("side = 'test'").collect()
    }


def test_random_split_is_exact_uniform_and_deterministic(spark, monkeypatch):
    ids_df = spark.range(10_001).toDF("listing_id")
    test_ids = held_out(RandomSplit(), ids_df)
    assert len(test_ids) == 2001
    assert all(
        140 <= count <= 260
        for count in Counter(listing_id // 1001 for listing_id in test_ids).values()
    )
    assert 300 < len(test_ids & held_out(RandomSplit(seed=1), ids_df)) < 500

    monkeypatch.setattr(splits, "BITS_PER_SCAN", 3)
    monkeypatch.setattr(splits, "MAX_TOP_K", 20)
    assert (
        held_out(RandomSplit(), ids_df.union(ids_df.limit(50)).repartition(3))
        == test_ids
    )


@pytest.mark.parametrize(
    "codes", [[], [None], [None, "", "a"], [str(code) for code in range(15)]]
)
def test_grouped_split_holds_out_fifth_of_groups_rounded_up(spark, codes):
    df = local_frame(
        spark, [(code,) for code in codes + codes[:1] * 20], "geo_plz string"
    )
    assert len(held_out(GroupedSplit(test_share=0.2), df)) == math.ceil(len(codes) / 5)


def test_split_random(spark, odd_dir):
    split_pdf = queries.split_random(spark, odd_dir).toPandas()
    assert split_pdf.listing_id.is_unique and (
        split_pdf.side == "test"
    ).sum() == math.ceil(len(split_pdf) / 5)


def test_split_by_postal_code(spark, odd_dir):
    split_pdf = queries.split_by_postal_code(spark, odd_dir).toPandas()
    groups = split_pdf[["geo_plz", "side"]].drop_duplicates()
    assert split_pdf.listing_id.is_unique and groups.geo_plz.is_unique
    assert (groups.side == "test").sum() == math.ceil(len(groups) / 5)


def test_three_way_split_has_disjoint_postal_codes_and_matches_grouped_test_set(
    spark, odd_dir
):
    split_df = queries.split_train_calibration_test(spark, odd_dir)
    groups = split_df.select("geo_plz", "side").distinct().toPandas()
    counts = groups.side.value_counts()
    assert groups.geo_plz.is_unique
    assert counts.test == math.ceil(len(groups) / 5)
    assert counts.calibration == math.ceil((len(groups) - counts.test) / 5)
    assert set(groups.geo_plz[groups.side == "test"]) == held_out(
        GroupedSplit(), split_df
    )


def test_temporal_split_holds_out_latest_dates(spark):
    days = [
        datetime.date(2025, 1, 1) + datetime.timedelta(offset) for offset in range(100)
    ]
    df = local_frame(spark, [(day,) for day in [*days, None]], "listed_on date")
    assert held_out(create_split("temporal"), df) == set(days[80:])


def test_invalid_splits_raise_value_error(spark):
    df = local_frame(
        spark, [("Kernwall", None), (None, None)], "geo_bln string, listed_on date"
    )
    for split, message in [
        (SpatialSplit(["Nowhere"]), "available.*Kernwall"),
        (TemporalSplit("2026-01-01"), "no test rows"),
        (TemporalSplit(), "no test rows"),
        (GroupedSplit(), "Cannot split by geo_plz"),
    ]:
        with pytest.raises(ValueError, match=message):
            split.assign(df)
    with pytest.raises(ValueError, match="Unknown split"):
        create_split("diagonal")


def test_leave_one_out_baselines_with_ties_and_skewed_groups(spark, monkeypatch):
    monkeypatch.setattr(holdout, "PAGE", 4)
    rng = np.random.default_rng(3)
    groups = rng.choice(np.array(["hot"] * 8 + ["a", "b", "c", "", None], object), 90)
    values = rng.integers(0, 12, 90) + 6.0 * (groups == "hot")
    df = local_frame(spark, zip(groups, values), "place string, rent double")
    expected = []
    for group in set(groups) - {None}:
        test, train = values[groups == group], values[groups != group]
        baselines = [float(train.mean()), float(np.median(train))]
        expected.append(
            (
                group,
                len(train),
                len(test),
                *baselines,
                *[float(abs(test - x).mean()) for x in baselines],
            )
        )
    assert_same_rows(
        holdout.leave_one_out_baselines(df, "place", "rent").collect(), expected
    )
    assert holdout.leave_one_out_baselines(
        df.filter(F.col("place") == "hot"), "place", "rent"
    ).isEmpty()
