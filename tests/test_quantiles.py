"""Tests for exact quantiles, running totals and lookups, with limits lowered to exercise the large-group code paths."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flatgauge.operators import lookup, quantiles
from flatgauge.operators.lookup import Lookup, collect_at_most, local_frame
from flatgauge.operators.quantiles import MEDIAN, Quantile, summarize
from flatgauge.operators.ranking import running_total
from flatgauge.session import overriding
from tests.comparing import assert_same_rows

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}
QUANTILE_LEVELS = [
    Fraction(0),
    Fraction(1, 4),
    Fraction(1, 2),
    Fraction(51, 100),
    Fraction(1),
]


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(0)
    return {
        "smooth": rng.lognormal(size=9001),
        "sorted": np.arange(4000.0) ** 2,
        "tied": rng.integers(0, 4, 3000).astype(float),
        "two clumps": np.repeat([-1e12, 1e12], 500),
        "around zero": np.r_[rng.normal(size=500) * 1e-30, 0.0, -0.0, -1e150, 1e150],
        "single": np.array([-0.5]),
        None: np.array([1.0, 2.0]),
    }


def test_quantile_at_integer_position_returns_exact_value(spark):
    squares_df = spark.range(91).select((F.col("id") ** 2).alias("value"))
    assert (
        summarize(squares_df, [], "value", {"q": Quantile(Fraction(7, 10))}).first().q
        == 63**2
    )


def test_empty_input_returns_empty_summary(spark):
    assert summarize(spark.range(0), [], "id", {"median": MEDIAN}).collect() == []


def test_running_totals_continue_across_range_partitions(spark):
    rng = np.random.default_rng(1)
    keys = rng.choice(np.array(["hot"] * 6 + ["a", "z", None], object), 600)
    pdf = pd.DataFrame(
        {"key": keys, "order": rng.permutation(600), "weight": rng.integers(0, 9, 600)}
    )
    with overriding(spark, MANY_PARTITIONS_CONF):
        df = local_frame(
            spark, pdf.itertuples(index=False), "key string, order long, weight long"
        )
        actual = running_total(
            df, ["key"], [F.desc("order")], F.col("weight"), "total"
        ).collect()
    pdf["total"] = (
        pdf.sort_values("order", ascending=False)
        .groupby("key", dropna=False)
        .weight.cumsum()
    )
    assert_same_rows(actual, pdf.itertuples(index=False))


@pytest.mark.parametrize("limit", [None, "MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_lookup_join_returns_same_rows_with_and_without_broadcast(
    spark, limit, monkeypatch
):
    if limit:
        monkeypatch.setattr(lookup, limit, 1)
    lookup_table = Lookup.of(
        local_frame(
            spark, [("a", 1), (None, 2), ("unused", 3)], "key string, found int"
        ),
        ["key"],
    )
    df = local_frame(
        spark, enumerate(["a"] * 40 + [None, "other"]), "id int, key string"
    )
    assert lookup_table.is_small == (limit is None)
    expected = [
        *((row_id, "a", 1) for row_id in range(40)),
        (40, None, 2),
        (41, "other", None),
    ]
    assert_same_rows(lookup_table.attach(df, "left").collect(), expected)


def test_collecting_too_many_rows_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_at_most(spark.range(4), 3, "things")
