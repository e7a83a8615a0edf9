"""Outlier detection and handling. Bounds are fitted and applied separately, so they can be fitted on training data only."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatgauge.functions.numbers import clip, finite_or_null, null_as_false
from flatgauge.operators.lookup import Lookup
from flatgauge.operators.quantiles import (
    LOWER_QUARTILE,
    SKETCH_ACCURACY,
    UPPER_QUARTILE,
    summarize,
)
from flatgauge.operators.reshape import melt_numbers

# Outlier threshold, in interquartile ranges beyond the quartiles or standard deviations from the mean.
FENCE_WIDTH = 3.0


def _quartile_bounds(width: float) -> dict[str, Column]:
    margin = width * (F.col("q3") - F.col("q1"))
    return {"lower_bound": F.col("q1") - margin, "upper_bound": F.col("q3") + margin}


def fit_fences(
    df: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    method: str = "iqr",
    width: float = FENCE_WIDTH,
) -> Lookup:
    """Fit `lower_bound` and `upper_bound` on each group's finite values, using exact quartiles (`iqr`) or `zscore`."""
    value = finite_or_null(column)
    if method == "iqr":
        quartiles_df = summarize(
            df, keys, value, {"q1": LOWER_QUARTILE, "q3": UPPER_QUARTILE}
        )
        bounds_df = quartiles_df.withColumns(_quartile_bounds(width))
    elif method == "zscore":
        mean = F.avg(value)
        margin = width * F.stddev_samp(value)
        # Use the exact value for a constant group: floating-point error in the mean could flag every row as an outlier.
        mean = F.when(F.min(value) == F.max(value), F.min(value)).otherwise(mean)
        bounds_df = df.groupBy(*keys).agg(
            (mean - margin).alias("lower_bound"), (mean + margin).alias("upper_bound")
        )
    else:
        raise ValueError(f"Unknown method {method!r}; use iqr or zscore")
    return Lookup.of(bounds_df.select(*keys, "lower_bound", "upper_bound"), keys)


def is_outlier(column: str) -> Column:
    """Return true if the value is finite and strictly outside the row's `lower_bound` and `upper_bound`."""
    return null_as_false(
        ~finite_or_null(column).between(F.col("lower_bound"), F.col("upper_bound"))
    )


def cap_outliers(df: DataFrame, column: str, bounds: Lookup) -> DataFrame:
    """Join each group's bounds and clip the column to them. Values in groups without bounds are unchanged."""
    return bounds.attach(df, "left").withColumn(
        column, clip(column, F.col("lower_bound"), F.col("upper_bound"))
    )


def remove_outliers(
    df: DataFrame, column: str, bounds: Lookup, drop_missing: bool = False
) -> DataFrame:
    """Join the bounds and drop outliers. Non-finite values become null; `drop_missing` also drops the null rows."""
    filtered_df = (
        bounds.attach(df, "left")
        .filter(~is_outlier(column))
        .withColumn(column, finite_or_null(column))
    )
    return (
        filtered_df.filter(F.col(column).isNotNull()) if drop_missing else filtered_df
    )


def sketch_fences(
    df: DataFrame,
    columns: Sequence[str],
    width: float = FENCE_WIDTH,
    accuracy: int = SKETCH_ACCURACY,
) -> Lookup:
    """Compute approximate quartiles and IQR bounds per `feature` in one scan. Rank error is at most n / accuracy."""
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    quartiles_df = (
        melt_numbers(df, columns)
        .filter(F.col("value").isNotNull())
        .groupBy("feature")
        .agg(
            F.count("*").alias("n"),
            *[quartiles[index].alias(f"q{index + 1}") for index in range(3)],
        )
    )
    return Lookup.of(quartiles_df.withColumns(_quartile_bounds(width)), ["feature"])


def count_outliers(df: DataFrame, columns: Sequence[str], bounds: Lookup) -> DataFrame:
    """Return the output of `sketch_fences` with exact counts of the finite values below and above the bounds."""
    value = F.col("value")
    n_below = F.count_if(value < F.col("lower_bound"))
    n_above = F.count_if(value > F.col("upper_bound"))
    joined_df = bounds.attach(melt_numbers(df, columns))
    return joined_df.groupBy(*bounds.table.columns).agg(
        n_below.alias("n_below"), n_above.alias("n_above")
    )


def cap_columns(df: DataFrame, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Clip several columns to fixed bounds; missing values stay missing."""
    return df.withColumns(
        {name: clip(name, lower, upper) for name, (lower, upper) in bounds.items()}
    )
