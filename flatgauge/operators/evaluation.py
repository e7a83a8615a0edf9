"""Regression error reports for scored rows with `actual_rent` and `predicted_rent` columns.

Rows where either value is not finite are excluded. The error is actual minus predicted. Reports accept grouping `keys`,
so any number of models, splits and segments can be evaluated in the same scans.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatgauge.domain import (
    DEGRADATION_FACTOR,
    DISTRICT,
    PREDICTION,
    PRICE_BANDS,
    SIZE_BANDS,
)
from flatgauge.functions.numbers import bin_label, null_as_false, is_finite
from flatgauge.operators.lookup import join_null_safe
from flatgauge.operators.quantiles import (
    LOWER_QUARTILE,
    MEDIAN,
    UPPER_QUARTILE,
    summarize,
)
from flatgauge.operators.ranking import top_per_group
from flatgauge.operators.reshape import explode_records
from flatgauge.sources.scratch import materialize

ACTUAL = "actual_rent"

# Absolute error thresholds, in euros, for the `pct_within_*` metrics.
TOLERANCES = (50, 100, 200)
METRICS = (
    "mae",
    "rmse",
    "r2",
    "median_ae",
    *(f"pct_within_{tolerance}" for tolerance in TOLERANCES),
)
SEGMENT_METRICS = ("mean_rent", "mae", "median_ae", "mean_error", "std_error")


def error() -> Column:
    """Return the residual: actual minus predicted rent."""
    return F.col(ACTUAL) - F.col(PREDICTION)


def filter_evaluable_rows(scored_df: DataFrame) -> DataFrame:
    """Keep rows where both the actual and the predicted rent are finite."""
    return scored_df.filter(is_finite(ACTUAL) & is_finite(PREDICTION))


def error_aggregates(*metrics: str) -> dict[str, Column]:
    """Return aggregate expressions for the given metrics. All support partial aggregation, in batch or streaming."""
    abs_error = F.abs(error())
    mse = F.avg(error() * error())
    aggregates = {
        "mean_rent": F.avg(ACTUAL),
        "mae": F.avg(abs_error),
        "rmse": F.sqrt(mse),
        "r2": F.when(
            F.min(ACTUAL) < F.max(ACTUAL), 1 - F.try_divide(mse, F.var_pop(ACTUAL))
        ),
        "mean_error": F.avg(error()),
        "std_error": F.stddev_samp(error()),
        **{
            f"pct_within_{tolerance}": 100.0
            * F.avg((abs_error <= tolerance).cast("double"))
            for tolerance in TOLERANCES
        },
    }
    return {name: aggregates[name] for name in metrics}


def compute_error_metrics(
    scored_df: DataFrame, keys: Sequence[str] = (), metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Compute `n` and the given metrics per non-empty group. Only the exact `median_ae` needs a second scan."""
    aggregates = error_aggregates(*(name for name in metrics if name != "median_ae"))
    if "median_ae" in metrics:
        metrics_df = summarize(
            filter_evaluable_rows(scored_df),
            keys,
            F.abs(error()),
            {"median_ae": MEDIAN},
            aggregates,
        )
    else:
        agg_exprs = [column.alias(name) for name, column in aggregates.items()]
        metrics_df = (
            filter_evaluable_rows(scored_df)
            .groupBy(*keys)
            .agg(F.count("*").alias("n"), *agg_exprs)
            .filter(F.col("n") > 0)
        )
    return metrics_df.select(*keys, "n", *metrics)


def errors_by_segment(scored_df: DataFrame, n_districts: int = 10) -> DataFrame:
    """Compute metrics per `dimension` and `segment`: overall, price band, size band and top districts by row count."""
    counts_df = (
        filter_evaluable_rows(scored_df)
        .filter(F.col(DISTRICT).isNotNull())
        .groupBy(DISTRICT)
        .count()
    )
    top_districts = [
        row[DISTRICT]
        for row in counts_df.orderBy(F.desc("count"), DISTRICT).take(n_districts)
    ]
    segments = {
        "all": "all",
        "price": bin_label(ACTUAL, PRICE_BANDS),
        "size": bin_label("living_space", SIZE_BANDS),
        "district": F.when(F.col(DISTRICT).isin(top_districts), F.col(DISTRICT)),
    }
    records = [
        dict(dimension=name, segment=segment) for name, segment in segments.items()
    ]
    segmented_df = scored_df.select(
        ACTUAL, PREDICTION, explode_records(records)
    ).filter(F.col("segment").isNotNull())
    return compute_error_metrics(
        segmented_df, ["dimension", "segment"], SEGMENT_METRICS
    )


def profile_residuals(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute residual moments, range and exact quartiles per group. Skewness and kurtosis are bias-corrected."""
    residual, n = error(), F.count("*").cast("double")
    is_constant = F.min(residual) == F.max(residual)
    skewness = F.try_divide(F.skewness(residual) * F.sqrt(n * (n - 1)), n - 2)
    kurtosis = F.try_divide(
        ((n + 1) * F.kurtosis(residual) + 6) * (n - 1), (n - 2) * (n - 3)
    )
    summary_stats = dict(
        mean_residual=F.avg(residual),
        std_residual=F.stddev_pop(residual),
        min_residual=F.min(residual),
        max_residual=F.max(residual),
    )
    shape_stats = dict(
        skewness=F.when(n < 3, None).when(is_constant, 0.0).otherwise(skewness),
        kurtosis=F.when(n < 4, None).when(is_constant, 0.0).otherwise(kurtosis),
    )
    quartiles = dict(q25=LOWER_QUARTILE, q50=MEDIAN, q75=UPPER_QUARTILE)
    profile_df = summarize(
        filter_evaluable_rows(scored_df),
        keys,
        residual,
        quartiles,
        summary_stats | shape_stats,
    )
    return profile_df.select(*keys, "n", *summary_stats, *quartiles, *shape_stats)


def largest_errors(
    scored_df: DataFrame, id_col: str, keys: Sequence[str] = (), top_n: int = 10
) -> DataFrame:
    """Return the `top_n` rows per group by `abs_error`, with their rank in `place`. Ties are broken by ascending ID."""
    errors_df = filter_evaluable_rows(scored_df).withColumn("abs_error", F.abs(error()))
    return top_per_group(errors_df, keys, [F.desc("abs_error"), id_col], top_n)


def sketch_errors(
    scored_df: DataFrame, keys: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Compute the exact MAE and approximate absolute error quartiles per group (rank error at most n / accuracy)."""
    abs_error = F.abs(error())
    sketch = F.percentile_approx(abs_error, [0.25, 0.5, 0.75], accuracy)
    quartiles = [
        sketch[index].alias(name) for index, name in enumerate(("q25", "q50", "q75"))
    ]
    return (
        filter_evaluable_rows(scored_df)
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), F.avg(abs_error).alias("mae"), *quartiles)
    )


def lift_and_leakage(scored_df: DataFrame, baseline: str = "median") -> DataFrame:
    """Compute each model's MAE and lift over the baseline on the random and grouped splits, plus the leakage gap."""
    splits = ("random", "grouped")
    mae_exprs = [
        F.avg(F.when(F.col("split_name") == split, F.abs(error()))).alias(
            f"mae_{split}"
        )
        for split in splits
    ]
    metrics_df = materialize(
        filter_evaluable_rows(scored_df).groupBy("model_name").agg(*mae_exprs)
    )
    baseline_df = metrics_df.filter(F.col("model_name") == baseline)
    lifts = {
        f"lift_{split}": 1
        - F.try_divide(f"mae_{split}", baseline_df.agg(F.max(f"mae_{split}")).scalar())
        for split in splits
    }
    return metrics_df.withColumns(
        {"leakage_gap": F.col("mae_grouped") - F.col("mae_random")} | lifts
    )


def compute_fairness_metrics(
    scored_df: DataFrame, keys: Sequence[str], segment_col: str = DISTRICT
) -> DataFrame:
    """Compute the MAE, its ratio to the group MAE, percentage bias and overprediction rate per group and segment."""
    segments_df = materialize(
        filter_evaluable_rows(scored_df)
        .filter(F.col(segment_col).isNotNull() & (F.col(ACTUAL) > 0))
        .groupBy(*keys, segment_col)
        .agg(
            F.count("*").alias("n"),
            F.avg(F.abs(error())).alias("mae"),
            (100 * F.sum(-error()) / F.sum(ACTUAL)).alias("bias_pct"),
            F.avg((F.col(PREDICTION) > F.col(ACTUAL)).cast("double")).alias(
                "over_share"
            ),
        )
    )
    overall_df = segments_df.groupBy(*keys).agg(
        (F.sum(F.col("mae") * F.col("n")) / F.sum("n")).alias("overall_mae")
    )
    mae_ratio = F.try_divide("mae", "overall_mae").alias("mae_ratio")
    return join_null_safe(segments_df, overall_df, keys).select(
        *keys, segment_col, "n", "mae", mae_ratio, "bias_pct", "over_share"
    )


def monthly_degradation(
    live_df: DataFrame, test_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare live MAE with test MAE per group and month of `scored_at`, flagging degradation in `alert`."""
    with_month_df = live_df.withColumn(
        "month_start", F.trunc(F.col("scored_at").cast("date"), "month")
    )
    live_mae_df = compute_error_metrics(
        with_month_df, [*keys, "month_start"], ["mae"]
    ).withColumnRenamed("mae", "live_mae")
    test_mae_df = compute_error_metrics(test_df, keys, ["mae"]).select(
        *keys, F.col("mae").alias("test_mae")
    )
    return join_null_safe(live_mae_df, test_mae_df, keys, "left").withColumns(
        {
            "degradation": F.try_divide("live_mae", "test_mae") - 1,
            "alert": null_as_false(
                F.col("live_mae") > DEGRADATION_FACTOR * F.col("test_mae")
            ),
        }
    )
