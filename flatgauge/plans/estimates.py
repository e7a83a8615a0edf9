"""Queries for the accuracy, fairness and prediction intervals of past runs. A run is a (model, split) pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatgauge.domain import DISTRICT, POSTAL_CODE, PREDICTION, PRICE_BANDS, SIZE_BANDS
from flatgauge.functions.numbers import bin_label, is_finite
from flatgauge.jobs.monitor import RUN_KEY_COLUMNS, publish_metrics
from flatgauge.jobs.workspace import log_report
from flatgauge.operators import conformal, evaluation
from flatgauge.operators.evaluation import ACTUAL
from flatgauge.operators.reshape import nan_to_null
from flatgauge.operators.splits import CALIBRATION, TEST
from flatgauge.plans.inputs import estimates, table_path
from flatgauge.sources.scratch import materialize, new_folder
from flatgauge.sources.versions import publish

LIVE = "live"


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and log each run's test error metrics and the fraction of estimates within 50, 100 and 200 euros."""
    metrics_df = materialize(
        evaluation.compute_error_metrics(
            estimates(spark, data_dir, TEST), RUN_KEY_COLUMNS
        )
    )
    log_report("Test metrics per run", metrics_df.orderBy("split_name", "mae"))
    return metrics_df


def baseline_lift_and_leakage_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's lift over the median baseline and how much a random split overstates its accuracy."""
    return evaluation.lift_and_leakage(estimates(spark, data_dir, TEST))


def errors_by_price_and_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error metrics by price band and size band to identify mispriced segments."""
    bands = {
        "price_band": bin_label(ACTUAL, PRICE_BANDS),
        "size_band": bin_label("living_space", SIZE_BANDS),
    }
    binned_df = estimates(spark, data_dir).withColumns(bands).dropna(subset=list(bands))
    return evaluation.compute_error_metrics(
        binned_df, [*RUN_KEY_COLUMNS, *bands], evaluation.SEGMENT_METRICS
    )


def residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the residual distribution per run and stage."""
    return evaluation.profile_residuals(
        estimates(spark, data_dir), [*RUN_KEY_COLUMNS, "stage"]
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's ten test estimates with the largest absolute error, including living space and room count."""
    top_errors_df = evaluation.largest_errors(
        estimates(spark, data_dir, TEST), "estimate_id", RUN_KEY_COLUMNS
    )
    columns = (
        "place",
        "estimate_id",
        ACTUAL,
        PREDICTION,
        "abs_error",
        "living_space",
        "rooms",
    )
    return nan_to_null(top_errors_df.select(*RUN_KEY_COLUMNS, *columns))


def error_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the absolute error per model and postal code in a single scan."""
    estimates_df = estimates(spark, data_dir).filter(F.col(POSTAL_CODE).isNotNull())
    return evaluation.sketch_errors(estimates_df, ["model_name", POSTAL_CODE])


def district_fairness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify districts where a live model has higher error or systematically over- or underpredicts."""
    return evaluation.compute_fairness_metrics(
        estimates(spark, data_dir, LIVE), RUN_KEY_COLUMNS
    )


def mae_degradation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each live model's monthly MAE, with an alert when it exceeds the test MAE by more than 10%."""
    return evaluation.monthly_degradation(
        estimates(spark, data_dir, LIVE),
        estimates(spark, data_dir, TEST),
        RUN_KEY_COLUMNS,
    )


def publish_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each run's accuracy, interval coverage and interval width to a results table and a run history."""
    return publish_metrics(
        spark, table_path(data_dir, "past_estimates"), new_folder(spark, "run-metrics")
    )


def conformal_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the half-width of each run's 90% prediction interval on its calibration set and save it for scoring."""
    return publish(
        conformal.calibrate(estimates(spark, data_dir, CALIBRATION), RUN_KEY_COLUMNS),
        new_folder(spark, "calibration"),
    )


def conformal_calibration_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each run's interval half-width in a single scan. Approximation error can only widen the interval."""
    return conformal.calibrate_approximately(
        estimates(spark, data_dir, CALIBRATION), RUN_KEY_COLUMNS
    )


def _intervals(spark: SparkSession, data_dir: str, *stages: str) -> DataFrame:
    calibration_df = conformal.calibrate(
        estimates(spark, data_dir, CALIBRATION), RUN_KEY_COLUMNS
    )
    return conformal.with_intervals(
        estimates(spark, data_dir, *stages), calibration_df, RUN_KEY_COLUMNS
    )


def conformal_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a calibrated 90% interval for every test and live estimate, and whether it covers the actual rent."""
    intervals_df = _intervals(spark, data_dir, TEST, LIVE)
    return intervals_df.select(
        "estimate_id", "stage", "interval_low", "interval_high", "covered"
    )


def interval_coverage_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test set interval coverage and median interval width per run and district."""
    intervals_df = _intervals(spark, data_dir, TEST).filter(
        F.col(DISTRICT).isNotNull() & is_finite(ACTUAL)
    )
    return conformal.interval_quality(intervals_df, [*RUN_KEY_COLUMNS, DISTRICT])
