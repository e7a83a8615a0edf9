"""Monitor a deployed model for feature drift, prediction changes and the accuracy of past estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatgauge.domain import DISTRICT, DRIFT_FEATURES, PREDICTION
from flatgauge.functions.listing import category
from flatgauge.functions.numbers import is_finite
from flatgauge.jobs.workspace import log
from flatgauge.operators.conformal import calibrate, interval_quality, with_intervals
from flatgauge.operators.drift import DriftProfile, melt_finite_features
from flatgauge.operators.evaluation import compute_error_metrics, filter_evaluable_rows
from flatgauge.operators.requests import is_valid_request
from flatgauge.operators.splits import CALIBRATION, TEST
from flatgauge.session import run_concurrently
from flatgauge.sources import schemas
from flatgauge.sources.artifacts import load_model
from flatgauge.sources.request_log import parse_log, read_log
from flatgauge.sources.run_history import record_run
from flatgauge.sources.scratch import materialize
from flatgauge.sources.tables import read_modelling_table, read_table
from flatgauge.sources.versions import publish

RUN_KEY_COLUMNS = ("model_name", "split_name")


def check_drift(
    spark: SparkSession,
    request_log: str,
    table: str,
    features: Sequence[str] = DRIFT_FEATURES,
) -> DataFrame:
    """Compute PSI and drift status for each feature with values in both the request log and the modelling table."""
    entries = parse_log(
        read_log(spark, request_log).select("json_line"), features, int_type="double"
    )
    train_df = read_modelling_table(spark, table)
    logged_requests, n_train, profile = run_concurrently(
        spark,
        lambda: materialize(entries.filter("readable").drop("json_line")),
        train_df.count,
        lambda: DriftProfile.fit(melt_finite_features(train_df, features)),
    )
    log.info(
        "Comparing %d logged requests with %d training rows",
        logged_requests.count(),
        n_train,
    )
    drift_report = profile.compare(melt_finite_features(logged_requests, features))
    return drift_report.select("feature", "n_reference", "n_live", "psi", "verdict")


def replay_log(
    spark: SparkSession, request_log: str, model: str, output: str
) -> DataFrame:
    """Rescore logged requests with the saved model and report prediction changes by district.

    Replays every parseable line with a finite logged prediction and valid fields, including duplicates. Writes them to
    the audit table at `output` with their `logged_rent`, `replayed_rent` and the `change` between the two.
    """
    lines = read_log(spark, request_log)
    rent_model = load_model(spark, model)
    requests = (
        parse_log(lines)
        .filter(is_finite("prediction") & is_valid_request())
        .drop("json_line", "readable")
    )
    requests = requests.withColumnRenamed("prediction", "logged_rent")
    replayed = rent_model.price(requests).select(
        *requests.columns, F.col(PREDICTION).alias("replayed_rent")
    )
    audit = publish(
        replayed.withColumn("change", F.col("replayed_rent") - F.col("logged_rent")),
        output,
    )
    return audit.groupBy(category(DISTRICT).alias("district")).agg(
        F.count("*").alias("n"),
        F.avg("logged_rent").alias("mean_logged"),
        F.avg("replayed_rent").alias("mean_replayed"),
        F.avg(F.abs("change")).alias("mean_abs_change"),
        F.max(F.abs("change")).alias("max_abs_change"),
    )


def publish_metrics(
    spark: SparkSession, estimates: str, output: str, run_id: str | None = None
) -> DataFrame:
    """Replace the table of per-run test accuracy and interval metrics, and append them to the run history."""
    df = read_table(spark, estimates, schemas.PAST_ESTIMATES, "estimates")
    test_df = filter_evaluable_rows(df.filter(F.col("stage") == TEST))
    intervals = with_intervals(
        test_df,
        calibrate(df.filter(F.col("stage") == CALIBRATION), RUN_KEY_COLUMNS),
        RUN_KEY_COLUMNS,
    )
    interval_metrics = interval_quality(intervals, RUN_KEY_COLUMNS).select(
        *RUN_KEY_COLUMNS,
        F.col("coverage").alias("interval_coverage"),
        F.col("median_width").alias("interval_median_width"),
    )
    error_metrics = compute_error_metrics(
        test_df, RUN_KEY_COLUMNS, ["mae", "rmse", "r2"]
    ).drop("n")
    results = publish(
        error_metrics.join(interval_metrics, list(RUN_KEY_COLUMNS), "left"),
        f"{output}/results",
    )
    metrics = results.unpivot(
        list(RUN_KEY_COLUMNS), None, "metric", "metric_value"
    ).dropna()
    return record_run(metrics, f"{output}/run_history", run_id).select(*metrics.columns)
