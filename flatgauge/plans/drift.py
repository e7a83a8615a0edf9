"""Queries that measure feature and prediction drift against the training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatgauge.domain import DISTRICT, DRIFT_FEATURES, TARGET
from flatgauge.jobs.monitor import check_drift
from flatgauge.operators.drift import (
    DriftProfile,
    explode_profile_bins,
    melt_finite_features,
)
from flatgauge.plans.inputs import (
    city_flats,
    modelling_table,
    store,
    table_path,
    valid_requests,
)
from flatgauge.sources.request_log import parse_log, read_log
from flatgauge.sources.scratch import materialize, new_folder
from flatgauge.sources.versions import publish


def _training_values(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return melt_finite_features(
        materialize(city_flats(spark, data_dir, *keys, *DRIFT_FEATURES)),
        DRIFT_FEATURES,
        keys,
    )


def check_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged requests with the training data, returning a population stability index and verdict per feature."""
    reference_table = store(city_flats(spark, data_dir, *DRIFT_FEATURES))
    return check_drift(spark, table_path(data_dir, "request_log"), reference_table)


def drift_reference_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training data's decile bins and proportions, and save them as a reference profile for later checks."""
    profile = DriftProfile.fit(_training_values(spark, data_dir))
    return explode_profile_bins(
        publish(profile.table.coalesce(1), new_folder(spark, "drift-profile"))
    )


def drift_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate drift by comparing each district's requests with that district's training listings."""
    training_df = _training_values(spark, data_dir, DISTRICT).filter(
        F.col(DISTRICT).isNotNull()
    )
    live_df = melt_finite_features(
        valid_requests(spark, data_dir), DRIFT_FEATURES, [DISTRICT]
    )
    drift_df = DriftProfile.fit(training_df, [DISTRICT]).compare(live_df)
    return drift_df.select(
        DISTRICT, "feature", "n_reference", "n_live", "psi", "verdict"
    )


def drift_bins_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure request drift using approximate decile bins, for very large training tables."""
    profile = DriftProfile.fit(_training_values(spark, data_dir), approximate=True)
    drift_df = profile.compare(
        melt_finite_features(valid_requests(spark, data_dir), DRIFT_FEATURES)
    )
    return drift_df.select(
        "feature",
        "n_reference",
        "n_live",
        F.col("quantiles").alias("deciles"),
        "psi",
        "verdict",
    )


def prediction_drift_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly drift of the logged predictions against the rents in the training data."""
    profile = DriftProfile.fit(
        melt_finite_features(
            materialize(modelling_table(spark, data_dir, TARGET)), [TARGET]
        )
    )
    log_df = parse_log(
        read_log(spark, table_path(data_dir, "request_log")),
        ["logged_at", "prediction"],
    ).select(
        F.trunc(F.to_date("logged_at"), "week").alias("week_start"),
        F.col("prediction").alias(TARGET),
    )
    predictions_df = melt_finite_features(
        log_df.dropna(subset="week_start"), [TARGET], ["week_start"]
    )
    drift_df = profile.compare(predictions_df, ["week_start"])
    return drift_df.select(
        "week_start",
        "n_live",
        F.col("mean_value").alias("mean_prediction"),
        "psi",
        "verdict",
    )
