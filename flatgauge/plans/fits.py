"""Individual models, fitted on listings before the test period and used to score all listings."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatgauge.domain import DISTRICT, LISTING_ID, PREDICTION, REGION, TARGET
from flatgauge.jobs.export import export_forest, import_forest
from flatgauge.jobs.regions import train_per_region
from flatgauge.models.base import RentModel, build_training_sets
from flatgauge.models.registry import create_learner
from flatgauge.operators.evaluation import ACTUAL, METRICS, compute_error_metrics
from flatgauge.operators.holdout import leave_one_out_baselines
from flatgauge.operators.lookup import Lookup, local_frame
from flatgauge.operators.quantiles import MEDIAN, summarize
from flatgauge.operators.reshape import explode_records
from flatgauge.operators.splits import SIDE, TEST, TRAIN, with_split_label
from flatgauge.plans.inputs import (
    RECENT,
    modelling_table,
    stored_modelling_table,
    table_path,
)
from flatgauge.sources.artifacts import save_model
from flatgauge.sources.scratch import materialize, new_folder


def _load_split_table(spark: SparkSession, data_dir: str) -> DataFrame:
    df = stored_modelling_table(spark, data_dir)
    return with_split_label(df, RECENT.is_test(df))


def _fit(split_df: DataFrame, learner_name: str, **hyperparams) -> RentModel:
    return create_learner(learner_name, **hyperparams).fit(
        split_df.filter(F.col(SIDE) == TRAIN)
    )


def _fit_and_predict(
    spark: SparkSession, data_dir: str, learner_name: str
) -> DataFrame:
    split_df = _load_split_table(spark, data_dir)
    return (
        _fit(split_df, learner_name)
        .transform(split_df)
        .select(LISTING_ID, SIDE, TARGET, PREDICTION)
    )


def _fit_weights_table(
    spark: SparkSession, data_dir: str, learner_name: str
) -> DataFrame:
    models = create_learner(learner_name).fit_each(
        build_training_sets(
            _load_split_table(spark, data_dir), {TRAIN: F.col(SIDE) == TRAIN}
        )
    )
    weights = []
    for model in models.values():
        weights += [
            ("intercept", model.predictor.intercept),
            *zip(model.encoding.input_names, model.predictor.weights),
        ]
    return local_frame(spark, weights, "input_name string, weight double")


def baseline_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test metrics for the constant mean and median baselines that every model should outperform."""
    df = modelling_table(spark, data_dir, RECENT.column, TARGET)
    split_df = materialize(
        with_split_label(df, RECENT.is_test(df)).select(
            SIDE, F.col(TARGET).alias(ACTUAL)
        )
    )
    stats_df = summarize(
        split_df.filter(F.col(SIDE) == TRAIN),
        [],
        ACTUAL,
        {"median": MEDIAN},
        {"mean": F.avg(ACTUAL)},
    )
    test_df = Lookup.of(stats_df.withColumnRenamed("n", "n_train"), []).attach(
        split_df.filter(F.col(SIDE) == TEST)
    )
    baselines = explode_records(
        {"model_name": name, PREDICTION: F.col(name)} for name in ("mean", "median")
    )
    scored_df = test_df.select(ACTUAL, "n_train", baselines)
    metrics_df = compute_error_metrics(
        scored_df, ["model_name", PREDICTION, "n_train"], METRICS
    )
    return metrics_df.withColumnRenamed("n", "n_test")


def baseline_district_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-district-out errors for the mean and median baselines."""
    return leave_one_out_baselines(
        modelling_table(spark, data_dir, DISTRICT, TARGET), DISTRICT, TARGET
    )


def fit_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's rent using ordinary least squares."""
    return _fit_and_predict(spark, data_dir, "linear")


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's rent using ridge regression with penalty 1."""
    return _fit_and_predict(spark, data_dir, "ridge")


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept and sparse weights of a lasso with penalty 1, showing the most predictive inputs."""
    return _fit_weights_table(spark, data_dir, "lasso")


def fit_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept and weights of an elastic net with penalty 1 and an L1 ratio of 0.5."""
    return _fit_weights_table(spark, data_dir, "elastic_net")


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's rent using a random forest of 100 deep trees."""
    return _fit_and_predict(spark, data_dir, "random_forest")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's rent using 100 boosted trees with 31 leaves each."""
    return _fit_and_predict(spark, data_dir, "boosted")


def fit_depthwise_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's rent using 100 boosted trees of depth 6."""
    return _fit_and_predict(spark, data_dir, "depthwise_boosted")


def fit_log_target_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on ln(1 + rent) and return each listing's prediction in euros and on the log scale."""
    split_df = _load_split_table(spark, data_dir)
    model = _fit(split_df, "log_boosted")
    scored_df = replace(
        model, predictor=replace(model.predictor, expm1=False)
    ).transform(split_df, "log_prediction")
    return scored_df.select(
        LISTING_ID,
        SIDE,
        TARGET,
        F.expm1("log_prediction").alias(PREDICTION),
        "log_prediction",
    )


def export_trained_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and export a boosted forest, then score each listing with both the original and the reloaded model."""
    split_df = _load_split_table(spark, data_dir)
    output_dir = new_folder(spark, "forest-export")
    trained_model = _fit(split_df, "log_boosted", rounds=40, leaves=15)
    save_model(spark, trained_model, f"{output_dir}/model")
    export_forest(spark, trained_model, f"{output_dir}/forest")
    portable_model = import_forest(spark, f"{output_dir}/forest", f"{output_dir}/model")
    scored_df = portable_model.transform(
        trained_model.transform(split_df, "trained_rent"), "portable_rent"
    )
    return scored_df.select(LISTING_ID, SIDE, TARGET, "trained_rent", "portable_rent")


def fit_model_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a ridge model per region, and return its test error alongside the median baseline's."""
    return train_per_region(
        spark,
        table_path(data_dir, "listings"),
        new_folder(spark, "region-models"),
        RECENT,
        REGION,
    )
