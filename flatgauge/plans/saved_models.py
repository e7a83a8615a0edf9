"""Scoring and evaluation of saved models on the current listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatgauge.domain import DISTRICT, LISTING_ID, POSTAL_CODE, PREDICTION, TARGET
from flatgauge.models.forest import Forest
from flatgauge.models.selection import predict_with_each
from flatgauge.operators.evaluation import compute_error_metrics
from flatgauge.operators.quantiles import MEDIAN, summarize
from flatgauge.operators.reshape import explode_records
from flatgauge.plans.inputs import city_flats, modelling_table
from flatgauge.session import run_concurrently
from flatgauge.sources.artifacts import ModelFolder, load_model
from flatgauge.sources.scratch import materialize

STANDARD_FLAT = {"living_space": 60.0, "rooms": 2.0}


def import_forest_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved forests as a table with one row per split or leaf node."""
    return ModelFolder(spark, data_dir).forest_nodes()


def score_listings_portable_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score listings with each saved forest, both imputing numeric nulls and routing them to the default branch."""
    model_folder = ModelFolder(spark, data_dir)
    encoding, predictors = run_concurrently(
        spark, model_folder.encoding, model_folder.predictors
    )
    unimputed_cols = {
        f"_unfilled_{name}": expr
        for name, expr in encoding.scaled_numbers(fill=False).items()
    }
    unimputed_inputs = [
        *unimputed_cols,
        *list(encoding.columns.values())[len(unimputed_cols) :],
    ]
    prediction_cols, records = {}, []
    for index, (name, predictor) in enumerate(predictors.items()):
        if isinstance(predictor, Forest):
            prediction_cols[f"_filled_{index}"] = predictor.prediction(encoding)
            prediction_cols[f"_routed_{index}"] = predictor.prediction(
                encoding, unimputed_inputs
            )
            imputed_pred = F.col(f"_filled_{index}")
            unimputed_pred = F.col(f"_routed_{index}")
            records.append(
                dict(
                    model_name=name,
                    rent_filled=imputed_pred,
                    rent_unfilled=unimputed_pred,
                )
            )
    scored_df = (
        encoding.transform(city_flats(spark, data_dir))
        .withColumns(unimputed_cols)
        .withColumns(prediction_cols)
    )
    return scored_df.select(LISTING_ID, explode_records(records))


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved model on the current listings and flag the one to serve (lowest MAE)."""
    model_folder = ModelFolder(spark, data_dir)
    encoding, predictors, flats_df = run_concurrently(
        spark,
        model_folder.encoding,
        model_folder.predictors,
        lambda: modelling_table(spark, data_dir),
    )
    scored_df = materialize(predict_with_each(encoding, predictors, flats_df))
    metric_names = ["mae", "rmse", "mean_error", "median_ae", "pct_within_100"]
    metrics_df = materialize(
        compute_error_metrics(scored_df, ["model_name"], metric_names)
    )
    best_model_name = metrics_df.agg(
        F.min_by("model_name", F.struct("mae", "model_name"))
    ).scalar()
    return metrics_df.withColumn("best", F.col("model_name") == best_model_name)


def flag_mispriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose asking rent is outside the served model's 90% prediction interval."""
    scored_df = load_model(spark, data_dir).with_intervals(city_flats(spark, data_dir))
    rent = F.col(TARGET)
    verdict = F.when(rent > F.col("interval_high"), "overpriced").when(
        rent < F.col("interval_low"), "underpriced"
    )
    return scored_df.filter(verdict.isNotNull()).select(
        LISTING_ID,
        DISTRICT,
        rent.alias("asked_rent"),
        PREDICTION,
        "interval_low",
        "interval_high",
        F.try_divide(100 * (rent - F.col(PREDICTION)), PREDICTION).alias("gap_pct"),
        verdict.alias("verdict"),
    )


def district_reference_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price a standard flat per district and postal code, alongside the local median asking rent per square metre."""
    location_cols = [DISTRICT, POSTAL_CODE]
    model, flats_df = run_concurrently(
        spark,
        lambda: load_model(spark, data_dir),
        lambda: modelling_table(
            spark, data_dir, *location_cols, "living_space", TARGET
        ),
    )
    rent_per_m2 = F.col(TARGET) / F.col("living_space")
    rates_df = materialize(
        flats_df.dropna(subset=location_cols).select(
            *location_cols, rent_per_m2.alias("rate")
        )
    )
    location_stats_df = summarize(
        rates_df, location_cols, "rate", {"median_rent_per_m2": MEDIAN}
    )
    standard_flats_df = location_stats_df.withColumns(
        {name: F.lit(value) for name, value in STANDARD_FLAT.items()}
    )
    return model.price(standard_flats_df).select(
        *location_cols,
        F.col("n").alias("n_listings"),
        "median_rent_per_m2",
        F.col(PREDICTION).alias("standard_rent"),
        (F.col(PREDICTION) / F.col("living_space")).alias("standard_rent_per_m2"),
    )
