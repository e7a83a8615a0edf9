"""Feature attribution and feature importance queries for the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatgauge.domain import LISTING_ID, PREDICTION, TARGET
from flatgauge.models import agnostic
from flatgauge.models.explain import linear_contributions, top_factors
from flatgauge.plans.inputs import city_flats, modelling_table, stored_modelling_table
from flatgauge.sources.artifacts import load_model
from flatgauge.sources.scratch import materialize

# Artifact names of the forest with leaf values in euros and of the linear model.
EURO_FOREST = "previous_model"
LINEAR_MODEL = "linear_model"


def explain_listing_top_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest feature attributions, in euros, for each listing's predicted rent."""
    attributions_df = top_factors(
        load_model(spark, data_dir, EURO_FOREST), modelling_table(spark, data_dir)
    )
    residual = (F.col(TARGET) - F.col(PREDICTION)).alias("residual")
    return attributions_df.select(
        LISTING_ID, "place", "input_name", "attribution", PREDICTION, residual
    )


def explain_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the saved linear model's prediction for each listing into per-feature contributions."""
    flats_df = materialize(city_flats(spark, data_dir))
    return linear_contributions(
        load_model(spark, data_dir, LINEAR_MODEL), flats_df, [LISTING_ID]
    )


def explain_model_agnostic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model-agnostic Shapley feature importance, in euros, for the served model."""
    return agnostic.shapley_importance(
        load_model(spark, data_dir), materialize(city_flats(spark, data_dir))
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the served model's error when each feature is permuted across listings."""
    return agnostic.permutation_importance(
        load_model(spark, data_dir), stored_modelling_table(spark, data_dir)
    )
