"""Derived features and fitted preprocessing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatgauge.domain import (
    FALLBACK_TARGET,
    FORM_FIELDS,
    LISTING_ID,
    NUMERIC_FEATURES,
    POSTAL_CODE,
    TARGET,
    TEXT_FEATURES,
)
from flatgauge.operators.cleaning import filter_plausible_listings
from flatgauge.operators.encoding import (
    FeatureEncoder,
    fit_scaling,
    fit_vocabulary,
    unseen_rates,
    with_one_hot_inputs,
)
from flatgauge.operators.features import (
    derive_features,
    select_features,
    rename_to_model_columns,
)
from flatgauge.operators.folds import deal_folds
from flatgauge.operators.reshape import names_where, numeric_columns, non_finite_to_null
from flatgauge.operators.splits import SIDE, TRAIN, with_split_label
from flatgauge.plans.inputs import (
    RECENT,
    city_flats,
    city_listings,
    listings,
    valid_requests,
)
from flatgauge.session import run_concurrently
from flatgauge.sources.scratch import materialize

DERIVED_FEATURES = (
    "building_age",
    "age_bin",
    "size_bin",
    "log_size",
    "rooms_per_m2",
    "amenity_score",
)
RAW_CATEGORIES = (
    "geo_plz",
    "regio3",
    "heating_type",
    "flat_condition",
    "interior_qual",
)


def engineer_listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive age, size and amenity features for every raw listing, including invalid ones."""
    return derive_features(rename_to_model_columns(listings(spark, data_dir))).select(
        LISTING_ID, *DERIVED_FEATURES
    )


def select_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric, categorical and boolean features of the city's raw listings."""
    features_df = derive_features(
        rename_to_model_columns(city_listings(spark, data_dir))
    )
    return non_finite_to_null(select_features(features_df, keep=[LISTING_ID]))


def _load_training_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    listings_df = listings(spark, data_dir)
    return listings_df.filter(~RECENT.is_test(listings_df))


def fit_numeric_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit imputation and scaling on the training set for all numeric columns except the ID and targets."""
    train_df = _load_training_listings(spark, data_dir)
    return fit_scaling(
        train_df,
        numeric_columns(train_df, exclude=[LISTING_ID, TARGET, FALLBACK_TARGET]),
    ).drop("n_train")


def fit_category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot vocabulary and input names of the categorical columns, fitted on the training set."""
    return fit_vocabulary(_load_training_listings(spark, data_dir), RAW_CATEGORIES)


def encode_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the modelling table as model inputs, fitting the preprocessing on rows before the test period."""
    flats_df = city_flats(spark, data_dir)
    flats_df = materialize(with_split_label(flats_df, RECENT.is_test(flats_df)))
    train_df = flats_df.filter(F.col(SIDE) == TRAIN)
    scaler, one_hot_df = run_concurrently(
        spark,
        lambda: FeatureEncoder(texts=[]).fit(train_df),
        lambda: with_one_hot_inputs(
            flats_df,
            fit_vocabulary(train_df, TEXT_FEATURES),
            TEXT_FEATURES,
            "hot_inputs",
        ),
    )
    return scaler.transform(one_hot_df).select(
        LISTING_ID, SIDE, *scaler.columns.values(), "hot_inputs"
    )


def refit_scaling_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit numeric preprocessing for each cross-validation fold, using only the other folds."""
    flats_df = materialize(city_flats(spark, data_dir, POSTAL_CODE, *NUMERIC_FEATURES))
    folds = deal_folds(flats_df, name="own_fold")
    fold_ids = [
        row.own_fold for row in folds.table.select("own_fold").distinct().collect()
    ]
    other_folds = names_where(
        {fold: F.col("own_fold") != fold for fold in fold_ids}
    ).cast("array<int>")
    train_df = folds.attach(flats_df).withColumn("fold", F.explode(other_folds))
    return fit_scaling(train_df, NUMERIC_FEATURES, ["fold"]).drop("n_missing")


def unseen_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often requests contain a location or category unseen in training, which the model ignores."""
    train_df = filter_plausible_listings(city_listings(spark, data_dir))
    return unseen_rates(train_df, valid_requests(spark, data_dir), FORM_FIELDS)
