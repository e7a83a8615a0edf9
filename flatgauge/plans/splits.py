"""Train/test splits and data leakage audits of the split strategies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatgauge.domain import DISTRICT, FEATURES, LISTING_ID, POSTAL_CODE
from flatgauge.operators.cleaning import filter_plausible_listings
from flatgauge.operators.folds import with_folds
from flatgauge.operators.splits import (
    GroupedSplit,
    RandomSplit,
    TemporalSplit,
    audit_leakage,
    with_three_way_split,
)
from flatgauge.plans.inputs import (
    HELD_OUT_DISTRICTS,
    RECENT,
    city_flats,
    city_listings,
    listings,
)
from flatgauge.sources.scratch import materialize

LEAKAGE_KEYS = {
    "n_known_code": [POSTAL_CODE],
    "n_known_district": [DISTRICT],
    "n_twins": list(FEATURES),
}


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reproducible random sample of exactly 20% of the listings, rounded up, to the test set."""
    ids_df = materialize(listings(spark, data_dir).select(LISTING_ID).distinct())
    return RandomSplit(may_repeat=False).assign(ids_df)


def split_by_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 20% of the postal codes to the test set, so that test neighbourhoods are unseen in training."""
    return (
        GroupedSplit()
        .assign(listings(spark, data_dir).select(LISTING_ID, POSTAL_CODE))
        .distinct()
    )


def split_spatial_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the modelling table, holding out three entire districts as the test set."""
    plausible_df = filter_plausible_listings(city_listings(spark, data_dir))
    return HELD_OUT_DISTRICTS.assign(
        plausible_df.select(LISTING_ID, DISTRICT)
    ).distinct()


def split_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign listings on or after a fixed cutoff date to the test set."""
    return RECENT.assign(listings(spark, data_dir).select(LISTING_ID, "listed_on"))


def split_by_date_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the most recent 20% of the listings to the test set, splitting on a day boundary."""
    return TemporalSplit().assign(
        listings(spark, data_dir).select(LISTING_ID, "listed_on")
    )


def split_train_calibration_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the modelling table into training, calibration and test sets with disjoint postal codes."""
    plausible_df = filter_plausible_listings(city_listings(spark, data_dir))
    return with_three_way_split(plausible_df.select(LISTING_ID, POSTAL_CODE)).distinct()


def assign_group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the modelling table into five folds of similar size with disjoint postal codes."""
    return with_folds(materialize(city_flats(spark, data_dir, LISTING_ID, POSTAL_CODE)))


def audit_split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split strategy, count test listings whose postal code, district or full feature vector is in training."""
    flats_df = with_folds(materialize(city_flats(spark, data_dir)))
    test_predicates = {
        "temporal": RECENT.is_test(flats_df),
        "spatial": HELD_OUT_DISTRICTS.is_test(flats_df),
        "grouped": F.col("fold") == 0,
    }
    return audit_leakage(flats_df, test_predicates, LEAKAGE_KEYS)
