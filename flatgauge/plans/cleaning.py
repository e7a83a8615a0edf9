"""Queries that handle missing values, duplicates, out-of-range values and outliers in the raw listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatgauge import domain
from flatgauge.domain import FLAT_KEY_COLUMNS, LISTING_ID, REGION, TARGET
from flatgauge.functions.numbers import is_finite
from flatgauge.jobs.workspace import log, log_report
from flatgauge.operators import duplicates, missing, outliers
from flatgauge.operators.cleaning import ListingCleaner
from flatgauge.operators.ranges import RangeRule, count_affected_rows, enforce_ranges
from flatgauge.operators.splits import SIDE, TRAIN, with_split_label
from flatgauge.plans.inputs import RECENT, city_listings, listings
from flatgauge.sources.scratch import materialize, new_folder
from flatgauge.sources.versions import publish

NUMBERS = (
    "base_rent",
    "service_charge",
    "heating_costs",
    "total_rent",
    "living_space",
    "no_rooms",
    "floor_no",
    "year_constructed",
)
TEXTS = (
    "regio1",
    "regio3",
    "geo_plz",
    "flat_condition",
    "interior_qual",
    "heating_type",
    "firing_types",
)
SKETCHED_COLUMNS = ("base_rent", "total_rent", "service_charge", "living_space")

RANGE_RULES = (
    RangeRule("base_rent", *domain.RENT_RANGE, action="remove"),
    RangeRule("living_space", *domain.LIVING_SPACE_RANGE, action="cap"),
    RangeRule("no_rooms", *domain.ROOMS_RANGE, action="cap"),
    RangeRule("floor_no", *domain.FLOOR_RANGE, action="blank"),
    RangeRule("year_constructed", *domain.YEAR_RANGE, action="blank"),
)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the city listings that each standard cleaning rule drops or modifies."""
    return ListingCleaner(city_listings(spark, data_dir)).audit()


def fill_missing_median_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the median and missing categorical values with the mode."""
    return _impute_listings(listings(spark, data_dir), "median", "mode")


def fill_missing_mean_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the mean and missing categorical values with `unknown`."""
    return _impute_listings(listings(spark, data_dir), "mean", "unknown")


def _impute_listings(
    df: DataFrame, numeric_strategy: str, categorical_strategy: str
) -> DataFrame:
    imputer = missing.fit_imputer(
        df, NUMBERS, TEXTS, numeric_strategy, categorical_strategy
    )
    log.info("Values filled per column: %s", imputer.n_filled)
    return imputer.transform(df).select(LISTING_ID, *NUMBERS, *TEXTS)


def drop_incomplete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listings with a missing value in any of the selected numeric or categorical columns."""
    df = listings(spark, data_dir).select(LISTING_ID, *NUMBERS, *TEXTS)
    dropped_counts = missing.count_incomplete(df, NUMBERS, TEXTS)
    log.info(
        "Dropped %d incomplete rows; per column: %s",
        sum(dropped_counts.values()),
        dropped_counts,
    )
    return missing.drop_incomplete(df, NUMBERS, TEXTS)


def dedupe_reposts_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing ID and rent that keep-first and keep-last deduplication retain for each flat.

    Use `keep_first_postings` or `keep_last_postings` to get the full rows.
    """
    postings_df = (
        listings(spark, data_dir)
        .groupBy(*domain.POSTING_ORDER, *FLAT_KEY_COLUMNS, TARGET)
        .count()
    )
    counts = F.count("*").alias("n_postings"), F.sum("count").alias("n_rows")
    flats_df = materialize(
        duplicates.first_and_last(
            postings_df, FLAT_KEY_COLUMNS, domain.POSTING_ORDER, *counts
        ).select(
            *[
                F.col(f"{position}.{LISTING_ID}").alias(f"{position}_listing_id")
                for position in ("first", "last")
            ],
            *[
                F.col(f"{position}.{TARGET}").alias(f"{position}_rent")
                for position in ("first", "last")
            ],
            "n_postings",
            "n_rows",
        )
    )
    log_report(
        "Rows removed by keeping one posting per flat",
        duplicates.removal_summary(flats_df, F.col("n_rows"), "first"),
    )
    return flats_df


def keep_first_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings, keeping the full row of each flat's earliest posting."""
    return duplicates.drop_duplicates(
        listings(spark, data_dir), FLAT_KEY_COLUMNS, "first", domain.POSTING_ORDER
    )


def keep_last_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings, keeping the full row of each flat's latest posting."""
    return duplicates.drop_duplicates(
        listings(spark, data_dir), FLAT_KEY_COLUMNS, "last", domain.POSTING_ORDER
    )


def drop_reposted_flats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the listings whose flat key occurs exactly once."""
    df = listings(spark, data_dir).select(
        LISTING_ID, "listed_on", *FLAT_KEY_COLUMNS, TARGET
    )
    flats_df = materialize(duplicates.with_copies(df, FLAT_KEY_COLUMNS))
    log_report(
        "Rows removed with the reposted flats",
        duplicates.removal_summary(flats_df, F.col("n_copies"), "none"),
    )
    return flats_df.filter(F.col("n_copies") == 1).drop("n_copies")


def apply_range_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop listings with out-of-range rents, cap sizes, and set out-of-range floors and years to null."""
    df = listings(spark, data_dir).select(
        LISTING_ID, *[rule.column for rule in RANGE_RULES]
    )
    log_report("Values touched per range rule", count_affected_rows(df, RANGE_RULES))
    return enforce_ranges(df, RANGE_RULES)


def remove_outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings whose rent is within three standard deviations of the mean.

    If there are no outliers, all rows are retained. Otherwise, rows with a null or non-finite rent are dropped too.
    """
    df = listings(spark, data_dir).select(LISTING_ID, TARGET)
    bounds = outliers.fit_fences(df, TARGET, method="zscore")
    counts = (
        F.count("*"),
        F.count_if(is_finite(TARGET)),
        F.count_if(outliers.is_outlier(TARGET)),
    )
    n_rows, n_finite, n_outliers = bounds.attach(df).agg(*counts).first()
    log.info(
        "Found %d outliers; %d rows are left",
        n_outliers,
        n_finite - n_outliers if n_outliers else n_rows,
    )
    return outliers.remove_outliers(df, TARGET, bounds, drop_missing=n_outliers > 0)


def cap_outliers_train_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap rents to per-region IQR bounds, fitted on the training period only to avoid data leakage."""
    df = listings(spark, data_dir).filter(F.col(REGION).isNotNull() & is_finite(TARGET))
    rents_df = materialize(
        with_split_label(df, RECENT.is_test(df))
        .select(LISTING_ID, REGION, SIDE, TARGET)
        .distinct()
    )
    bounds = outliers.fit_fences(
        rents_df.filter(F.col(SIDE) == TRAIN), TARGET, [REGION]
    )
    return outliers.cap_outliers(rents_df, TARGET, bounds).withColumnRenamed(
        TARGET, "capped_rent"
    )


def cap_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listings capped to approximate IQR bounds, and return the bounds with exact outlier counts."""
    df = listings(spark, data_dir)
    bounds = outliers.sketch_fences(df, SKETCHED_COLUMNS)
    bounds_by_column = {
        row.feature: (row.lower_bound, row.upper_bound)
        for row in bounds.table.collect()
    }
    publish(
        outliers.cap_columns(df, bounds_by_column), new_folder(spark, "capped-listings")
    )
    return outliers.count_outliers(df, SKETCHED_COLUMNS, bounds).withColumnRenamed(
        "feature", "column_name"
    )
