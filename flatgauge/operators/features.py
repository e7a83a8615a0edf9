"""Feature engineering on raw listing columns. Training and scoring both use `derive_features`."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatgauge.domain import (
    AGE_BINS,
    AGE_REFERENCE_YEAR,
    AMENITIES,
    DISTRICT,
    FALLBACK_TARGET,
    FEATURE_GROUPS,
    REGION,
    SIZE_BINS,
    TARGET,
)
from flatgauge.functions.listing import (
    amenity_score,
    building_age,
    district_name,
    log_size,
    room_density,
)
from flatgauge.functions.numbers import bin_label

log = logging.getLogger(__name__)

# Maps the portal's column names to the model's, where they differ.
MODEL_COLUMN_NAMES = {
    "no_rooms": "rooms",
    "balcony": "has_balcony",
    "garden": "has_garden",
}


def select_region(
    listings_df: DataFrame, region: str, region_col: str = REGION
) -> DataFrame:
    """Filter to an exact region match. An export without a region column is assumed to cover only that region."""
    if region_col not in listings_df.columns:
        log.warning(
            "No column %s: keeping all rows instead of selecting %s", region_col, region
        )
        return listings_df
    return listings_df.filter(F.col(region_col) == region)


def rename_to_model_columns(listings_df: DataFrame) -> DataFrame:
    """Rename listing columns to match the request schema, and derive the district from `regio3` if present."""
    renamed_df = listings_df.withColumnsRenamed(MODEL_COLUMN_NAMES)
    return (
        renamed_df.withColumn(DISTRICT, district_name("regio3"))
        if "regio3" in listings_df.columns
        else renamed_df
    )


def choose_target(listings_df: DataFrame) -> str:
    """Return the target column name: base (cold) rent if the export has it, otherwise total (warm) rent."""
    if TARGET in listings_df.columns:
        return TARGET
    if FALLBACK_TARGET not in listings_df.columns:
        raise ValueError(
            f"The listings have no rent column: expected {TARGET} or {FALLBACK_TARGET}"
        )
    log.warning(
        "No column %s: modelling %s, which includes side costs", TARGET, FALLBACK_TARGET
    )
    return FALLBACK_TARGET


def derive_features(
    df: DataFrame,
    age: bool = True,
    size: bool = True,
    amenities: bool = True,
    reference_year: int = AGE_REFERENCE_YEAR,
) -> DataFrame:
    """Add the age, size and amenity features whose source columns exist.

    Location is deliberately left categorical: target encoding it by mean rent would leak the target across splits.
    """
    input_cols = set(df.columns)
    derived_cols = {}
    if age and "year_constructed" in input_cols:
        df = df.withColumn(
            "building_age", building_age("year_constructed", reference_year)
        )
        derived_cols["age_bin"] = bin_label("building_age", AGE_BINS)
    if size and "living_space" in input_cols:
        derived_cols["size_bin"] = bin_label("living_space", SIZE_BINS)
        derived_cols["log_size"] = log_size("living_space")
        if "rooms" in input_cols:
            derived_cols["rooms_per_m2"] = room_density("rooms", "living_space")
    amenity_cols = [name for name in AMENITIES if name in input_cols]
    if amenities and amenity_cols:
        derived_cols["amenity_score"] = amenity_score(amenity_cols)
    return df.withColumns(derived_cols)


def select_features(
    df: DataFrame,
    feature_groups: Mapping[str, Sequence[str]] = FEATURE_GROUPS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the columns in `keep`, followed by the configured features present in `df`, in group order."""
    feature_cols = [
        name
        for group in feature_groups.values()
        for name in group
        if name in df.columns
    ]
    log.info("Selected %d features: %s", len(feature_cols), ", ".join(feature_cols))
    return df.select(*keep, *feature_cols)
