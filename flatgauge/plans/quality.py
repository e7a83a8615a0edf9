"""Data quality reports for listings and requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatgauge import domain
from flatgauge.domain import (
    FALLBACK_TARGET,
    FLAT_KEY_COLUMNS,
    LISTING_ID,
    REGION,
    TARGET,
)
from flatgauge.jobs.score import screen_requests
from flatgauge.jobs.workspace import log
from flatgauge.operators import validation
from flatgauge.operators.duplicates import count_duplicates
from flatgauge.operators.features import rename_to_model_columns
from flatgauge.operators.reshape import union_all
from flatgauge.plans.inputs import city_listings, listings, table_path
from flatgauge.sources.scratch import materialize, new_folder
from flatgauge.sources.tables import read_export

PLAUSIBLE_RANGES = {
    "base_rent": domain.RENT_RANGE,
    "living_space": domain.LIVING_SPACE_RANGE,
    "no_rooms": domain.ROOMS_RANGE,
    "floor_no": domain.FLOOR_RANGE,
    "year_constructed": domain.YEAR_RANGE,
}


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw export as stored and return its issues. Logs the overall result and one line per issue."""
    export_df = read_export(spark, table_path(data_dir, "listings"))
    issues_df = materialize(validation.find_issues(export_df, identity=[LISTING_ID]))
    log.info("%s", validation.Verdict.of(issues_df))
    return issues_df


def missing_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing value rate per column and region, flagging columns that are mostly missing."""
    return validation.missing_shares(
        listings(spark, data_dir).filter(F.col(REGION).isNotNull()), [REGION]
    )


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows, reposted flats and duplicate descriptions."""
    listings_df = listings(spark, data_dir)
    # Rows with the same listing ID are exact duplicates, so the ID is a proxy for all columns.
    dedup_keys = {
        "all_columns": [LISTING_ID],
        "flat": FLAT_KEY_COLUMNS,
        "description": ["description"],
    }
    return union_all(
        count_duplicates(listings_df, columns, long_text=["description"]).select(
            F.lit(key_name).alias("basis"), "*"
        )
        for key_name, columns in dedup_keys.items()
    )


def value_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values below and above the plausible range of each numeric column."""
    return validation.range_violations(listings(spark, data_dir), PLAUSIBLE_RANGES)


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile base and total rent per region, before any cleaning."""
    listings_df = listings(spark, data_dir).filter(F.col(REGION).isNotNull())
    return validation.profile_targets(listings_df, [TARGET, FALLBACK_TARGET], [REGION])


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and list its invalid fields. Accepted and rejected requests are written separately."""
    validated_df = screen_requests(
        spark, table_path(data_dir, "rent_requests"), new_folder(spark, "screening")
    )
    return validated_df.select("request_id", "accepted", "bad_fields")


def district_data_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing coverage for each district of the city."""
    return validation.district_coverage(
        rename_to_model_columns(city_listings(spark, data_dir))
    )
