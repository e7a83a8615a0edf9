"""Input table loaders and configuration shared by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from flatgauge.operators.cleaning import ListingCleaner, build_feature_table
from flatgauge.operators.features import select_region
from flatgauge.operators.requests import accepted_requests
from flatgauge.operators.splits import SpatialSplit, TemporalSplit
from flatgauge.session import run_concurrently
from flatgauge.sources import schemas
from flatgauge.sources.scratch import new_folder
from flatgauge.sources.tables import read_modelling_table, read_table

CITY = "Velmark"

# Default holdout sets: the most recent listings (temporal) and three districts (spatial).
RECENT = TemporalSplit("2026-01-01")
HELD_OUT_DISTRICTS = SpatialSplit(("Tilmer Höhe", "Alt Ostrahn", "Grünvesk"))


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a Parquet table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw listings for all regions."""
    return read_table(
        spark, table_path(data_dir, "listings"), schemas.LISTINGS, "listings"
    )


def city_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw listings for the modelled city."""
    return select_region(listings(spark, data_dir), CITY)


def city_flats(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Build the city's modelling table, or only the given columns, without capping rents."""
    return build_feature_table(city_listings(spark, data_dir), columns)


def modelling_table(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Build the city's modelling table, or only the given columns, for queries that scan it once."""
    return ListingCleaner(city_listings(spark, data_dir)).modelling_table(columns)


def store(df: DataFrame) -> str:
    """Write a modelling table to scratch storage and return its path."""
    path = new_folder(df.sparkSession, "modelling-table")
    df.write.parquet(path)
    return path


def stored_modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city's modelling table backed by Parquet, for repeated scans that benefit from column pruning."""
    raw_df = city_listings(spark, data_dir)
    path, cleaner = run_concurrently(
        spark,
        lambda: store(build_feature_table(raw_df)),
        lambda: ListingCleaner(raw_df),
    )
    return cleaner.cap(read_modelling_table(spark, path))


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated requests that pass the service's validation rules."""
    requests_df = read_table(
        spark, table_path(data_dir, "rent_requests"), schemas.RENT_REQUESTS, "requests"
    )
    return accepted_requests(requests_df)


def estimates(spark: SparkSession, data_dir: str, *stages: str) -> DataFrame:
    """Read past estimates, optionally filtered to the given stages."""
    estimates_df = read_table(
        spark,
        table_path(data_dir, "past_estimates"),
        schemas.PAST_ESTIMATES,
        "estimates",
    )
    return (
        estimates_df.filter(estimates_df.stage.isin(*stages))
        if stages
        else estimates_df
    )
