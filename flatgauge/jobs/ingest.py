"""Ingest raw text into typed tables. Malformed records are quarantined with their raw text, never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatgauge.domain import FLAT_KEY_COLUMNS, LISTING_ID, POSTING_ORDER
from flatgauge.jobs.workspace import log
from flatgauge.operators.duplicates import drop_duplicates
from flatgauge.operators.reshape import add_missing_columns, nan_to_null
from flatgauge.session import run_concurrently
from flatgauge.sources import schemas
from flatgauge.sources.listing_export import DATE_FORMATS, ParsedExport
from flatgauge.sources.listing_feed import (
    VERSION_ORDER,
    faulty_records,
    good_records,
    parse_feed,
)
from flatgauge.sources.request_log import parse_log, read_log
from flatgauge.sources.scratch import materialize
from flatgauge.sources.tables import read_table
from flatgauge.sources.versions import publish

REPORTED_COLUMNS = (
    "listed_on",
    "regio1",
    "geo_plz",
    "base_rent",
    "living_space",
    "flat_condition",
)


def load_export(
    spark: SparkSession,
    export: str,
    output: str,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Write valid records from the portal's CSV export as typed listings and quarantine invalid ones.

    The preparation and training jobs read `<output>/listings`. Returns all records with their `fault` and, where
    available, their `raw_record`.
    """
    parsed = ParsedExport.read(spark, export, date_formats)
    fault_counts, *_ = run_concurrently(
        spark,
        parsed.count_faults,
        lambda: publish(parsed.listings, f"{output}/listings"),
        lambda: publish(parsed.faulty, f"{output}/quarantine"),
    )
    n_records = sum(fault_counts.values())
    n_valid = fault_counts.pop(None, 0)
    log.info(
        "Read %d records of %d columns: %d good, faults %s",
        n_records,
        len(parsed.header),
        n_valid,
        fault_counts,
    )
    return add_missing_columns(parsed.records, schemas.LISTINGS).select(
        "fault", "raw_record", *schemas.LISTINGS.names
    )


def ingest_feed(spark: SparkSession, feed: str, output: str) -> DataFrame:
    """Write valid feed records as typed listings and quarantine invalid ones.

    Returns all records with their `fault` column.
    """
    parsed = _load_feed(spark, feed)
    valid, invalid = run_concurrently(
        spark,
        lambda: publish(good_records(parsed), f"{output}/listings"),
        lambda: publish(faulty_records(parsed), f"{output}/quarantine"),
    )
    return valid.unionByName(invalid, allowMissingColumns=True).select(
        "record_no", "fault", *schemas.LISTINGS.names
    )


def upsert_feed(
    spark: SparkSession, listings: str, feed: str, output: str, quarantine: str
) -> DataFrame:
    """Upsert valid feed records into the listings and replace the table at `output`, which may be `listings`.

    Keeps the latest record per listing. Its timestamp and record number are stored so that a late-arriving older record
    cannot overwrite it. Rows that did not come from a feed are overwritten by any matching record. Returns one row per
    listing with its `outcome` (`kept`, `updated` or `inserted`), the applied `record_no` and its main columns.
    """
    existing = read_table(spark, listings, schemas.MERGED_LISTINGS, "listings")
    parsed = _load_feed(spark, feed)
    run_concurrently(
        spark,
        lambda: publish(
            _upsert_listings(existing, good_records(parsed)).select(*existing.columns),
            output,
        ),
        lambda: publish(faulty_records(parsed), quarantine),
    )
    report = _upsert_listings(
        existing.select(LISTING_ID, *VERSION_ORDER, *REPORTED_COLUMNS),
        good_records(parsed),
    )
    return report.withColumn(
        "record_no", F.when(F.col("outcome") != "kept", F.col("record_no"))
    ).drop("changed_at")


def remove_reposts(
    spark: SparkSession, listings: str, output: str, keep: str = "first"
) -> DataFrame:
    """Write deduplicated listings, keeping the `first`, `last` or `none` of each reposted flat's postings."""
    existing = read_table(spark, listings, schemas.LISTINGS, "listings")
    deduped = publish(
        drop_duplicates(existing, FLAT_KEY_COLUMNS, keep, POSTING_ORDER), output
    )
    n_before = existing.count()
    n_after = deduped.count()
    n_removed = n_before - n_after
    log.info(
        "Removed %d of %d rows (%.1f%%)",
        n_removed,
        n_before,
        100 * n_removed / max(n_before, 1),
    )
    return deduped


def ingest_log(spark: SparkSession, request_log: str, output: str) -> DataFrame:
    """Parse the request log into a typed table and quarantine malformed lines.

    Returns all records with their `readable` flag.
    """
    lines = read_log(spark, request_log)
    parsed = materialize(
        parse_log(lines).withColumn(
            "json_line", F.when(~F.col("readable"), F.col("json_line"))
        )
    )
    entries, malformed = run_concurrently(
        spark,
        lambda: publish(
            parsed.filter("readable").drop("json_line"), f"{output}/entries"
        ),
        lambda: publish(
            parsed.filter(~F.col("readable")).select(*lines.columns, "readable"),
            f"{output}/quarantine",
        ),
    )
    return entries.unionByName(malformed.drop("json_line"), allowMissingColumns=True)


def _load_feed(spark: SparkSession, feed: str) -> DataFrame:
    return materialize(
        parse_feed(read_table(spark, feed, schemas.LISTING_FEED, "listing feed"))
    )


def _upsert_listings(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert by aggregating a union, which avoids a join and combines each listing's versions before the shuffle."""
    changes = updates.select(*existing.columns, F.lit(False).alias("is_stored"))
    versions = changes.union(nan_to_null(existing).withColumn("is_stored", F.lit(True)))
    rank = F.struct(*VERSION_ORDER, ~F.col("is_stored"))
    outcome = (
        F.when(F.max_by("is_stored", rank), "kept")
        .when(F.bool_or("is_stored"), "updated")
        .otherwise("inserted")
    )
    latest_record = F.max_by(F.struct(*existing.drop(LISTING_ID).columns), rank)
    merged = versions.groupBy(LISTING_ID).agg(
        outcome.alias("outcome"), latest_record.alias("winner")
    )
    return merged.select(LISTING_ID, "outcome", "winner.*")
