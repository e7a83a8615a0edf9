"""Stream the raw listing feed and maintain a current rent estimate for every listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flatgauge.domain import (
    LISTING_ID,
    LIVING_SPACE_RANGE,
    PREDICTION,
    REGION,
    ROOMS_RANGE,
    TARGET,
)
from flatgauge.functions.numbers import null_as_false, is_between
from flatgauge.operators.duplicates import drop_duplicates
from flatgauge.operators.features import derive_features, rename_to_model_columns
from flatgauge.session import run_concurrently
from flatgauge.sources import schemas
from flatgauge.sources.artifacts import load_model
from flatgauge.sources.listing_feed import VERSION_ORDER, faulty_records, parse_feed
from flatgauge.sources.versions import append_once
from flatgauge.streaming.runner import batch_name, read_stream, start
from flatgauge.streaming.upserts import UpsertTable

ESTIMATES_SCHEMA = "listing_id long, changed_at timestamp_ntz, record_no long, base_rent double, predicted_rent double"

# New listings have high IDs, so a feed mostly updates the last range partitions. Ranges are log-scaled, eight per
# doubling of the ID, which bounds the partition count for any ID values.
ID_RANGE = "floor(8 * log2(greatest(listing_id, 1048576)))"


def estimates_table(output: str) -> UpsertTable:
    """Return the sink table for estimates. A late-arriving older version of a listing never overwrites a newer one."""
    return UpsertTable(
        f"{output}/estimates", ESTIMATES_SCHEMA, [LISTING_ID], VERSION_ORDER, ID_RANGE
    )


def start_feed_stream(
    spark: SparkSession,
    feed: str,
    model: str,
    output: str,
    region: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Quarantine malformed records from incoming feed files and upsert an estimate for each valid listing.

    The estimate is null for a listing outside the model's region or of implausible size.
    """
    saved_model = load_model(spark, model)
    is_plausible = is_between("living_space", *LIVING_SPACE_RANGE) & is_between(
        "rooms", *ROOMS_RANGE
    )
    is_scorable = null_as_false((F.col(REGION) == region) & is_plausible)

    def upsert_estimates(batch_df: DataFrame, batch_id: int) -> None:
        records_df = batch_df.persist()
        try:
            valid_df = records_df.filter(F.col("fault").isNull()).drop(
                "fault", "csv_record"
            )
            features_df = derive_features(
                rename_to_model_columns(
                    drop_duplicates(valid_df, [LISTING_ID], "last", VERSION_ORDER)
                )
            )
            scored_df = saved_model.transform(features_df.filter(is_scorable)).select(
                LISTING_ID, *VERSION_ORDER, TARGET, PREDICTION
            )
            unscored_df = features_df.filter(~is_scorable).select(
                LISTING_ID, *VERSION_ORDER, TARGET
            )
            updates_df = scored_df.unionByName(unscored_df, allowMissingColumns=True)
            run_concurrently(
                batch_df.sparkSession,
                lambda: estimates_table(output).upsert(updates_df, batch_id),
                lambda: append_once(
                    faulty_records(records_df),
                    f"{output}/quarantine",
                    batch_name(batch_id),
                ),
            )
        finally:
            records_df.unpersist()

    parsed_df = parse_feed(read_stream(spark, feed, schemas.LISTING_FEED)).drop(
        "description"
    )
    return start(parsed_df, upsert_estimates, output, interval)
