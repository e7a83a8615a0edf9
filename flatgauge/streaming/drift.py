"""Stream the request log and maintain a drift verdict per day and feature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flatgauge.domain import DRIFT_FEATURES
from flatgauge.operators.drift import DriftProfile, melt_finite_features
from flatgauge.sources import schemas
from flatgauge.sources.request_log import parse_log
from flatgauge.sources.tables import read_table
from flatgauge.sources.versions import publish, published_versions
from flatgauge.streaming.runner import read_stream, start
from flatgauge.streaming.upserts import UpsertTable

STATE_PARTITIONS = 2
DAILY_DRIFT_SCHEMA = (
    "log_day date, feature string, n_live long, psi double, verdict string"
)


def daily_drift_table(output: str) -> UpsertTable:
    """Return the sink table for daily drift results."""
    return UpsertTable(
        f"{output}/daily_drift",
        DAILY_DRIFT_SCHEMA,
        ["log_day", "feature"],
        partition="year(log_day)",
    )


def start_drift_stream(
    spark: SparkSession,
    request_log_path: str,
    training_df: DataFrame,
    output: str,
    interval: str | None = None,
    close_after: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Count incoming log records per training bin and update the PSI of each affected day.

    The bins are fitted only on the first run, because the accumulated counts depend on them. The state is ten counters
    per day and feature, small enough to retain indefinitely, so late data is always counted. To finalize verdicts, set
    `close_after` to a watermark delay such as "2 days": a day is then finalized once event time has advanced that far
    past it.
    """
    profile_path = f"{output}/profile"
    if not published_versions(spark, profile_path):
        publish(
            DriftProfile.fit(melt_finite_features(training_df, DRIFT_FEATURES)).table,
            profile_path,
        )
    profile = DriftProfile(read_table(spark, profile_path))

    if request_log_path.endswith(".parquet"):
        raw_df = read_stream(spark, request_log_path, schemas.REQUEST_LOG)
    else:
        raw_df = read_stream(spark, request_log_path, "json_line string", "text")
    parsed_df = parse_log(raw_df, ["logged_at", *DRIFT_FEATURES]).withColumn(
        "log_day", F.to_date("logged_at")
    )
    values_df = melt_finite_features(
        parsed_df.dropna(subset="log_day"), DRIFT_FEATURES, ["log_day"]
    )
    values_df = values_df.withColumn("day_start", F.to_timestamp("log_day"))
    if close_after:
        values_df = values_df.withWatermark("day_start", close_after)
    daily_drift_df = profile.compare(values_df, ["log_day", "day_start"])
    verdicts_df = daily_drift_df.select(
        "log_day", "feature", "n_live", "psi", "verdict"
    )
    return start(
        verdicts_df,
        daily_drift_table(output).upsert,
        output,
        interval,
        state_partitions,
    )
