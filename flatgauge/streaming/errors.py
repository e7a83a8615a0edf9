"""Maintain daily error metrics per live model and district from a stream of scored offers."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flatgauge.domain import DISTRICT
from flatgauge.functions.listing import category
from flatgauge.operators.evaluation import compute_error_metrics
from flatgauge.sources import schemas
from flatgauge.streaming.runner import read_stream, start
from flatgauge.streaming.upserts import UpsertTable

KEYS = ("scored_on", "model_name", "district")
STATE_PARTITIONS = 4
DAILY_ERRORS_SCHEMA = "scored_on date, model_name string, district string, n long, mae double, rmse double, pct_within_100 double"


def daily_errors_table(output: str) -> UpsertTable:
    """Return the sink table for daily error metrics."""
    return UpsertTable(
        f"{output}/daily_errors",
        DAILY_ERRORS_SCHEMA,
        KEYS,
        partition="trunc(scored_on, 'month')",
    )


def start_error_stream(
    spark: SparkSession,
    estimates: str,
    output: str,
    interval: str | None = None,
    close_after: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Aggregate incoming live estimates into error metrics by event date, including late data.

    The state is a few sums per output row, regardless of the number of estimates. To bound it, set `close_after` to a
    watermark delay such as "60 days": a day's metrics are then finalized once event time has advanced that far past it.
    """
    live_df = read_stream(spark, estimates, schemas.PAST_ESTIMATES).filter(
        F.col("stage") == "live"
    )
    keyed_df = live_df.withColumns(
        {"day": F.to_timestamp(F.to_date("scored_at")), "district": category(DISTRICT)}
    )
    if close_after:
        keyed_df = keyed_df.withWatermark("day", close_after)
    metrics_df = compute_error_metrics(
        keyed_df, ["day", "model_name", "district"], ["mae", "rmse", "pct_within_100"]
    )
    daily_errors_df = metrics_df.select(
        F.to_date("day").alias("scored_on"), *metrics_df.columns[1:]
    )
    return start(
        daily_errors_df,
        daily_errors_table(output).upsert,
        output,
        interval,
        state_partitions,
    )
