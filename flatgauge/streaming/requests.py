"""Score or reject each incoming request exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flatgauge.jobs.score import AMOUNT_COLUMNS, ANSWERS, answer
from flatgauge.operators.requests import REQUEST_ID, check_requests
from flatgauge.sources import schemas
from flatgauge.sources.artifacts import load_model
from flatgauge.sources.versions import appended_parts
from flatgauge.streaming.runner import batch_name, read_parts, read_stream, start
from flatgauge.streaming.upserts import UpsertTable

ANSWER_SCHEMA = (
    "request_id long, received_at timestamp_ntz, accepted boolean, "
    "predicted_rent double, interval_low double, interval_high double"
)

# Partition date in the deduplication table. Requests without a timestamp use a sentinel date.
REQUEST_DAY = "coalesce(to_date(received_at), DATE '1970-01-01')"


def start_request_stream(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score incoming request files and write the answers, request log and quarantined records under `output`.

    Duplicates can arrive weeks late, so no watermark could safely expire seen IDs. Instead of keeping all IDs in
    streaming state, each batch is anti-joined against a deduplication table. Duplicates have the same `received_at`, so
    the table is partitioned by day and each batch reads only the partitions it needs.
    """
    saved_model = load_model(spark, model)
    dedup_table = UpsertTable(
        f"{output}/seen_requests",
        "request_id long, day date",
        [REQUEST_ID],
        partition="day",
    )

    def score_new_requests(batch_df: DataFrame, batch_id: int) -> None:
        days = (
            [day for (day,) in batch_df.selectExpr(REQUEST_DAY).distinct().collect()]
            if batch_id
            else []
        )
        seen_ids_df = dedup_table.keys_before(batch_df.sparkSession, batch_id, days)
        new_requests_df = check_requests(batch_df).join(
            seen_ids_df, REQUEST_ID, "left_anti"
        )
        answers_df = answer(new_requests_df, saved_model, output, batch_name(batch_id))
        dedup_table.upsert(
            answers_df.select(REQUEST_ID, F.expr(REQUEST_DAY).alias("day")), batch_id
        )

    return start(
        read_stream(spark, requests, schemas.RENT_REQUESTS),
        score_new_requests,
        output,
        interval,
    )


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per processed request with its date, status (`scored` or `rejected`) and amounts."""
    answers_df = read_parts(
        spark,
        list(appended_parts(spark, f"{output}/{ANSWERS}").values()),
        ANSWER_SCHEMA,
    )
    status = F.when(F.col("accepted"), "scored").otherwise("rejected")
    return answers_df.select(
        REQUEST_ID,
        F.to_date("received_at").alias("received_on"),
        status.alias("status"),
        *AMOUNT_COLUMNS,
    )
