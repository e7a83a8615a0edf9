"""Batch scoring of rent estimate requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatgauge.domain import PREDICTION
from flatgauge.jobs.workspace import log
from flatgauge.models.base import RentModel
from flatgauge.operators.requests import REQUEST_ID, check_requests
from flatgauge.session import run_concurrently
from flatgauge.sources import schemas
from flatgauge.sources.artifacts import load_model
from flatgauge.sources.request_log import format_log
from flatgauge.sources.run_history import new_run_id
from flatgauge.sources.scratch import materialize
from flatgauge.sources.tables import read_table
from flatgauge.sources.versions import append_once, publish

AMOUNT_COLUMNS = (PREDICTION, "interval_low", "interval_high")
ANSWERS = "answers"
REQUEST_LOG = "request_log"
QUARANTINE = "quarantine"


def screen_requests(spark: SparkSession, requests: str, output: str) -> DataFrame:
    """Validate requests without scoring them: write valid ones and quarantine the rest with their validation errors."""
    validated = materialize(
        check_requests(read_table(spark, requests, schemas.RENT_REQUESTS, "requests"))
    )
    run_concurrently(
        spark,
        lambda: publish(
            validated.filter("accepted").select(*schemas.RENT_REQUESTS.names),
            f"{output}/accepted",
        ),
        lambda: publish(_get_rejected_requests(validated), f"{output}/{QUARANTINE}"),
    )
    return validated


def score(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    run_id: str | None = None,
) -> DataFrame:
    """Score valid requests with prediction intervals, log the responses and quarantine invalid requests."""
    rent_model = load_model(spark, model)
    validated = check_requests(
        read_table(spark, requests, schemas.RENT_REQUESTS, "requests")
    )
    responses = answer(validated, rent_model, output, run_id or new_run_id())
    log.info(
        "Priced %d of %d requests",
        *responses.agg(F.count_if("accepted"), F.count("*")).first(),
    )
    rent_per_m2 = F.col(PREDICTION) / F.col("living_space")
    return responses.filter("accepted").select(
        REQUEST_ID, *AMOUNT_COLUMNS, rent_per_m2.alias("rent_per_m2")
    )


def answer(
    validated: DataFrame, model: RentModel, output: str, batch_id: str
) -> DataFrame:
    """Score a batch, append to the response table, request log and quarantine under `output`, and return its responses.

    Amounts are rounded to cents and are null for rejected requests. Retries are idempotent: the log and quarantine are
    derived from the stored responses, so a retry completes them without rescoring or writing duplicates.
    """
    amounts = [F.bround(name, 2).alias(name) for name in AMOUNT_COLUMNS]
    scored = model.price(validated.filter("accepted")).select(
        *validated.columns, *amounts
    )
    combined = scored.unionByName(
        validated.filter(~F.col("accepted")), allowMissingColumns=True
    )
    responses = append_once(combined, f"{output}/{ANSWERS}", batch_id)
    run_concurrently(
        validated.sparkSession,
        lambda: append_once(
            format_log(responses.filter("accepted")),
            f"{output}/{REQUEST_LOG}",
            batch_id,
            "text",
        ),
        lambda: append_once(
            _get_rejected_requests(responses), f"{output}/{QUARANTINE}", batch_id
        ),
    )
    return responses


def _get_rejected_requests(validated: DataFrame) -> DataFrame:
    return validated.filter(~F.col("accepted")).select(
        *schemas.RENT_REQUESTS.names, "bad_fields"
    )
