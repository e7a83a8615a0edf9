"""Validation rules for rent estimate requests."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatgauge.domain import FLOOR_RANGE, LIVING_SPACE_RANGE, ROOMS_RANGE, YEAR_RANGE
from flatgauge.functions.numbers import null_as_false, is_between
from flatgauge.operators.reshape import names_where, add_missing_columns
from flatgauge.sources.schemas import RENT_REQUESTS

REQUEST_ID = "request_id"
REQUIRED_FIELDS = {"living_space": LIVING_SPACE_RANGE, "rooms": ROOMS_RANGE}
OPTIONAL_FIELDS = {"floor_no": FLOOR_RANGE, "year_constructed": YEAR_RANGE}


def _validation_rules() -> dict[str, Column]:
    required = {
        name: is_between(name, *bounds) for name, bounds in REQUIRED_FIELDS.items()
    }
    return required | {
        name: F.col(name).isNull() | is_between(name, *bounds)
        for name, bounds in OPTIONAL_FIELDS.items()
    }


def is_valid_request() -> Column:
    """Return true if the request passes all validation rules."""
    return reduce(and_, _validation_rules().values())


def check_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate requests by ID, then add `bad_fields` (the fields that fail validation) and an `accepted` flag.

    Columns missing from the input are treated as null.
    """
    deduplicated_df = add_missing_columns(requests_df, RENT_REQUESTS).dropDuplicates(
        [REQUEST_ID]
    )
    invalid_fields = names_where(
        {name: ~null_as_false(rule) for name, rule in _validation_rules().items()}
    )
    return deduplicated_df.withColumn("bad_fields", invalid_fields).withColumn(
        "accepted", F.size("bad_fields") == 0
    )


def accepted_requests(requests_df: DataFrame) -> DataFrame:
    """Return valid requests, deduplicated by ID. Allows predicate pushdown, so prefer it unless you need rejected rows."""
    return (
        add_missing_columns(requests_df, RENT_REQUESTS)
        .filter(is_valid_request())
        .dropDuplicates([REQUEST_ID])
    )
