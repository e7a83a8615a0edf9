"""Builders for synthetic change feed records."""

import datetime

from flatgauge.operators.lookup import local_frame
from flatgauge.sources import schemas


def csv_record(**fields) -> str:
    """Build a CSV record from raw field values. The id defaults to 1 and all other fields to NA."""
    return ",".join(
        str(({"listing_id": 1} | fields).get(name, "NA"))
        for name in schemas.LISTINGS.names
    )


def create_change_feed_df(spark, records, first_number=0):
    """Create a change feed DataFrame from (change hour, record) pairs, numbered in input order."""
    numbered_records = enumerate(records, first_number)
    rows = [
        (record_no, datetime.datetime(2026, 7, 1, hour), record)
        for record_no, (hour, record) in numbered_records
    ]
    return local_frame(spark, rows, schemas.LISTING_FEED).coalesce(1)
