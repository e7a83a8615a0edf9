"""Tests for ingesting raw CSV and JSON Lines. The malformed records and lines are synthetic."""

import csv
import datetime
import io
import json

import pandas as pd

from flatgauge.jobs import ingest
from flatgauge.operators.lookup import local_frame
from flatgauge.sources import schemas
from flatgauge.sources.request_log import FIELDS, parse_log
from flatgauge.sources.tables import read_table
from flatgauge.sources.versions import publish
from tests.comparing import assert_same_rows
from tests.records import csv_record, create_change_feed_df

INVALID_RECORD_REASONS = {
    "": "shape",
    csv_record() + ",": "shape",
    csv_record()[:-3]: "shape",
    csv_record(street='"open'): "shape",
    csv_record(street='5" nail'): "shape",
    csv_record(street='"a"b'): "shape",
    csv_record(description='"a" '): "shape",
    csv_record(street="two\nlines"): "shape",
    ",".join(schemas.LISTINGS.names): "listing_id",
    csv_record(listing_id='""'): "listing_id",
    csv_record(listing_id=2**63): "listing_id",
    csv_record(listed_on="2026-02-29", base_rent="cheap"): "listed_on",
    csv_record(listed_on="2026-2-3"): "listed_on",
    csv_record(base_rent='"512,5"'): "base_rent",
    csv_record(base_rent=" 512"): "base_rent",
    csv_record(base_rent="1e999"): "base_rent",
    csv_record(base_rent="NaN"): "base_rent",
    csv_record(base_rent="5d"): "base_rent",
    csv_record(floor_no="2.0"): "floor_no",
    csv_record(floor_no='"2\n"'): "floor_no",
    csv_record(floor_no=2**31): "floor_no",
    csv_record(cellar="yes"): "cellar",
}


def test_upsert_keeps_latest_version_and_is_idempotent(spark, tmp_path):
    table_path, feed_path, quarantine_path = (
        str(tmp_path / name) for name in ("listings", "feed", "quarantine")
    )
    publish(
        local_frame(
            spark,
            [(1, None, "Old"), (1, None, "Old"), (2, None, "Old")],
            schemas.LISTINGS,
        ),
        table_path,
    )
    records = [
        (9, csv_record(listing_id=2, base_rent=1)),
        (9, csv_record(listing_id=2, base_rent=2)),
        (8, csv_record(listing_id=2, base_rent=3)),
        (9, csv_record(listing_id=1, base_rent="broken")),
        (1, csv_record(listing_id=3, base_rent=4)),
    ]
    create_change_feed_df(spark, records).write.parquet(feed_path)
    merged_df = ingest.upsert_feed(
        spark, table_path, feed_path, table_path, quarantine_path
    )
    expected = [
        (1, "kept", None, "Old", None),
        (2, "updated", 1, None, 2.0),
        (3, "inserted", 4, None, 4.0),
    ]
    assert_same_rows(
        merged_df.select(
            "listing_id", "outcome", "record_no", "regio1", "base_rent"
        ).collect(),
        expected,
    )
    assert [row.fault for row in read_table(spark, quarantine_path).collect()] == [
        "base_rent"
    ]

    first_run_rows = read_table(spark, table_path).collect()
    ingest.upsert_feed(spark, table_path, feed_path, table_path, quarantine_path)
    assert_same_rows(read_table(spark, table_path).collect(), first_run_rows)
    assert list(first_run_rows[0].asDict()) == [
        *schemas.LISTINGS.names,
        "changed_at",
        "record_no",
    ]

    late_records = [
        (8, csv_record(listing_id=2, base_rent=5)),
        (2, csv_record(listing_id=3, base_rent=6)),
    ]
    create_change_feed_df(spark, late_records, first_number=5).write.parquet(
        f"{feed_path}-later"
    )
    merged_df = ingest.upsert_feed(
        spark, table_path, f"{feed_path}-later", table_path, quarantine_path
    )
    assert dict(merged_df.select("listing_id", "outcome").collect()) == {
        1: "kept",
        2: "kept",
        3: "updated",
    }
    assert dict(
        read_table(spark, table_path).select("listing_id", "base_rent").collect()
    ) == {1: None, 2: 2, 3: 6}


def test_parse_log_handles_edge_cases(spark):
    malformed = [
        "",
        "null",
        "3",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        '{}, {"end_of_line": 1}]',
    ]
    malformed += ['{"rooms": NaN}', '{"a": 1,}', '{"rooms": [1,}', '{"geo_plz": "\\x"}']
    parseable = {
        " {} \n": {},
        '{"rooms": 1, "rooms": 2, "Floor": 1, "other": {"floor": 1}}': {"rooms": 2},
        '{"floor": 2.0, "yearConstructed": 2147483648, "rooms": "2", "cellar": 1, "geo_plz": 8150}': {},
        '{"floor": 1e1, "geo_bln": ["x"], "hasGarden": "true", "ts": 5, "livingSpace": 6e1}': {
            "living_space": 60
        },
        '{"floor": -3, "geo_bln": " L\\u00fc\\n", "ts": "2026-07-01T10:00:00Z"}': {
            "floor_no": -3,
            "geo_bln": " Lü\n",
        },
        '{"ts": "2026-07-01T24:00:00", "prediction": 123456789012345678901}': {
            "prediction": 1.2345678901234568e20
        },
        '{"ts": "2026-03-29T02:30:00.25"}': {
            "logged_at": datetime.datetime(2026, 3, 29, 2, 30, 0, 250_000)
        },
    }
    actual = parse_log(
        local_frame(
            spark, [(line,) for line in (*malformed, *parseable)], "json_line string"
        )
    ).collect()
    assert [row.json_line for row in actual if not row.readable] == malformed
    fields_by_line = {
        row.json_line: {name: row[name] for name in FIELDS if row[name] is not None}
        for row in actual
    }
    assert fields_by_line == dict.fromkeys(malformed, {}) | parseable


def test_truncated_text_log_lines_are_quarantined(spark, tmp_path):
    (tmp_path / "log.jsonl").write_text('{"rooms": 2}\n{"roo\n')
    ingest.ingest_log(spark, str(tmp_path / "log.jsonl"), str(tmp_path))
    assert [
        row.rooms for row in read_table(spark, f"{tmp_path}/entries").collect()
    ] == [2]
    assert [
        row.json_line for row in read_table(spark, f"{tmp_path}/quarantine").collect()
    ] == ['{"roo']
