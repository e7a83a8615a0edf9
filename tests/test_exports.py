"""Tests for loading the portal's raw CSV export. All records, including the malformed ones, are synthetic."""

import csv
import datetime
import io
import random

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from flatgauge.jobs.ingest import load_export
from flatgauge.operators.lookup import local_frame
from flatgauge.operators.splits import TemporalSplit
from flatgauge.sources.tables import read_export, read_table
from tests.comparing import assert_same_rows


def test_invalid_records_are_counted_and_quarantined_without_affecting_later_records(
    spark, tmp_path, reports
):
    valid = ['01067,7,x,31.12.2025,NA,"a ""b"",\nc"', "1,8,,2024-02-29,2,", "2,16,,,,"]
    invalid = {
        "1,9,,29.02.2025,2,": "listed_on",
        "1,10,,1.2.2025,2,": "listed_on",
        "1,11,,,2.7,": "floor_no",
        "1,twelve,,,,": "listing_id",
        '1,13,,,,5" nail': "shape",
        '1,14,,,,"cut off\n1,15,,,,"whole"': "shape",
    }
    lines = [
        "geo_plz,scoutId,further,date,floor,description",
        *valid[:2],
        *invalid,
        valid[2],
    ]
    (tmp_path / "listings.csv").write_text("\n".join(lines))
    parsed_df = load_export(spark, str(tmp_path / "listings.csv"), str(tmp_path))
    assert (
        dict(parsed_df.dropna(subset="fault").select("raw_record", "fault").collect())
        == invalid
    )
    assert (
        dict(
            read_table(spark, f"{tmp_path}/quarantine")
            .select("raw_record", "fault")
            .collect()
        )
        == invalid
    )
    assert (
        "9 records of 6 columns: 3 good" in reports.text
        and "'listed_on': 2" in reports.text
    )

    first_row = (7, datetime.date(2025, 12, 31), "01067", None, 'a "b",\nc')
    expected = [first_row, (8, datetime.date(2024, 2, 29), "1", 2, None)]
    for path in (tmp_path / "listings", tmp_path):
        export_df = read_export(spark, str(path))
        assert export_df.columns == [
            "listing_id",
            "listed_on",
            "geo_plz",
            "floor_no",
            "description",
        ]
        assert_same_rows(export_df.collect(), [*expected, (16, None, "2", None, None)])
    assert "Left out 6 faulty records" in reports.text


def test_missing_or_headerless_export_raises_clear_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No listings found"):
        load_export(spark, str(tmp_path / "raw.csv"), str(tmp_path))
    (tmp_path / "raw.csv").write_text("")
    with pytest.raises(ValueError, match="no header"):
        load_export(spark, str(tmp_path / "raw.csv"), str(tmp_path))


def test_unparseable_values_raise_instead_of_becoming_null(spark, tmp_path):
    rows = [("31.12.2025", 2.0), ("01.01.2026", 2.7), (None, None)]
    listings_df = local_frame(spark, rows, "listed_on string, floor_no double")
    split_rows = (
        TemporalSplit("2026-01-01", date_format="dd.MM.yyyy")
        .assign(listings_df)
        .collect()
    )
    assert [row.side for row in split_rows] == ["train", "test", "train"]
    with pytest.raises(SparkRuntimeException, match="Unreadable date in listed_on"):
        TemporalSplit("2026-01-01").assign(listings_df)
    listings_df.drop("listed_on").write.parquet(str(tmp_path / "listings.parquet"))
    with pytest.raises(SparkRuntimeException, match="floor_no does not fit int: 2.7"):
        read_export(spark, str(tmp_path)).collect()
