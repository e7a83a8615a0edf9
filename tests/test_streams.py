"""Tests that streaming results match a single batch run regardless of micro-batching, arrival order and failures."""

import datetime
from contextlib import contextmanager
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from flatgauge.jobs.score import score
from flatgauge.operators.lookup import local_frame
from flatgauge.plans.inputs import city_flats
from flatgauge.plans.sql import load_statement
from flatgauge.sources import files
from flatgauge.sources.request_log import read_log
from flatgauge.sources.versions import read_appended
from flatgauge.streaming import upserts
from flatgauge.streaming.drift import daily_drift_table, start_drift_stream
from flatgauge.streaming.errors import daily_errors_table, start_error_stream
from flatgauge.streaming.feed import estimates_table, start_feed_stream
from flatgauge.streaming.requests import read_answers, start_request_stream
from tests.comparing import assert_same_rows, assert_same_table, load_duckdb
from tests.records import csv_record, create_change_feed_df


@contextmanager
def crash_at(output_name, after_marking=False, error=StreamingQueryException):
    """Inject a failure once a part of `output_name` is written, just before or after it is committed."""
    original_rename = files.rename

    def rename_or_fail(spark, path, new_path):
        if after_marking or f"/{output_name}/" not in path:
            original_rename(spark, path, new_path)
        if f"/{output_name}/" in path:
            raise OSError("made-up outage")

    with patch.object(files, "rename", rename_or_fail), pytest.raises(
        error, match="outage"
    ):
        yield


def run_two_batches_with_restarts(source_path, input_dir, start_stream, output_name):
    """Randomly split a table into two files and stream them, failing and restarting twice on the second."""
    table = pq.read_table(source_path)
    first_indices, second_indices = np.array_split(
        np.random.default_rng(0).permutation(len(table)), 2
    )
    input_dir.mkdir()
    pq.write_table(table.take(first_indices), input_dir / "first.parquet")
    start_stream().awaitTermination()
    pq.write_table(table.take(second_indices), input_dir / "second.parquet")
    for after_marking in (False, True):
        with crash_at(output_name, after_marking):
            start_stream().awaitTermination()
    start_stream().awaitTermination()


def get_expected_result(data_dir, query_name):
    return load_duckdb(data_dir).sql(load_statement(query_name)).to_arrow_table()


def test_requests_are_served_logged_and_quarantined_exactly_once(
    spark, odd_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")

    def start_stream():
        return start_request_stream(spark, str(input_dir), odd_dir, output_dir)

    run_two_batches_with_restarts(
        f"{odd_dir}/rent_requests.parquet", input_dir, start_stream, "request_log"
    )
    expected = get_expected_result(odd_dir, "serve_request_stream")
    assert_same_table(read_answers(spark, output_dir).toArrow(), expected)
    statuses = expected["status"].to_pylist()
    assert read_log(spark, f"{output_dir}/request_log").count() == statuses.count(
        "scored"
    )
    assert read_appended(spark, f"{output_dir}/quarantine").count() == statuses.count(
        "rejected"
    )


def test_request_stream_requires_saved_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No saved model"):
        start_request_stream(spark, str(tmp_path), str(tmp_path), str(tmp_path))


def test_daily_drift_counts_late_records_exactly_once(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "log.parquet"
    output_dir = str(tmp_path / "output")

    def start_stream():
        return start_drift_stream(
            spark, str(input_dir), city_flats(spark, odd_dir), output_dir
        )

    run_two_batches_with_restarts(
        f"{odd_dir}/request_log.parquet", input_dir, start_stream, "daily_drift"
    )
    assert_same_table(
        daily_drift_table(output_dir).read(spark).toArrow(),
        get_expected_result(odd_dir, "stream_daily_drift"),
    )


def test_watermark_drops_text_log_records_for_expired_days(spark, tmp_path):
    input_dir = tmp_path / "log"
    output_dir = str(tmp_path / "output")
    train_df = local_frame(
        spark, [(float(rooms),) for rooms in range(1, 6)], "rooms double"
    )
    input_dir.mkdir()
    for name, days in {"first": [1, 9], "second": [1, 8, 9]}.items():
        (input_dir / name).write_text(
            "".join(
                f'{{"rooms": 2, "ts": "2026-07-0{day}T12:00:00"}}\n' for day in days
            )
        )
        start_drift_stream(
            spark, str(input_dir), train_df, output_dir, close_after="2 days"
        ).awaitTermination()
    counts_by_day = {
        row.log_day.day: row.n_live
        for row in daily_drift_table(output_dir).read(spark).collect()
    }
    assert counts_by_day == {1: 1, 8: 1, 9: 2}


def test_drift_stream_ignores_uncommitted_log_part(spark, small_dir, tmp_path):
    requests_dir, service_dir, output_dir = (
        str(tmp_path / name) for name in ("requests", "service", "output")
    )
    requests_df = spark.range(10).selectExpr(
        "id AS request_id", "60d AS living_space", "1d + id % 3 AS rooms"
    )
    requests_df.write.parquet(requests_dir)
    with crash_at("request_log", error=OSError):
        score(spark, requests_dir, small_dir, service_dir, "night")
    score(spark, requests_dir, small_dir, service_dir, "night")
    start_drift_stream(
        spark, f"{service_dir}/request_log", requests_df, output_dir
    ).awaitTermination()
    assert {
        row.n_live for row in daily_drift_table(output_dir).read(spark).collect()
    } == {10}
    assert read_log(spark, f"{service_dir}/request_log").count() == 10


def test_watermark_bounds_daily_errors_state(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    schema = "model_name string, stage string, scored_at timestamp_ntz, actual_rent double, predicted_rent double"
    for days in ([1, 9], [1, 9]):
        rows = [
            ("ridge", "live", datetime.datetime(2026, 7, day, 12), 900.0, 800.0)
            for day in days
        ]
        local_frame(spark, rows, schema).write.mode("append").parquet(input_dir)
        query = start_error_stream(
            spark, input_dir, output_dir, close_after="2 days", state_partitions=1
        )
        query.awaitTermination()
    assert {
        row.scored_on.day: row.n
        for row in daily_errors_table(output_dir).read(spark).collect()
    } == {1: 1, 9: 2}
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_daily_errors_count_late_records_exactly_once(spark, odd_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    source_path = f"{odd_dir}/past_estimates.parquet"
    run_two_batches_with_restarts(
        source_path,
        input_dir,
        lambda: start_error_stream(spark, str(input_dir), output_dir),
        "daily_errors",
    )
    assert_same_table(
        daily_errors_table(output_dir).read(spark).toArrow(),
        get_expected_result(odd_dir, "stream_live_errors"),
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_late_stale_listing_does_not_overwrite_newer_version(
    spark, small_dir, tmp_path
):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    listing = dict(regio1="Velmark", living_space=60, no_rooms=2)

    def run_stream():
        start_feed_stream(
            spark, input_dir, small_dir, output_dir, "Velmark"
        ).awaitTermination()

    initial_records = [
        (9, csv_record(listing_id=1, **listing)),
        (9, csv_record(listing_id=2, **listing)),
        (9, "torn"),
    ]
    late_records = [
        (8, csv_record(listing_id=1)),
        (9, csv_record(listing_id=2)),
        (9, "torn"),
    ]
    create_change_feed_df(spark, initial_records).write.parquet(input_dir)
    run_stream()
    create_change_feed_df(spark, late_records, first_number=3).write.mode(
        "append"
    ).parquet(input_dir)
    with crash_at("quarantine"):
        run_stream()
    run_stream()
    actual_df = (
        estimates_table(output_dir)
        .read(spark)
        .selectExpr("listing_id", "record_no", "predicted_rent IS NOT NULL")
    )
    assert_same_rows(actual_df.collect(), [(1, 0, True), (2, 4, False)])
    assert sorted(
        row.record_no
        for row in read_appended(spark, f"{output_dir}/quarantine").collect()
    ) == [2, 5]


def test_upsert_table_preserves_existing_rows_and_bounds_files_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_PIECES", 3)
    table = upserts.UpsertTable(
        str(tmp_path), "key int, value int", ["key"], partition="key div 100"
    )
    assert table.read(spark).isEmpty()
    expected = {}
    paths_per_read = []
    read_parts = upserts.read_parts
    monkeypatch.setattr(
        upserts,
        "read_parts",
        lambda *args: paths_per_read.append(args[1]) or read_parts(*args),
    )
    for batch_id in range(14):
        changes = dict.fromkeys(
            [batch_id % 3, 10 + batch_id] if batch_id else [0, 500], batch_id
        )
        table.upsert(local_frame(spark, changes.items(), table.schema), batch_id)
        expected |= changes
    assert len(paths_per_read) > 3 and max(map(len, paths_per_read)) <= 3
    assert not any(path.endswith("=5") for paths in paths_per_read for path in paths)
    assert (
        dict(table.read(spark).collect()) == expected
        and len(table.read(spark).inputFiles()) <= 4
    )
    assert [row.key for row in table.keys_before(spark, 14, [5, 6]).collect()] == [500]
