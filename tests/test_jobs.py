"""End-to-end tests for the batch jobs, from inputs to persisted outputs."""

import json
from pathlib import Path

import numpy as np
import pytest

from flatgauge import cli
from flatgauge.jobs import export, monitor, score
from flatgauge.models.boosting_tree import BoostingSettings
from flatgauge.operators.lookup import local_frame
from flatgauge.sources.artifacts import load_model
from flatgauge.sources.request_log import parse_log, read_log
from flatgauge.sources.schemas import MODELLING_TABLE
from flatgauge.sources.tables import read_table
from flatgauge.sources.versions import current_version, publish, read_appended
from tests import brute_force
from tests.comparing import assert_same_rows

CANDIDATES = [
    BoostingSettings(rounds=rounds, leaves=12, row_share=0.8, log_target=True)
    for rounds in (3, 80)
]


def test_drift_job_reads_scoring_request_log(spark, small_dir, tmp_path):
    requests_path, output_dir, table_path = (
        str(tmp_path / name) for name in ("requests", "scoring", "table")
    )
    rows = [
        (1, 60.0, 2.0, "Kernwall"),
        (2, 60.0, 2.0, "Grünvesk"),
        (3, 5.0, None, None),
    ]
    schema = "request_id long, living_space double, rooms double, geo_bln string"
    local_frame(spark, rows, schema).write.parquet(requests_path)
    for run_id in ("first", "second", "second"):
        predictions = (
            score.score(spark, requests_path, small_dir, output_dir, run_id)
            .orderBy("request_id")
            .collect()
        )
    assert all(
        row.interval_low < row.predicted_rent < row.interval_high for row in predictions
    )

    log_df = parse_log(read_log(spark, f"{output_dir}/request_log")).filter(
        "logged_at IS NOT NULL"
    )
    expected = [
        (row[3], prediction.predicted_rent)
        for row, prediction in zip(rows, predictions)
    ]
    assert_same_rows(log_df.select("geo_bln", "prediction").collect(), expected * 2)
    rejected_df = read_appended(spark, f"{output_dir}/quarantine").select(
        "request_id", "bad_fields"
    )
    assert_same_rows(rejected_df.collect(), [(3, ["living_space", "rooms"])] * 2)

    local_frame(
        spark, [(float(size),) for size in range(20, 120)], "living_space double"
    ).write.parquet(table_path)
    (drift,) = monitor.check_drift(
        spark, f"{output_dir}/request_log", table_path
    ).collect()
    assert (drift.feature, drift.n_reference, drift.n_live, drift.verdict) == (
        "living_space",
        100,
        4,
        "SHIFTED",
    )


def test_replay_compares_logged_and_new_predictions(spark, small_dir, tmp_path):
    listing_df = local_frame(spark, [(60.0, 2.0)], "living_space double, rooms double")
    rent = load_model(spark, small_dir).price(listing_df).first().predicted_rent
    payload = {"livingSpace": 60, "rooms": 2}
    entries = [payload | {"prediction": rent + 30}] * 2 + [
        payload | {"prediction": rent - 90, "geo_bln": "unknown"}
    ]
    entries += [
        payload | {"prediction": rent, "geo_bln": "Elsewhere"},
        payload,
        payload | {"prediction": rent, "floor": 99},
    ]
    log_text = "\n".join(
        [*map(json.dumps, entries), '{"rooms": 2, "livingSpace": 60, "prediction": 1']
    )
    (tmp_path / "log").write_text(log_text)
    actual_df = monitor.replay_log(
        spark, str(tmp_path / "log"), small_dir, str(tmp_path / "audit")
    )
    expected = [
        ("unknown", 3, rent - 10, rent, 50.0, 90.0),
        ("Elsewhere", 1, rent, rent, 0.0, 0.0),
    ]
    assert_same_rows(actual_df.collect(), expected)
    changes = read_table(spark, str(tmp_path / "audit")).select("change").collect()
    assert_same_rows(changes, [(-30.0,), (-30.0,), (0.0,), (90.0,)])
    assert (tmp_path / "log").read_text() == log_text


def test_exports_are_plain_json_and_overwrite_previous_exports(
    spark, small_dir, tmp_path
):
    table_path = str(tmp_path / "table")
    output_dir = str(tmp_path / "assets")
    for districts in (["Old"], ["Zwolk", "Grünvesk", None]):
        publish(
            local_frame(spark, [(name,) for name in districts], "geo_bln string"),
            table_path,
        )
        export.export_assets(spark, table_path, small_dir, output_dir)

    def read_asset(folder, name):
        versioned_path = Path(
            current_version(spark, f"{output_dir}/{folder}", folder).removeprefix(
                "file:"
            ),
            name,
        )
        assert (
            versioned_path.read_bytes() == Path(output_dir, folder, name).read_bytes()
        )
        return versioned_path.read_text("utf-8")

    assert '"geo_bln": ["Grünvesk", "Zwolk", "unknown"]' in read_asset(
        "options", export.OPTIONS_FILE
    )
    assert json.loads(
        read_asset("forest", export.FOREST_FILE)
    ) == brute_force.saved_document(small_dir, "final_model")


def test_cli_commands(spark, odd_dir, tmp_path, reports):
    listings_path = f"{odd_dir}/listings.parquet"
    assert (
        cli.main(
            [
                "remove-reposts",
                "--listings",
                listings_path,
                "--output",
                str(tmp_path),
                "--keep",
                "last",
            ]
        )
        == 0
    )
    assert cli.main(["describe", "--model", odd_dir]) == 0
    train_args = [
        "train",
        "--listings",
        listings_path,
        "--workspace",
        str(tmp_path),
        "--region",
        "Velmark",
    ]
    assert cli.main([*train_args, "--models", "y"]) == 1
    assert all(
        message in reports.text
        for message in ("Removed", "'type': 'Forest'", "Unknown model 'y'")
    )
    assert (
        len(
            cli.build_parser()
            .parse_args(["tune", "--workspace", "w", "--candidates", "3"])
            .candidates
        )
        == 3
    )
