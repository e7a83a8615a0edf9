"""Tests for published outputs and scratch storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from flatgauge.operators import lookup
from flatgauge.sources.scratch import CHECKPOINT_SETTING, new_folder, get_checkpoint_dir
from flatgauge.sources.tables import read_table
from flatgauge.sources.versions import new_version, publish


def simulate_write_failure(spark, output_dir):
    with pytest.raises(OSError), new_version(spark, output_dir) as version_dir:
        spark.range(99).write.parquet(version_dir)
        raise OSError


def test_readers_see_only_latest_committed_version(spark, tmp_path):
    output_dir = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError, match="No table found"):
        read_table(spark, output_dir)
    simulate_write_failure(spark, output_dir)
    with pytest.raises(FileNotFoundError, match="No finished table"):
        read_table(spark, output_dir)

    first_version_df = publish(spark.range(1), output_dir)
    publish(spark.range(2), output_dir)
    simulate_write_failure(spark, output_dir)
    assert read_table(spark, output_dir).count() == 2 and first_version_df.count() == 1
    assert (
        spark.read.parquet(
            f"{output_dir}/{Path(output_dir, '_CURRENT').read_text()}"
        ).count()
        == 2
    )


@pytest.mark.parametrize("max_bytes, is_small", [(20_000, True), (10_000, False)])
def test_lookup_is_computed_once_and_size_checked_before_collect(
    spark, monkeypatch, max_bytes, is_small
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", max_bytes)
    n_computed = spark.sparkContext.accumulator(0)
    keys_df = spark.range(100).mapInArrow(
        lambda batches: (n_computed.add(len(batch)) or batch for batch in batches),
        "id long",
    )
    text_lookup = lookup.Lookup.of(
        keys_df.selectExpr("id", "repeat('x', 100) AS text"), ["id"]
    )
    assert (
        text_lookup.is_small,
        text_lookup.attach(spark.range(50, 500)).count(),
        n_computed.value,
    ) == (is_small, 50, 100)


def test_scratch_storage_uses_configured_checkpoint_dir(spark):
    assert Path(new_folder(spark, "test")).parent == Path(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_cluster_does_not_fall_back_to_temp_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(mock_spark)
