"""Tests for which columns a boosting scan reads after its residuals are materialized."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from flatgauge.models.blocks import BLOCK_SCHEMA
from flatgauge.models.boosting import FitState
from flatgauge.models.boosting_scans import ResidualTable
from tests.test_tree_work import FIT, SUMMARY, make_random_block, stored


@pytest.mark.parametrize("row_share", [0.8, 1.0])
def test_scan_skips_rents_and_reads_sampling_keys_only_when_subsampling(
    spark, row_share
):
    blocks_df = spark.createDataFrame(
        pa.Table.from_batches(stored(make_random_block(), 25_000)), BLOCK_SCHEMA
    )
    packed_data = SimpleNamespace(
        spark=spark,
        blocks=blocks_df,
        summaries=[SUMMARY],
        n_parts=2,
        block_rows=100_000,
    )
    state = FitState(replace(FIT, settings=replace(FIT.settings, row_share=row_share)))
    with ResidualTable(packed_data, [state.fit]) as residual_table:
        scan_requests = {0: state.next_order()}
        expected = residual_table.answer(scan_requests)[0]
        residual_table.store({0: state.settle()})
        assert all(
            map(np.array_equal, residual_table.answer(scan_requests)[0], expected)
        )
        is_read = residual_table.scanned.selectExpr(
            "any(length(rents) > 0)", "any(length(tickets) > 0)"
        ).first()
        assert is_read == (False, row_share < 1)
