"""Tests that tree learner optimizations reduce per-row work without changing the histograms or trees."""

import numpy as np
import pyarrow as pa
import pytest

from flatgauge.models import boosting_scans
from flatgauge.models.bins import Bins
from flatgauge.models.blocks import Block, SetSummary
from flatgauge.models.boosting import FitState
from flatgauge.models.boosting_tree import BoostingSettings, Fit
from flatgauge.models.bundles import FeatureBundles
from flatgauge.models.forest import InputLayout

N_ROWS = 40_000
BINS = Bins(
    [np.arange(19.0), np.arange(4.0), np.arange(49.0)],
    InputLayout([0, 1, 2, 3, 3, 3], 3, 4),
)
SUMMARY = SetSummary(BINS, N_ROWS, N_ROWS, 700.0, 6.5, 300.0, 1500.0)
FIT = Fit(0, SUMMARY, BoostingSettings(rounds=5, leaves=9, row_share=0.8))


def make_random_block():
    """Build a random block whose second feature is derived from the first."""
    rng = np.random.default_rng(0)
    area = rng.integers(20, size=N_ROWS)
    age = rng.integers(50, size=N_ROWS)
    location = rng.integers(2, 6, N_ROWS)
    rents = 300 + 20 * area + age + 30 * location + rng.uniform(0, 99, N_ROWS)
    sampling_keys = rng.integers(2**32, size=N_ROWS, dtype=np.uint32)
    return Block(
        BINS.locate([area, area // 4, age, location]),
        rents,
        sampling_keys,
        rng.random(N_ROWS) < 0.9,
    )


def stored(block, rows_per_block=1000):
    chunks = (
        vars(block[start : start + rows_per_block])
        for start in range(0, N_ROWS, rows_per_block)
    )
    keys = dict(set_no=[0], part=[0])
    return [
        pa.record_batch(
            keys | {name: [array.tobytes()] for name, array in chunk.items()}
        )
        for chunk in chunks
    ]


def assign_batches_to_single_fit(batches):
    return [
        pa.record_batch(batch.to_pydict() | dict(fit_nos=[[0]], residuals=[None]))
        for batch in batches
    ]


def boosted(batches):
    batches = assign_batches_to_single_fit(batches)
    state = FitState(FIT)
    while not state.is_done:
        scan_request = state.next_order()
        state.receive(
            *scan_request.question.answer(
                boosting_scans._count(batches, {0: scan_request})
            )
        )
    return FIT.forest(state.recent)


def test_features_with_low_joint_cardinality_are_bundled():
    codes = make_random_block().codes
    bundles = FeatureBundles.of(codes)
    assert len(bundles.cells) == 2 and np.array_equal(bundles.codes(), codes)


@pytest.mark.parametrize("n_blocks", [17, 40])
def test_feature_bundling_produces_identical_trees(n_blocks):
    batches = stored(make_random_block())
    assert boosted(
        boosting_scans._merge_and_bundle_blocks(batches, [BINS], n_blocks)
    ) == boosted(batches)


def test_task_emits_one_row_per_histogram():
    output_batches = boosting_scans._count(
        assign_batches_to_single_fit(stored(make_random_block())),
        {0: FitState(FIT).next_order()},
    )
    assert sum(map(len, output_batches)) == 1


def test_bundled_block_of_holdout_rows_does_not_affect_trees():
    block = make_random_block()
    block.is_train[: N_ROWS // 2] = False
    assert boosted(
        boosting_scans._merge_and_bundle_blocks(stored(block), [BINS], 20)
    ) == boosted(stored(block)[20:])
