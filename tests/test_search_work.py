"""Tests that multiple fits share one training set without multiplying the histogram count or decoding the bins."""

import numpy as np
import pytest

from flatgauge.models import boosting_scans
from flatgauge.models.blocks import MAX_BLOCKS_PER_PART, choose_partition_count
from flatgauge.models.bundles import FeatureBundles
from tests.test_tree_work import BINS, boosted, make_random_block, stored


def test_more_fits_use_fewer_partitions_of_bounded_size():
    assert [choose_partition_count(35, 12, n_fits) for n_fits in (1, 2, 40)] == [
        12,
        6,
        2,
    ]
    assert (
        choose_partition_count(1, 12, 40) == 2
        and choose_partition_count(100 * MAX_BLOCKS_PER_PART, 12, 40) == 100
    )


@pytest.mark.parametrize("n_rows", [0, 1001])
def test_bundles_return_row_bitmask_for_every_split(n_rows):
    """Some bins are empty, and the second feature is constant."""
    codes = make_random_block().codes
    codes = codes[
        (codes[:, 0] // 4 == 2)
        & (codes[:, 2] % 3 > 0)
        & (codes[:, 3] != BINS.count - 2)
    ]
    bitmasks = (
        FeatureBundles.of(codes).first(n_rows).insides(BINS, BINS.candidates.tolist())
    )
    for bin_no, bitmask in zip(BINS.candidates, bitmasks, strict=True):
        feature_codes = codes[:n_rows, BINS.column_of[bin_no]]
        row_mask = np.unpackbits(
            bitmask.view(np.uint8), count=n_rows, bitorder="little"
        )
        assert np.array_equal(
            row_mask,
            (
                feature_codes <= bin_no
                if bin_no < BINS.n_ordered
                else feature_codes == bin_no
            ),
        )


def test_scan_does_not_decode_bundles(monkeypatch):
    monkeypatch.delattr(FeatureBundles, "codes")
    batches = stored(make_random_block())
    assert boosted(
        boosting_scans._merge_and_bundle_blocks(batches, [BINS], 40)
    ) == boosted(batches)
