"""Tests for shuffle routing and lossless, compact serialization of record batches."""

import numpy as np
import pyarrow as pa
import pytest

from flatgauge.llm.parcels import ShuffleRouter, unpack

# Deltas between consecutive integer values overflow.
EXTREME_RECORDS = {
    "signed": pa.array([-(2**63), 2**63 - 1, 0, -1]),
    "digest": pa.array([2**64 - 1, 0, 2**63, 1], pa.uint64()),
    "tag": pa.array([2**32 - 1, 0, 2**31, 1], pa.uint32()),
    "lane": pa.array([255, 0, 128, 1], pa.uint8()),
    "flag": [True, False, False, True],
    "segment": [b"\xff\x00", None, b"", b"a" * 2**21],
}


def test_round_trip_preserves_extreme_values_and_nulls():
    records = pa.table({"target": [1, 0, 1, 1], **EXTREME_RECORDS})
    batches = ShuffleRouter.between(2).send(records, sender=0)
    assert batches["address"].to_pylist() == [0, 1] and unpack(batches).equals(
        records.take([1, 0, 2, 3])
    )


def test_constant_and_ascending_columns_compress_below_one_byte_per_row():
    starts = np.cumsum(np.random.default_rng(0).integers(1, 30, 50_000))
    records = pa.table({"target": np.full(len(starts), 7), "start": starts})
    assert ShuffleRouter.between(8).send(records, sender=0)["parcel"].nbytes < len(
        starts
    )


@pytest.mark.parametrize(
    "n_targets, hops, fan",
    [(1, 1, 1), (256, 1, 256), (257, 2, 17), (12_500_000, 3, 233)],
)
def test_router_adds_shuffles_to_bound_fan_out(n_targets, hops, fan):
    assert ShuffleRouter.between(n_targets) == ShuffleRouter(n_targets, hops, fan)
