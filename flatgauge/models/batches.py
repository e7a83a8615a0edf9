"""Helpers for reading the Arrow record batches that Spark passes to a Python task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Rows per block. A block spans several Spark batches to amortize the fixed overhead per tree and batch.
BLOCK_ROWS = 65_536


def as_numpy(columns: Sequence[pa.Array]) -> list[np.ndarray]:
    """Convert Arrow columns to NumPy arrays, mapping null to NaN."""
    return [column.to_numpy(zero_copy_only=False) for column in columns]


def pick(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return `values[positions]` without the cost of bounds checking. All positions must be valid."""
    return values.take(positions, axis=0, mode="wrap")


def enable_memory_reuse() -> None:
    """Make the allocator reuse the memory of short-lived arrays instead of requesting it from the OS each time.

    glibc retains up to twice the size of the largest block a process has freed, provided that block was under 32 MB.
    """
    np.empty(24 * 2**20, np.uint8)


def as_binary(values: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Split `values` at `starts` and serialize each segment as one binary value, which Spark treats as opaque."""
    offsets = pa.array(np.append(starts, len(values)) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, offsets.buffers()[1], pa.py_buffer(values.tobytes())],
    )


def from_binary(column: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the output of `as_binary` into a flat array and the number of elements in each segment."""
    segments = column.to_numpy(zero_copy_only=False)
    byte_lengths = np.fromiter(map(len, segments), int, len(segments))
    return (
        np.frombuffer(b"".join(segments), dtype),
        byte_lengths // np.dtype(dtype).itemsize,
    )


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a partition's rows as dicts without copying binary values. Intended for rows that each hold a block."""
    for batch in batches:
        columns = [
            (
                [value.as_buffer() for value in column]
                if pa.types.is_binary(column.type)
                else column.to_pylist()
            )
            for column in batch.columns
        ]
        names = batch.schema.names
        yield from (dict(zip(names, row)) for row in zip(*columns))


def iter_numpy_blocks(
    batches: Iterable[pa.RecordBatch], block_rows: int = BLOCK_ROWS
) -> Iterator[list[np.ndarray]]:
    """Yield a partition's columns as NumPy arrays in blocks of `block_rows` rows. The last block may be shorter."""
    buffered = None
    for batch in batches:
        buffered = pa.Table.from_batches(
            [*(buffered.to_batches() if buffered else []), batch]
        )
        while len(buffered) >= block_rows:
            yield as_numpy(buffered[:block_rows].columns)
            buffered = buffered[block_rows:]
    if buffered:
        yield as_numpy(buffered.columns)
