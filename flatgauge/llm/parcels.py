"""Batched shuffle for very small records.

An operator that emits a record for every few bytes of text would spend most of its time and disk on Spark's per-row
overhead. Instead, each task batches its records into one message row per destination, with a small Parquet table as the
payload (`parcel`). Integers are delta-encoded, so constant or ascending columns take almost no space.

With very many destinations, each message would again hold a single record. Messages are then addressed to ranges of
destinations, and each additional shuffle narrows the range, like the passes of a radix sort.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData

from flatgauge.llm.arrays import find_run_starts

MESSAGE_SCHEMA = "address long, lot long, parcel binary"
FAN_OUT = 256
PARQUET_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": False,
    "write_statistics": False,
    "store_schema": False,
}


def empty_message_table() -> pa.Table:
    """Return an empty table with the message schema, for tasks with no records to send."""
    return pa.schema(
        {"address": pa.int64(), "lot": pa.int64(), "parcel": pa.binary()}
    ).empty_table()


def unpack(messages: pa.Table) -> pa.Table:
    """Deserialize the payloads of one or more messages into a single table of records."""
    tables = [
        pq.ParquetFile(payload.as_buffer()).read(use_threads=False)
        for payload in messages["parcel"]
    ]
    return pa.concat_tables(tables).combine_chunks()


def _pack(records: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    encodings = {field.name: _encoding(field.type) for field in records.schema}
    pq.write_table(records, sink, column_encoding=encodings, **PARQUET_OPTIONS)
    return sink.getvalue().to_pybytes()


def _encoding(data_type: pa.DataType) -> str:
    if pa.types.is_integer(data_type):
        return "DELTA_BINARY_PACKED"
    return (
        "DELTA_LENGTH_BYTE_ARRAY"
        if data_type in (pa.binary(), pa.large_binary())
        else "PLAIN"
    )


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records between `n_targets` numbered groups in `hops` shuffles, each with a per-task fan-out of `fan`."""

    n_targets: int
    hops: int
    fan: int

    @classmethod
    def between(cls, n_targets: int, fan_out: int = FAN_OUT) -> ShuffleRouter:
        """Create a router with the fewest shuffles such that no task emits more than `fan_out` messages."""
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        hops = next(hops for hops in count(1) if fan_out**hops >= n_targets)
        return cls(
            n_targets, hops, next(fan for fan in count(1) if fan**hops >= n_targets)
        )

    def send(self, records: pa.Table, sender: int, hop: int = 0) -> pa.Table:
        """Batch the records of group `sender` into messages, addressed by their `target` column."""
        if not len(records):
            return empty_message_table()
        addresses = records["target"].to_numpy() // self.fan ** (self.hops - 1 - hop)
        order = np.argsort(addresses, kind="stable")
        run_starts = find_run_starts(addresses[order])
        records = records.combine_chunks()
        payloads = pa.array(
            [
                _pack(records.take(indices))
                for indices in np.split(order, run_starts[1:])
            ],
            pa.binary(),
        )
        sender_groups = np.full(len(run_starts), sender // self.fan)
        return pa.table(
            {
                "address": addresses[order[run_starts]],
                "lot": sender_groups,
                "parcel": payloads,
            }
        )

    def deliver(self, messages: DataFrame) -> GroupedData:
        """Route messages through the remaining hops and group them by final target."""
        for hop in range(1, self.hops):
            messages = messages.groupBy("address", "lot").applyInArrow(
                self._forwarder(hop), MESSAGE_SCHEMA
            )
        return messages.groupBy("address")

    def _forwarder(self, hop: int) -> Callable[[tuple, pa.Table], pa.Table]:
        """Return a function that re-batches one (`address`, `lot`) group for the given hop.

        A `lot` combines `fan` senders and is split across `fan` addresses, so each group holds about as much data as
        a single sender.
        """
        return lambda key, messages: self.send(unpack(messages), key[1].as_py(), hop)
