"""An upsert sink for streaming queries whose per-batch cost does not grow with the age of the stream."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatgauge.operators.duplicates import drop_duplicates
from flatgauge.sources import files
from flatgauge.sources.versions import appended_parts, find_committed_part, new_part
from flatgauge.streaming.runner import batch_name, read_parts

# A partition that has this many pieces is compacted by the next batch.
MAX_PIECES = 8
MANIFEST_FILE = "_PIECES.json"

# Maps each partition to its pieces, oldest first, as (ID of the batch that wrote it, number of batches it covers).
Pieces = dict[str, list[tuple[int, int]]]


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that exposes the latest row per key, ordered by the `order` columns and then by batch ID.

    `partition` is a SQL expression over the keys that evaluates to a date or a number. Each batch writes one piece (a
    Parquet directory) per affected partition, plus a manifest of all active pieces to avoid listing earlier batches.
    Compaction merges a partition's newest pieces and skips larger, older ones. Unaffected partitions are not rewritten.
    """

    path: str
    schema: str
    keys: Sequence[str]
    order: Sequence[str] = ()
    partition: str = "0"

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch that has one row per key. Replaying the batch after a restart is idempotent."""
        spark = updates_df.sparkSession
        if find_committed_part(spark, self.path, batch_name(batch_id)):
            # Force evaluation: a streaming aggregation commits its state only when the batch is computed.
            updates_df.write.format("noop").mode("append").save()
            return
        manifest = self._pieces(spark, batch_name(batch_id - 1))
        to_compact = {
            partition: _select_pieces_to_compact(pieces)
            for partition, pieces in manifest.items()
            if len(pieces) >= MAX_PIECES
        }
        output_df = updates_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if to_compact:
            output_df = output_df.unionByName(
                self._latest(self._versions(spark, to_compact))
            )
        with new_part(spark, self.path, batch_name(batch_id)) as staging_dir:
            output_df = output_df.withColumn("partition", F.expr(self.partition)).hint(
                "rebalance", "partition"
            )
            output_df.write.partitionBy("partition").parquet(staging_dir)
            for partition in (
                path.rpartition("=")[2]
                for path in files.glob_paths(spark, f"{staging_dir}/partition=*")
            ):
                compacted = to_compact.get(partition, [])
                retained = [
                    piece
                    for piece in manifest.get(partition, [])
                    if piece not in compacted
                ]
                manifest[partition] = [
                    *retained,
                    (batch_id, 1 + sum(n_batches for _, n_batches in compacted)),
                ]
            files.write_text(
                spark, f"{staging_dir}/{MANIFEST_FILE}", json.dumps(manifest)
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the latest row for each key."""
        manifest = self._pieces(
            spark, max(appended_parts(spark, self.path), default=batch_name(0))
        )
        return self._latest(self._versions(spark, manifest)).drop("batch_id")

    def keys_before(
        self, spark: SparkSession, batch_id: int, partitions: Iterable[object]
    ) -> DataFrame:
        """Return the keys written to `partitions` before `batch_id`. The result may contain duplicates."""
        manifest = self._pieces(spark, batch_name(batch_id - 1))
        pieces = {
            partition: manifest[partition]
            for partition in map(str, partitions)
            if partition in manifest
        }
        return self._versions(spark, pieces).select(*self.keys)

    def _pieces(self, spark: SparkSession, part: str) -> Pieces:
        part_dir = find_committed_part(spark, self.path, part)
        return (
            json.loads(files.read_text(spark, f"{part_dir}/{MANIFEST_FILE}"))
            if part_dir
            else {}
        )

    def _versions(
        self, spark: SparkSession, pieces: Mapping[str, Sequence[tuple[int, int]]]
    ) -> DataFrame:
        batch_ids = {batch_id for entries in pieces.values() for batch_id, _ in entries}
        part_dirs = {
            batch_id: find_committed_part(spark, self.path, batch_name(batch_id))
            for batch_id in batch_ids
        }
        paths = [
            f"{part_dirs[batch_id]}/partition={partition}"
            for partition, entries in pieces.items()
            for batch_id, _ in entries
        ]
        return read_parts(spark, paths, f"{self.schema}, batch_id long")

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        return drop_duplicates(
            versions_df, self.keys, "last", [*self.order, "batch_id"]
        )


def _select_pieces_to_compact(
    pieces: Sequence[tuple[int, int]],
) -> Sequence[tuple[int, int]]:
    """Select the two newest pieces, plus older ones while each covers no more batches than all newer ones combined."""
    start_index = len(pieces) - 2
    while start_index and pieces[start_index - 1][1] <= sum(
        n_batches for _, n_batches in pieces[start_index:]
    ):
        start_index -= 1
    return pieces[start_index:]
