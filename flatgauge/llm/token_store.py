"""ORC storage for token ids, sorted by document.

A store is a directory with two ORC tables. `ids` has one row per document, range-partitioned into files with disjoint,
ascending `doc_id` ranges. ORC run-length encodes the integers and splits each file into stripes that tasks can read in
parallel. Row indexes and Bloom filters on `doc_id` let readers skip files, stripes and row groups. `shards` has one row
per file, with its `doc_id` range and global token offset. It is written last, so it also marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatgauge.llm.arrays import to_list_array, list_view
from flatgauge.llm.corpus import broadcast_if_small
from flatgauge.llm.tokens import SharedTokenizer, compute_checksums, select_utf8_texts
from flatgauge.sources import files

STRIPE_BYTES = 16 * 2**20
# ORC format version 0.12 uses the more efficient RLEv2 integer encoding.
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.compression.zstd.level": "1",
    "orc.write.format": "0.12",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.row.batch.size": "256",
    "orc.rows.between.memory.checks": "256",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}

TOKEN_IDS_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
)
SHARD_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, start long"


def write_token_store(
    documents: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    n_files: int | None = None,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each text in full, append `end_id`, and write a store to `store_dir`, which must not already have one.

    A null or empty text is stored as just `end_id`. Rows with the same id are all stored, ordered by text. If `n_files`
    is omitted, Spark picks the partition count as for any shuffle. Sorting happens before tokenization because the
    token ids take more space than the texts.
    """
    spark = documents.sparkSession
    tokenizer = SharedTokenizer.load(spark, tokenizer_path, end_id)
    texts = select_utf8_texts(documents)
    partitioned = (
        texts.repartitionByRange(n_files, "doc_id")
        if n_files
        else texts.repartitionByRange("doc_id")
    )
    encoded = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        lambda batches: _encode(batches, tokenizer), TOKEN_IDS_SCHEMA
    )
    encoded.write.options(**ORC_OPTIONS).option("orc.stripe.size", stripe_bytes).orc(
        f"{store_dir}/ids"
    )

    shards = (
        spark.read.schema(TOKEN_IDS_SCHEMA)
        .orc(f"{store_dir}/ids")
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shards.withColumn("start", start_offset).write.orc(f"{store_dir}/shards")


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read `doc_id`, `start` (global token offset), `n_tokens` and `ids`. `doc_id` filters are pushed down to ORC."""
    shards = spark.read.schema(SHARD_SCHEMA).orc(
        files.require_path(spark, f"{store_dir}/shards", "complete token store")
    )
    joined = (
        spark.read.schema(TOKEN_IDS_SCHEMA)
        .orc(f"{store_dir}/ids")
        .join(broadcast_if_small(shards.select("shard", "start")), "shard")
    )
    return joined.select(
        "doc_id",
        (F.col("start") + F.col("shard_offset")).alias("start"),
        "n_tokens",
        "ids",
    )


def ids_checksum(ids: Column | str) -> Column:
    """Compute the CRC-32 of an array of token ids, encoded as little-endian unsigned 32-bit integers."""
    return F.arrow_udf(
        lambda id_lists: pa.array(compute_checksums(*list_view(id_lists))), "long"
    )(ids)


def _encode(
    batches: Iterable[pa.RecordBatch], tokenizer: SharedTokenizer
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    for doc_ids, ids, offsets in tokenizer.encode(batches):
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "shard": np.full(len(doc_ids), shard, np.int32),
                "shard_offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_list_array(ids, offsets),
            }
        )
        tokens_written += len(ids)
