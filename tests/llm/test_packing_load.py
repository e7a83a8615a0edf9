"""Tests for per-task workload in packing and its upstream stages. All texts are synthetic."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from flatgauge.llm import packing
from flatgauge.llm.line_dedup import drop_duplicate_lines
from flatgauge.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import make_documents_frame


def test_packing_bounds_pieces_per_partition(spark, monkeypatch):
    monkeypatch.setattr(packing, "TASK_PIECES", 100)
    documents_df = make_documents_frame(
        spark, [(doc_id, "two words") for doc_id in range(1000)]
    )
    packed_df = packing.pack_documents(
        documents_df, resolve_tokenizer_path(), 2, 64, shard_pieces=50
    )
    partition_sizes = [
        row["count"]
        for row in packed_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 150


def test_token_ids_serialize_to_two_bytes_when_they_fit():
    narrow, wide = (
        packing._serialize_token_ids(np.int32([7, max_id, 0]), np.array([0, 1, 3]))
        for max_id in (65_535, 65_536)
    )
    assert [len(value.as_py()) for value in [*narrow, *wide]] == [2, 4, 4, 8]
    deserialized = packing._deserialize_token_ids(
        pa.chunked_array([narrow, wide]), np.array([1, 2, 1, 2])
    )
    assert deserialized.to_pylist() == [[7], [65_535, 0], [7], [65_536, 0]]


def test_duplicate_texts_are_encoded_once(monkeypatch):
    with open(resolve_tokenizer_path(), encoding="utf-8") as tokenizer_file:
        encoder = Encoder(tokenizer_file.read())
    texts = ["one flat", "", "one flat", "two", "one flat"]
    seen = []
    encode_each = encoder._encode_each
    monkeypatch.setattr(
        encoder,
        "_encode_each",
        lambda batch: seen.extend(batch.to_pylist()) or encode_each(batch),
    )
    ids, offsets = encoder.encode(pa.array(texts))
    assert seen == ["one flat", "", "two"]
    actual = [[*doc_tokens.tolist(), 2] for doc_tokens in np.split(ids, offsets[1:-1])]
    assert actual == list(
        map(list, brute_force.token_ids(resolve_tokenizer_path(), texts, 2))
    )


def test_filter_on_kept_text_does_not_recompute_split(spark):
    deduplicated_df = drop_duplicate_lines(
        make_documents_frame(
            spark, [(1, "a long enough line"), (2, "a long enough line")]
        ),
        n_batches=1,
    )
    filtered_df = deduplicated_df.filter(F.col("kept_text").rlike("[a-z]"))
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("split(")
        == 1
    )
    assert [row.document.doc_id for row in filtered_df.collect()] == [1]
