"""Tests for tokenization, the token store and sequence packing."""

import math
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc

from flatgauge.llm import queries, tokens
from flatgauge.llm.packing import OpenBins, assemble_sequences, pack_documents
from flatgauge.llm.token_store import read_token_store, write_token_store
from flatgauge.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_frame,
    assign_random_ids,
    random_text,
    read_stored_rows,
)

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　.,'!@[`{0aZé×語😀́",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "...",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request):
    return Encoder(Path(resolve_tokenizer_path(request.param)).read_text("utf-8"))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
            "".join
        ),
        max_size=5,
    )
)
def test_piecewise_encoding_matches_tokenizer(encoder, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "REMEMBERED_PIECES", 200)
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def make_edge_case_rows():
    rng = random.Random(5)
    rows = assign_random_ids(
        rng,
        [
            *(random_text(rng, rng.randint(1, 25)) for _ in range(300)),
            random_text(rng, 9000),
            *EDGE_CASE_TEXTS,
        ],
    )
    return [*rows, rows[0], (5000, " a" * 63), (5001, " a" * 64), (5002, " a" * 127)]


def test_token_store_round_trips_documents_with_stream_offsets(spark, tmp_path):
    rows = sorted(make_edge_case_rows(), key=lambda row: row[0])
    store_dir = str(tmp_path / "store")
    write_token_store(
        make_documents_frame(spark, [*rows, (None, "lost")]),
        store_dir,
        resolve_tokenizer_path(),
        0,
        n_files=3,
    )
    ids = brute_force.token_ids(resolve_tokenizer_path(), [text for _, text in rows], 0)
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (row[0], start, len(doc_tokens), doc_tokens)
        for row, start, doc_tokens in zip(rows, starts, ids)
    ]
    assert sorted(map(tuple, read_token_store(spark, store_dir).collect())) == expected

    paths = sorted(Path(store_dir, "ids").glob("*.orc"))
    assert (
        len(paths) == 3
        and [
            doc_tokens
            for path in paths
            for doc_tokens in orc.read_table(path)["ids"].to_pylist()
        ]
        == ids
    )

    lookup_df = read_token_store(spark, store_dir).filter("doc_id = 5001")
    assert list(map(tuple, lookup_df.collect())) == expected[-2:-1]
    assert (
        "EqualTo(doc_id,5001)"
        in lookup_df._jdf.queryExecution().executedPlan().toString()
    )


def test_orc_files_have_stripes_rle_row_indexes_and_bloom_filter(spark, tmp_path):
    documents_df = make_documents_frame(
        spark, [(doc_id, f"number {doc_id} " * 40) for doc_id in range(3000)]
    )
    write_token_store(
        documents_df,
        str(tmp_path),
        resolve_tokenizer_path(),
        0,
        n_files=1,
        stripe_bytes=10_000,
    )
    (path,) = (tmp_path / "ids").glob("*.orc")
    assert orc.ORCFile(path).nstripes > 1

    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(path)), options)
    footer = reader.rows().readStripeFooter(reader.getStripes().get(0))
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert (
        footer.getColumns(footer.getColumnsCount() - 1).getKind().name() == "DIRECT_V2"
    )


def test_empty_input_returns_no_rows_and_missing_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="token store"):
        read_token_store(spark, str(tmp_path))
    write_token_store(
        make_documents_frame(spark, []), str(tmp_path), resolve_tokenizer_path(), 0
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []
    assert (
        pack_documents(
            make_documents_frame(spark, []), resolve_tokenizer_path(), 2
        ).collect()
        == []
    )


def test_token_store_query_reports_checksums(spark, small_dir):
    doc_ids, texts = zip(
        *sorted(read_stored_rows(small_dir, "documents", "doc_id", "text"))
    )
    ids = brute_force.token_ids(resolve_tokenizer_path(), texts, 0)
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(brute_force.checksum, ids),
    )
    assert sorted(
        map(tuple, queries.token_ids_orc(spark, small_dir).collect())
    ) == list(expected)


@given(st.lists(st.integers(1, 12), max_size=80), st.integers(1, 5))
def test_bin_packing_uses_best_fit_and_closes_fullest_bin(lengths, max_open_bins):
    bins, bin_loads = OpenBins(12, max_open_bins), []
    for length in lengths:
        candidate_loads = [load for load in bin_loads if load + length <= 12]
        if candidate_loads or (len(bin_loads) == max_open_bins and length < 12):
            bin_loads.remove(max(candidate_loads or bin_loads))
        offset = max(candidate_loads, default=0)
        bin_loads += [offset + length] * (offset + length < 12)
        assert (
            bins.place(length)[1] == offset
            and bins.n_open == len(bin_loads) <= max_open_bins
        )


def test_documents_round_trip_through_packed_sequences(spark):
    rows = make_edge_case_rows()
    documents_df = make_documents_frame(spark, [*rows, (None, "lost")])
    packed_df = pack_documents(
        documents_df, resolve_tokenizer_path(), 2, 64, open_bins=50, shard_pieces=700
    )
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    expected = Counter()
    for (doc_id, _), ids in zip(
        rows,
        brute_force.token_ids(resolve_tokenizer_path(), [text for _, text in rows], 2),
    ):
        ends = sorted(range(len(ids), 0, -64))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id,
                piece_index,
                start,
                brute_force.checksum(ids[start:end]),
                *ids[start:end],
            ] += 1
    unpacked_ids = [
        sequences[row.sequence_id].ids[row.offset : row.offset + row.length]
        for row in pieces
    ]
    assert (
        Counter(
            (*row[:3], row.ids_crc32, *ids) for row, ids in zip(pieces, unpacked_ids)
        )
        == expected
    )
    lengths = [len(row.ids) for row in sequences.values()]
    assert max(lengths) == 64 and sum(lengths) == sum(row.length for row in pieces)

    repacked_df = pack_documents(
        documents_df.repartition(5),
        resolve_tokenizer_path(),
        2,
        64,
        False,
        open_bins=50,
        shard_pieces=700,
    )
    assert sorted(repacked_df.collect()) == sorted(packed_df.drop("ids").collect())


def test_packing_query_is_within_one_percent_of_optimal(spark, medium_dir):
    pieces = queries.best_fit_packing(spark, medium_dir).toPandas()
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 1024 and len(sequence_lengths) <= 1.01 * math.ceil(
        sequence_lengths.sum() / 1024
    )
    assert np.array_equal(
        np.unique(pieces.doc_id),
        np.unique(read_stored_rows(medium_dir, "documents", "doc_id")),
    )
