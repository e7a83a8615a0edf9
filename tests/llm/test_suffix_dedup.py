"""Tests for two-stage suffix sorting and byte-level substring deduplication."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flatgauge.llm import queries
from flatgauge.llm.suffix_dedup import remove_duplicate_substrings
from flatgauge.llm.suffix_sorting import compute_lcp_array, sort_suffixes
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_frame,
    apply_random_edits,
    assign_random_ids,
    random_text,
    read_stored_rows,
)

BYTE_RUNS = st.lists(
    st.tuples(st.sampled_from([0, 1, 97, 98, 255]), st.sampled_from([1, 1, 2, 3, 30])),
    max_size=60,
)


@settings(deadline=None, max_examples=150)
@given(BYTE_RUNS, st.sampled_from([8, 13, 50]), st.randoms(use_true_random=True))
def test_suffixes_are_sorted_and_lcp_array_is_exact(runs, depth, rng):
    data = b"".join(bytes([byte]) * count for byte, count in runs)
    sample_rate = rng.choice([0.2, 0.8, 1])
    positions = np.array(
        [start for start in range(len(data) - depth + 1) if rng.random() < sample_rate],
        np.int64,
    )
    suffixes = sort_suffixes(np.frombuffer(data, np.uint8), positions, depth)
    prefixes = [data[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(positions) and prefixes == sorted(prefixes)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert (
        list(compute_lcp_array(np.frombuffer(data, np.uint8), suffixes, depth))
        == expected
    )


def make_rows_with_duplicates():
    rng = random.Random(1)
    passage = random_text(rng, 14)
    original = random_text(rng, 120)
    min_length_text = "".join(rng.choices("abcdefgh", k=50))
    texts = [
        f"{random_text(rng, rng.randint(0, 20))} {passage} {random_text(rng, 5)}"
        for _ in range(40)
    ]
    texts += [apply_random_edits(rng, original, rng.randint(0, 5)) for _ in range(10)]
    texts += [
        min_length_text,
        f"<{min_length_text}>",
        f"[{min_length_text[:49]}]",
        min_length_text[:25],
        min_length_text[25:],
        original * 2,
        random_text(rng, 20_000),
    ]
    texts += [
        "a" * 3000,
        "a" * 70,
        "ab" * 400,
        "b" + "ab" * 30,
        "é" * 40,
        "è" + "é" * 40,
        *EDGE_CASE_TEXTS,
    ]
    rows = assign_random_ids(rng, texts)
    same_id_text = random_text(rng, 30)
    return [
        *rows,
        rows[3],
        (2**62, same_id_text),
        (2**62, same_id_text + "!"),
        (None, original),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"block_bytes": 9000, "hot_documents": 3, "fan_out": 5},
        {"length": 9, "block_bytes": 60_000},
    ],
)
def test_dedup_matches_brute_force_regardless_of_partitioning(spark, options):
    rows = make_rows_with_duplicates()
    actual = remove_duplicate_substrings(
        make_documents_frame(spark, rows), **options
    ).collect()
    actual = sorted(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed_spans)), bytes(row.kept))
        for row in actual
    )
    assert actual == brute_force.without_repeated_strings(
        rows, options.get("length", 50)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_removes_nothing_from_input_without_text(spark, rows):
    actual = remove_duplicate_substrings(make_documents_frame(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == [(doc_id, 0, [], b"") for doc_id, _ in rows]


def test_query_hashes_deduplicated_text_and_reuses_shuffle(spark, small_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force.without_repeated_strings(
            read_stored_rows(small_dir, "documents", "doc_id", "text"), 50
        )
    ]
    result_df = queries.suffix_array_dedup(spark, small_dir)
    assert sorted(map(tuple, result_df.collect())) == expected
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )
