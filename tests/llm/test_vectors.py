"""Tests for the grid order join and nearest neighbour search against brute-force results."""

import numpy as np
import pytest

from flatgauge.llm import grid_join, neighbours, queries
from flatgauge.llm.cross_polytope import HashTables, hadamard_transform
from flatgauge.llm.grid_join import (
    find_candidate_block_pairs,
    find_near_duplicate_vectors,
)
from flatgauge.llm.neighbours import (
    SearchConfig,
    find_exact_neighbours,
    measure_recall,
    find_nearest_neighbours,
)
from flatgauge.operators.lookup import local_frame
from tests.llm import brute_force
from tests.llm.corpora import read_stored_rows, with_clashing_columns

NAN, INFINITY = float("nan"), float("inf")
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 6,
    [1, None, 1, 1, 1, 1],
    [NAN] * 6,
    [1, 1, 1, 1, 1, -INFINITY],
]
EXTREME_VECTORS = [
    [1e200] * 6,
    [1e-200] * 6,
    [1.0, 2.0],
    [2.0, 4.0],
    [-1.0, 0.0],
    [5.0] * 9,
]


def create_embeddings_df(spark, rows):
    return with_clashing_columns(
        local_frame(spark, rows, "vec_id long, embedding array<double>, label int")
    )


def make_embedding_rows():
    rng = np.random.default_rng(8)
    centre = rng.normal(size=6)
    angles = np.arange(30) * 0.15
    arc = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((30, 4))])
    cluster = centre + 0.2 * rng.normal(size=(200, 6))
    vectors = np.vstack(
        [rng.normal(size=(400, 6)), cluster, [centre] * 40, arc]
    ).tolist()
    labels = [
        *rng.choice([1, 1, 1, 2, None], 640),
        *[1] * (30 + 2 * len(INVALID_VECTORS) + len(EXTREME_VECTORS)),
    ]
    return list(
        zip(
            (rng.permutation(len(labels)) - 20).tolist(),
            vectors + 2 * INVALID_VECTORS + EXTREME_VECTORS,
            labels,
        )
    )


@pytest.mark.parametrize("block_rows", [40, 2048])
def test_near_duplicate_vectors_match_brute_force(spark, block_rows, monkeypatch):
    monkeypatch.setattr(grid_join, "LEAF_ROWS", 12)
    rows = make_embedding_rows()
    embeddings_df = create_embeddings_df(
        spark, [*rows, rows[450], (None, *rows[451][1:])]
    )
    groups_df = find_near_duplicate_vectors(
        embeddings_df, 0.98, n_axes=3, sample_rows=100, block_rows=block_rows
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force.cosine_groups(
        rows, 0.98
    )


def test_distant_block_pairs_are_pruned(spark):
    rows = [
        (1, 1, block, [block + offset]) for block in range(100) for offset in (0.0, 0.9)
    ]
    ordered_df = local_frame(
        spark, rows, "label int, n_components int, block long, point array<double>"
    )
    actual = sorted(
        (row.one, row.other)
        for row in find_candidate_block_pairs(ordered_df, 1, 0.04).collect()
    )
    assert actual == [
        (left, right)
        for left in range(100)
        for right in (left, left + 1)
        if right < 100
    ]


@pytest.mark.parametrize("rows", [[], [(0, None, 1), (50, [0.0], 1)]])
def test_handles_input_without_valid_vectors(spark, rows):
    embeddings_df = create_embeddings_df(spark, rows)
    assert sorted(map(tuple, find_near_duplicate_vectors(embeddings_df).collect())) == [
        (i, 0, i, True) for i, *_ in rows
    ]
    assert find_nearest_neighbours(embeddings_df, embeddings_df).collect() == []


def test_fast_transform_matches_hadamard_matrix():
    hadamard_2x2 = np.array([[1, 1], [1, -1]]) / np.sqrt(2)
    assert np.allclose(
        hadamard_transform(np.eye(8)),
        np.kron(hadamard_2x2, np.kron(hadamard_2x2, hadamard_2x2)),
    )


def test_probes_start_at_query_bucket_and_visit_each_bucket_once():
    tables = HashTables(width=8, bits=6, n_tables=2, seed=0)
    matrix = np.random.default_rng(0).normal(size=(20, 8))
    probes = tables.probes(matrix, 64)
    assert (np.sort(probes.reshape(20, -1)) == np.arange(128)).all()
    assert (probes[:, :, :1] == tables.probes(3 * matrix, 1)).all()
    assert (probes[:, :, :5] == tables.probes(matrix, 5)).all()


def compute_recall(result_rows, cosines, k):
    matches_by_query = {
        query_id: sorted(row[1:] for row in result_rows if row.query_id == query_id)
        for query_id in cosines
    }
    assert sum(map(len, matches_by_query.values())) == len(result_rows)
    n_hits = 0
    for query_id, matches in matches_by_query.items():
        assert [rank for rank, _, _ in matches] == list(
            range(1, min(k, len(cosines[query_id])) + 1)
        )
        assert matches == sorted(matches, key=lambda match: (-match[2], match[1]))
        assert all(
            score == pytest.approx(cosines[query_id][vec_id], abs=1e-14)
            for _, vec_id, score in matches
        )
        n_hits += len(
            {vec_id for _, vec_id, _ in matches}
            & set(brute_force.top_k_neighbours(cosines[query_id], k))
        )
    return n_hits / len(result_rows)


def test_search_handles_edge_case_vectors_ties_and_large_buckets(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 100)
    rows = make_embedding_rows()
    query_rows = rows[::9] + rows[-len(INVALID_VECTORS + EXTREME_VECTORS) :]
    embeddings_df = create_embeddings_df(spark, [*rows, rows[0], (None, *rows[1][1:])])
    queries_df = create_embeddings_df(spark, query_rows)
    cosines = brute_force.cosines_by_query(
        [row[:2] for row in rows], [row[0] for row in query_rows]
    )

    approx_df = find_nearest_neighbours(
        embeddings_df,
        queries_df,
        5,
        SearchConfig(n_tables=3, bucket_rows=16, sample_queries=50),
    )
    exact_df = find_exact_neighbours(embeddings_df, queries_df, 5)
    assert compute_recall(exact_df.collect(), cosines, 5) == 1
    assert (
        0.9
        <= compute_recall(approx_df.collect(), cosines, 5)
        == pytest.approx(measure_recall(approx_df, exact_df))
    )


def test_search_query_meets_recall_target(spark, medium_dir):
    rows = read_stored_rows(medium_dir, "embeddings", "vec_id", "embedding")
    cosines = brute_force.cosines_by_query(
        rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0]
    )
    assert (
        compute_recall(
            queries.nearest_neighbour_search(spark, medium_dir).collect(), cosines, 5
        )
        >= 0.95
    )
