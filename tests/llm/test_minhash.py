"""Tests for circulant MinHash, near-duplicate grouping and connected components."""

import random

import numpy as np
import pytest

from flatgauge.llm import corpus, minhash
from flatgauge.llm.components import connected_components
from flatgauge.llm.minhash import (
    UNIVERSE_SIZE,
    CirculantMinHash,
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from flatgauge.operators.lookup import local_frame
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_frame,
    apply_random_edits,
    assign_random_ids,
    random_text,
)


def test_signature_uses_circular_shifts_and_estimates_jaccard_similarity():
    hasher = CirculantMinHash(2000, seed=1)
    shingles = np.random.default_rng(0).integers(2**63, size=3000, dtype="u8")
    positions = minhash.permute(
        np.uint32(shingles % UNIVERSE_SIZE), hasher.first
    ).astype(np.int64)
    shifted = [
        minhash.permute(np.uint32((positions + shift) % UNIVERSE_SIZE), hasher.second)
        for shift in range(2000)
    ]
    assert list(hasher.signature(shingles)) == [values.min() for values in shifted]
    estimated_jaccard = np.mean(
        hasher.signature(shingles[:2400]) == hasher.signature(shingles[600:])
    )
    assert estimated_jaccard == pytest.approx(0.6, abs=0.04)


def test_permutation_is_invertible_when_shift_wraps_around():
    positions = [
        0,
        UNIVERSE_SIZE - 1,
        *random.Random(0).sample(range(UNIVERSE_SIZE), 1000),
    ]
    shift = UNIVERSE_SIZE - 5
    first_inverse, second_inverse = (
        pow(int(factor), -1, UNIVERSE_SIZE) for factor in minhash.PERMUTATION_FACTORS
    )
    values = [
        value * second_inverse % UNIVERSE_SIZE
        for value in minhash.permute(np.uint32(positions), np.uint32(shift)).tolist()
    ]
    assert [
        ((value ^ value >> 16) * first_inverse - shift) % UNIVERSE_SIZE
        for value in values
    ] == positions


def test_band_collisions_match_binomial_mean_and_variance():
    config = SimilarityConfig(threshold=0.8)
    unions = np.random.default_rng(3).integers(0, 2**63, (3000, 50), "u8")
    hasher = CirculantMinHash(config.n_bands * config.band_rows, seed=0)
    collision_prob = 0.8**config.band_rows
    is_equal = np.array(
        [
            hasher.signature(union[:45]) == hasher.signature(union[5:])
            for union in unions
        ]
    )
    n_collisions = (
        is_equal.reshape(len(unions), config.n_bands, -1).all(axis=2).sum(axis=1)
    )
    assert n_collisions.min() > 0 and n_collisions.mean() == pytest.approx(
        config.n_bands * collision_prob, rel=0.02
    )
    assert n_collisions.var() == pytest.approx(
        config.n_bands * collision_prob * (1 - collision_prob), rel=0.1
    )


def test_large_unrelated_documents_have_no_signature_collisions():
    hasher = CirculantMinHash(175, seed=0)
    shingle_sets = np.random.default_rng(4).integers(0, 2**63, (2, 300_000), "u8")
    assert not (
        hasher.signature(shingle_sets[0]) == hasher.signature(shingle_sets[1])
    ).any()


def make_test_rows():
    rng = random.Random(10)
    original = random_text(rng, 100)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 20_000)
    chain = [random_text(rng, 90)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(150)]
    texts += [f"{passage} {random_text(rng, rng.randint(1, 30))}" for _ in range(60)]
    texts += [
        *chain,
        long_text,
        apply_random_edits(rng, long_text, 100),
        original.upper(),
        "echo " * 50,
        "echo " * 9,
        *EDGE_CASE_TEXTS,
    ]
    # With three-word shingles, one pair has a Jaccard similarity of exactly 17/20 and the other falls just below it.
    texts += [
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in zip("aabb", (22, 19, 22, 18))
    ]
    rows = assign_random_ids(rng, texts)
    return [*rows, rows[0], (None, original)]


def test_near_duplicate_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "TILE_ROWS", 16)
    rows = make_test_rows()
    groups_df = find_near_duplicate_groups(
        make_documents_frame(spark, rows),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force.shingle_groups(
        rows, 3, 85
    )


def test_dedup_keeps_one_document_per_group_and_all_columns_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    rows = make_test_rows()
    documents_df = make_documents_frame(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    groups = brute_force.shingle_groups(rows, 5, 80)
    expected = [
        (doc_id, dict(rows)[doc_id]) for doc_id, _, _, is_kept in groups if is_kept
    ]
    assert (
        sorted((row.doc_id, row.text) for row in deduplicated_df.collect()) == expected
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_frame(spark, [])).collect() == []


def test_connected_components_handles_chains_stars_and_loops(spark):
    rng = random.Random(2)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((500, node) for node in range(100, 300))]
    edges += [(7, 7), (900, 900), (600, 601), (601, 600)]
    root_by_node = brute_force.components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(local_frame(spark, edges, "a long, b long")).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in root_by_node.items() if node != root
    )
