"""Tests for per-source mixing targets and dependent rounding of copy counts."""

import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from flatgauge.llm import queries
from flatgauge.llm.mixing import (
    MixConfig,
    mix_documents,
    pivotal_round,
    plan_mix,
    weights_by_name,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_frame,
    random_text,
    read_stored_rows,
)

SCHEMA = "doc_id long, text string, source string"


def test_pivotal_round_preserves_total_size_and_expected_values():
    fractions = np.array([0.1, 0.5, 0.9, 0.3, 0.7, 0, 1])
    sizes = np.array([5, 1, 20, 7, 300, 4, 4])
    rng = np.random.default_rng(0)
    rounded = np.array([pivotal_round(fractions, sizes, rng) for _ in range(4000)])
    assert (
        np.allclose(rounded @ sizes, fractions @ sizes)
        and ((rounded % 1 != 0).sum(axis=1) <= 1).all()
    )
    assert np.allclose(rounded.mean(axis=0), fractions, atol=0.025)


def test_targets_match_hand_computed_values(spark):
    """Sorted sources B, a, é and null split 1,500 words 3:1:2:3. B and then null hit their caps, leaving 900."""
    sizes = {"a": 400, "B": 100, None: 200, "é": 300}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    rows = [(doc_id, "word " * 10, source) for doc_id, source in enumerate(sources)]
    plan = plan_mix(
        make_documents_frame(spark, rows, SCHEMA), queries.STANDARD_MIX
    ).collect()
    sampled_words = Counter()
    for row in plan:
        sampled_words[row.source] += row.size * row.copies
    assert (
        {row.source: row.target for row in plan}
        == sampled_words
        == {"B": 200, "a": 300, "é": 600, None: 400}
    )


def test_multilevel_rounding_meets_targets_and_mix_matches_plan(spark):
    rng = random.Random(6)
    texts = [
        *(random_text(rng, rng.randint(1, 40)) for _ in range(400)),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, rng.choice(["hot", "hot", "rare", "unwanted", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[0],
        (1, "same id, other text", "hot"),
        (None, "lost", "hot"),
        (900, "", "wordless"),
    ]
    documents_df = make_documents_frame(spark, rows, SCHEMA)
    config = MixConfig(
        weights_by_name({"hot": 1, "rare": 2, None: 1, "wordless": 5}),
        max_copies=3,
        fan_in=6,
    )

    plan = (
        plan_mix(documents_df, config)
        .toPandas()
        .fillna({"source": "none"})
        .sort_values(["doc_id", "row_hash"])
    )
    by_source = plan.assign(taken=plan["size"] * plan.n_rows * plan.copies).groupby(
        "source"
    )
    total_words = sum(
        len(brute_force.split_words(text))
        for doc_id, text, _ in rows
        if doc_id is not None
    )
    expected_shares = {
        "hot": 0.25,
        "rare": 0.5,
        "none": 0.25,
        "unwanted": 0,
        "wordless": 0,
    }
    assert (by_source.target.first() / total_words).to_dict() == pytest.approx(
        expected_shares
    )
    assert (abs(by_source.taken.sum() - by_source.target.first()) <= 40).all()
    assert (abs(plan.copies - (plan.target / plan.source_size).fillna(0)) < 1).all()

    mixed_df = mix_documents(documents_df.repartition(7), config)
    assert mixed_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in mixed_df.collect()) == list(
        plan.doc_id.repeat(plan.n_rows * plan.copies)
    )
    reseeded_plan = (
        plan_mix(documents_df, replace(config, seed=1, fan_in=1000))
        .toPandas()
        .sort_values(["doc_id", "row_hash"])
    )
    assert list(reseeded_plan.copies) != list(plan.copies)


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_documents(
            make_documents_frame(spark, [], SCHEMA), queries.STANDARD_MIX
        ).collect()
        == []
    )


def test_mix_query_meets_targets_within_half_the_largest_document(spark, medium_dir):
    _, texts, sources = zip(
        *sorted(read_stored_rows(medium_dir, "documents", "doc_id", "text", "source"))
    )
    actual = (
        queries.mix_sources(spark, medium_dir)
        .toPandas()
        .sort_values("doc_id")
        .assign(source=sources)
    )
    assert list(actual["size"]) == [
        len(brute_force.split_words(text)) for text in texts
    ]
    by_source = actual.groupby("source")
    assert by_source.target.first().sum() == pytest.approx(1.5 * actual["size"].sum())
    assert (
        abs(by_source.taken.sum() - by_source.target.first())
        <= by_source["size"].max() / 2
    ).all()
    assert (actual.taken <= 2 * actual["size"]).all() and (
        by_source["size"].sum() == by_source.source_size.first()
    ).all()
