"""Tests for line deduplication using sorted runs."""

import random

import pytest

from flatgauge.llm.line_dedup import drop_duplicate_lines
from flatgauge.llm.line_runs import RUN_SCHEMA, LineRuns
from flatgauge.operators.lookup import local_frame
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_frame,
    assign_random_ids,
    random_text,
)


def make_test_rows():
    rng = random.Random(9)
    lines = [random_text(rng, rng.randint(1, 4)) for _ in range(60)]
    lines += [
        "",
        " \tAll Rights Reserved\r",
        "all rights reserved",
        "ÄÖÜ ÄÖÜ ÄÖÜ",
        "äöü äöü äöü",
        "é" * 9,
        "😀" * 10,
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 8))) for _ in range(70)]
    return assign_random_ids(
        rng, [*texts, "\n".join(rng.choices(lines, k=20_000)), *EDGE_CASE_TEXTS]
    )


def collect_results(df):
    return sorted(
        map(
            tuple,
            df.select("document.doc_id", "n_lines", "n_dropped", "kept_text").collect(),
        )
    )


@pytest.mark.parametrize("n_batches", [1, 6])
def test_result_is_independent_of_batch_count(spark, n_batches):
    rows = make_test_rows()
    rows += [rows[0], (rows[1][0], rows[2][1]), (None, rows[3][1])]
    result_df = drop_duplicate_lines(
        make_documents_frame(spark, rows), n_batches=n_batches
    )
    assert collect_results(result_df) == brute_force.remove_repeated_lines(rows)
    assert result_df.select("document.*").columns == ["doc_id", "text", *CLASHING_NAMES]


def test_incremental_dedup_resumes_from_saved_runs_and_ignores_unsaved_attempts(
    spark, tmp_path
):
    rows = sorted(make_test_rows())
    runs = LineRuns.open(spark, str(tmp_path), n_buckets=2)
    initial_results = collect_results(
        drop_duplicate_lines(
            make_documents_frame(spark, rows[:9]), n_batches=1, runs=runs
        )
    )
    runs.save()
    for _ in range(2):
        reopened_runs = LineRuns.open(spark, str(tmp_path))
        incremental_df = drop_duplicate_lines(
            make_documents_frame(spark, rows[9:]), n_batches=1, runs=reopened_runs
        )
    assert initial_results + collect_results(
        incremental_df
    ) == brute_force.remove_repeated_lines(rows)
    assert not spark.catalog.listTables()


def test_compacts_sorted_runs_by_level_without_shuffle(spark, tmp_path, monkeypatch):
    plans, original_write = [], LineRuns._write

    def record_plan(runs, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(runs, df)

    monkeypatch.setattr(LineRuns, "_write", record_plan)
    runs = LineRuns.open(spark, str(tmp_path), n_buckets=2)
    for batch_id in range(5):
        hashes = [
            (bytes([value * 37 % 256]), batch_id) for value in range(10 * batch_id + 10)
        ]
        assert runs.add(local_frame(spark, hashes, RUN_SCHEMA)).count() == 10
    assert list(map(len, runs.levels)) == [1, 0, 1]
    assert [plan.count("Exchange") for plan in plans] == [1, 1, 0, 1, 1, 0, 0, 1]
    assert plans[4].count("SortMergeJoin") == 2

    buckets = [
        spark.read.parquet(str(path)).collect()
        for path in (tmp_path / runs.levels[2][0]).glob("*.parquet")
    ]
    assert (
        sum(map(len, buckets)) == 40
        and len(buckets) == 2
        and all(bucket == sorted(bucket) for bucket in buckets)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_results(drop_duplicate_lines(make_documents_frame(spark, []))) == []
