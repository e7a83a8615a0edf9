"""End-to-end tests that each corpus pipeline stage correctly transforms the previous stage's output."""

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flatgauge.llm.tokens import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import CLASHING_NAMES, EDGE_CASE_TEXTS


def run_pipeline_stages(spark, documents, labels, data_dir, monkeypatch):
    """Run the pipeline, check intermediate schemas and the final row count, and return each stage's output rows."""
    pq.write_table(documents, data_dir / "documents.parquet")
    pq.write_table(labels, data_dir / "labels.parquet")
    monkeypatch.setattr(
        corpus_pipeline, "new_folder", lambda *_: str(data_dir / "stages")
    )
    n_pieces = corpus_pipeline.run(spark, str(data_dir)).count()
    results = [
        pq.read_table(data_dir / "stages" / name) for name, _ in corpus_pipeline.STAGES
    ]
    assert len(results[-1]) == n_pieces
    assert all(result.schema.names == documents.schema.names for result in results[:-1])
    assert all(result.schema.types == documents.schema.types for result in results[:-1])
    return [result.to_pylist() for result in results]


@pytest.fixture
def tables(medium_dir):
    """Return the medium dataset's labelled documents, with edge-case rows and columns added, and its labels."""
    documents, labels = (
        pq.read_table(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    documents = documents.filter(pc.is_in(documents["doc_id"], labels["doc_id"]))
    extra_rows = [
        dict(doc_id=10**6 + i, text=text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] + [dict(text="no id")]
    # Rewrapped copies share no lines with their originals, so only near-duplicate detection can find them.
    longest = sorted(documents.to_pylist(), key=lambda row: row["n_chars"])[-20:]
    extra_rows += [
        row | dict(doc_id=row["doc_id"] + 1000, text=row["text"].replace("\n", " "))
        for row in longest
    ]
    documents = pa.concat_tables(
        [documents, pa.Table.from_pylist(extra_rows, documents.schema)]
    )
    for name in CLASHING_NAMES:
        documents = documents.append_column(name, pa.array(["extra"] * len(documents)))
    return documents, labels


def test_each_stage_produces_expected_output(spark, tables, tmp_path, monkeypatch):
    filtered, line_deduped, near_deduped, mixed, pieces = run_pipeline_stages(
        spark, *tables, tmp_path, monkeypatch
    )

    def to_id_text_pairs(rows):
        return sorted((row["doc_id"], row["text"] or "") for row in rows)

    filtered_by_id = dict(to_id_text_pairs(filtered))
    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in filtered_by_id)
        for row in tables[1].to_pylist()
    )
    assert (
        confusion_matrix[1, False] <= 1
        and confusion_matrix[0, False] > 2 * confusion_matrix[0, True]
    )

    reference_rows = brute_force.remove_repeated_lines(to_id_text_pairs(filtered))
    assert to_id_text_pairs(line_deduped) == [
        (doc_id, text)
        for doc_id, _, n_removed, text in reference_rows
        if text.strip() or not n_removed
    ]
    assert all(row["n_chars"] in (None, len(row["text"] or "")) for row in line_deduped)

    groups = brute_force.shingle_groups(to_id_text_pairs(line_deduped), 5, 80)
    assert to_id_text_pairs(near_deduped) == [
        row for row, group in zip(to_id_text_pairs(line_deduped), groups) if group[3]
    ]
    assert len(near_deduped) < len(line_deduped) < len(filtered)

    n_words = [
        sum(len(brute_force.split_words(text)) for _, text in to_id_text_pairs(rows))
        for rows in (near_deduped, mixed)
    ]
    assert n_words[1] == pytest.approx(1.5 * n_words[0], rel=0.03)
    assert (
        set(to_id_text_pairs(mixed)) <= set(to_id_text_pairs(near_deduped))
        and max(Counter(to_id_text_pairs(mixed)).values()) == 2
    )

    ids = brute_force.token_ids(
        resolve_tokenizer_path(), [text for _, text in to_id_text_pairs(mixed)], 2
    )
    expected = Counter(
        (doc_id, *token)
        for (doc_id, _), doc_tokens in zip(to_id_text_pairs(mixed), ids)
        for token in enumerate(doc_tokens)
    )
    actual = Counter(
        (row["doc_id"], *token)
        for row in pieces
        for token in enumerate(row["ids"], row["start"])
    )
    assert actual == expected


def test_empty_corpus_produces_empty_stage_outputs(
    spark, tables, tmp_path, monkeypatch
):
    assert (
        run_pipeline_stages(spark, tables[0][:0], tables[1], tmp_path, monkeypatch)
        == [[]] * 5
    )


def test_quality_filter_keeps_all_documents_when_labels_are_empty(
    spark, tables, tmp_path
):
    pq.write_table(tables[1][:0], tmp_path / "labels.parquet")
    assert (
        corpus_pipeline.filter_quality(
            spark, spark.createDataFrame(tables[0][:9]), str(tmp_path)
        ).count()
        == 9
    )
