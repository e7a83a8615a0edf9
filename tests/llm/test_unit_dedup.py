"""Tests for line, paragraph and passage deduplication."""

import random
import re

import pytest

from flatgauge.llm import queries
from flatgauge.llm.unit_dedup import UnitConfig, remove_duplicate_units
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_frame,
    assign_random_ids,
    random_text,
    read_stored_rows,
)

LINE = "Große Häuser stand along the quiet canal of the old town"


def collect_deduplicated_rows(spark, rows, config=UnitConfig(), **options):
    result_rows = remove_duplicate_units(
        make_documents_frame(spark, rows), config, **options
    ).collect()
    originals = {doc_id: (text or "").encode() for doc_id, text in rows}
    for row in result_rows:
        data = bytearray(originals[row.doc_id])
        for span in reversed(row.removed_spans):
            del data[span.start : span.end]
        assert data.decode() == row.text and row.n_bytes == len(originals[row.doc_id])
    return sorted((row.doc_id, row.text) for row in result_rows)


def test_keeps_first_occurrence_of_normalised_line(spark):
    unnormalised_line = (
        "  GROSSE HÄUSER\tstand  along the quiet canal of the old town\r"
    )
    first_row = (2, f"short\n{LINE}\nmiddle\n{LINE}")
    rows = [
        (7, f"short\n{unnormalised_line}\nend"),
        first_row,
        first_row,
        (9, LINE),
        (10, f"{LINE} too"),
        (None, LINE),
        (11, None),
    ]
    expected_first = (2, f"short\n{LINE}\nmiddle\n")
    expected_rest = [(9, ""), (10, f"{LINE} too"), (11, "")]
    assert collect_deduplicated_rows(spark, rows) == [
        expected_first,
        expected_first,
        (7, "end"),
        *expected_rest,
    ]
    assert collect_deduplicated_rows(spark, rows, UnitConfig(min_bytes=50)) == [
        expected_first,
        expected_first,
        (7, "short\n  end"),
        *expected_rest,
    ]


def test_removes_duplicate_lines_regardless_of_length(spark):
    # Synthetic web page.
    page = "Home\nAll rights reserved.\n語\nx"
    rows = [(1, page), (2, page), (3, "HOME\nown words\n\nx\ny")]
    assert collect_deduplicated_rows(spark, rows) == [
        (1, page),
        (2, ""),
        (3, "own words\n\ny"),
    ]


def test_paragraph_dedup_ignores_line_wrapping(spark):
    wrapped = LINE.replace(" the ", "\nthe ")
    rows = [
        (1, f"{LINE}\n\nfirst"),
        (2, f"second\n \n{wrapped}\n\nthird"),
        (3, f"{LINE}\nfourth"),
    ]
    expected = [rows[0], (2, "second\n \nthird"), rows[2]]
    assert (
        collect_deduplicated_rows(
            spark, rows, UnitConfig("paragraph", passage_words=None)
        )
        == expected
    )


def test_removes_duplicate_passages_within_lines_and_preserves_other_text(spark):
    rng = random.Random(3)
    passages = [random_text(rng, n_words) for n_words in (35, 51, 200)]
    clean_texts = [
        *(random_text(rng, 80) for _ in range(20)),
        "echo " * 300,
        random_text(rng, 30_000),
        *EDGE_CASE_TEXTS,
        *passages,
    ]
    passages_with_context = [
        (
            random_text(rng, rng.randint(1, 40)) + "x",
            rng.choice(passages),
            "y" + random_text(rng, 9),
        )
        for _ in range(60)
    ]
    rows = list(enumerate([*clean_texts, *map(" ".join, passages_with_context)]))

    actual = collect_deduplicated_rows(spark, rows)
    assert actual == collect_deduplicated_rows(
        spark, rows, block_bytes=20_000, fan_out=4
    )
    # In EDGE_CASE_TEXTS, the line "ONE" is a duplicate of "one" after normalisation.
    assert [text for _, text in actual[: len(clean_texts)]] == [
        "" if text in (None, "ONE") else text for text in clean_texts
    ]
    first_doc_by_ngram = {}
    for (doc_id, text), (_, kept_text) in zip(rows, actual):
        words = brute_force.split_words(text)
        is_kept = [True] * len(words)
        for start in range(len(words) - 19):
            if (
                first_doc_by_ngram.setdefault(tuple(words[start : start + 20]), doc_id)
                < doc_id
            ):
                is_kept[start : start + 20] = [False] * 20
        if doc_id >= len(clean_texts):
            assert not all(is_kept)
            span_start = is_kept.index(False)
            span_end = len(words) - is_kept[::-1].index(False)
            assert kept_text == " ".join(
                text.split()[:span_start] + [""] + text.split()[span_end:]
            )


@pytest.mark.parametrize("options", [{}, {"block_bytes": 2000, "fan_out": 4}])
def test_removes_duplicate_passages_at_exact_boundaries(spark, options):
    rng = random.Random(5)
    passages = {
        n_words: random_text(rng, n_words) for n_words in (*range(19, 36), 51, 200)
    }
    rows = list(passages.items())
    expected = list(passages.items())
    for doc_id, (n_words, passage) in enumerate([*passages.items()] * 2, start=1000):
        rows.append((doc_id, f"x{doc_id} {passage} y{doc_id}"))
        expected.append(
            (doc_id, f"x{doc_id} {passage if n_words < 20 else ''} y{doc_id}")
        )
    assert collect_deduplicated_rows(spark, rows, **options) == expected


@pytest.mark.parametrize("min_bytes", [0, 50])
def test_line_dedup_matches_in_memory_reference(spark, min_bytes):
    rng = random.Random(4)
    lines = [random_text(rng, rng.randint(1, 15)) for _ in range(40)]
    rows = assign_random_ids(
        rng, ["\n".join(rng.choices(lines, k=rng.randint(1, 6))) for _ in range(80)]
    )
    seen, expected = set(), []
    for doc_id, text in sorted(rows):
        kept_text = ""
        for line in re.findall(r"[^\n]+\n?", text):
            if (
                len(line.strip().encode()) < min_bytes
                or line.strip().casefold() not in seen
            ):
                kept_text += line
            seen.add(line.strip().casefold())
        expected.append((doc_id, kept_text))
    assert (
        collect_deduplicated_rows(
            spark,
            rows,
            UnitConfig(min_bytes=min_bytes, passage_words=None),
            block_bytes=4000,
        )
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_removes_nothing_from_input_without_text(spark, rows):
    assert collect_deduplicated_rows(spark, rows) == [
        (doc_id, "") for doc_id, _ in rows
    ]


def test_query_removes_long_passages_seen_in_earlier_documents(spark, small_dir):
    def extract_ngrams(text):
        words = brute_force.split_words(text)
        return {tuple(words[start : start + 35]) for start in range(len(words) - 34)}

    results_by_id = {
        row.doc_id: row for row in queries.substring_dedup(spark, small_dir).collect()
    }
    seen_ngrams, n_docs_with_duplicates = set(), 0
    for doc_id, text in sorted(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    ):
        n_docs_with_duplicates += bool(extract_ngrams(text) & seen_ngrams)
        bounds = [
            0,
            *(
                offset
                for span in results_by_id[doc_id].removed_spans
                for offset in span
            ),
            None,
        ]
        for start, end in zip(bounds[::2], bounds[1::2]):
            assert not extract_ngrams(text.encode()[start:end].decode()) & seen_ngrams
        seen_ngrams |= extract_ngrams(text)
    assert n_docs_with_duplicates > 10
