"""Tests that corpus queries match their reference SQL run in DuckDB."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flatgauge.llm import queries, statements
from tests.comparing import assert_same_table
from tests.llm.corpora import EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def corpus_dir(small_dir, tmp_path_factory):
    """Return a directory with the small dataset plus edge-case texts, edge-case vectors and noisy vector copies."""
    output_dir = tmp_path_factory.mktemp("corpus")
    rng = np.random.default_rng(0)
    documents, embeddings = (
        pq.read_table(f"{small_dir}/{name}.parquet")
        for name in ("documents", "embeddings")
    )
    noisy_copies = [
        (row["embedding"] + 0.018 * rng.normal(size=64), row["label"])
        for row in embeddings[:5].to_pylist() * 8
    ]
    vectors = [
        *noisy_copies,
        (None, 1),
        ([0.0] * 64, 1),
        ([float("nan")] * 64, 1),
        (noisy_copies[0][0], None),
    ]
    extra_rows = {
        "documents": [
            dict(doc_id=10**6 + i, text=text) for i, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "embeddings": [
            dict(vec_id=10**6 + i, embedding=row[0], label=row[1])
            for i, row in enumerate(vectors)
        ],
    }
    for (name, rows), table in zip(extra_rows.items(), (documents, embeddings)):
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            output_dir / f"{name}.parquet",
        )
    return output_dir


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(queries.line_dedup, statements.LINE_DEDUP_SQL, id="lines"),
        pytest.param(
            queries.minhash_near_dedup, statements.SHINGLE_GROUPS_SQL, id="shingles"
        ),
        pytest.param(
            queries.embedding_near_dedup, statements.COSINE_GROUPS_SQL, id="cosines"
        ),
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.register(name, pq.read_table(corpus_dir / f"{name}.parquet"))
    assert_same_table(
        query(spark, str(corpus_dir)).toArrow(), pa.table(connection.sql(statement))
    )
