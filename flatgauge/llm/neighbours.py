"""Cosine nearest-neighbour search: generate candidates with cross-polytope LSH, then rank by exact cosine similarity.

Vectors and queries are shuffled by bucket, and large buckets are split into tiles. Each tile returns only its top-k
candidates per query, so the full set of candidate pairs is never materialized as rows.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatgauge.llm.arrays import (
    to_contiguous_array,
    to_list_array,
    find_run_starts,
    repeat_run_values,
)
from flatgauge.llm.cross_polytope import HashTables
from flatgauge.llm.skew import group_into_tiles
from flatgauge.llm.vectors import (
    as_matrix,
    content_hash,
    is_valid_vector,
    deduplicate_by_id,
    compute_pair_cosines,
    normalise_rows,
)
from flatgauge.operators.ranking import top_per_group
from flatgauge.sources.scratch import materialize

log = logging.getLogger(__name__)

TILE_ROWS = 2048
# Number of cosine similarities or probe costs that a task computes at a time.
CHUNK_VALUES = 2**20
# Well above the floating-point error of a cosine similarity.
TOLERANCE = 1e-9

MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for building and probing the LSH tables.

    Each of the `n_tables` tables is sized for about `bucket_rows` vectors per bucket. A sample of at most
    `sample_queries` queries is searched by brute force to get the ground truth. All queries then use the number of
    probes needed to reach the target `recall` on that sample.
    """

    n_tables: int = 8
    bucket_rows: int = 512
    recall: float = 0.97
    sample_queries: int = 256
    seed: int = 0


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    config: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return the approximate `k` nearest neighbours per query: `query_id`, `rank` (1-based), `vec_id`, cosine `score`.

    Both inputs need `vec_id` and `embedding` columns. A query's candidates are all vectors of the same dimension,
    excluding its own id. Ties are broken by the smaller id. A query whose buckets hold fewer than `k` candidates falls
    back to exact search, so it gets fewer than `k` results only if no more candidates exist. Null vectors, zero vectors
    and vectors with a null or non-finite component are ignored. Rows are deduplicated by id, keeping the greatest vector.
    """
    vectors = _limit_duplicate_vectors(embeddings, k)
    queries = materialize(_get_valid_vectors(queries))
    n_vectors, max_dim = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    queries = queries.filter(F.size("embedding") <= (max_dim or 0))
    width = 1 << ((max_dim or 1) - 1).bit_length()
    bits = max(width.bit_length(), (n_vectors // config.bucket_rows).bit_length())
    tables = HashTables(width, bits, config.n_tables, config.seed)
    n_probes = _tune_probe_count(vectors, queries, tables, k, config)

    hashed = materialize(
        _union_with_probe_flag(
            _with_buckets(vectors, tables, 1), _with_buckets(queries, tables, n_probes)
        )
    )
    entries = hashed.withColumn("bucket", F.explode("buckets")).drop("buckets")
    neighbours = materialize(
        _search_buckets(
            entries.withColumn("bucket", F.struct("bucket", F.size("embedding"))), k
        )
    )

    complete_query_ids = neighbours.filter(F.col("rank") == k).select("query_id")
    fallback_queries = materialize(
        queries.join(complete_query_ids.toDF("vec_id"), "vec_id", "left_anti")
    )
    if not fallback_queries.count():
        return neighbours
    return neighbours.join(complete_query_ids, "query_id", "left_semi").union(
        _search_brute_force(vectors, fallback_queries, k)
    )


def find_exact_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 5
) -> DataFrame:
    """Like `find_nearest_neighbours`, but exact: compare every block of queries with every block of vectors."""
    return _search_brute_force(
        _limit_duplicate_vectors(embeddings, k),
        materialize(_get_valid_vectors(queries)),
        k,
    )


def measure_recall(approximate: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of exact neighbours present in `approximate`, or None if `exact` is empty."""
    hits = exact.join(
        approximate.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(F.avg(F.zeroifnull("hit"))).first()[0]


def _get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return deduplicate_by_id(embeddings, "embedding").filter(is_valid_vector())


def _limit_duplicate_vectors(embeddings: DataFrame, k: int) -> DataFrame:
    """Keep the `k + 1` smallest ids per distinct valid vector.

    Identical vectors tie, so only the first `k` can be returned. The extra one is needed when the query is among them.
    """
    if k < 1:
        raise ValueError("k must be positive")
    hashed = _get_valid_vectors(embeddings).withColumn(
        "content", content_hash("embedding")
    )
    return materialize(
        top_per_group(hashed, ["content"], ["vec_id"], k + 1).select(
            "vec_id", "embedding"
        )
    )


def _with_buckets(vectors: DataFrame, tables: HashTables, n_probes: int) -> DataFrame:
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        chunk_size = max(1, CHUNK_VALUES // (2 * tables.width * max(8, n_probes)))
        chunks = [
            as_matrix(embeddings[start : start + chunk_size], tables.width)
            for start in range(0, len(embeddings), chunk_size)
        ]
        probes = np.concatenate([tables.probes(matrix, n_probes) for matrix in chunks])
        return to_list_array(
            probes.ravel(), np.arange(len(probes) + 1) * probes[0].size
        )

    return vectors.withColumn(
        "buckets", F.arrow_udf(compute_buckets, "array<long>")("embedding")
    )


def _union_with_probe_flag(vectors: DataFrame, queries: DataFrame) -> DataFrame:
    return vectors.withColumn("is_probe", F.lit(False)).union(
        queries.withColumn("is_probe", F.lit(True))
    )


def _search_brute_force(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    return _search_buckets(
        _union_with_probe_flag(vectors, queries).withColumn(
            "bucket", F.size("embedding")
        ),
        k,
    )


def _search_buckets(entries: DataFrame, k: int) -> DataFrame:
    def search_tile(tile: pa.Table) -> pa.Table:
        is_probe = tile["is_probe"]
        return _find_top_k_matches(
            tile.filter(is_probe), tile.filter(pc.invert(is_probe)), k
        ).drop_columns("row")

    matches = group_into_tiles(entries, "bucket", "vec_id", TILE_ROWS).applyInArrow(
        search_tile, MATCH_SCHEMA
    )
    return _rank_top_k(matches.distinct(), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        matches, ["query_id"], [F.desc("score"), "vec_id"], k
    ).withColumnRenamed("place", "rank")


def _find_top_k_matches(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """Return the `k` nearest vectors for each query. The `row` column is the match's index in `vectors`."""
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    query_dims, vec_dims = (
        pc.list_value_length(table["embedding"]).to_numpy()
        for table in (queries, vectors)
    )
    vec_matrix = as_matrix(vectors["embedding"], query_dims.max(initial=1))
    query_matrix = as_matrix(queries["embedding"], vec_matrix.shape[1])
    unit_vectors = normalise_rows(vec_matrix)

    results = [
        pa.table(
            {
                "query_id": query_ids[:0],
                "vec_id": vec_ids[:0],
                "score": np.zeros(0),
                "row": vec_ids[:0],
            }
        )
    ]
    chunk_size = max(1, CHUNK_VALUES // max(1, len(vec_matrix)))
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(query_matrix) if len(vec_matrix) else 0, chunk_size)
    ):
        is_candidate = (query_ids[chunk, None] != vec_ids) & (
            query_dims[chunk, None] == vec_dims
        )
        cosines = np.where(
            is_candidate, normalise_rows(query_matrix[chunk]) @ unit_vectors.T, -np.inf
        )
        kth = max(0, len(vec_matrix) - k)
        query_idx, vec_idx = np.nonzero(
            is_candidate
            & (cosines >= np.partition(cosines, kth, axis=1)[:, [kth]] - TOLERANCE)
        )
        scores = compute_pair_cosines(
            query_matrix[chunk], vec_matrix, query_idx, vec_idx
        )
        order = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
        run_starts = find_run_starts(query_idx)
        top_k = order[
            np.arange(len(query_idx))
            - repeat_run_values(run_starts, run_starts, len(query_idx))
            < k
        ]
        columns = [
            query_ids[chunk][query_idx[top_k]],
            vec_ids[vec_idx[top_k]],
            scores[top_k],
            vec_idx[top_k],
        ]
        results.append(pa.table(columns, schema=results[0].schema))
    return pa.concat_tables(results)


def _tune_probe_count(
    vectors: DataFrame,
    queries: DataFrame,
    tables: HashTables,
    k: int,
    config: SearchConfig,
) -> int:
    """Return the minimum number of probes per table that reaches the target recall on a sample of queries."""
    sample = (
        queries.orderBy(F.xxhash64(F.lit(config.seed), "vec_id"), "vec_id")
        .limit(config.sample_queries)
        .toArrow()
    )
    if not len(sample):
        return 1
    schema = f"{MATCH_SCHEMA}, embedding array<double>"
    ground_truth = _rank_top_k(
        vectors.mapInArrow(
            lambda batches: _scan_top_k_matches(batches, sample, k), schema
        ),
        k,
    ).toArrow()
    if not len(ground_truth):
        return 1
    neighbour_buckets = tables.probes(
        as_matrix(ground_truth["embedding"], tables.width), 1
    )
    query_indices = pc.index_in(
        ground_truth["query_id"], to_contiguous_array(sample["vec_id"])
    ).to_numpy()
    query_matrix = as_matrix(sample["embedding"], tables.width)

    target_hits = max(1, math.ceil(min(config.recall, 1) * len(ground_truth)))
    probes_needed = np.full(len(ground_truth), np.inf)
    probe_depth = 8
    while np.isfinite(probes_needed).sum() < target_hits:
        probe_depth *= 4
        for query_idx in np.unique(query_indices[np.isinf(probes_needed)]):
            hits = (
                tables.probes(query_matrix[[query_idx]], probe_depth)
                == neighbour_buckets[query_indices == query_idx]
            ).any(axis=1)
            probes_needed[query_indices == query_idx] = np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf
            )
    n_probes = int(np.sort(probes_needed)[target_hits - 1])
    log.info(
        "%d probes per table find %.3f of the sampled queries' neighbours",
        n_probes,
        np.mean(probes_needed <= n_probes),
    )
    return n_probes


def _scan_top_k_matches(
    batches: Iterable[pa.RecordBatch], queries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = _find_top_k_matches(queries, pa.table(batch), k)
        embeddings = (
            batch["embedding"]
            .take(to_contiguous_array(matches["row"]))
            .cast(pa.list_(pa.float64()))
        )
        yield from matches.drop_columns("row").append_column(
            "embedding", embeddings
        ).to_batches()
