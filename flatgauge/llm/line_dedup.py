"""Cross-document line deduplication, processed in batches against sorted runs of line hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatgauge.llm.arrays import expand_ranges, split_text_batches
from flatgauge.llm.corpus import broadcast_if_small, drop_null_ids, select_texts
from flatgauge.llm.line_runs import LineRuns
from flatgauge.llm.words import SLICE_BYTES
from flatgauge.operators.reshape import prevent_inlining
from flatgauge.sources.scratch import materialize, new_folder

WHITESPACE = " \t\n\v\f\r"
LINE_HASH_SCHEMA = "doc_id long, text_hash long, line_no int, line_hash binary"


def drop_duplicate_lines(
    documents: DataFrame,
    min_length: int = 10,
    n_batches: int = 4,
    runs: LineRuns | None = None,
) -> DataFrame:
    """Drop each line whose deduplication key also appears in a document with a smaller id.

    Texts are split on line feeds. The key is the line with ASCII whitespace trimmed and A-Z lowercased; lines with keys
    shorter than `min_length` code points are never dropped. The earliest document keeps all its occurrences of a line,
    and rows that share an id count as one document. Keys are compared by a 128-bit hash.

    Returns `document` (the input row as a struct), `n_lines`, `n_dropped` and `kept_text` for each row. A null or
    empty text counts as one empty line.

    Documents are processed in `n_batches` id ranges; the batch count does not affect the result. Pass `runs` to
    deduplicate incrementally: its lines count as earlier than `documents`, and new lines are added to it.
    """
    spark = documents.sparkSession
    runs = runs or LineRuns.open(spark, new_folder(spark, "line-runs"))
    texts = select_texts(documents).withColumn("text_hash", F.xxhash64("text"))
    lines = materialize(
        texts.mapInArrow(
            lambda batches: _hash_lines(batches, min_length), LINE_HASH_SCHEMA
        )
    )

    first_occurrences = None
    for batch_filter in _build_batch_filters(lines, n_batches):
        new_hashes = runs.add(
            lines.filter(batch_filter)
            .groupBy("line_hash")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        first_occurrences = (
            new_hashes
            if first_occurrences is None
            else first_occurrences.union(new_hashes)
        )

    # Including `doc_id` in the join key avoids skew from very frequent lines.
    duplicates = materialize(
        lines.join(first_occurrences, ["doc_id", "line_hash"], "left_anti").drop(
            "line_hash"
        )
    )
    lines_to_drop = duplicates.groupBy("doc_id", "text_hash").agg(
        F.collect_set("line_no").alias("dropped")
    )
    return _remove_lines(
        documents, broadcast_if_small(lines_to_drop, duplicates.count())
    )


def _hash_lines(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, SLICE_BYTES):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        keys = pc.ascii_trim(lines.flatten(), WHITESPACE)
        meets_min_length = pc.utf8_length(keys).to_numpy() >= min_length
        line_counts = lines.value_lengths().to_numpy()
        line_numbers = expand_ranges(np.zeros_like(line_counts), line_counts)[
            meets_min_length
        ]
        hashes = map(
            xxhash.xxh3_128_digest,
            keys.filter(meets_min_length)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False),
        )
        line_batch = batch.select(["doc_id", "text_hash"]).take(
            pc.list_parent_indices(lines).filter(meets_min_length)
        )
        line_batch = line_batch.append_column(
            "line_no", pa.array(line_numbers, pa.int32())
        )
        yield line_batch.append_column("line_hash", pa.array(hashes, pa.binary()))


def _build_batch_filters(lines: DataFrame, n_batches: int) -> list[Column]:
    """Build filters for ascending `doc_id` ranges with roughly equal line counts."""
    doc_id = F.col("doc_id")
    quantiles = [i / n_batches for i in range(1, n_batches)]
    bounds = sorted(
        set(
            quantiles
            and lines.agg(F.percentile_approx(doc_id, quantiles, 1000)).first()[0]
            or []
        )
    )
    if not bounds:
        return [F.lit(True)]
    return [
        doc_id <= bounds[0],
        *((doc_id > low) & (doc_id <= high) for low, high in pairwise(bounds)),
        doc_id > bounds[-1],
    ]


def _remove_lines(documents: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    keyed_docs = drop_null_ids(documents).select(
        F.struct("*").alias("document"), "doc_id", F.xxhash64(text).alias("text_hash")
    )
    # Prevent a downstream filter on `kept_text` from inlining the split, which would re-split the text once per line.
    joined = keyed_docs.join(lines_to_drop, ["doc_id", "text_hash"], "left").select(
        "document",
        prevent_inlining(F.split(F.coalesce("document.text", F.lit("")), "\n")).alias(
            "lines"
        ),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
    )
    kept_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return joined.select(
        "document",
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.array_join(
            F.transform(kept_line_numbers, lambda line_no: F.get("lines", line_no)),
            "\n",
        ).alias("kept_text"),
    )
