"""Shared helpers that prepare a documents table for the text operators."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A table of this many narrow rows takes a few tens of megabytes as a broadcast hash table.
MAX_BROADCAST_ROWS = 500_000

# Limit the Arrow batch size: Spark holds several copies of each batch it sends to Python, mostly off-heap.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20


class CorpusSize(NamedTuple):
    n_documents: int
    n_bytes: int


def drop_null_ids(documents: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`, keeping all columns."""
    return documents.filter(F.col("doc_id").isNotNull())


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` from rows with a non-null id, replacing null texts with empty strings.

    Text rows can be large, so this also sets the session's Arrow batch byte limit unless one is already configured.
    """
    conf = documents.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return drop_null_ids(documents).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def compute_corpus_size(texts: DataFrame) -> CorpusSize:
    """Compute the document count and total text size in bytes in a single scan."""
    return CorpusSize(
        *texts.agg(F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))).first()
    )


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a join hint to a narrow, materialized DataFrame that will be joined with document texts.

    Small inputs are broadcast to avoid shuffling the texts. Larger ones use a sort-merge join, which shuffles both
    sides. Pass `n_rows` to override the row count when rows contain arrays and the count would understate the size.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return F.broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df.hint("merge")
