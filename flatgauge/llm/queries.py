"""Predefined corpus queries. Each takes a session and a directory with `documents`, `labels` and `embeddings` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatgauge.llm.grid_join import find_near_duplicate_vectors
from flatgauge.llm.line_dedup import drop_duplicate_lines
from flatgauge.llm.minhash import SimilarityConfig, find_near_duplicate_groups
from flatgauge.llm.mixing import MixConfig, plan_mix, round_robin_weights
from flatgauge.llm.neighbours import find_nearest_neighbours
from flatgauge.llm.packing import pack_documents
from flatgauge.llm.quality import QualityModel, fit_quality_model, score_documents
from flatgauge.llm.suffix_dedup import remove_duplicate_substrings
from flatgauge.llm.token_store import ids_checksum, read_token_store, write_token_store
from flatgauge.llm.tokens import resolve_tokenizer_path
from flatgauge.llm.unit_dedup import remove_duplicate_units
from flatgauge.sources.scratch import new_folder
from flatgauge.sources.tables import read_table

MIN_QUALITY_SCORE = 0.7
STANDARD_MIX = MixConfig(round_robin_weights([3, 1, 2]), volume=1.5, max_copies=2)
SEQUENCE_LENGTH = 1024
# End-of-document (EOS) token ids for the token store and for packed sequences.
STORE_END_ID = 0
SEQUENCE_END_ID = 2


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return read_table(spark, f"{data_dir}/{table_name}.parquet", what=table_name)


def is_held_out() -> Column:
    """Return a predicate for the 25% of document ids held out to evaluate the quality classifier."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def train_quality_classifier(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality classifier on the labels in `data_dir`, excluding the holdout set."""
    return fit_quality_model(
        documents, load(spark, data_dir, "labels").filter(~is_held_out())
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents and return removal counts and a hash of each remaining text."""
    return remove_duplicate_substrings(
        load(spark, data_dir, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a mix of 150% of the corpus, with round-robin source weights 3, 1, 2."""
    plan = plan_mix(load(spark, data_dir, "documents"), STANDARD_MIX)
    exploded_plan = plan.withColumn("row", F.explode(F.sequence(F.lit(1), "n_rows")))
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return exploded_plan.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "copies"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and passages, and return each document's remaining text and removed spans."""
    return remove_duplicate_units(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("text")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        "removed_spans",
        "text",
    )


def token_ids_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back, and return each document's offset, token count and checksum."""
    store_dir = new_folder(spark, "token-store")
    write_token_store(
        load(spark, data_dir, "documents"),
        store_dir,
        resolve_tokenizer_path(),
        STORE_END_ID,
    )
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", ids_checksum("ids").alias("ids_crc32")
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece's position and checksum."""
    documents = load(spark, data_dir, "documents")
    return pack_documents(
        documents,
        resolve_tokenizer_path(),
        SEQUENCE_END_ID,
        SEQUENCE_LENGTH,
        keep_ids=False,
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors that share a label and are connected by a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(
        load(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = load(spark, data_dir, "documents")
    scored = score_documents(
        documents, train_quality_classifier(spark, documents, data_dir)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def nearest_neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, among all vectors, of each vector whose id is divisible by 50."""
    embeddings = load(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return total and dropped line counts and a hash of each remaining text."""
    deduplicated = drop_duplicate_lines(
        load(spark, data_dir, "documents"), min_length=10
    )
    return deduplicated.select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are connected by a Jaccard similarity of at least 0.85 on three-word shingles."""
    return find_near_duplicate_groups(
        load(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )
