"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last preserve
their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatgauge.llm import queries
from flatgauge.llm.line_dedup import drop_duplicate_lines
from flatgauge.llm.minhash import SimilarityConfig, drop_near_duplicates
from flatgauge.llm.mixing import mix_documents
from flatgauge.llm.packing import pack_documents
from flatgauge.llm.quality import filter_by_quality
from flatgauge.llm.tokens import resolve_tokenizer_path
from flatgauge.llm.words import WORD_PATTERN
from flatgauge.sources.scratch import new_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `sf_dir` and drop documents that score below 0.7.

    Training needs both positive and negative labels. If either class is missing, no document is rejected.
    """
    model = queries.train_quality_classifier(spark, docs, sf_dir)
    return filter_by_quality(
        docs, model, queries.MIN_QUALITY_SCORE if model.weights.any() else 0
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in an earlier document, and drop documents left with no words as a result.

    `n_chars`, if present, is recomputed for modified documents. All other documents, including those with null or
    empty text, pass through unchanged.
    """
    is_unchanged = F.col("n_dropped") == 0
    deduped_doc = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        deduped_doc = deduped_doc.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    retained = drop_duplicate_lines(docs).filter(
        is_unchanged | F.col("kept_text").rlike(WORD_PATTERN)
    )
    return retained.select(
        F.inline(
            F.array(F.when(is_unchanged, F.col("document")).otherwise(deduped_doc))
        )
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Upsampling produces duplicate rows."""
    return mix_documents(docs, queries.STANDARD_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a sequence of at most 1,024 tokens."""
    return pack_documents(
        docs, resolve_tokenizer_path(), queries.SEQUENCE_END_ID, queries.SEQUENCE_LENGTH
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_near_copies),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output in the shared scratch directory."""
    scratch_dir = new_folder(spark, "corpus")
    docs = queries.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
