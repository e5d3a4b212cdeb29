"""Corpus preprocessing pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
Every stage except the last only filters rows, without modifying them. Texts that are null or have
no words score 0 and are dropped by the first stage; duplicate rows are removed by the second.
"""

from pyspark.sql import DataFrame, SparkSession

from turfworks.llm.decontamination import BenchmarkWindows, drop_contaminated
from turfworks.llm.exact_dedup import drop_exact_duplicates
from turfworks.llm.jaccard import JaccardJoin
from turfworks.llm.queries import (
    MIN_QUALITY_SCORE,
    encode_with_digests,
    train_quality_model,
)
from turfworks.llm.tables import read_corpus_table, read_documents
from turfworks.plans.scratch import materialise


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, including those with null text or no words."""
    return train_quality_model(docs, sf_dir).drop_poor(docs, MIN_QUALITY_SCORE)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Documents with no words are kept.
    """
    return JaccardJoin(width=5, similarity=0.8).drop_near_copies(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Those with no words are kept."""
    return drop_contaminated(
        docs, BenchmarkWindows.of(read_corpus_table(spark, sf_dir, "benchmark"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed token ids, with digests of the ids and the decoded text.

    Null text is treated as empty.
    """
    return encode_with_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
