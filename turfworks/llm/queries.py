"""Named queries for the corpus operators. Each takes a SparkSession and a directory of corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
)

from turfworks.llm.bpe import BytePairEncoding
from turfworks.llm.decontamination import BenchmarkWindows, find_contamination
from turfworks.llm.exact_dedup import find_exact_duplicates
from turfworks.llm.jaccard import JaccardJoin
from turfworks.llm.language import LanguageModel
from turfworks.llm.licenses import scan_licenses
from turfworks.llm.ppm import PpmModel
from turfworks.llm.quality import QualityModel
from turfworks.llm.rows import ROW_KEY, is_held_out
from turfworks.llm.surrogates import replace_entities
from turfworks.llm.tables import read_corpus_table, read_documents
from turfworks.llm.unigrams import UnigramModel

VOCABULARY = "word_bpe_49k.json"
MIN_QUALITY_SCORE = 0.3
WATCHED_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Spark config key for the secret used to generate surrogates. The default is public and only suitable for demos.
SURROGATE_SECRET_CONF = "spark.turfworks.surrogateSecret"
_DEMO_SECRET = "trial"


def bpe_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    return encode_with_digests(read_documents(spark, corpus_dir)).drop("packed_ids")


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the licences declared in each document and the positions of watched phrases."""
    return scan_licenses(read_documents(spark, corpus_dir), WATCHED_PHRASES).select(
        "doc_id",
        "n_words",
        size("watched").cast("long").alias("n_base"),
        array_min("watched.start").alias("first_word"),
        array_max("watched.start").alias("last_word"),
        _format_labels(col("watched.label")).alias("base_labels"),
        _format_labels(concat("watched.label", "findings.label")).alias("labels"),
        coalesce(
            array_max(concat("watched.confidence", "findings.confidence")), lit(0.0)
        ).alias("score"),
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and word unigram models trained on a 90% split."""
    docs = read_documents(spark, corpus_dir)
    held_out = is_held_out(10, 0)
    unigram_model = UnigramModel.train(docs.filter(~held_out))
    join_key = struct(*ROW_KEY).alias("row")
    unigram_scores = unigram_model.score(docs).dropDuplicates(ROW_KEY)
    unigram_scores = unigram_scores.select(
        join_key, "n_tokens", "n_known", col("log10_probability").alias("base_score")
    )
    ppm_scores = PpmModel.train(docs.filter(~held_out)).score(docs)
    return (
        ppm_scores.withColumn("row", join_key)
        .join(unigram_scores, "row")
        .select(
            "doc_id",
            held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            lit(unigram_model.total).cast("long").alias("train_tokens"),
            "base_score",
            col("log10_probability").alias("score"),
            "bits_per_symbol",
        )
    )


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return find_exact_duplicates(read_documents(spark, corpus_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_copy_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.85 on four-word shingles."""
    components = JaccardJoin(width=4, similarity=0.85).components(
        read_documents(spark, corpus_dir)
    )
    return components.select("doc_id", "n_shingles", "component_id")


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on a 75% split."""
    docs = read_documents(spark, corpus_dir)
    held_out = is_held_out(4, 2)
    predictions = LanguageModel.train(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def pii_surrogates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogate values."""
    secret = spark.conf.get(SURROGATE_SECRET_CONF, _DEMO_SECRET).encode()
    return replace_entities(read_documents(spark, corpus_dir), secret).withColumn(
        "kinds", _format_labels(col("kinds"))
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words covered by 13-word benchmark windows and summarise the matched items."""
    windows = BenchmarkWindows.of(read_corpus_table(spark, corpus_dir, "benchmark"))
    return find_contamination(read_documents(spark, corpus_dir), windows).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    docs = read_documents(spark, corpus_dir)
    return (
        train_quality_model(docs, corpus_dir)
        .score(docs)
        .select(
            "doc_id",
            is_held_out(5, 0).alias("held_out"),
            "score",
            (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
        )
    )


def train_quality_model(docs: DataFrame, corpus_dir: str) -> QualityModel:
    """Train a quality classifier on ``docs`` and the labels in ``corpus_dir``, excluding held-out labels."""
    labels = read_corpus_table(docs.sparkSession, corpus_dir, "labels")
    return QualityModel.train(docs, labels.filter(~is_held_out(5, 0)))


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return each text's packed token IDs and token count, with digests of the IDs and decoded text."""
    return (
        BytePairEncoding.load(docs.sparkSession, VOCABULARY)
        .round_trip(docs)
        .select(
            "doc_id",
            (octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
            sha2("packed_ids", 256).alias("ids_sha256"),
            sha2("decoded", 256).alias("decoded_sha256"),
            "packed_ids",
        )
    )


def _format_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
