"""Readers for corpus tables, stored as ``<name>.parquet`` files or folders under a single folder."""

from pyspark.sql import DataFrame, SparkSession

from turfworks.sources import files

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

_MIN_SPLIT_BYTES = 4 * 1024**2


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, which is expected to have at least the columns in :data:`SCHEMAS`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small for one input split per core."""
    documents = read_corpus_table(spark, folder, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        files.get_total_bytes(spark, f"{folder}/documents.parquet")
        >= parallelism * _MIN_SPLIT_BYTES
    ):
        return documents
    return documents.repartition(parallelism, "doc_id")
