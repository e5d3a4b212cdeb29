"""Row keys and helpers for applying operator results to input rows.

Document IDs may be null or duplicated, so rows use a composite key of ID and text hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    crc32,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    xxhash64,
)

from turfworks.operators.joins import broadcast_if_small

ROW_KEY = ["doc_id", "text_key"]


def text_or_empty(docs: DataFrame) -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(docs["text"], lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the :data:`ROW_KEY` columns and ``text``, treating null text as empty."""
    text = text_or_empty(docs)
    return docs.select("doc_id", xxhash64(text).alias("text_key"), text.alias("text"))


def row_key_condition(docs: DataFrame, keyed_rows: DataFrame) -> Column:
    """Build a null-safe join condition between input rows and a DataFrame with :data:`ROW_KEY` columns."""
    return docs["doc_id"].eqNullSafe(keyed_rows["doc_id"]) & (
        xxhash64(text_or_empty(docs)) == keyed_rows["text_key"]
    )


def drop_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows whose keys appear in ``rejected``."""
    keys = broadcast_if_small(rejected.select(*ROW_KEY))
    return docs.join(keys, row_key_condition(docs, keys), "left_anti")


def keep_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows marked ``kept`` in ``keep_flags``, which must have one row per input row.

    Rows with the same ID and text are deduplicated, keeping the one that sorts first when cast to a string.
    """
    key_stats = keep_flags.groupBy(*ROW_KEY).agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = broadcast_if_small(
        key_stats.filter(~col("kept") | (col("rows") > 1))
    )
    unaffected_docs = docs.join(
        affected_keys, row_key_condition(docs, affected_keys), "left_anti"
    )
    duplicate_keys = affected_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unaffected_docs
    row = struct("*")
    deduplicated = (
        docs.join(duplicate_keys, row_key_condition(docs, duplicate_keys), "left_semi")
        .select("doc_id", text_or_empty(docs).alias("text"), row.alias("row"))
        .groupBy("doc_id", "text")
        .agg(min_by("row", col("row").cast("string")).alias("row"))
    )
    return unaffected_docs.union(deduplicated.select("row.*"))


def sum_parts_per_row(
    partials: DataFrame, row_weight: Column, **terms: Column
) -> DataFrame:
    """Sum ``terms`` over each input row's partial results. ``row_weight`` must sum to 1 per input row.

    Duplicate rows share a key and are aggregated together, so their totals are split evenly among them.
    """
    sums = partials.groupBy(*ROW_KEY).agg(
        F.sum(row_weight).alias("copies"),
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    per_row_sums = (
        (col(name) / col("copies")).cast(sums.schema[name].dataType).alias(name)
        for name in terms
    )
    return sums.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        *ROW_KEY, *per_row_sums
    )


def is_held_out(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ID string modulo ``num_folds`` is ``fold``. Null IDs are always held out."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return coalesce(assigned_fold == fold, lit(True))
