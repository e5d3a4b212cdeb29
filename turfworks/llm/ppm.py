"""Text scoring with a prediction by partial matching (PPM) model pretrained on the full corpus.

The model is a trie of byte contexts. Each byte is encoded in the longest context in which it was
observed. Every longer context first emits an *escape*, whose count is the number of distinct bytes
in that context (method C), and those bytes are *excluded* from the shorter contexts. Below the
empty context, the model falls back to a uniform distribution over unseen bytes.

The trie is stored as two DataFrames, so it can be any size. An n-gram (``gram``) is a context plus
the next byte, packed after a leading 1 bit so that dropping the last byte yields the parent key.
Code length depends only on the n-gram, so the most frequent n-grams are scored once and broadcast,
up to a fixed byte limit, and the rest are scored by joining with the trie. The limit does not
affect the scores.

The byte 0xFF, which never occurs in UTF-8, is both the start padding and the end-of-text marker.
Null or empty text is scored as the marker alone. A model trained on no texts assigns every byte a
probability of 1/256.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    lit,
    log10,
    log2,
    sequence,
    shiftright,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from turfworks.llm.batches import pieces, select_texts
from turfworks.llm.frequent import select_most_frequent
from turfworks.llm.rows import ROW_KEY, select_keyed_texts, sum_parts_per_row
from turfworks.operators.joins import lookup_join
from turfworks.plans.scratch import materialise

MAX_ORDER = 6

_PADDING = b"\xff" * 7


@dataclass(frozen=True)
class PpmModel:
    """A PPM context trie stored as edge and node DataFrames.

    ``edges`` holds the ``count`` of each ``gram`` at every depth. ``nodes`` holds, per ``context``,
    the ``total`` count, the number of distinct ``symbols`` that follow it, and ``excluded``, the
    total count of those symbols in the next shorter context.
    """

    edges: DataFrame
    nodes: DataFrame
    order: int
    fold: bool

    @classmethod
    def train(cls, docs: DataFrame, order: int = 4, fold: bool = True) -> "PpmModel":
        """Train a model by counting every byte in its contexts of up to ``order`` bytes.

        If ``fold`` is set, both training and scoring lowercase ASCII letters and normalise whitespace.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be between 0 and {MAX_ORDER}.")

        def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in pieces(batches):
                counts = pc.value_counts(_extract_ngrams(chunk["text"], order, fold)[0])
                yield pa.record_batch(counts.flatten(), names=["gram", "count"])

        total = F.sum("count").alias("count")
        ngram_counts = (
            select_texts(docs)
            .mapInArrow(count_ngrams, "gram BIGINT, count BIGINT")
            .groupBy("gram")
            .agg(total)
        )
        edges = materialise(
            _explode_context_depths(ngram_counts, order)
            .groupBy("depth", col("edge").alias("gram"))
            .agg(total)
        )

        suffix_counts = edges.select(
            col("gram").alias("suffix"), col("count").alias("suffix_count")
        )
        edges_with_suffix = lookup_join(
            edges.withColumn("suffix", _last_bytes(col("gram"), col("depth"))),
            suffix_counts,
            "suffix",
        )
        nodes = edges_with_suffix.groupBy(shiftright("gram", 8).alias("context")).agg(
            F.sum("count").alias("total"),
            F.count("*").alias("symbols"),
            F.sum("suffix_count").alias("excluded"),
        )
        return cls(edges, materialise(nodes), order, fold)

    def score(self, docs: DataFrame, head_bytes: int = 16 * 1024**2) -> DataFrame:
        """Return each row's key, ``n_symbols`` (bytes plus end marker), ``log10_probability`` and ``bits_per_symbol``."""
        partial_scores = materialise(
            self._score_common_grams(select_keyed_texts(docs), head_bytes)
        )
        rare_ngrams = partial_scores.where(col("gram").isNotNull()).drop(
            "log10_probability"
        )
        rare_scores = lookup_join(
            rare_ngrams, self.price(rare_ngrams.select("gram").distinct()), "gram"
        ).withColumn("log10_probability", col("log10_probability") * col("times"))
        scores = sum_parts_per_row(
            partial_scores.where(col("gram").isNull()).unionByName(rare_scores),
            col("gram").isNull().cast("long"),
            n_symbols=col("times"),
            log10_probability=col("log10_probability"),
        )
        bits = -col("log10_probability") * log2(lit(10))
        return scores.withColumn("bits_per_symbol", bits / col("n_symbols"))

    def price(self, ngrams: DataFrame) -> DataFrame:
        """Compute the ``log10_probability`` of the last byte of each distinct full-length ``gram``."""
        levels = _explode_context_depths(ngrams, self.order).withColumn(
            "context", shiftright("edge", 8)
        )
        levels = lookup_join(
            levels, self.edges.select(col("gram").alias("edge"), "count"), "edge"
        )
        levels = lookup_join(levels, self.nodes, "context")
        ngram_stats = levels.groupBy("gram").agg(
            *(
                coalesce(F.max(when(col("depth") == depth, col(name))), lit(0)).alias(
                    f"{name}{depth}"
                )
                for depth in range(self.order + 1)
                for name in ("count", "total", "symbols", "excluded")
            )
        )
        probability = try_divide(lit(1.0), 256 - col("symbols0"))
        for depth in range(self.order + 1):
            count, total, escape_count = (
                col(f"{name}{depth}") for name in ("count", "total", "symbols")
            )
            if depth < self.order:
                total = total - col(f"excluded{depth + 1}")
                escape_count = escape_count - col(f"symbols{depth + 1}")
            escape_probability = when(
                escape_count > 0, escape_count / (total + escape_count)
            ).otherwise(1.0)
            probability = when(count > 0, count / (total + escape_count)).otherwise(
                escape_probability * probability
            )
        return ngram_stats.select("gram", log10(probability).alias("log10_probability"))

    def _common_prices(self, head_bytes: int) -> pd.Series:
        frequent_ngrams = select_most_frequent(
            self.edges.where(col("depth") == self.order), lit(16), head_bytes
        )
        ngram_stats = frequent_ngrams.withColumn("context", shiftright("gram", 8)).join(
            self.nodes, "context"
        )
        log_prob = log10(col("count") / (col("total") + col("symbols")))
        table = ngram_stats.select("gram", log_prob.alias("price")).toArrow()
        return pd.Series(table["price"].to_numpy(), table["gram"].to_numpy())

    def _score_common_grams(self, texts: DataFrame, head_bytes: int) -> DataFrame:
        """Score frequent n-grams with a broadcast lookup.

        Each text yields one row with a null ``gram`` that aggregates its frequent n-grams, plus one
        unscored row for each other distinct n-gram.
        """
        log_probs_bc = texts.sparkSession.sparkContext.broadcast(
            self._common_prices(head_bytes)
        )
        order, fold = self.order, self.fold
        score_fields = StructType.fromDDL(
            "gram BIGINT, times BIGINT, log10_probability DOUBLE"
        )
        schema = StructType([*texts.select(*ROW_KEY).schema, *score_fields])
        names = schema.names

        def look_up_ngrams(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = log_probs_bc.value.index
            log_probs = np.append(log_probs_bc.value.to_numpy(), 0.0)
            for chunk in pieces(batches):
                ngrams, offsets = _extract_ngrams(chunk["text"], order, fold)
                positions = index.get_indexer(ngrams)
                keys = chunk.select(ROW_KEY)
                frequent_totals = [
                    np.add.reduceat(values, offsets)
                    for values in (positions >= 0, log_probs[positions])
                ]
                yield pa.record_batch(
                    [*keys.columns, pa.nulls(len(keys), pa.int64()), *frequent_totals],
                    names=names,
                )

                misses = np.flatnonzero(positions < 0)
                rare_ngrams = pd.DataFrame(
                    {
                        "row": np.searchsorted(offsets, misses, "right") - 1,
                        "gram": ngrams[misses],
                    }
                )
                row_indices, ngram_keys, counts = (
                    rare_ngrams.value_counts(sort=False)
                    .reset_index()
                    .to_numpy(np.int64)
                    .T
                )
                columns = [
                    *keys.take(row_indices).columns,
                    ngram_keys,
                    counts,
                    pa.nulls(len(row_indices), pa.float64()),
                ]
                yield pa.record_batch(columns, names=names)

        return select_texts(texts, ROW_KEY).mapInArrow(look_up_ngrams, schema)


def _extract_ngrams(
    texts: pa.Array, order: int, fold: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the full-length n-gram for every byte and end marker, and each text's start offset."""
    if fold:
        words = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        )
        texts = pc.binary_join(words, pa.scalar(" ", texts.type))
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    padded = _PADDING.join([b"", *texts.cast(pa.large_binary()).to_pylist(), b""])
    windows = np.ndarray(len(padded) - len(_PADDING), ">i8", padded, strides=(1,))
    run_lengths = np.column_stack(
        [sizes, np.full_like(sizes, len(_PADDING) - 1)]
    ).ravel()
    ngrams = windows[np.repeat(np.tile([True, False], len(sizes)), run_lengths)].astype(
        np.int64
    )
    marker_bit = 1 << 8 * (order + 1)
    ngrams &= marker_bit - 1
    ngrams |= marker_bit
    return ngrams, np.cumsum(sizes) - sizes


def _explode_context_depths(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one row per context ``depth``, with its trie ``edge`` at that depth."""
    levels = ngrams.withColumn("depth", explode(sequence(lit(0), lit(order))))
    return levels.withColumn("edge", _last_bytes(col("gram"), col("depth") + 1))


def _last_bytes(ngram: Column, num_bytes: Column) -> Column:
    marker_bit = call_function("shiftleft", lit(1).cast("long"), 8 * num_bytes)
    return ngram.bitwiseAND(marker_bit - 1).bitwiseOR(marker_bit)
