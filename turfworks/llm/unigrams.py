"""A word unigram model with additive smoothing, used as a baseline for other language models.

Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null or empty
text therefore has one token.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    log10,
    octet_length,
    struct,
    when,
    xxhash64,
)

from turfworks.llm.frequent import select_most_frequent
from turfworks.llm.rows import ROW_KEY, select_keyed_texts, sum_parts_per_row
from turfworks.llm.words import tokenize_whitespace
from turfworks.operators.joins import lookup_join
from turfworks.plans.scratch import materialise_and_measure
from turfworks.plans.shaping import with_column_once

_END_TOKEN = " "


@dataclass(frozen=True)
class UnigramModel:
    """The ``count`` of each ``token`` in a corpus, with the total token count and vocabulary size."""

    counts: DataFrame
    total: int
    distinct: int

    @classmethod
    def train(cls, docs: DataFrame) -> "UnigramModel":
        """Fit the model by counting tokens across all rows."""
        totals = struct(coalesce(F.sum("count"), lit(0)), F.count("*"))
        counts, (total, vocab_size) = materialise_and_measure(
            _explode_tokens(docs).groupBy("token").count(), totals
        )
        return cls(counts, total, vocab_size)

    def score(
        self, docs: DataFrame, smoothing: float = 0.1, head_bytes: int = 16 * 1024**2
    ) -> DataFrame:
        """Return each row's key, ``n_tokens``, ``n_known`` (seen in training) and ``log10_probability``.

        The most frequent tokens, up to ``head_bytes``, are broadcast and aggregated map-side.
        Only the remaining tokens are shuffled to join their counts, once per document containing them.
        """
        head_counts = select_most_frequent(
            self.counts, octet_length("token") + 32, head_bytes
        )
        smoothed_total = self.total + smoothing * (self.distinct + 1)
        count, token = col("count"), col("token")

        def log10_probability(occurrences: Column) -> Column:
            return log10((occurrences + smoothing) / smoothed_total)

        # Tokens matched by the broadcast join collapse into one placeholder, varied by document to avoid skew.
        placeholder_token = concat(lit(_END_TOKEN), xxhash64(*ROW_KEY).cast("string"))
        partial_scores = (
            _explode_tokens(docs)
            .withColumn("is_end", token == _END_TOKEN)
            .join(broadcast(head_counts), "token", "left")
            .groupBy(*ROW_KEY, when(count.isNull(), token).alias("token"))
            .agg(
                F.count("*").alias("times"),
                count_if("is_end").alias("ends"),
                F.sum(log10_probability(count)).alias("head_sum"),
            )
            .withColumn("token", coalesce(token, placeholder_token))
        )
        frequency = col("times")
        head_sum = col("head_sum")
        return sum_parts_per_row(
            lookup_join(partial_scores, self.counts, "token"),
            col("ends"),
            n_tokens=frequency,
            n_known=when(head_sum.isNotNull() | count.isNotNull(), frequency).otherwise(
                0
            ),
            log10_probability=coalesce(
                head_sum, frequency * log10_probability(coalesce(count, lit(0)))
            ),
        )


def _explode_tokens(docs: DataFrame) -> DataFrame:
    texts = with_column_once(select_keyed_texts(docs), "text_key", col("text_key"))
    return texts.select(
        *ROW_KEY,
        explode(array_append(tokenize_whitespace(col("text")), _END_TOKEN)).alias(
            "token"
        )
    )
