"""Random-indexing word vectors and pooled document vectors.

Each word is hashed to a sparse ternary *index vector* with two entries for its normalised form
(lowercased, with surrounding punctuation stripped) and two for its shape (case and trailing
punctuation). A normalised word's *context vector* is the sum of the index vectors of all adjacent
words across the corpus. Normalised words are hashed into a fixed number of buckets, so the table size
is independent of corpus size. Each task computes integer partial sums, which can be merged in any order.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from turfworks.llm.batches import (
    Words,
    hash_strings,
    to_list_array,
    mix64,
    pieces,
    select_texts,
)

_NUM_DIVERSITY_FEATURES = 6


@dataclass(frozen=True)
class IndexVectors:
    """Sparse index vectors for a vocabulary: each word's bucket and the indices and signs of its entries."""

    buckets: np.ndarray
    places: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(
        cls, vocabulary: pa.Array, bucket_count: int, dimensions: int
    ) -> "IndexVectors":
        """Generate index vectors deterministically by hashing each word."""
        stems = pc.ascii_rtrim(vocabulary, string.punctuation)
        word_hashes = hash_strings(
            pc.utf8_lower(pc.ascii_ltrim(stems, string.punctuation))
        )
        stem_sizes = pc.binary_length(stems).to_numpy()
        shapes = np.minimum(
            pc.binary_length(vocabulary).to_numpy() - stem_sizes, 3
        ) * 2 + (stem_sizes == 0)
        for predicate in (pc.utf8_is_upper, pc.utf8_is_title, pc.utf8_is_alpha):
            shapes = 2 * shapes + predicate(stems).to_numpy(zero_copy_only=False)
        seeds = (word_hashes, shapes.astype(np.uint64))
        entry_hashes = np.array(
            [
                mix64(2 * seed + np.uint64(entry)) >> 1
                for seed in seeds
                for entry in (1, 2)
            ],
            np.int64,
        )
        buckets = (word_hashes % np.uint64(bucket_count)).astype(np.int64)
        return cls(
            buckets, (entry_hashes >> 1) % dimensions, (entry_hashes & 1) * 2.0 - 1
        )

    def dense(self, dimensions: int) -> np.ndarray:
        """Return the vectors as a dense matrix with one row per word."""
        vectors = np.zeros((len(self.buckets), dimensions), np.float32)
        for indices, signs in zip(self.places, self.signs):
            vectors[np.arange(len(vectors)), indices] += signs
        return vectors


@dataclass(frozen=True)
class WordSpace:
    """L2-normalised context vectors, one per bucket. Unseen buckets have a zero vector."""

    contexts: np.ndarray

    @classmethod
    def learn(
        cls, docs: DataFrame, bucket_count: int = 1 << 15, dimensions: int = 32
    ) -> "WordSpace":
        """Learn context vectors by summing over every word occurrence in ``docs``."""

        def sum_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((bucket_count, dimensions))
            for chunk in pieces(batches):
                _accumulate_context_vectors(sums, Words.of(chunk["text"]))
            nonzero_buckets = np.flatnonzero(sums.any(axis=1))
            vectors = to_list_array(
                sums[nonzero_buckets].ravel().astype(np.int64),
                np.full(len(nonzero_buckets), dimensions),
            )
            yield pa.record_batch([nonzero_buckets, vectors], names=["bucket", "sums"])

        totals = (
            select_texts(docs)
            .mapInArrow(sum_contexts, "bucket BIGINT, sums ARRAY<BIGINT>")
            .groupBy("bucket")
            .agg(
                array(*(F.sum(col("sums")[dim]) for dim in range(dimensions))).alias(
                    "sums"
                )
            )
            .toArrow()
        )
        contexts = np.zeros((bucket_count, dimensions))
        contexts[totals["bucket"].to_numpy()] = (
            pc.list_flatten(totals["sums"]).to_numpy().reshape(-1, dimensions)
        )
        return cls(
            (contexts / np.linalg.norm(contexts, axis=1, keepdims=True).clip(1)).astype(
                np.float32
            )
        )

    @property
    def width(self) -> int:
        """The number of features in a pooled vector."""
        return 4 * self.contexts.shape[1] + _NUM_DIVERSITY_FEATURES

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one feature vector per text, or a zero vector for a text with no words.

        Each word vector concatenates its context and index vectors. These are pooled by mean and standard
        deviation, followed by word count and repetition features that the mean does not capture.
        """
        words = Words.of(texts)
        index_vectors = IndexVectors.of(words.vocabulary, *self.contexts.shape)
        vectors = np.hstack(
            [
                self.contexts[index_vectors.buckets],
                index_vectors.dense(self.contexts.shape[1]),
            ]
        )
        pooled = np.zeros((len(texts), self.width), np.float32)
        for row, word_ids in zip(pooled, words.per_text()):
            if len(word_ids):
                unique_ids, counts = np.unique(word_ids, return_counts=True)
                term_freqs = counts / len(word_ids)
                word_vectors = vectors.take(unique_ids, axis=0).astype(float)
                mean = term_freqs @ word_vectors
                std = np.sqrt(
                    (term_freqs @ (word_vectors * word_vectors) - mean * mean).clip(0)
                )
                row[:] = np.concatenate(
                    [mean, std, _compute_diversity_features(word_ids, term_freqs)]
                )
        return pooled


def _accumulate_context_vectors(sums: np.ndarray, words: Words) -> None:
    index_vectors = IndexVectors.of(words.vocabulary, *sums.shape)
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    in_same_text = text_indices[1:] == text_indices[:-1]
    left_ids = words.codes[:-1][in_same_text]
    right_ids = words.codes[1:][in_same_text]
    row_offsets = (
        index_vectors.buckets.take(np.concatenate([left_ids, right_ids]))
        * sums.shape[1]
    )
    neighbours = np.concatenate([right_ids, left_ids]).astype(np.intp)
    for indices, signs in zip(index_vectors.places, index_vectors.signs):
        sums += np.bincount(
            row_offsets + indices[neighbours], signs[neighbours], sums.size
        ).reshape(sums.shape)


def _compute_diversity_features(
    word_ids: np.ndarray, term_freqs: np.ndarray
) -> list[float]:
    count = len(word_ids)
    bigrams = np.sort(word_ids[:-1].astype(np.int64) << 32 | word_ids[1:])
    bigram_repeat_rate, adjacent_repeat_rate = (
        np.count_nonzero(ids[1:] == ids[:-1]) / count for ids in (bigrams, word_ids)
    )
    return [
        np.log(count),
        count**-0.5,
        len(term_freqs) / count,
        bigram_repeat_rate,
        adjacent_repeat_rate,
        term_freqs.max(),
    ]
