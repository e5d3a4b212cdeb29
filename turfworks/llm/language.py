"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

A text is represented by the mean embedding of the character n-grams in its words. The embeddings and
classifier are trained by stochastic gradient descent on a bounded sample. A held-out validation split
is used to calibrate the probabilities and set the confidence threshold for rejecting predictions.

The model has a fixed size, so it is broadcast and inference needs no shuffle. Null texts and texts
with no letters are labelled ``und`` with score 0, as are all texts if the training set was empty.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, xxhash64

from turfworks.llm.batches import PortableBroadcast, Words, to_list_array, map_texts
from turfworks.llm.learning import (
    bounded_sample,
    fit_temperature,
    softmax,
    split_for_validation,
)

UNDETERMINED = "und"

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. ``max_examples`` caps the labelled sample and is split evenly across languages.

    ``precision`` is the minimum fraction of accepted predictions that must be correct in validation.
    """

    max_examples: int = 4000
    bucket_bits: int = 17
    longest_subword: int = 4
    dimensions: int = 16
    epochs: int = 3
    fewest_steps: int = 3000
    learning_rate: float = 0.3
    precision: float = 0.99
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Row 0 of ``embeddings`` is an all-zero padding vector (no subword)."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    least_confidence: float
    settings: LanguageSettings

    @classmethod
    def train(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> "LanguageModel":
        """Train on the full texts of a sample of rows with a non-null ``lang``."""
        examples, example_langs = _collect_examples(docs, settings)
        languages, labels = np.unique(np.array(example_langs, str), return_inverse=True)
        train_idx, val_idx = split_for_validation(len(examples))
        embeddings, weights = _descend(
            [examples[i] for i in train_idx],
            labels[train_idx],
            len(languages),
            settings,
        )
        if not examples:
            return cls([], embeddings, weights, 1.0, settings)

        logits = np.array(
            [
                freqs @ embeddings[buckets]
                for buckets, freqs in (examples[i] for i in val_idx)
            ]
        )
        logits = logits @ weights
        temperature = fit_temperature(logits, np.eye(len(languages))[labels[val_idx]])
        is_correct = logits.argmax(axis=1) == labels[val_idx]
        threshold = find_rejection_threshold(
            softmax(logits / temperature).max(axis=1), is_correct, settings.precision
        )
        return cls(
            languages.tolist(), embeddings, weights / temperature, threshold, settings
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the predicted language ``lang_pred``, its probability ``score``, and ``rejected``."""
        broadcast_model = PortableBroadcast(docs.sparkSession, self)
        schema = "lang_pred STRING, score DOUBLE, rejected BOOLEAN"
        return map_texts(
            docs, lambda texts: broadcast_model.value._identify(texts), schema
        )

    def _identify(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        words = Words.of(pc.utf8_lower(texts))
        buckets, offsets = _hash_subwords(words.vocabulary, self.settings)
        word_sums = np.add.reduceat(
            sum(self.embeddings.take(row, axis=0) for row in buckets), offsets
        )
        subword_counts = np.add.reduceat(np.count_nonzero(buckets, axis=0), offsets)

        predictions = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        for i, word_ids in enumerate(words.per_text() if self.languages else ()):
            if count := subword_counts[word_ids].sum():
                probs = softmax(
                    word_sums.take(word_ids, axis=0).sum(axis=0, dtype=float)
                    / count
                    @ self.weights
                )
                predictions[i], scores[i] = self.languages[probs.argmax()], probs.max()
        return [
            pa.array(predictions, pa.string()),
            scores,
            scores < self.least_confidence,
        ]


def find_rejection_threshold(
    confidences: np.ndarray, is_correct: np.ndarray, precision: float
) -> float:
    """Return the lowest confidence threshold that achieves ``precision``, or infinity if none does."""
    order = np.lexsort([is_correct, -confidences])
    valid_cutoffs = np.flatnonzero(
        np.cumsum(is_correct[order]) >= precision * np.arange(1, len(order) + 1)
    )
    return (
        float(confidences[order[valid_cutoffs[-1]]]) if len(valid_cutoffs) else np.inf
    )


def _hash_subwords(
    vocabulary: pa.Array, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the n-gram at each position (one row per n) and each word's start offset.

    Words are padded with spaces, and ASCII digits and punctuation are treated as spaces. N-grams that
    contain no letters or cross a word boundary map to bucket 0.
    """
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    offsets = np.cumsum(lengths) - lengths
    char_count = lengths.sum()
    padded_text = f" {'  '.join(vocabulary.to_numpy(zero_copy_only=False))} {' ' * settings.longest_subword}"
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter | (code_points > 0x7F), code_points, _SPACE)
    remaining_chars = np.repeat(offsets + lengths, lengths) - np.arange(char_count)

    buckets = np.zeros((settings.longest_subword, char_count), np.uint32)
    hashes = np.zeros(char_count, np.uint32)
    has_letter = np.zeros(char_count, bool)
    for i in range(settings.longest_subword):
        hashes = (
            (hashes ^ (hashes >> 15)) + code_points[i : i + char_count]
        ) * _HASH_MULTIPLIER
        has_letter |= is_letter[i : i + char_count]
        buckets[i] = ((hashes >> (32 - settings.bucket_bits)) + 1) * (
            has_letter & (remaining_chars > i)
        )
    return buckets, offsets


def _collect_examples(
    docs: DataFrame, settings: LanguageSettings
) -> tuple[list[Example], list[str]]:
    """Collect sampled texts as (distinct buckets, relative frequencies) pairs, with their language labels."""

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        histograms = []
        for words in pc.ascii_split_whitespace(pc.utf8_lower(texts)):
            buckets, _ = _hash_subwords(words.values, settings)
            histograms.append(np.unique(buckets[buckets > 0], return_counts=True))
        sizes = [len(buckets) for buckets, _ in histograms]
        return [
            to_list_array(
                np.concatenate([buckets for buckets, _ in histograms]).astype(np.int32),
                sizes,
            ),
            to_list_array(
                np.concatenate(
                    [counts / counts.sum() for _, counts in histograms]
                ).astype(np.float32),
                sizes,
            ),
        ]

    labelled = docs.select("doc_id", "lang", "text").filter(col("lang").isNotNull())
    sample = bounded_sample(labelled, settings.max_examples, col("lang"))
    sample = sample.withColumn("place", xxhash64("lang", "text"))
    sample = sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    features = map_texts(
        sample,
        extract_features,
        "buckets ARRAY<INT>, shares ARRAY<FLOAT>",
        ["place", "lang"],
    )
    table = features.filter(size("buckets") > 0).toArrow()
    order = pc.sort_indices(table["place"]).to_pylist()
    examples = [
        (table["buckets"][i].values.to_numpy(), table["shares"][i].values.to_numpy())
        for i in order
    ]
    return examples, [table["lang"][i].as_py() for i in order]


def _descend(
    examples: list[Example],
    labels: np.ndarray,
    class_count: int,
    settings: LanguageSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy by SGD, with one example per step and linear learning rate decay.

    The embedding update is scaled so that the mean embedding moves equally far for short and long texts.
    """
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros(
        ((1 << settings.bucket_bits) + 1, settings.dimensions), np.float32
    )
    weights = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, class_count)
    ).astype(np.float32)
    if not examples:
        return embeddings, weights
    epochs = max(settings.epochs, settings.fewest_steps // len(examples))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for i, lr in zip(
        order,
        np.linspace(settings.learning_rate, 0, len(order), False, dtype=np.float32),
    ):
        buckets, freqs = examples[i]
        vectors = embeddings.take(buckets, axis=0)
        mean = freqs @ vectors
        error = softmax(mean @ weights)
        error[labels[i]] -= 1
        embeddings[buckets] = vectors - np.outer(
            freqs, lr / (freqs @ freqs) * (weights @ error)
        )
        weights -= lr * np.outer(mean, error) / max(1, mean @ mean)
    return embeddings, weights
