"""Document quality classifier: a two-layer network over pooled random-indexing word vectors.

Word vectors are learned from all texts. The network is trained on a bounded sample of the labelled
documents, and a validation split of that sample calibrates its probabilities by temperature
scaling. The model has a fixed size, so it is broadcast and scoring needs no shuffle.

Null texts and texts with no words score 0. Null labels are ignored, and multiple labels for a
document are averaged. If there are no labels, every text that contains words scores 0.5.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, xxhash64

from turfworks.llm.batches import (
    PortableBroadcast,
    to_list_array,
    map_texts,
    score_texts,
)
from turfworks.llm.learning import bounded_sample, fit_temperature, split_for_validation
from turfworks.llm.random_indexing import WordSpace
from turfworks.llm.rows import ROW_KEY, select_keyed_texts


@dataclass(frozen=True)
class QualitySettings:
    """Training hyperparameters. ``max_examples`` caps the number of labelled documents used."""

    max_examples: int = 20_000
    hidden_units: int = 32
    steps: int = 3000
    batch_size: int = 128
    learning_rate: float = 0.01
    weight_penalty: float = 0.005
    seed: int = 0


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, inputs: np.ndarray, targets: np.ndarray, settings: QualitySettings
    ) -> "Network":
        """Minimise L2-regularised cross-entropy, then calibrate on the validation split."""
        rng = np.random.default_rng(settings.seed)
        input_dim = inputs.shape[1]
        hidden_dim = settings.hidden_units
        layers = [
            rng.normal(0, input_dim**-0.5, (input_dim, hidden_dim)),
            np.zeros(hidden_dim),
            np.zeros(hidden_dim),
            np.zeros(1),
        ]
        if len(inputs) == 0:
            return cls(np.zeros(input_dim), np.ones(input_dim), layers)
        train_split, val_split = split_for_validation(len(inputs))
        network = cls(inputs.mean(axis=0), inputs.std(axis=0) + 0.01, layers)
        network._descend(inputs[train_split], targets[train_split], settings, rng)

        logits = network._forward(inputs[val_split])[-1]
        val_targets = targets[val_split]
        two_class_data = np.column_stack(
            [np.zeros_like(logits), logits]
        ), np.column_stack([1 - val_targets, val_targets])
        return replace(network, temperature=fit_temperature(*two_class_data))

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self._forward(inputs)[-1] / self.temperature)

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.layers
        standardised = (inputs - self.centre) / self.scale
        hidden = (standardised @ w1 + b1).clip(0)
        return standardised, hidden, hidden @ w2 + b2

    def _gradients(
        self, inputs: np.ndarray, targets: np.ndarray, penalty: float
    ) -> list[np.ndarray]:
        w1, _, w2, _ = self.layers
        standardised, hidden, logits = self._forward(inputs)
        error = (_sigmoid(logits) - targets) / len(targets)
        hidden_grad = np.outer(error, w2) * (hidden > 0)
        return [
            standardised.T @ hidden_grad + penalty * w1,
            hidden_grad.sum(axis=0),
            error @ hidden + penalty * w2,
            error.sum(),
        ]

    def _descend(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        settings: QualitySettings,
        rng: np.random.Generator,
    ) -> None:
        """Run Adam on random mini-batches, decaying the learning rate linearly to zero."""
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self.layers] for _ in range(2)
        )
        for step, learning_rate in enumerate(
            np.linspace(settings.learning_rate, 0, settings.steps, False), 1
        ):
            batch = rng.integers(len(inputs), size=settings.batch_size)
            gradients = self._gradients(
                inputs[batch], targets[batch], settings.weight_penalty
            )
            for param, m, v, gradient in zip(
                self.layers, first_moments, second_moments, gradients
            ):
                m += 0.1 * (gradient - m)
                v += 0.001 * (gradient**2 - v)
                param -= (
                    learning_rate
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                )


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the classifier trained on their pooled features."""

    space: WordSpace
    network: Network

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> "QualityModel":
        """Train on ``docs`` and ``labels``, which has ``doc_id`` and ``quality`` (0 or 1) columns."""
        space = WordSpace.learn(docs)
        space_bc = PortableBroadcast(docs.sparkSession, space)

        def extract_features(texts: pa.Array) -> list[pa.Array]:
            pooled = space_bc.value.pool(texts)
            return [to_list_array(pooled.ravel(), np.full(*pooled.shape))]

        targets = (
            labels.select("doc_id", "quality")
            .dropna()
            .groupBy("doc_id")
            .agg(avg("quality").alias("target"))
        )
        sample = select_keyed_texts(docs).join(
            broadcast(bounded_sample(targets, settings.max_examples)), "doc_id"
        )
        features = map_texts(
            sample, extract_features, "inputs ARRAY<FLOAT>", [*ROW_KEY, "target"]
        )
        table = (
            features.orderBy(xxhash64(*ROW_KEY)).limit(settings.max_examples).toArrow()
        )
        inputs = pc.list_flatten(table["inputs"]).to_numpy().reshape(-1, space.width)
        has_words = inputs.any(axis=1)
        return cls(
            space,
            Network.fit(
                inputs[has_words], table["target"].to_numpy()[has_words], settings
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's key and ``score``, the predicted probability of label 1."""
        model_bc = PortableBroadcast(docs.sparkSession, self)
        return map_texts(
            select_keyed_texts(docs),
            lambda texts: [model_bc.value._rate(texts)],
            "score DOUBLE",
            ROW_KEY,
        )

    def drop_poor(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter out rows that score below ``min_score``, without a shuffle."""
        model_bc = PortableBroadcast(docs.sparkSession, self)
        return docs.filter(
            score_texts(docs, lambda texts: model_bc.value._rate(texts)) >= min_score
        )

    def _rate(self, texts: pa.Array) -> np.ndarray:
        pooled = self.space.pool(texts)
        return self.network.probabilities(pooled) * pooled.any(axis=1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
