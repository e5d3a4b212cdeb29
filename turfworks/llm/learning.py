"""Shared classifier utilities for sampling training data and calibrating scores."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import create_map, lit, pmod, xxhash64

_SAMPLE_HASH_RANGE = 1 << 53
_VALIDATION_STRIDE = 5
_MIN_EXAMPLES_TO_SPLIT = 50


def bounded_sample(
    df: DataFrame, max_rows: int, strata: Column | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` rows by hashing ``doc_id``, or return all rows if they fit the limit.

    The limit is split evenly across strata, and unused quota from small strata goes to the others. Rows
    are filtered during the scan, so only about ``max_rows`` of them reach the final limit.
    """
    stratum = lit("") if strata is None else strata.cast("string")
    stratum_sizes = df.groupBy(stratum).count().limit(max_rows + 1).collect()
    if len(stratum_sizes) > max_rows:
        raise ValueError(f"A sample of {max_rows} rows cannot cover that many strata.")
    rates, remaining = [], max_rows
    for i, (name, size) in enumerate(sorted(stratum_sizes, key=lambda row: row[::-1])):
        quota = min(size, remaining / (len(stratum_sizes) - i))
        rates += [lit(name), lit(quota / size)]
        remaining -= quota
    uniform_hash = (
        pmod(xxhash64("doc_id"), lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE
    )
    rate = create_map(*rates)[stratum] if rates else lit(0.0)
    return (
        df.filter(uniform_hash < rate)
        .orderBy(rate < 1, uniform_hash / rate, *df.columns)
        .limit(max_rows)
    )


def split_for_validation(example_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return training and validation indices. Very small datasets use all examples for both."""
    indices = np.arange(example_count)
    if example_count < _MIN_EXAMPLES_TO_SPLIT:
        return indices, indices
    return indices[indices % _VALIDATION_STRIDE > 0], indices[::_VALIDATION_STRIDE]


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Find the softmax temperature that minimises cross-entropy against the target distributions.

    Targets are smoothed as if each class had one extra example, so that an error-free validation set
    does not produce overconfident probabilities.
    """
    example_count, class_count = targets.shape
    smoothed = (targets * example_count + 1) / (example_count + class_count)

    def loss(temperature: float) -> float:
        return -(
            smoothed * np.log(softmax(logits.astype(np.float64) / temperature) + 1e-300)
        ).sum()

    return float(min(np.geomspace(0.05, 50, 140), key=loss))
