"""One least-squares model per player, fitted by a distributed QR decomposition.

The triangular QR factor of a block of rows has the same least-squares solutions as the block, but
no more rows than columns. Each task reduces a player's games in its partition to such a factor, and
only factors are shuffled, so long histories do not cause data skew. Unlike sums of squares, the
factors retain enough precision to detect collinear features.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from turfworks.operators.joins import lookup_join

# Singular values of the centred features below this fraction of the largest are treated as zero.
RANK_TOLERANCE = 1e-9

# Centring constant features leaves rounding error below this fraction of their magnitude.
_CENTRING_TOLERANCE = 1e-13

_PLAYERS_PER_BATCH = 1_000
_ROWS_ARROW_SCHEMA = pa.schema(
    [("player_name", pa.string()), ("values", pa.list_(pa.float64()))]
)
_ROWS_DDL = "player_name STRING, values ARRAY<DOUBLE>"


def fit_linear(train_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit each player's ``coefficients``: the intercept followed by the minimum-norm least-squares weights."""
    design_df = train_df.select(
        "player_name", array(lit(1.0), *features, "actual").alias("values")
    )
    width = len(features) + 2
    return (
        design_df.sortWithinPartitions("player_name")
        .mapInArrow(partial(_compute_partial_factors, width), _ROWS_DDL)
        .repartition("player_name")
        .sortWithinPartitions("player_name")
        .mapInArrow(partial(_solve_player_models, width), _ROWS_DDL)
        .withColumnRenamed("values", "coefficients")
    )


def predict_linear(
    df: DataFrame, models: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add a ``predicted`` column using each player's model, dropping rows whose player has no model."""
    weights = col("coefficients")
    prediction = sum(
        (weights[i] * col(name) for i, name in enumerate(features, 1)), weights[0]
    )
    joined_df = lookup_join(df, models, "player_name", "inner")
    return joined_df.select(*df.columns, prediction.alias("predicted"))


def _compute_triangular_factors(
    width: int, batches: Iterator[pa.RecordBatch], are_factors: bool = False
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each player's triangular factor from batches of games or flattened factors, which must be sorted by player."""
    player, factor = None, None
    for batch in batches:
        rows = batch["values"].flatten().to_numpy().reshape(-1, width)
        offsets = [
            0,
            *(
                pc.list_value_length(batch["values"]).to_numpy().cumsum() // width
            ).tolist(),
        ]
        runs = pc.run_end_encode(batch["player_name"])
        run_bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for name, (start, end) in zip(runs.values.to_pylist(), run_bounds, strict=True):
            block = rows[offsets[start] : offsets[end]]
            is_reduced = are_factors and end - start == 1 and name != player
            if name == player:
                block = np.vstack([factor, block])
            elif player is not None:
                yield player, factor
            player = name
            factor = block if is_reduced else np.linalg.qr(block, mode="r")
    if player is not None:
        yield player, factor


def _compute_partial_factors(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _to_batches(
        (player, factor.ravel())
        for player, factor in _compute_triangular_factors(width, batches)
    )


def _solve_player_models(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _to_batches(
        (player, _solve_least_squares(factor))
        for player, factor in _compute_triangular_factors(
            width, batches, are_factors=True
        )
    )


def _solve_least_squares(factor: np.ndarray) -> np.ndarray:
    """Solve for the intercept and weights from a triangular factor using a truncated SVD.

    The intercept column comes first, so row 0 gives the means and the other rows are centred.
    """
    means = factor[0, 1:] / factor[0, 0]
    u, singular_values, vt = np.linalg.svd(factor[1:, 1:-1], full_matrices=False)
    rank_mask = singular_values >= RANK_TOLERANCE * singular_values.max(initial=0)
    rank_mask &= singular_values > _CENTRING_TOLERANCE * np.linalg.norm(factor[:, 1:-1])
    weights = vt[rank_mask].T @ (
        u[:, rank_mask].T @ factor[1:, -1] / singular_values[rank_mask]
    )
    return np.concatenate([[means[-1] - means[:-1] @ weights], weights])


def _to_batches(rows: Iterator[tuple[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _PLAYERS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=_ROWS_ARROW_SCHEMA)
