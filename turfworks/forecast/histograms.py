"""Random forest regression for large tables, fitted from histograms that Spark aggregates over all rows.

The algorithm follows MLlib: 32 quantile bins per feature, a Poisson bootstrap per tree, and at each node the
split with the largest variance reduction among sqrt(n) randomly sampled features. MLlib traverses each tree
row by row; here traversal is vectorised over blocks of rows. Each level of a subforest takes one pass over
the blocks and one shuffle of histograms by tree, and only the best splits are collected to the driver.

All nodes at one level of a tree share a feature subset, so whole columns can be aggregated at once. A row
visits one node per level, so its prediction has the same distribution as with per-node feature sampling.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, lit, pmod, posexplode, xxhash64

from turfworks.plans.shaping import run_concurrently, repartition_by_keys

# Each level allocates a histogram for every possible node, which is only practical for shallow trees.
MAX_DEPTH = 10

_BINS = 32
_RANKS_PER_BIN = 16
_ROWS_PER_BLOCK = 50_000
_BLOCKS_PER_PARTITION = 40
_ROWS_PER_VOTE = 30_000
_BOOTSTRAP_STARTS = 2**19

# The number of sums that fit in the CPU cache alongside the rows being aggregated.
_CACHED_SUMS = 2**15

# Scores have outliers if their mean absolute deviation from the median is at least this many times
# their median absolute deviation.
_OUTLIER_RATIO = 4


@dataclass(frozen=True)
class Subforest:
    """A group of trees, stored as per-level ``splits`` and final ``leaves``, each of shape (trees, nodes).

    A split is encoded as ``feature * _BINS + bin``. It routes rows above that bin from node ``i`` of level ``d``
    to node ``i + 2**d`` of the next level, and all other rows to node ``i``.
    """

    splits: list[np.ndarray]
    leaves: np.ndarray


def fit_forest(
    training: DataFrame,
    features: Sequence[str],
    sizes: Sequence[int],
    depth: int,
    seed: int,
) -> Column:
    """Fit subforests of the given sizes, each on all rows, and return their mean prediction of ``actual``."""
    block_count = math.ceil(training.count() / _ROWS_PER_BLOCK)
    values = array(*features).cast("array<double>")
    # Sampling and summation depend on row position, so partitioning and row order must depend only on the data.
    row_hash = xxhash64("seq", values, "actual")
    hashed_df = training.select(
        pmod(row_hash, lit(block_count)).cast("int"), row_hash, values, "actual"
    )
    by_block = repartition_by_keys(
        hashed_df.toDF("block", "identity", "values", "actual"), "block"
    ).groupBy("block")
    edges = _compute_bin_edges(
        by_block.applyInArrow(
            _compute_quantiles, "feature INT, quantiles ARRAY<DOUBLE>"
        )
    )

    def encode_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("identity")
        bins = _bin_features(block["values"].combine_chunks(), edges)
        scores = block["actual"].to_numpy().astype(float)
        return pa.table(
            {
                "block": block["block"][:1],
                "bins": [bins.tobytes()],
                "scores": [scores.tobytes()],
            }
        )

    blocks = (
        by_block.applyInArrow(encode_block, "block INT, bins BINARY, scores BINARY")
        .repartitionById(math.ceil(block_count / _BLOCKS_PER_PARTITION), "block")
        .sortWithinPartitions("block")
        .persist()
    )
    try:
        blocks.count()
        fit = partial(_fit_subforest, blocks, len(features), depth)
        fit_tasks = (
            partial(fit, tree_count, (seed % 2**64, i))
            for i, tree_count in enumerate(sizes)
        )
        subforests = run_concurrently(training.sparkSession, *fit_tasks)
    finally:
        blocks.unpersist()

    @arrow_udf("double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(
                _sum_tree_predictions(subforests, _bin_features(batch, edges))
                / sum(sizes)
            )
            for batch in _coalesce_batches(batches)
        )

    return predict(values)


def _coalesce_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Concatenate small batches to amortise the per-tree overhead of prediction."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= _ROWS_PER_VOTE:
            yield pa.concat_arrays(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def _sum_tree_predictions(
    subforests: Sequence[Subforest], bins: np.ndarray
) -> np.ndarray:
    """Sum the predictions of all trees for each row."""
    split_masks = _build_split_bitmasks(bins)
    total = np.zeros(bins.shape[1])
    for subforest in subforests:
        for leaves, *splits in zip(subforest.leaves, *subforest.splits, strict=True):
            total += leaves.take(_nodes(split_masks, splits, len(total)), mode="wrap")
    return total


def _compute_quantiles(block: pa.Table) -> pa.Table:
    columns = (
        block["values"].combine_chunks().flatten().to_numpy().reshape(len(block), -1).T
    )
    ranks = np.linspace(0, len(block) - 1, _BINS * _RANKS_PER_BIN + 1).astype(int)
    return pa.table(
        {
            "feature": np.arange(len(columns), dtype=np.int32),
            "quantiles": [*np.sort(columns)[:, ranks]],
        }
    )


def _compute_bin_edges(quantiles: DataFrame) -> list[np.ndarray]:
    """Compute each feature's bin edges from the median of each quantile across blocks."""
    medians = (
        quantiles.select("feature", posexplode("quantiles").alias("rank", "value"))
        .groupBy("feature", "rank")
        .agg(F.median("value").alias("value"))
        .toArrow()
        .sort_by([("feature", "ascending"), ("value", "ascending")])
    )
    edges = []
    for feature_quantiles in (
        medians["value"].to_numpy().reshape(-1, _BINS * _RANKS_PER_BIN + 1)
    ):
        distinct = np.unique(feature_quantiles)
        midpoints = distinct[:-1] / 2 + distinct[1:] / 2
        is_bin_boundary = np.isin(
            distinct[:-1], feature_quantiles[_RANKS_PER_BIN::_RANKS_PER_BIN]
        )
        edges.append(
            midpoints if len(distinct) <= _BINS else midpoints[is_bin_boundary]
        )
    return edges


def _bin_features(values: pa.Array, edges: list[np.ndarray]) -> np.ndarray:
    """Convert feature vectors to bin indices of shape (features, rows)."""
    columns = values.flatten().to_numpy().reshape(len(values), len(edges)).T
    return np.array([*map(np.searchsorted, edges, columns)], dtype=np.uint8)


def _fit_subforest(
    blocks: DataFrame, feature_count: int, depth: int, trees: int, seed: tuple[int, int]
) -> Subforest:
    rng = np.random.default_rng(seed)
    subforest = Subforest([], np.zeros((trees, 1)))
    for level in range(1, depth + 1):
        shuffled_features = rng.random((trees, feature_count)).argsort(axis=1)
        subforest = _split_leaves(
            subforest,
            blocks,
            shuffled_features[:, : math.ceil(math.sqrt(feature_count))],
            seed,
            level == depth,
        )
    return subforest


def _split_leaves(
    subforest: Subforest,
    blocks: DataFrame,
    feature_subsets: np.ndarray,
    seed: tuple[int, int],
    is_last: bool,
) -> Subforest:
    """Split every leaf on the best feature in its tree's feature subset."""

    def compute_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _compute_histograms(
            batches, subforest.splits, feature_subsets, seed, is_last
        )

    def select_splits(partials: pa.Table) -> pa.Table:
        features = feature_subsets[partials["tree"][0].as_py()]
        histogram = sum(
            np.frombuffer(part.as_buffer(), complex)
            for part in partials.sort_by("block")["histogram"]
        )
        splits, leaves = _find_best_splits(
            histogram.reshape(len(features), -1, _BINS), features
        )
        return pa.table(
            {"tree": partials["tree"][:1], "splits": [splits], "leaves": [leaves]}
        )

    best_splits = (
        blocks.mapInArrow(
            compute_partial_histograms, "tree BIGINT, block BIGINT, histogram BINARY"
        )
        .groupBy("tree")
        .applyInArrow(
            select_splits, "tree BIGINT, splits ARRAY<BIGINT>, leaves ARRAY<DOUBLE>"
        )
        .toArrow()
        .sort_by("tree")
    )
    splits, leaves = (
        np.stack(best_splits[name].to_numpy()) for name in ("splits", "leaves")
    )
    return Subforest([*subforest.splits, splits], leaves)


def _compute_histograms(
    batches: Iterator[pa.RecordBatch],
    splits: list[np.ndarray],
    feature_subsets: np.ndarray,
    seed: tuple[int, int],
    is_last: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's histogram per tree: sample counts (real) and score sums (imaginary) by feature, leaf and bin.

    Bootstrap weights are sliced from one long array of Poisson counts, at a seeded offset for each tree and
    block. Every level therefore uses the same bootstrap sample without having to store it.

    Before the last level, sums are only used to rank splits, so the count and score sum are packed into one
    value; see :func:`_compute_count_offset`. The last level produces the predictions, so it sums the scores
    separately at full precision.
    """
    tree_count, subset_size = feature_subsets.shape
    leaf_count = 2 ** len(splits)
    histograms = np.zeros((tree_count, subset_size, leaf_count, _BINS), complex)
    blocks = [block for batch in batches for block in batch.to_pylist()]
    if not blocks:
        return
    max_block_size = max(len(np.frombuffer(block["scores"])) for block in blocks)
    poisson_counts = (
        np.random.default_rng([*seed, 1])
        .poisson(size=_BOOTSTRAP_STARTS + max_block_size)
        .astype(float)
    )
    max_weight = poisson_counts.max()
    for block in blocks:
        scores = np.frombuffer(block["scores"])
        size, median = len(scores), np.median(scores)
        count_offset = (
            None
            if is_last
            else _compute_count_offset(np.abs(scores - median), max_weight)
        )
        if count_offset:
            scores = scores - median + count_offset
        bins = np.frombuffer(block["bins"], np.uint8).reshape(-1, size)
        split_masks, bins, weighted_scores = (
            _build_split_bitmasks(bins),
            bins.astype(np.uint16),
            np.empty(size),
        )
        starts = np.random.default_rng([*seed, 2, block["block"]]).choice(
            _BOOTSTRAP_STARTS, tree_count, replace=False
        )
        # Process trees by start offset for CPU cache locality: consecutive trees read largely overlapping weights.
        for tree in starts.argsort():
            nodes = _nodes(split_masks, [level[tree] for level in splits], size)
            sum_by_bin = partial(
                _accumulate_bin_sums,
                nodes,
                leaf_count,
                [bins[feature] for feature in feature_subsets[tree]],
            )
            # Out-of-bag rows have zero weight; including them is cheaper than filtering them out.
            weights = poisson_counts[starts[tree] :][:size]
            np.multiply(scores, weights, out=weighted_scores)
            if count_offset:
                (packed_sums,) = sum_by_bin(weighted_scores)
                counts = np.rint(packed_sums / count_offset)
                sums = packed_sums - counts * count_offset + counts * median
            else:
                counts, sums = sum_by_bin(weights, weighted_scores)
            histograms.real[tree] += counts
            histograms.imag[tree] += sums
    for tree, histogram in enumerate(histograms):
        yield pa.record_batch(
            {
                "tree": [tree],
                "block": [blocks[0]["block"]],
                "histogram": [histogram.tobytes()],
            }
        )


def _compute_count_offset(
    abs_deviations: np.ndarray, max_weight: float
) -> float | None:
    """Return a power of two greater than twice the magnitude of any weighted sum of median-centred scores.

    Adding this offset to every centred score makes a sum also encode its exact sample count. Scores retain about
    six digits of precision relative to their mean absolute deviation. Return ``None`` if outliers would exhaust
    that precision or the sums could overflow.
    """
    if (
        not abs_deviations.mean()
        < _OUTLIER_RATIO * np.median(abs_deviations)
        < np.finfo(np.float32).max
    ):
        return None
    return 2.0 ** math.ceil(math.log2(3 * max_weight * abs_deviations.sum()))


def _accumulate_bin_sums(
    nodes: np.ndarray, leaves: int, columns: list[np.ndarray], *measures: np.ndarray
) -> np.ndarray:
    """Sum per-row measures into an array of shape (measures, columns, leaves, bins).

    Scanning the rows dominates the cost. When there are few leaves, two columns are therefore aggregated in one
    pass into a joint histogram, whose marginals are the per-column histograms.
    """
    sums = np.empty((len(measures), len(columns), leaves, _BINS))
    ones = np.ones(_BINS)
    leaf_offsets = nodes.astype(np.uint16)
    leaf_offsets *= _BINS
    columns_per_pass = 2 if len(measures) * leaves * _BINS**2 <= _CACHED_SUMS else 1
    for first, *paired in batched(range(len(columns)), columns_per_pass):
        flat_indices = leaf_offsets + columns[first]
        if paired:
            flat_indices *= _BINS
            flat_indices += columns[first + 1]
        flat_indices = flat_indices.astype(np.intp)
        for column_sums, measure in zip(sums, measures, strict=True):
            if paired:
                joint_histogram = np.bincount(
                    flat_indices, measure, leaves * _BINS**2
                ).reshape(leaves, _BINS, _BINS)
                column_sums[first], column_sums[first + 1] = (
                    joint_histogram @ ones,
                    ones @ joint_histogram,
                )
            else:
                column_sums[first] = np.bincount(
                    flat_indices, measure, leaves * _BINS
                ).reshape(leaves, _BINS)
    return sums


def _find_best_splits(
    histogram: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's best split and the mean scores of its two children.

    If no split has positive gain, the last bin is chosen so that all rows go to the left child.
    """

    def mean(sums: np.ndarray) -> np.ndarray:
        return sums.imag / np.maximum(sums.real, 1)

    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    gains = (left.real * right.real * (mean(left) - mean(right)) ** 2).swapaxes(0, 1)
    leaves = np.arange(len(gains))
    feature_indices, bins = np.divmod(
        gains.reshape(len(leaves), -1).argmax(axis=1), _BINS
    )
    bins[~(gains[leaves, feature_indices, bins] > 0)] = _BINS - 1
    child_sums = np.concatenate(
        [left[feature_indices, leaves, bins], right[feature_indices, leaves, bins]]
    )
    return features[feature_indices] * _BINS + bins, mean(child_sums)


def _build_split_bitmasks(bins: np.ndarray) -> np.ndarray:
    """Build a bitmask for every possible split, marking the rows above its threshold."""
    thresholds = np.arange(_BINS, dtype=np.uint8)[:, None]
    return np.concatenate(
        [np.packbits(feature > thresholds, axis=1) for feature in bins]
    )


def _nodes(split_masks: np.ndarray, splits: list[np.ndarray], size: int) -> np.ndarray:
    """Return the index of the node each row reaches after applying one tree's splits."""
    node_masks = np.empty(
        (max(2 ** len(splits) // 2, 1), split_masks.shape[1]), np.uint8
    )
    node_masks[0] = 0xFF
    branch_masks = []
    for level in splits:
        left_masks = node_masks[: len(level)]
        right_masks = split_masks.take(level, axis=0)
        right_masks &= left_masks
        branch_masks.append(np.bitwise_or.reduce(right_masks))
        if len(branch_masks) < len(splits):
            left_masks ^= right_masks
            node_masks[len(level) : 2 * len(level)] = right_masks
    nodes = np.zeros(size, np.min_scalar_type(2 ** len(splits) - 1))
    for branch_mask in reversed(branch_masks):
        nodes += nodes
        nodes += np.unpackbits(branch_mask, count=size)
    return nodes
