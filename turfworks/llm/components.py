"""Compute the connected components of an edge list by iterative graph contraction."""

from collections.abc import Iterable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from turfworks.operators.joins import broadcast_if_small
from turfworks.plans.scratch import materialise_and_measure


def connected_components(edges: DataFrame, max_task_edges: int = 100_000) -> DataFrame:
    """Label each ``node`` in ``edges`` (``src``, ``dst``) with a ``component``, a representative node's ID.

    Each iteration relabels every node with a node it points to and drops the resulting self-loops.
    Stars whose edges point to the centre collapse in the first iteration. After that, edges are
    oriented by a random node order, which eliminates a constant fraction of the labels each time.
    Once at most ``max_task_edges`` edges remain, a single task finishes with union-find.
    """
    labels = None
    for seed in count():
        parents = broadcast_if_small(_select_parents(edges, seed))
        labels = (
            parents
            if labels is None
            else broadcast_if_small(_relabel_nodes(labels, "component", parents))
        )
        edges = _relabel_nodes(
            _relabel_nodes(edges, "src", parents), "dst", parents
        ).filter("src != dst")
        edges, edge_count = materialise_and_measure(
            _orient_edges(edges, seed + 1).distinct(), F.count("*")
        )
        if edge_count == 0:
            return labels
        if edge_count <= max_task_edges:
            roots = edges.coalesce(1).mapInArrow(
                _union_find, "node BIGINT, component BIGINT"
            )
            return broadcast_if_small(
                _relabel_nodes(labels, "component", broadcast_if_small(roots))
            )


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.select(col("src").alias("node"), "dst").union(
        edges.select("dst", lit(None))
    )
    parent = min_by("dst", when(col("dst").isNotNull(), xxhash64("dst", lit(seed))))
    return candidates.groupBy("node").agg(
        coalesce(parent, col("node")).alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = df.join(label_mapping.toDF(column, "renamed"), column, "left")
    return joined.withColumn(column, coalesce("renamed", column)).select(df.columns)


def _orient_edges(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(column, lit(seed)), col(column).alias("node"))
        for column in ("src", "dst")
    ]
    return edges.select(
        greatest(*endpoints).node.alias("src"), least(*endpoints).node.alias("dst")
    )


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for src, dst in zip(batch["src"].to_pylist(), batch["dst"].to_pylist()):
            parents[find_root(src)] = find_root(dst)
    nodes = list(parents)
    columns = [
        pa.array(values, pa.int64())
        for values in (nodes, [find_root(node) for node in nodes])
    ]
    yield pa.record_batch(columns, names=["node", "component"])
