"""Shortest paths, depths, subtree totals and connected components for graphs with one parent per node.

``edges_df`` is always a table of ``(node, parent)`` with one row per node. Edges are treated as
undirected and may form cycles, but one parent per node allows at most one cycle per component.

All algorithms use pointer doubling: each iteration doubles the jump distance, so a hierarchy of
depth d takes about log2(d) joins. Each iteration is materialised to truncate the lineage.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    getbit,
    least,
    lit,
    size,
    struct,
    when,
)

from turfworks.functions.text import is_distinct_from
from turfworks.operators.joins import lookup_join
from turfworks.plans.scratch import materialise, materialise_and_measure


@dataclass(frozen=True)
class _CycleTie:
    """The farthest node of an even-length cycle, and its parent on the second shortest path."""

    node: str
    depth: int
    other_parent: str


@dataclass(frozen=True)
class RootedTree:
    """A shortest-path tree from a root, with ties broken by the lexicographically smallest path.

    ``jumps[k]`` holds ``(node, ancestor, hops)``: the ancestor 2**k hops above each node, or the root
    itself if that is closer.
    """

    root: str
    jumps: list[DataFrame]

    @classmethod
    def grow(cls, edges_df: DataFrame, root: str) -> "RootedTree":
        """Build the tree of all nodes connected to the root. It is empty if no edge contains the root."""
        initial_jumps_df, _ = _orient_edges_to_root(edges_df, root)
        return cls(root, _build_jump_levels(initial_jumps_df, root))

    def depths(self) -> DataFrame:
        """Return ``(node, depth)`` for every node in the tree."""
        reachable_df = self.jumps[-1].filter(col("ancestor") == self.root)
        return reachable_df.select("node", col("hops").alias("depth"))

    def hops_to_ancestors(self, pairs_df: DataFrame) -> DataFrame:
        """Return the ``(node, other)`` pairs where ``other`` is the node or an ancestor, with their ``hops``."""
        depths_df = self.depths()
        pair_depths_df = lookup_join(pairs_df, depths_df, "node", "inner")
        pair_depths_df = lookup_join(
            pair_depths_df, depths_df.toDF("other", "other_depth"), "other", "inner"
        )
        candidates_df = pair_depths_df.select(
            "node",
            "other",
            (col("depth") - col("other_depth")).alias("hops"),
            col("node").alias("reached"),
        ).filter(col("hops") >= 0)
        for level, jumps_df in enumerate(self.jumps[:-1]):
            should_jump = getbit("hops", lit(level)) == 1
            ancestors_df = jumps_df.select(col("node").alias("reached"), "ancestor")
            candidates_df = lookup_join(candidates_df, ancestors_df, "reached").select(
                "node",
                "other",
                "hops",
                when(should_jump, col("ancestor"))
                .otherwise(col("reached"))
                .alias("reached"),
            )
        return candidates_df.filter(col("reached") == col("other")).drop("reached")

    def subtree_totals(self, values_df: DataFrame) -> DataFrame:
        """Sum every column of ``values_df`` except ``node`` over each node and its descendants.

        After iteration k, a node holds the total of the first 2**k levels of its subtree and propagates
        it to the ancestor 2**k hops up. This avoids joining any node to all of its descendants.
        """
        measure_cols = [name for name in values_df.columns if name != "node"]
        totals_df = values_df.join(self.depths(), "node", "left_semi")
        for level, jumps_df in enumerate(self.jumps[:-1]):
            full_jumps_df = jumps_df.filter(col("hops") == 2**level).select(
                "node", "ancestor"
            )
            target_nodes = array_compact(array("node", "ancestor"))
            totals_df = (
                totals_df.join(full_jumps_df, "node", "left")
                .select(explode(target_nodes).alias("node"), *measure_cols)
                .groupBy("node")
                .agg(*(F.sum(name).alias(name) for name in measure_cols))
            )
        return totals_df


def shortest_paths(edges_df: DataFrame, root: str) -> DataFrame:
    """Return ``(node, path_no, path)`` for every shortest path from the root, numbering ties lexicographically."""
    initial_jumps_df, tie = _orient_edges_to_root(edges_df, root)
    initial_path = F.slice(array("node"), 1, col("hops"))
    paths_df = (
        _build_jump_levels(initial_jumps_df.withColumn("path", initial_path), root)[-1]
        .filter(col("ancestor") == root)
        .select(
            "node", lit(1).alias("path_no"), array_prepend("path", root).alias("path")
        )
    )
    if tie is None:
        return paths_df
    alternative_prefix = (
        paths_df.filter(col("node") == tie.other_parent).select("path").scalar()
    )
    suffix = F.slice("path", tie.depth + 1, size("path"))
    tied_paths_df = paths_df.filter(get("path", tie.depth) == tie.node)
    return paths_df.union(
        tied_paths_df.select("node", lit(2), concat(alternative_prefix, suffix))
    )


def components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node, labelling each connected component with one of its nodes.

    Every parent chain in a component ends in the same cycle, treating a parentless node as a self-loop.
    Each iteration labels a node with the minimum name in the next segment of its chain, doubling the
    segment length each time. At convergence, every label is the minimum name on the cycle.
    """
    nodes_df = edges_df.unionByName(
        edges_df.select(col("parent").alias("node")), allowMissingColumns=True
    )
    jumps_df = materialise(
        nodes_df.groupBy("node")
        .agg(coalesce(F.max("parent"), "node").alias("ancestor"))
        .withColumns({"smallest": col("node"), "component": lit(None).cast("string")})
    )
    labels_changed = True
    while labels_changed:
        jumps_df, labels_changed = materialise_and_measure(
            _join_next_walk(jumps_df, jumps_df, "inner").select(
                "node",
                "onward.ancestor",
                least("smallest", "onward.smallest").alias("smallest"),
                col("onward.smallest").alias("component"),
                is_distinct_from("component", "onward.smallest").alias("changed"),
            ),
            bool_or("changed"),
        )
    return jumps_df.select("node", "component")


def _join_next_walk(
    jumps_df: DataFrame, all_jumps_df: DataFrame, how: str
) -> DataFrame:
    """Join each row to its ancestor's row in ``all_jumps_df``, added as the struct column ``onward``."""
    next_jumps_df = all_jumps_df.select(
        col("node").alias("ancestor"), struct("*").alias("onward")
    )
    return lookup_join(jumps_df, next_jumps_df, "ancestor", how)


def _build_jump_levels(jumps_df: DataFrame, root: str) -> list[DataFrame]:
    """Double the jump distance until it exceeds the maximum depth, and return each level's jump table."""
    reaches_root = col("ancestor") == root
    updates = {
        "ancestor": col("onward.ancestor"),
        "hops": col("hops") + col("onward.hops"),
    }
    if "path" in jumps_df.columns:
        updates["path"] = concat("onward.path", "path")
    levels = []
    while True:
        jumps_df, max_depth = materialise_and_measure(
            jumps_df, F.max(when(reaches_root, col("hops")))
        )
        levels.append(jumps_df)
        if (max_depth or 0) < 2 ** (len(levels) - 1):
            return levels
        extended_df = _join_next_walk(
            jumps_df.filter(~reaches_root), jumps_df, "inner"
        ).withColumns(updates)
        jumps_df = jumps_df.filter(reaches_root).unionByName(extended_df.drop("onward"))


def _orient_edges_to_root(
    edges_df: DataFrame, root: str
) -> tuple[DataFrame, _CycleTie | None]:
    """Return ``(node, ancestor, hops)`` edges directed towards the root, with a root row, and any cycle tie.

    Only edges on the root's own parent chain can point away from the root. Those before the unused
    cycle edge are reversed, that edge is dropped, and all others are unchanged.
    """
    marked_df, chain_length = _mark_root_parent_chain(edges_df, root)
    unused_step, tie = _find_unused_cycle_edge(
        marked_df.filter(col("step").isNotNull()), chain_length
    )

    step, one_hop = col("step"), lit(1)
    unchanged_edges_df = marked_df.filter(step.isNull() | (step > unused_step)).select(
        "node", "parent", one_hop
    )
    reversed_edges_df = marked_df.filter(step < unused_step).select(
        "parent", "node", one_hop
    )
    root_df = (
        marked_df.filter((col("node") == root) | (col("parent") == root))
        .select(
            lit(root).alias("node"), lit(root).alias("ancestor"), lit(0).alias("hops")
        )
        .distinct()
    )
    return root_df.union(unchanged_edges_df).union(reversed_edges_df), tie


def _find_unused_cycle_edge(
    chain_df: DataFrame, chain_length: int
) -> tuple[int, _CycleTie | None]:
    """Return the step of the cycle edge excluded from the tree (``chain_length`` if acyclic), and any tie.

    Paths enter a cycle at one node, go both ways and meet opposite it. On an even-length cycle they meet
    at a node: the branch whose first node name sorts lower is used, and the other is reported as a tie.
    """
    last_edge_df = (
        chain_df.filter(col("step") == chain_length - 1)
        .select("parent", "node")
        .toDF("node", "child")
    )
    cycle_entry = chain_df.join(last_edge_df, "node").first()
    if cycle_entry is None:
        return chain_length, None
    cycle_length = chain_length - cycle_entry.step
    opposite_step = cycle_entry.step + cycle_length // 2
    if cycle_length % 2 == 1 or cycle_length == 2:
        return opposite_step, None
    if cycle_entry.parent < cycle_entry.child:
        unused_edge = chain_df.filter(col("step") == opposite_step).first()
        return opposite_step, _CycleTie(
            unused_edge.node, opposite_step, other_parent=unused_edge.parent
        )
    unused_edge = chain_df.filter(col("step") == opposite_step - 1).first()
    return opposite_step - 1, _CycleTie(
        unused_edge.parent, opposite_step, other_parent=unused_edge.node
    )


def _mark_root_parent_chain(edges_df: DataFrame, root: str) -> tuple[DataFrame, int]:
    """Add a zero-based ``step`` to edges on the root's parent chain; return all edges and the chain length."""
    jumps_df = edges_df.select(
        "node",
        "parent",
        col("parent").alias("ancestor"),
        when(col("node") == root, lit(0).cast("long")).alias("step"),
    )
    stride = 1
    while True:
        jumps_df, chain_length = materialise_and_measure(jumps_df, count("step"))
        if chain_length < stride:
            return jumps_df.drop("ancestor"), chain_length
        next_steps_df = (
            jumps_df.filter(col("step").isNotNull())
            .groupBy(col("ancestor").alias("node"))
            .agg((F.min("step") + stride).alias("later_step"))
        )
        jumps_df = (
            _join_next_walk(jumps_df, jumps_df, "left")
            .join(next_steps_df, "node", "left")
            .select("node", "parent", "onward.ancestor", coalesce("step", "later_step"))
            .toDF(*jumps_df.columns)
        )
        stride *= 2
