"""Build and query the role graph from an edge list of ``(seq, child_role, parent_role)`` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    size,
    stack,
    when,
)

from turfworks.operators.joins import lookup_join
from turfworks.operators.trees import RootedTree, components, shortest_paths

# Root of the role hierarchy.
TOP_ROLE = "Global Business Admin"


def get_latest_parents(role_edges: DataFrame) -> DataFrame:
    """Return each role's latest non-null parent and its number of distinct parents."""
    return (
        role_edges.dropna(subset=["child_role", "parent_role"])
        .groupBy("child_role")
        .agg(
            max_by("parent_role", "seq").alias("parent_role"),
            F.max("seq").alias("seq"),
            count_distinct("parent_role").alias("parent_count"),
        )
    )


def build_role_tree(role_edges: DataFrame, root: str = TOP_ROLE) -> RootedTree:
    """Build the shortest-path tree from the root to every reachable role."""
    return RootedTree.grow(_build_edges(role_edges), root)


def find_neighbours(role_edges: DataFrame) -> DataFrame:
    """Return each role's neighbours, with ``relation`` set to 'parent', 'child' or 'both'."""
    bidirectional_edges = stack(
        lit(2), "node", "parent", lit(True), "parent", "node", lit(False)
    )
    relation = (
        when(bool_and("is_parent"), "parent")
        .when(bool_or("is_parent"), "both")
        .otherwise("child")
    )
    return (
        _build_edges(role_edges)
        .select(bidirectional_edges.alias("role_name", "neighbour", "is_parent"))
        .groupBy("role_name", "neighbour")
        .agg(relation.alias("relation"))
    )


def find_shortest_paths(role_edges: DataFrame, root: str = TOP_ROLE) -> DataFrame:
    """Return all shortest paths from the root to each reachable role, formatted as 'A > B > C'."""
    return shortest_paths(_build_edges(role_edges), root).select(
        col("node").alias("role_name"),
        "path_no",
        (size("path") - 1).alias("hops"),
        array_join("path", " > ").alias("role_path"),
    )


def find_disconnected_roles(
    role_edges: DataFrame, users: DataFrame, root: str = TOP_ROLE
) -> DataFrame:
    """Return the roles unreachable from the root.

    Each row has the name and size of the role's connected component, and its direct user count.
    """
    role_components = components(_build_edges(role_edges))
    disconnected = (
        role_components.groupBy("component")
        .agg(
            F.min("node").alias("island_name"),
            count("*").alias("island_size"),
            bool_or(col("node") == root).alias("has_root"),
        )
        .filter(~col("has_root"))
    )
    return _with_user_count(
        lookup_join(role_components, disconnected, "component", "inner"), users
    ).select(col("node").alias("role_name"), "island_name", "island_size", "user_count")


def roll_up_headcounts(
    role_edges: DataFrame, users: DataFrame, root: str = TOP_ROLE
) -> DataFrame:
    """Return each reachable role's depth, descendant count, and direct and subtree user counts."""
    tree = build_role_tree(role_edges, root)
    roles = _with_user_count(tree.depths(), users)
    totals = tree.subtree_totals(
        roles.select(
            "node", lit(1).cast("long").alias("roles"), col("user_count").alias("users")
        )
    )
    return roles.join(totals, "node").select(
        col("node").alias("role_name"),
        col("depth").alias("hops"),
        (col("roles") - 1).alias("roles_below"),
        col("user_count").alias("own_users"),
        col("users").alias("total_users"),
    )


def _build_edges(role_edges: DataFrame) -> DataFrame:
    return (
        get_latest_parents(role_edges)
        .select("child_role", "parent_role")
        .toDF("node", "parent")
    )


def _with_user_count(roles: DataFrame, users: DataFrame) -> DataFrame:
    counts = users.groupBy(col("role_name").alias("node")).agg(
        count("*").alias("user_count")
    )
    return roles.join(counts, "node", "left").fillna({"user_count": 0})
