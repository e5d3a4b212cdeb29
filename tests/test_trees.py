"""Tests for the pointer-doubling tree operators against a breadth-first search reference."""

import random
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import collect_set

from tests.support import make_df, rows
from turfworks.operators.trees import RootedTree, components, shortest_paths

# Each string lists the nodes visited by following parent pointers from the root 'r'.
PARENT_CHAINS = {
    "root on top": "r",
    "root below the top": "rab",
    "own parent": "rr",
    "mutual parents": "rar",
    "odd cycle": "rabcdr",
    "even cycle, parent side first": "rabcr",
    "even cycle, child side first": "rzbcdar",
    "even cycle above the root": "rabzcdb",
}


def generate_edges(parent_chain: str) -> dict[str, str]:
    """Build a child-to-parent map from the chain, random branches and two disconnected components."""
    rng = random.Random(parent_chain)
    parents = {
        **dict(pairwise(parent_chain)),
        "i1": "i2",
        "i2": "i3",
        "i3": "i1",
        "j1": "j2",
    }
    reachable = sorted(set(parent_chain))
    for n in range(14):
        parents[f"n{n}"] = (
            reachable[n] if n < len(set(parent_chain)) else rng.choice(reachable)
        )
        reachable.append(f"n{n}")
    return parents


def search(parents: dict[str, str], root: str) -> dict[str, list[list[str]]]:
    """Find all shortest paths to each reachable node using BFS, in lexicographic order."""
    adjacency = defaultdict(set)
    for node, parent in parents.items():
        adjacency[node].add(parent)
        adjacency[parent].add(node)
    paths, frontier = {}, [[root]]
    while frontier:
        for path in sorted(frontier):
            paths.setdefault(path[-1], []).append(path)
        frontier = [
            [*path, n]
            for path in frontier
            for n in adjacency[path[-1]]
            if n not in paths
        ]
    return paths


def make_edges_df(spark, parents: dict[str, str]):
    return make_df(spark, "node STRING, parent STRING", parents.items())


@pytest.mark.parametrize("trail", PARENT_CHAINS.values(), ids=PARENT_CHAINS)
def test_finds_all_shortest_paths(spark, trail):
    parents = generate_edges(trail)
    assert rows(shortest_paths(make_edges_df(spark, parents), "r")) == sorted(
        (node, path_no, path)
        for node, paths in search(parents, "r").items()
        for path_no, path in enumerate(paths, 1)
    )


def test_ancestors_and_subtree_totals_use_lexicographically_first_paths(spark):
    parents = generate_edges("rabzcdb")
    first_paths = {node: paths[0] for node, paths in search(parents, "r").items()}
    tree = RootedTree.grow(make_edges_df(spark, parents), "r")
    pairs = make_df(
        spark, "node STRING, other STRING", product([*parents, None], repeat=2)
    )
    assert rows(tree.hops_to_ancestors(pairs)) == sorted(
        (node, ancestor, hops)
        for node, path in first_paths.items()
        for hops, ancestor in enumerate(path[::-1])
    )
    unit_sizes = make_df(
        spark, "node STRING, size BIGINT", [(node, 1) for node in parents]
    )
    assert rows(tree.subtree_totals(unit_sizes)) == sorted(
        (node, sum(node in path for path in first_paths.values()))
        for node in first_paths
    )


def test_root_missing_from_edges_yields_no_paths(spark):
    assert rows(shortest_paths(make_edges_df(spark, {"a": "b"}), "r")) == []


def test_deep_chain_takes_logarithmic_iterations(spark):
    tree = RootedTree.grow(
        make_edges_df(spark, {str(n + 1): str(n) for n in range(2_000)}), "0"
    )
    assert len(tree.jumps) == 12
    assert rows(tree.depths()) == sorted((str(n), n) for n in range(2_001))


def test_connected_components_match_bfs(spark):
    rng = random.Random(5)
    parents = {
        f"{g}.{n}": f"{g}.{rng.randrange(g + 1)}"
        for g in range(1, 25)
        for n in range(g)
    }
    parents |= {f"chain{n:02d}": f"chain{n + 1:02d}" for n in range(40)}
    parents |= {f"ring{n}": f"ring{(n + 1) % 33}" for n in range(33)}
    actual = (
        components(make_edges_df(spark, parents))
        .groupBy("component")
        .agg(collect_set("node"))
    )
    assert {frozenset(nodes) for _, nodes in actual.collect()} == {
        frozenset(search(parents, node)) for node in parents
    }
