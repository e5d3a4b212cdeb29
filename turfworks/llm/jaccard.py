"""Exact Jaccard similarity self-join on word shingle sets, using adaptive prefix filtering.

Each set's shingles are sorted in one global order, rarest first. Two sets that need an overlap of ``a``
to be similar then share at least ``k`` of their first ``size - a + k`` shingles. A larger ``k`` reads more
postings but leaves fewer pairs to verify, so each set uses the ``k`` with the lowest estimated cost.

Only the similarity graph's connected components are needed, so large duplicate clusters scale linearly:

1. A prefilter drops texts with too many unique shingles, and identical sets collapse into one node.
2. Each node is verified against the leader (representative node) of one of its prefix shingles. This
   clusters near-duplicates around their most typical member with one comparison each.
3. The prefix join finds the remaining edges. It groups postings into *cells* by shingle, component,
   set size and position, and joins cells before expanding them to nodes, so pairs that are in the same
   component or fail the positional filter are never generated.

A text with no words has an empty shingle set and matches nothing, not even its exact duplicates.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_min,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from turfworks.llm.components import connected_components
from turfworks.llm.rows import ROW_KEY, keep_rows, select_keyed_texts
from turfworks.llm.shingles import screen, build_shingle_sets
from turfworks.operators.joins import broadcast_if_small, lookup_join
from turfworks.plans.scratch import materialise, materialise_and_measure

_CELL_KEY = ["shingle", "component", "size", "rest", "matches"]

# Approximate per-shingle cost of verifying a pair, relative to the cost of joining one posting.
_VERIFY_COST = 0.1


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose ``width``-word shingle sets have a Jaccard similarity of at least ``similarity``.

    The other two settings only affect performance. ``max_matches`` is the largest ``k`` a set may
    use. Leader matching repeats while the prefix join would exceed ``pairs_per_posting`` rows per
    posting and the previous attempt reduced its size.
    """

    width: int = 5
    similarity: float = 0.8
    max_matches: int = 4
    pairs_per_posting: float = 1.0

    def __post_init__(self) -> None:
        if not (self.width >= 1 and self.max_matches >= 1 and 0 < self.similarity <= 1):
            raise ValueError(
                "Width and matches must be positive, and the similarity above 0 and at most 1."
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, ``n_shingles`` and ``component_id`` (the smallest id in its component)."""
        texts = select_keyed_texts(docs)
        shingle_counts, candidate_keys = screen(texts, self.width, self._threshold)
        sets = build_shingle_sets(
            texts.join(candidate_keys, "text_key", "left_semi"), self.width
        )
        sets = materialise(sets.withColumn("node", monotonically_increasing_id()))
        nodes = broadcast_if_small(
            sets.groupBy("digest").agg(F.min("node").alias("node"))
        )
        components = self._link(
            materialise(self._ordered(sets.join(nodes, "node", "left_semi")))
        )

        members = (
            sets.select(*ROW_KEY, "digest")
            .join(nodes, "digest")
            .join(components, "node", "left")
            .select(
                struct(*ROW_KEY).alias("row"),
                coalesce("component", "node").alias("component"),
            )
        )
        canonical_rows = members.groupBy("component").agg(F.min("row").alias("first"))
        assignments = lookup_join(members.distinct(), canonical_rows, "component")
        return (
            shingle_counts.withColumn("row", struct(*ROW_KEY))
            .join(assignments, "row", "left")
            .select(
                *ROW_KEY,
                "n_shingles",
                coalesce("first", "row").doc_id.alias("component_id"),
            )
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the smallest id in each component. Rows with no words are kept."""
        non_empty = self.components(docs).filter("n_shingles > 0")
        return keep_rows(
            docs,
            non_empty.withColumn("kept", col("doc_id").eqNullSafe(col("component_id"))),
        )

    @property
    def _threshold(self) -> Fraction:
        return Fraction(self.similarity).limit_denominator(10**6)

    def _ordered(self, sets: DataFrame) -> DataFrame:
        """Return each ``node`` with its ``size``, shared ``shingles`` (rarest first) and ``matches``.

        ``company`` counts the postings from other sets that match a shingle in the node's prefix.
        """
        postings = sets.select(
            "node", size("shingles").alias("size"), explode("shingles").alias("shingle")
        )
        shared_shingles = (
            postings.groupBy("shingle")
            .agg((F.count("*") - 1).alias("others"))
            .filter("others > 0")
        )
        ranked = (
            lookup_join(postings, shared_shingles, "shingle", "inner")
            .groupBy("node", col("size").cast("long").alias("size"))
            .agg(sort_array(collect_list(struct("others", "shingle"))).alias("ranked"))
            .filter(size("ranked") >= self._least_overlap())
        )
        return ranked.select(
            "node",
            "size",
            col("ranked.shingle").alias("shingles"),
            self._cheapest_matches(col("ranked.others")).alias("matches"),
            _array_sum(self._prefix(col("ranked.others"), 1)).alias("company"),
        )

    def _least_overlap(self, as_smaller: bool = False) -> Column:
        """Return the minimum overlap for this ``size``. ``as_smaller`` assumes the other set is no smaller."""
        ratio = (
            2 * self._threshold / (1 + self._threshold)
            if as_smaller
            else self._threshold
        )
        return expr(
            f"(size * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
        )

    def _prefix(
        self, shared: Column, matches: Column | int, as_smaller: bool = False
    ) -> Column:
        """Return the prefix, excluding shingles unique to the set, which sort first and never match."""
        length = size(shared) - self._least_overlap(as_smaller) + matches
        return F.slice(shared, 1, greatest(length, lit(0)).cast("int"))

    def _cheapest_matches(self, frequencies: Column) -> Column:
        """Choose the ``k`` that minimises the estimated cost of reading postings and verifying candidates.

        Only the smaller set of a pair reads postings. Each candidate accounts for ``k`` of them, one
        of which is in the shortest prefix.
        """

        def count_postings(matches: int) -> Column:
            return _array_sum(self._prefix(frequencies, matches, as_smaller=True))

        def estimate_cost(matches: int) -> Column:
            candidate_count = least(
                count_postings(1), count_postings(matches) / matches
            )
            cost = (
                count_postings(matches) + candidate_count * col("size") * _VERIFY_COST
            )
            return when(
                self._least_overlap() >= matches,
                struct(cost, lit(matches).alias("matches")),
            )

        return array_min(
            array(*map(estimate_cost, range(1, self.max_matches + 1)))
        ).matches

    def _link(self, sets: DataFrame) -> DataFrame:
        """Return the connected ``component`` of every ``node`` with at least one edge."""
        prefixes = sets.select(
            "node",
            "size",
            "matches",
            "company",
            size("shingles").alias("shared"),
            posexplode(self._prefix(col("shingles"), col("matches"))).alias(
                "at", "shingle"
            ),
        ).select(
            "node",
            "shingle",
            "size",
            (col("shared") - col("at")).alias("rest"),
            "matches",
            "company",
        )
        prefixes, posting_count = materialise_and_measure(prefixes, F.count("*"))

        postings = prefixes.withColumn("component", lit(None).cast("long"))
        edges, prev_pair_count = None, float("inf")
        for attempt in count():
            new_edges = materialise(
                self._verified(self._leader_pairs(postings, attempt), sets)
            )
            edges = new_edges if edges is None else edges.union(new_edges)
            components = connected_components(edges)
            postings = prefixes.join(components, "node", "left").withColumn(
                "cell", xxhash64(*_CELL_KEY)
            )
            cell_pairs, pair_count = materialise_and_measure(
                self._cell_pairs(postings), F.sum("pairs")
            )
            if pair_count is None:
                return components
            if (
                pair_count <= self.pairs_per_posting * posting_count
                or pair_count > 0.9 * prev_pair_count
            ):
                break
            prev_pair_count = pair_count

        candidates = self._candidates(postings, cell_pairs)
        new_edges, new_edge_count = materialise_and_measure(
            self._verified(candidates, sets), F.count("*")
        )
        return (
            connected_components(edges.union(new_edges))
            if new_edge_count
            else components
        )

    def _leader_pairs(self, postings: DataFrame, attempt: int) -> DataFrame:
        """Pair each node with its top-ranked leader among connected nodes and among isolated nodes.

        The original in a near-duplicate cluster has no rare shingles, so it has the highest ``company``.
        The first attempt ranks leaders by ``company`` per shingle, the second by its total, the rest by hash.
        """
        rankings = [
            -col("company") / (col("size") - self._least_overlap() + 1),
            -col("company"),
        ]
        rank = (
            rankings[attempt]
            if attempt < len(rankings)
            else xxhash64("node", lit(attempt))
        )
        entry = struct(rank.alias("rank"), "node", *_CELL_KEY)
        leaders = postings.groupBy("shingle", isnull("component").alias("alone")).agg(
            F.min(entry).alias("b")
        )
        joined = lookup_join(
            postings.select("shingle", entry.alias("a")), leaders, "shingle", "inner"
        )
        return (
            joined.filter((col("a.node") != col("b.node")) & self._may_link())
            .groupBy(col("a.node").alias("src"), "alone")
            .agg(F.min(struct("b.rank", "b.node")).node.alias("dst"))
        )

    def _cell_pairs(self, postings: DataFrame) -> DataFrame:
        """Return the candidate cell pairs and the number of node ``pairs`` each one expands to."""
        cells = postings.groupBy("cell", *_CELL_KEY).count()
        a, b = (cells.select("shingle", struct("*").alias(side)) for side in "ab")
        is_ordered = struct("a.size", "a.cell") <= struct("b.size", "b.cell")
        is_same_cell = col("a.cell") == col("b.cell")
        pair_count = col("a.count") * when(
            is_same_cell, (col("b.count") - 1) / 2
        ).otherwise(col("b.count"))
        in_short_prefix = self._reaches(
            col("a.rest") + col("a.matches") - 1, 2 * col("a.size")
        )
        return (
            lookup_join(a.filter(in_short_prefix), b, "shingle", "inner")
            .filter(is_ordered & self._may_link() & (pair_count > 0))
            .select(
                col("a.cell").alias("a_cell"),
                col("b.cell").alias("b_cell"),
                pair_count.alias("pairs"),
            )
        )

    def _may_link(self) -> Column:
        """Check that postings ``a`` and ``b`` pass the size and positional filters and are not yet connected."""
        a, b = col("a"), col("b")
        max_overlap = least(
            least(a.rest, b.rest) + least(a.matches, b.matches) - 1,
            a["size"],
            b["size"],
        )
        is_disconnected = coalesce(a.component != b.component, lit(True))
        return is_disconnected & self._reaches(max_overlap, a["size"] + b["size"])

    def _reaches(self, overlap: Column, total_size: Column) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            overlap.cast("long") * (numerator + denominator) >= total_size * numerator
        )

    @staticmethod
    def _candidates(postings: DataFrame, pairs: DataFrame) -> DataFrame:
        """Expand cell pairs to node pairs whose prefix overlap is at least the smaller of their ``k`` values."""
        for side in "ab":
            members = postings.select(
                col("cell").alias(f"{side}_cell"), struct("node", "matches").alias(side)
            )
            pairs = lookup_join(pairs, members, f"{side}_cell", "inner")
        return (
            pairs.filter("a_cell != b_cell OR a.node < b.node")
            .groupBy(
                greatest("a.node", "b.node").alias("src"),
                least("a.node", "b.node").alias("dst"),
            )
            .agg(
                (F.count("*") >= F.min(least("a.matches", "b.matches"))).alias("enough")
            )
            .filter("enough")
        )

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        for join_key, side in (("src", "a"), ("dst", "b")):
            node_sets = sets.select(
                col("node").alias(join_key), struct("size", "shingles").alias(side)
            )
            pairs = lookup_join(pairs, node_sets, join_key, "inner")
        overlap = size(array_intersect("a.shingles", "b.shingles"))
        return pairs.filter(
            self._reaches(overlap, col("a.size") + col("b.size"))
        ).select("src", "dst")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
