"""Test the Jaccard similarity join and connected components against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    make_corpus_with_conflicting_columns,
    make_corpus,
    in_id_order,
    split_on_whitespace,
)
from tests.support import assert_same_rows, make_df, read_records, rows
from turfworks.llm.components import connected_components
from turfworks.llm.jaccard import JaccardJoin
from turfworks.llm.queries import near_copy_components


def brute_force_near_duplicates(
    records: list[tuple], width: int, similarity: float
) -> list[tuple]:
    def get_shingles(words: list[str]) -> set[tuple]:
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingle_sets = [get_shingles(split_on_whitespace(text)) for _, text in records]
    threshold = Fraction(str(similarity))
    groups = [{i} for i in range(len(shingle_sets))]
    for a, b in combinations(range(len(shingle_sets)), 2):
        if (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ) and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    component_ids = [
        min((records[member][0] for member in group), key=in_id_order)
        for group in groups
    ]
    return [
        (record[0], len(shingles), component_id)
        for record, shingles, component_id in zip(records, shingle_sets, component_ids)
    ]


def generate_near_duplicate_texts(seed: int) -> list[tuple]:
    """Generate synthetic texts by slightly editing earlier ones, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(rng.choice([12, 60]))]
    texts = [rng.choices(vocabulary, k=size) for size in (1, 3, 8, 20, 40, 60, 90)]
    for _ in range(300):
        words = [*rng.choice(texts)]
        pos = rng.choice([0, len(words), rng.randint(0, len(words))])
        words[pos : pos + rng.randrange(3)] = rng.choices(
            vocabulary, k=rng.randrange(4)
        )
        texts.append(words)
    return [
        *zip(rng.sample(range(100, 1000), 200), map(" ".join, rng.sample(texts, 200)))
    ]


@pytest.mark.parametrize(
    ("seed", "join"),
    [
        (1, JaccardJoin(4, 0.85)),
        (2, JaccardJoin(1, 0.7, max_matches=6)),
        (5, JaccardJoin(2, 0.9, max_matches=1, pairs_per_posting=0)),
        (7, JaccardJoin(3, 1.0)),
    ],
)
def test_components_match_brute_force(spark, seed, join):
    records = generate_near_duplicate_texts(seed)
    result_df = join.components(make_df(spark, DOCS_SCHEMA, records)).drop("text_key")
    assert_same_rows(
        result_df.collect(),
        brute_force_near_duplicates(records, join.width, join.similarity),
    )


def test_handles_edge_case_rows_without_broadcast(spark, as_if_large):
    records = [
        *EDGE_CASE_ROWS,
        *generate_near_duplicate_texts(3),
        (7, "a TEXT  that has no id"),
        (8, EDGE_CASE_ROWS[-2][1] + " more"),
    ]
    result_df = (
        JaccardJoin()
        .components(make_corpus_with_conflicting_columns(spark, records))
        .drop("text_key")
    )
    assert_same_rows(result_df.collect(), brute_force_near_duplicates(records, 5, 0.8))


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    rng = random.Random(0)
    pair_counts = []
    original_verify = JaccardJoin._verified
    # Synthetic variants of one text. Those with three edits meet the similarity threshold only with the original.
    edits = [
        {pos: f"own{n}" for pos in rng.sample(range(10, 140, 5), n % 3 + 1)}
        for n in range(1500)
    ]
    texts = [
        " ".join(edit.get(pos, f"w{pos}") for pos in range(150))
        for edit in [*edits, {}]
    ]

    def count_and_verify(join, pairs, shingle_sets):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs, shingle_sets)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    assert rows(
        JaccardJoin().components(make_corpus(spark, texts)), "component_id"
    ) == [(0,)] * len(texts)
    assert sum(pair_counts) < 3 * len(texts)


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    texts = ["a b c d e", "a b c d", "p q r s", "p q r", None, "", "x"]
    docs = make_corpus_with_conflicting_columns(spark, [*enumerate(texts), (6, "x")])
    deduped_df = JaccardJoin(width=1).drop_near_copies(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id") == [(0,), (2,), (3,), (4,), (5,), (6,)]


def test_empty_corpus_returns_no_rows(spark):
    assert JaccardJoin().drop_near_copies(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize("task_links", [0, 1000])
def test_connected_components_handles_chains_stars_and_cycles(spark, task_links):
    edges = [
        *((n + 1, n) for n in range(40)),
        *((50, n) for n in range(51, 70)),
        (80, 81),
        (81, 82),
        (82, 80),
    ]
    labels = dict(
        connected_components(
            make_df(spark, "src BIGINT, dst BIGINT", edges), task_links
        ).collect()
    )
    components = {
        frozenset(node for node in labels if labels[node] == label)
        for label in labels.values()
    }
    assert components == {
        frozenset(range(41)),
        frozenset(range(50, 70)),
        frozenset(range(80, 83)),
    }


def test_query_matches_brute_force(spark, medium_folder):
    records = [
        (doc["doc_id"], doc["text"]) for doc in read_records(medium_folder, "documents")
    ]
    assert_same_rows(
        near_copy_components(spark, medium_folder).collect(),
        brute_force_near_duplicates(records, 4, 0.85),
    )
