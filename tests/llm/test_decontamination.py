"""Test benchmark decontamination against brute-force n-gram matching."""

import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_with_conflicting_columns,
    make_corpus,
    tokenize_alphanumeric,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    make_df,
    rows,
    settings,
)
from turfworks.llm.decontamination import (
    BenchmarkWindows,
    drop_contaminated,
    find_contamination,
    remove_passages,
)
from turfworks.llm.queries import benchmark_contamination
from turfworks.llm.sql import BENCHMARK_CONTAMINATION


def make_benchmark_windows(
    spark, items: list[tuple], width: int = 13
) -> BenchmarkWindows:
    return BenchmarkWindows.of(
        make_df(spark, "item_id BIGINT, text STRING", items), width
    )


def brute_force_contamination(
    text: str | None, items: list[tuple], width: int
) -> tuple:
    words = tokenize_alphanumeric(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_alphanumeric(item_text)) for item_id, item_text in items
    ):
        size = min(width, len(item_words))
        windows = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + size] in windows
        ):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "path", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_matches_brute_force_for_long_short_and_edge_case_items(spark, path):
    rng = random.Random(2)

    def generate_text(num_words: int) -> str:
        return "".join(
            rng.choice("aAbé") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(num_words)
        )

    items = [*enumerate(map(generate_text, [3, 4, 5, 6, 7, 12]), 7)]
    items += [(20, None), (21, "?!"), (22, "WORD4"), (None, "same order")]
    records = [*EDGE_CASE_ROWS, *enumerate(map(generate_text, range(80)), 10)]
    with settings(spark, path):
        result_df = find_contamination(
            make_corpus_with_conflicting_columns(spark, records),
            make_benchmark_windows(spark, items * 2, 6),
        )
        assert not re.search("Python|InArrow|Pandas", get_executed_plan(result_df))
        assert_same_rows(
            result_df.drop("text_key", "spans").collect(),
            [
                (doc_id, *brute_force_contamination(text, items, 6))
                for doc_id, text in records
            ],
        )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs = make_corpus_with_conflicting_columns(
        spark, enumerate(["leak" + " x" * 19, "leak" + " x" * 20, None])
    )
    filtered_df = drop_contaminated(docs, make_benchmark_windows(spark, [(1, "Leak")]))
    assert filtered_df.columns == docs.columns and rows(filtered_df, "doc_id") == [
        (1,),
        (2,),
    ]


def test_remove_passages_preserves_surrounding_text(spark):
    docs = make_corpus_with_conflicting_columns(
        spark, enumerate(["- Keep! ONE, two three; four. Keep É", "one two", None])
    )
    cleaned_df = remove_passages(
        docs, make_benchmark_windows(spark, [(1, "one two three four")], 3)
    )
    assert cleaned_df.columns == docs.columns
    assert rows(cleaned_df, "doc_id", "text") == [
        (0, "- Keep! Keep É"),
        (1, "one two"),
        (2, None),
    ]


def test_remove_passages_handles_many_disjoint_matches(spark):
    cleaned_df = remove_passages(
        make_corpus(spark, ["leak x " * 200_000]),
        make_benchmark_windows(spark, [(1, "leak")]),
    )
    assert rows(cleaned_df, "text") == [("x " * 200_000,)]


def test_handles_empty_benchmark_or_corpus(spark):
    assert rows(
        find_contamination(
            make_corpus(spark, ["a b"]), make_benchmark_windows(spark, [])
        ),
        "n_words",
        "n_hit",
    ) == [(2, 0)]
    assert (
        drop_contaminated(
            make_corpus(spark, []), make_benchmark_windows(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, small_folder):
    result_rows = assert_matches_sql(
        benchmark_contamination(spark, small_folder),
        small_folder,
        BENCHMARK_CONTAMINATION,
    )
    assert any(row[2] for row in result_rows)
