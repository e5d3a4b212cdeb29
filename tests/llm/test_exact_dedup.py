"""Test exact deduplication against Python grouping, and extendible hashing against sequential insertion."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_with_conflicting_columns,
    make_corpus,
    in_id_order,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    make_df,
    rows,
)
from turfworks.llm.exact_dedup import (
    Directory,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from turfworks.llm.queries import exact_copies
from turfworks.llm.sql import EXACT_COPIES

VARIANTS = ["a b", "a \t\n b", "a\x0bb", " a b", "a b\n", "A b", "a b", "a\x1cb"]
RECORDS = [
    *EDGE_CASE_ROWS,
    *enumerate([*VARIANTS, *["hot"] * 300, *(f"t{n % 400}" for n in range(600))], 10),
]


def expected_groups() -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(RECORDS, key=lambda record: in_id_order(record[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), sha256(text.encode()).hexdigest(), i == 0)
        for text, ids in groups.items()
        for i, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize(("bucket_capacity", "key_bits"), [(512, 63), (2, 9), (1, 2)])
def test_duplicate_groups_are_exact_despite_hash_collisions(
    spark, as_if_large, bucket_capacity, key_bits
):
    result_df = find_exact_duplicates(
        make_corpus_with_conflicting_columns(spark, RECORDS), bucket_capacity, key_bits
    ).drop("text_key")
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    assert_same_rows(result_df.collect(), expected_groups())


def test_hash_directory_matches_sequential_insertion(spark):
    bits, capacity = 12, 4
    keys = [*random.Random(1).sample(range(64, 2**bits), 150), *range(9)]
    directory, depth = [(0, [])], 0
    for key in keys:
        directory[key >> (bits - depth)][1].append(key)
        while len((bucket := directory[key >> (bits - depth)])[1]) > capacity:
            local_depth, bucket_keys = bucket[0] + 1, bucket[1]
            if local_depth > depth:
                directory, depth = [
                    entry for entry in directory for _ in range(2)
                ], depth + 1
            split_buckets = [
                (
                    local_depth,
                    [k for k in bucket_keys if k >> (bits - local_depth) & 1 == bit],
                )
                for bit in (0, 1)
            ]
            directory = [
                (
                    split_buckets[slot >> (depth - local_depth) & 1]
                    if entry is bucket
                    else entry
                )
                for slot, entry in enumerate(directory)
            ]

    keys_df = make_df(spark, "key BIGINT", zip(keys))
    actual = Directory.grow(keys_df, len(keys), bits, capacity)
    assert actual.depth == depth
    assert rows(actual.slots, "slot", "local_depth") == [
        (slot, entry[0]) for slot, entry in enumerate(directory)
    ]
    assert max(rows(actual.route(keys_df).groupBy("bucket").count(), "count")) == (
        capacity,
    )


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    docs = make_corpus_with_conflicting_columns(spark, RECORDS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and deduped_df.exceptAll(docs).isEmpty()
    assert_same_rows(
        rows(deduped_df, "doc_id"), [row[:1] for row in expected_groups() if row[-1]]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert drop_exact_duplicates(make_corpus(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_folder):
    assert assert_matches_sql(
        exact_copies(spark, medium_folder), medium_folder, EXACT_COPIES
    )
