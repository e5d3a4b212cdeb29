"""Tests for the generic operators against brute-force results, with and without key skew."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, when

from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    get_executed_plan,
    make_df,
    rows,
    settings,
)
from turfworks.extensions.rules import list_artists, pad_punctuation
from turfworks.operators.changes import (
    apply_deletes,
    apply_inserts,
    apply_updates,
    filter_unlogged_rows,
)
from turfworks.operators.custom import (
    SlicedRule,
    expand_rows,
    map_groups,
    map_values,
    iter_records,
)
from turfworks.operators.groups import first_per_key, last_per_key, top_n_per_key
from turfworks.operators.joins import (
    BROADCAST_BYTES_CONF,
    broadcast_if_small,
    contains_join,
    lookup_join,
)
from turfworks.operators.ordered import (
    SLICE_COLUMN,
    BoundedWindowColumns,
    with_ordered_group_columns,
    slice_oversized_groups,
)

parametrize_execution_paths = pytest.mark.parametrize(
    "path", [{}, LARGE_DATA_SETTINGS], ids=["small", "large"]
)


def make_skewed_df(spark, num_rows: int):
    """Build a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(num_rows, numPartitions=8).select("id", key.alias("key"))


@parametrize_execution_paths
def test_contains_join_matches_brute_force(spark, path):
    rng = random.Random(2)

    def generate_strings(count: int, length_limit: int) -> list:
        strings = (
            "".join(rng.choices("aAb1%é ", k=rng.randrange(length_limit)))
            for _ in range(count)
        )
        return [*enumerate([None, *strings])]

    texts = [*generate_strings(80, 12), (-1, "b" * 500 + "É1")]
    patterns = [*generate_strings(40, 5), (-1, "é1")]
    with settings(spark, path):
        joined = contains_join(
            make_df(spark, "t INT, text STRING", texts),
            "text",
            make_df(spark, "p INT, pattern STRING", patterns),
            "pattern",
        )
        plan = get_executed_plan(joined)
        actual = rows(joined, "t", "p")
    assert actual == sorted(
        (t, p)
        for t, text in texts
        for p, pattern in patterns
        if text and pattern and pattern.lower() in text.lower()
    )
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert ("BroadcastHashJoin" in plan) == (not path)


def test_lookup_join_enables_aqe_skew_handling_unlike_plain_join(spark, as_if_large):
    facts = make_skewed_df(spark, 120_000)
    dimension = facts.groupBy("key").count()
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, small_partition_conf):
        plain_plan, lookup_plan = (
            get_executed_plan(joined.agg(F.sum(col("id") * col("count"))))
            for joined in (
                facts.join(dimension, "key", "left"),
                lookup_join(facts, dimension, "key"),
            )
        )
    assert "skew=true" in lookup_plan
    assert "skew=true" not in plain_plan


def test_lookup_join_matches_int_and_bigint_keys_but_not_nulls(spark):
    facts = make_df(spark, "key INT", [(1,), (2,), (None,)])
    dimension = make_df(
        spark, "key BIGINT, name STRING", [(1, "a"), (2**40, "b"), (None, "c")]
    )
    assert rows(lookup_join(facts, dimension, "key")) == [
        (None, None),
        (1, "a"),
        (2, None),
    ]


@pytest.mark.parametrize(("limit", "broadcasts"), [("100000", True), ("1000", False)])
def test_table_is_broadcast_only_below_size_threshold(
    spark, as_if_large, limit, broadcasts
):
    with settings(spark, {BROADCAST_BYTES_CONF: limit}):
        joined = lookup_join(
            spark.range(500), broadcast_if_small(spark.range(100)), "id", "inner"
        )
        assert ("BroadcastHashJoin" in get_executed_plan(joined)) == broadcasts


@parametrize_execution_paths
@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_group_columns_match_sorting_each_group(spark, path, keys):
    rng = random.Random(3)
    key_pool = ["hot"] * 20 + [None] * 15 + [f"k{n}" for n in range(25)]
    records = [
        (rng.choice(key_pool), rng.choice("abc"), n)
        for n in rng.sample(range(10**6), 600)
    ]

    def build_window_columns(window):
        return {
            "behind": F.sum("n").over(window.rowsBetween(-40, -1)),
            "ahead": lead("n", 2).over(window),
        }

    groups = defaultdict(list)
    for record in sorted(records, key=lambda record: record[1:]):
        groups[record[0] if keys else None].append(record)
    expected = [
        (
            *record,
            i,
            len(group),
            sum(other[2] for other in group[max(i - 40, 0) : i]) if i else None,
            group[i + 2][2] if i + 2 < len(group) else None,
        )
        for group in groups.values()
        for i, record in enumerate(group)
    ]
    with settings(spark, path):
        input_df = make_df(spark, "key STRING, tier STRING, n BIGINT", records)
        actual = with_ordered_group_columns(
            input_df,
            keys,
            ["tier", "n"],
            BoundedWindowColumns(build_window_columns, before=40, after=2),
        )
        assert_same_rows(actual.collect(), expected)
        plan = get_executed_plan(actual)
    assert (SLICE_COLUMN in plan) == bool(path)
    assert "NestedLoop" not in plan


def test_skewed_group_is_split_into_bounded_slices(spark, as_if_large):
    groups = slice_oversized_groups(make_skewed_df(spark, 48_000), ["key"], ["id"])
    sizes = [
        row["count"]
        for row in groups.sliced.groupBy("key", SLICE_COLUMN).count().collect()
    ]
    assert (groups.whole.count(), sum(sizes)) == (32_000, 16_000)
    assert max(sizes) <= 48_000 / 8 / 2


def test_top_n_per_key_limits_groups_before_shuffle(spark):
    top = top_n_per_key(make_skewed_df(spark, 30), ["key"], [desc("id")], 2)
    assert rows(top.filter("key = 0"), "id") == [(24,), (27,)]
    assert "Partial" in get_executed_plan(top).partition("Exchange")[2]


def test_first_and_last_per_key_return_entire_rows(spark):
    input_df = make_df(
        spark, "a STRING, key INT, n INT", [(None, 1, 1), ("x", 1, 2), ("b", 1, 3)]
    )
    assert rows(first_per_key(input_df, ["key"], ["n"])) == [(None, 1, 1)]
    assert rows(last_per_key(input_df, ["key"], ["n"])) == [("b", 1, 3)]


def test_change_sets_update_insert_and_delete_by_key(spark):
    base = make_df(
        spark, "id INT, a STRING, b STRING", [(1, "a1", "b1"), (2, "a2", "b2")]
    )
    changes = make_df(spark, "id INT, a STRING", [(1, None), (3, "new")])
    assert rows(apply_updates(base, changes, ["id"])) == [
        (1, None, "b1"),
        (2, "a2", "b2"),
    ]
    assert rows(apply_inserts(base, changes, ["id"])) == [*rows(base), (3, "new", None)]
    assert rows(apply_deletes(base, changes, ["id"])) == [(2, "a2", "b2")]


def test_filter_unlogged_rows_is_null_safe(spark):
    log = make_df(spark, "n INT, tag STRING", [(1, "a"), (5, None), (6, "a")])
    incoming = make_df(spark, "n INT, tag STRING", [(5, None), (5, "a"), (6, "a")])
    assert rows(filter_unlogged_rows(incoming, log, ["n", "tag"])) == [(5, "a")]
    assert rows(filter_unlogged_rows(incoming.limit(0), log, ["n", "tag"])) == []


def test_map_values_passes_exact_python_values(spark):
    large_int = 2**60 + 1
    input_df = make_df(
        spark, "n BIGINT, text STRING", [(large_int, "é"), (None, None)]
    ).coalesce(1)
    mapped = map_values(
        input_df, lambda n, text: f"{n!r} {text!r}", ["n", "text"], "seen", "string"
    )
    assert rows(mapped, "seen") == [(f"{large_int} 'é'",), ("None None",)]


def test_expand_rows_emits_zero_or_many_rows_per_input(spark):
    input_df = make_df(spark, "n INT", [(0,), (25_000,)])
    expanded = expand_rows(
        input_df, lambda row: ((i,) for i in range(row["n"])), "i INT"
    )
    assert rows(expanded) == [(i,) for i in range(25_000)]


@parametrize_execution_paths
@pytest.mark.parametrize(
    ("sliced", "vectorised"), [(False, False), (True, False), (True, True)]
)
def test_map_groups_processes_entire_groups_in_order(spark, path, sliced, vectorised):
    def concat_letters(group):
        yield (
            "".join(
                row["letters"] for row in (iter_records(group) if vectorised else group)
            ),
        )

    keys = [0.5, 0.5, None, float("nan")]
    records = [(keys[n % 4], n, chr(0x100 + n)) for n in range(200)]
    with settings(spark, path):
        input_df = make_df(spark, "key DOUBLE, n INT, letters STRING", records[::-1])
        rule = (
            SlicedRule(concat_letters, "letters STRING", concat_letters)
            if sliced
            else concat_letters
        )
        actual = map_groups(
            input_df, ["key"], ["n"], rule, "letters STRING", vectorised
        ).collect()
    assert sorted((str(key), letters) for key, letters in actual) == sorted(
        (name, "".join(letter for key, _, letter in records if str(key) == name))
        for name in ("0.5", "None", "nan")
    )


def test_vectorised_rules_match_row_wise_equivalents(spark):
    def pad(text):
        return text and "".join(f" {char} " if char in ",()" else char for char in text)

    def split_artists(row):
        names = filter(
            None, (name.strip(" ") for name in (row["artists"] or "").split(","))
        )
        return [
            (row["title_id"], item_no, name) for item_no, name in enumerate(names, 1)
        ]

    input_df = make_df(
        spark,
        "title_id BIGINT, artists STRING",
        enumerate(["a, (é),,a", None, "", " ,", "\tb "]),
    )
    input_df = input_df.coalesce(1)
    schema = "title_id BIGINT, item_no INT, name STRING"
    padded = map_values(
        input_df, pad_punctuation, ["artists"], "padded", "string", vectorised=True
    )
    assert rows(padded) == rows(
        map_values(input_df, pad, ["artists"], "padded", "string")
    )
    expanded = expand_rows(input_df, list_artists, schema, vectorised=True)
    assert rows(expanded) == rows(expand_rows(input_df, split_artists, schema))
