"""Tests comparing column expressions with plain Python equivalents."""

import json
import random
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tests.support import make_df, settings
from turfworks.functions.clock import is_off_peak, run_stamp, stamped_time
from turfworks.functions.codes import code_number, padded_zip, territory_name
from turfworks.functions.json import object_members, object_values
from turfworks.functions.numbers import is_finite, decimals_equal
from turfworks.functions.sketches import approx_distinct, approx_distinct_in, sketch_agg
from turfworks.functions.text import contains_any, hyphen_segment, is_title, is_upper


def evaluate(spark, expression, values, sql_type="string") -> list:
    """Evaluate a column expression on each value and return the results in input order."""
    input_df = make_df(spark, f"n INT, value {sql_type}", enumerate(values))
    results_by_index = dict(input_df.select("n", expression(col("value"))).collect())
    return [results_by_index[n] for n in range(len(results_by_index))]


def assert_evaluates_to(spark, expression, cases: dict, sql_type="string") -> None:
    assert (
        dict(zip(cases, evaluate(spark, expression, cases, sql_type), strict=True))
        == cases
    )


def test_zip_codes_are_trimmed_and_padded_without_truncation(spark):
    cases = {
        "501": "00501",
        " 501 ": "00501",
        "12345-6789": "12345-6789",
        "": "00000",
        None: None,
    }
    assert_evaluates_to(spark, padded_zip, cases)


def test_territory_codes_parse_and_format(spark):
    invalid_cases = dict.fromkeys(["cc07", "CC", "CCNO", "CC7\n", "CC1234567890", None])
    assert_evaluates_to(
        spark,
        code_number,
        {"CC07": 7, "CC7": 7, "CC999999999": 999_999_999, **invalid_cases},
    )
    assert_evaluates_to(
        spark,
        lambda n: territory_name(lit("D1"), n),
        {7: "D1-CC07", 100: "D1-CC100"},
        "int",
    )


def test_hyphen_segment_distinguishes_missing_from_empty(spark):
    assert_evaluates_to(
        spark, lambda text: hyphen_segment(text, 1), {"a-b-c": "b", "a-": "", "a": None}
    )


def test_contains_any_matches_literally_and_returns_false_for_null(spark):
    cases = {"xA%y": True, "ab": False, "ΟΔΟΣΑ": True, None: False}
    assert_evaluates_to(
        spark, lambda text: contains_any(text, ["a%", "ΟΔΟΣ"], ignore_case=True), cases
    )
    assert_evaluates_to(spark, lambda text: contains_any(text, []), {"a": False})


def test_is_upper_and_is_title_match_python(spark):
    words = [
        "".join(letters) for n in range(5) for letters in product("Aaé É1-東", repeat=n)
    ]
    assert evaluate(spark, is_upper, words) == [word.isupper() for word in words]
    assert evaluate(spark, is_title, words) == [word.istitle() for word in words]


def test_is_finite_rejects_nan_and_infinity(spark):
    values = [0.0, -1e308, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate(spark, is_finite, values, "double") == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamp_functions_ignore_session_time_zone(spark, zone):
    dst_gap_time = datetime(2019, 3, 10, 2, 30, 5)
    off_peak_cases = {
        datetime(2019, 8, 1, hour, 59): hour in (4, 22) for hour in (4, 5, 21, 22)
    }
    parse_cases = {
        "a_2019-03-10_02-30-05.csv": dst_gap_time,
        "2019-13-01_00-00-00": None,
        "": None,
    }
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        format_cases = {
            dst_gap_time.replace(microsecond=999_999): "2019-03-10_02-30-05"
        }
        assert_evaluates_to(spark, run_stamp, format_cases, "timestamp_ntz")
        assert_evaluates_to(spark, is_off_peak, off_peak_cases, "timestamp_ntz")
        assert_evaluates_to(spark, stamped_time, parse_cases)


def test_decimals_compare_by_exact_value(spark):
    large_int = "1" + "0" * 60
    numbers = [
        "1",
        "1.0",
        "+1.",
        "01",
        "10",
        "1e1",
        "100E-1",
        "0.1",
        ".10",
        "-1",
        "0",
        "-0.0",
        "0e5",
    ]
    numbers += [large_int, f"{large_int}.0", f"{large_int}.{large_int[::-1]}", "1e60"]
    texts = [*numbers, "", " 1", "1,0", "NaN", ".", "1\n"]
    pairs_df = make_df(spark, "a STRING, b STRING", product(texts, repeat=2))
    equal_pairs = {
        (row.a, row.b)
        for row in pairs_df.filter(decimals_equal(pairs_df.a, pairs_df.b)).collect()
    }
    assert equal_pairs == {
        (a, b) for a, b in product(numbers, repeat=2) if Decimal(a) == Decimal(b)
    }


def test_approx_distinct_is_accurate_and_ignores_order_duplicates_and_grouping(spark):
    values_df = spark.range(200_000)
    duplicated_df = values_df.union(values_df).repartition(5)
    sketches_df = duplicated_df.groupBy(col("id") % 7).agg(
        sketch_agg("id").alias("sketch")
    )
    estimate = values_df.agg(approx_distinct("id")).first()[0]
    assert estimate == pytest.approx(200_000, rel=0.03)
    assert duplicated_df.agg(approx_distinct("id")).first()[0] == estimate
    assert sketches_df.agg(approx_distinct_in("sketch")).first()[0] == estimate


def generate_json_value(rng: random.Random, max_depth: int) -> tuple[str | None, str]:
    """Generate a random JSON value and return its type (None for null) and serialised text."""
    whitespace = rng.choice(["", " ", "\n\t"])
    if max_depth and rng.random() < 0.6:
        items = [
            generate_json_value(rng, max_depth - 1)[1] for _ in range(rng.randrange(3))
        ]
        if rng.random() < 0.5:
            return "array", f"[{whitespace}{f',{whitespace}'.join(items)}]"
        return (
            "object",
            "{"
            + ",".join(f'"k]"{whitespace}:{item}{whitespace}' for item in items)
            + "}",
        )
    text = "".join(
        rng.choices(['"', "\\", "{", "]", ",", ":", "é", " ", "\n", "null"], k=3)
    )
    number = rng.choice(
        ["1.50", "10000000.0", "-0", "1E+3", "12345678901234567890.123"]
    )
    string = json.dumps(text, ensure_ascii=rng.random() < 0.5)
    return rng.choice(
        [("number", number), ("string", string), ("boolean", "true"), (None, "null")]
    )


def test_object_members_preserves_raw_json_at_any_depth(spark):
    rng = random.Random(1)
    payloads, expected = [], []
    for _ in range(400):
        keys = rng.choices(["a", "A", 'q"}', "", "é", "x:y,"], k=rng.randrange(6))
        members = [(key, *generate_json_value(rng, rng.randrange(9))) for key in keys]
        payloads.append(
            " { " + " , ".join(f"{json.dumps(k)} : {t}" for k, _, t in members) + "}\n"
        )
        expected.append(
            {
                key: (kind, json.loads(text) if kind in ("string", None) else text)
                for key, kind, text in members
            }
        )
    result = evaluate(spark, object_members, payloads)
    assert [
        {m.name: (m.kind, m.value) for m in members} for members in result
    ] == expected
    assert list(map(len, result)) == list(map(len, expected))


def test_object_values_returns_null_for_malformed_or_non_object_json(spark):
    # These payloads are synthetic and intentionally invalid.
    invalid_payloads = [
        '{"a":1} x',
        '{"a":1}{"b":2}',
        "{} x",
        "{}}",
        '{"a":1,}',
        '{"a":',
        "{'a':1}",
        "[{}]",
    ]
    invalid_payloads += [
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"x\ny"}',
        '{"a":1} "',
        '{"a":1},',
        "null",
        "",
        None,
    ]
    assert evaluate(spark, object_values, invalid_payloads) == [None] * len(
        invalid_payloads
    )


def test_large_payloads_are_parsed_without_truncation(spark):
    record = {"text": 'a"\\' * 100_000, **{f"k{n}": "v" for n in range(2_000)}}
    nested_array = "[" * 50 + "1, " * 5_000 + "1.50" + "]" * 50
    payloads = [
        json.dumps(record),
        f'{json.dumps(record)[:-1]}, "deep": {nested_array}}}',
    ]
    assert evaluate(spark, object_values, payloads) == [
        record,
        {**record, "deep": nested_array},
    ]
