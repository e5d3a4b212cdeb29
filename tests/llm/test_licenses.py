"""Tests for license detection on well-known notices and for watched-phrase matching against a naive search."""

import re

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_with_conflicting_columns,
    make_corpus,
    tokenize_alphanumeric,
)
from tests.support import assert_same_rows, read_records, rows
from turfworks.llm.licenses import (
    Finding,
    Rule,
    RuleSet,
    resolve_overlaps,
    scan_licenses,
    load_default_rules,
)
from turfworks.llm.queries import WATCHED_PHRASES, license_scan

RULES = RuleSet(load_default_rules())
BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted.
    2. Redistributions in binary form must reproduce the above copyright notice."""


def labels(text: str, rules: RuleSet = RULES) -> list[str]:
    return [
        finding.label
        for finding in resolve_overlaps(
            rules.matches([word.encode() for word in tokenize_alphanumeric(text)])
        )
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Released under the MIT License.", ["mit"]),
        ("Licensed under the Apache License, Version 2.0.", ["apache-2"]),
        ("the GNU General Public License, version 3.", ["gpl-3"]),
        (
            "GNU General Public License as published by the Free Software Foundation; either version 2",
            ["gpl-2"],
        ),
        ("GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
        (
            "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007",
            ["agpl-3"],
        ),
        ("Licensed under CC BY-NC-SA 4.0", ["cc-by-nc-sa"]),
        ("Licensed under CC BY-NC 4.0 or under CC BY.", ["cc-by-nc", "cc-by"]),
        ("https://creativecommons.org/licenses/by-sa/4.0/", ["cc-by-sa"]),
        ("Creative Commons Attribution-NonCommercial-NoDerivatives", ["cc-by-nc-nd"]),
        ("Creative Commons Namensnennung - Nicht kommerziell", ["cc-by-nc"]),
        ("Attribution - Pas d’Utilisation Commerciale", ["cc-by-nc"]),
        (
            "// SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception",
            ["apache-2-llvm"],
        ),
        (BSD_CLAUSES, ["bsd-2-clause"]),
        (
            f"{BSD_CLAUSES} 3. No name may be used to endorse or promote products",
            ["bsd-3-clause"],
        ),
        (
            "Tous droits réservés. GPLv2 or MPL 2.0",
            ["rights-reserved", "gpl-2", "mpl-2"],
        ),
        (
            "Wir kommen mit. Submit license plates to the Apache general in cc by Monday.",
            [],
        ),
    ],
)
def test_notices_get_their_most_specific_label(text, expected):
    assert labels(text) == expected


def test_every_rule_has_a_keyword_in_its_pattern():
    assert len(load_default_rules()) > 200
    for rule in load_default_rules():
        assert set(rule.keywords) & set(re.findall(r"\w+", rule.pattern)), rule


def test_rule_matches_only_when_keyword_is_present():
    rules = RuleSet([Rule("x", ("key",), "free to use", 1.0)])
    assert (labels("free to use", rules), labels("key: free to use", rules)) == (
        [],
        ["x"],
    )


def test_containment_takes_precedence_over_priority():
    inner, outer, overlapping, same_span, disjoint = (
        Finding(*fields, "x", 1.0)
        for fields in [(2, 3, 0), (1, 5, 5), (4, 8, 7), (1, 5, 6), (7, 9, 9)]
    )
    assert resolve_overlaps([disjoint, same_span, overlapping, outer, inner]) == [
        outer,
        disjoint,
    ]


def test_reports_every_occurrence_of_watched_phrases(spark):
    result_df = scan_licenses(
        make_corpus(spark, ["no No no, CC BY-NC-ND"]),
        {"no no": "no", "CC by nc": "cc-by-nc"},
    )
    assert rows(result_df, "watched.start", "findings.label") == [
        ([0, 1, 3], ["cc-by-nc-nd"])
    ]


def test_counts_words_in_edge_case_rows(spark):
    actual = scan_licenses(
        make_corpus_with_conflicting_columns(spark, EDGE_CASE_ROWS)
    ).collect()
    assert_same_rows(
        actual,
        [
            (doc_id, len(tokenize_alphanumeric(text)), [], [])
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert scan_licenses(make_corpus(spark, [])).collect() == []


def test_query_matches_naive_search(spark, medium_folder):
    rows_by_id = {
        row.doc_id: row for row in license_scan(spark, medium_folder).collect()
    }
    for doc in read_records(medium_folder, "documents"):
        words, row = tokenize_alphanumeric(doc["text"]), rows_by_id[doc["doc_id"]]
        matches = {
            start: label
            for phrase, label in WATCHED_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        offset_bounds = (min(matches, default=None), max(matches, default=None))
        expected_labels = sorted({*matches.values()})
        assert row[1:6] == (
            len(words),
            len(matches),
            *offset_bounds,
            ",".join(expected_labels),
        )
        assert set(expected_labels) <= set(row.labels.split(",")) and (
            row.score > 0
        ) == bool(row.labels)
    assert any("gpl-3" in row.labels for row in rows_by_id.values())
