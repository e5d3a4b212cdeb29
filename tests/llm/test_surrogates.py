"""Tests for replacing PII with surrogates. All names, numbers, addresses and credentials here are fictitious."""

import hmac
import re

from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus_with_conflicting_columns,
    make_corpus,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    read_records,
    rows,
)
from turfworks.llm.names import CYRILLIC, GREEK, LATIN
from turfworks.llm.queries import pii_surrogates
from turfworks.llm.surrogates import assign_surrogates, hmac_sha256, replace_entities

KEY = b"a key for tests"

# Maps each PII mention to the regex its surrogate must match.
SURROGATE_PATTERNS = {
    "al.b7@mail.example.org": r"[a-z]{2}\.[a-z]\d@[a-z]{4}\.[a-z]{7}\.org",
    "ИВАН@ПОЧТА.РФ": r"[А-Я]{4}@[А-Я]{5}\.РФ",
    "+1 (212) 555-0147": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "+49 30 1234 5678": r"\+49 \d\d \d{4} \d{4}",
    "078-05-1120": r"\d{3}-\d\d-\d{4}",
    "192.0.2.17": r"(\d{1,3}\.){3}\d{1,3}",
    "00:1a:2b:3c:4d:5e": r"(\d[0-9a-f]:){5}\d[a-f]",
    'token = "00ff00ff00ff00ff00ff"': r'token = "(\d\d[a-f]{2}){5}"',
    "password: Hunter2-Hunter2": r"password: [A-Z][a-z]{5}\d-[A-Z][a-z]{5}\d",
    "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}",
    "GB82 WEST 1234 5698 7654 32": r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d",
}


def pseudonymize_texts(spark, texts: list[str], key: bytes = KEY) -> list[str]:
    return [
        text
        for _, text in rows(
            replace_entities(make_corpus(spark, texts), key), "doc_id", "text"
        )
    ]


def test_surrogates_preserve_format_pass_checksums_and_are_deterministic_per_key(spark):
    texts = [f"See {mention}, now." for mention in SURROGATE_PATTERNS]
    pseudonymized = pseudonymize_texts(spark, texts)
    for text, (mention, pattern) in zip(
        pseudonymized, SURROGATE_PATTERNS.items(), strict=True
    ):
        assert re.fullmatch(rf"See {pattern}, now\.", text) and mention not in text
    card, iban = (text[4:-6].replace(" ", "") for text in pseudonymized[-2:])
    assert (
        sum(sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in enumerate(card))
        % 10
        == 0
    )
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert pseudonymize_texts(spark, texts[::-1]) == pseudonymized[::-1]
    assert set(pseudonymize_texts(spark, texts, b"another key")).isdisjoint(
        pseudonymized
    )


def test_surrogates_are_consistent_across_formats_and_documents(spark, as_if_large):
    texts = ["212-555-0147 al@example.org", "+1 (212) 555-0147 AL@EXAMPLE.ORG"]
    first, second, names_text = pseudonymize_texts(
        spark, [*texts, "Mrs. Ada Quill met Ms Quill. Ada left."]
    )
    area, exchange, line, email = re.split("[- ]", first)
    assert second == f"+1 ({area}) {exchange}-{line} {email.upper()}"
    assert re.fullmatch(
        r"Mrs\. (\w+) (\w+) met Ms \2\. \1 left\.", names_text
    ) and not re.search("Ada|Quill", names_text)


def test_name_surrogates_preserve_gender_and_script(spark):
    people = {
        "Jane Quill": (LATIN, "f"),
        "Mr. Zed Vance": (LATIN, "m"),
        "Ольга Крылова": (CYRILLIC, "f"),
        "Иван Крылов": (CYRILLIC, "m"),
        "Νικόλαος Ζήσης": (GREEK, "m"),
    }
    for text, (name, (script, gender)) in zip(
        pseudonymize_texts(spark, [*people]), people.items(), strict=True
    ):
        *_, given_name, surname = text.split()
        assert given_name in script.given_names[gender] or given_name.endswith(
            script.given_endings[gender]
        )
        assert surname.lower().endswith(
            tuple(
                s.lower() + script.surname_endings[gender] for s in script.surname_stems
            )
        )
        assert {given_name, surname}.isdisjoint(name.split())


def test_surrogates_stay_unique_when_value_space_is_exhausted(spark):
    entities = [("phone", f"{n:02}", None) for n in range(70)] + [
        ("surname", f"name{n}", "f") for n in range(200)
    ]
    assignments = rows(
        assign_surrogates(
            make_df(spark, "kind STRING, value STRING, gender STRING", entities * 2),
            KEY,
        )
    )
    surrogates = {surrogate for _, _, surrogate in assignments}
    assert len(assignments) == len(surrogates) == len(entities)
    assert surrogates.isdisjoint(value for _, value, _ in entities)


def test_pii_free_and_edge_case_rows_are_unchanged(spark):
    clean_text = "Order 4111111111111112 of 2019-08-01, v1.2.3.4.5 or 300.1.1.1, a@b, token: ordinary, New York, Anna."
    records = [*EDGE_CASE_ROWS, (7, clean_text)]
    result_df = replace_entities(
        make_corpus_with_conflicting_columns(
            spark, [*records, *[(None, "Dr. Quill")] * 2]
        ),
        KEY,
    )
    assert not re.search("Python|InArrow|Pandas", get_executed_plan(result_df))
    assert_same_rows(
        result_df.where("n_entities = 0").collect(),
        [(*record, 0, []) for record in records],
    )
    assert (
        rows(result_df.where("n_entities > 0").drop("text"))
        == [(None, 1, ["surname"])] * 2
    )
    assert pseudonymize_texts(spark, []) == []


def test_hmac_sha256_matches_standard_library(spark):
    for key in (KEY, KEY * 9):
        (digest,) = spark.range(1).select(hmac_sha256(key, lit("é"))).first()
        assert digest == hmac.digest(key, "é".encode(), "sha256").hex()


def test_query_replaces_all_emails_phone_numbers_ips_and_tokens(spark, medium_folder):
    rows_by_id = {
        row.doc_id: row for row in pii_surrogates(spark, medium_folder).collect()
    }
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|[0-9a-fA-F]{40}"
    )
    for doc in read_records(medium_folder, "documents"):
        row, mentions = rows_by_id[doc["doc_id"]], pii_pattern.findall(doc["text"])
        assert not any(mention in row.text for mention in mentions)
        assert row.n_entities >= len(mentions) and (row.n_entities == 0) == (
            row.text == doc["text"]
        )
        assert row.n_entities == 0 or re.search(r"\d", doc["text"])
    assert any(row.n_entities for row in rows_by_id.values())
