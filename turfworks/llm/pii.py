"""Detect PII and secrets using only native Spark expressions.

A single regular expression finds all *mentions* in a text. The matching detector then splits each
mention into *parts*: entities, and context that is preserved, such as a title, a country code or
``token =``. An entity is identified by its ``kind`` and normalized ``value``, so "555-123-4567" and
"(555) 123 4567" are the same entity.

Card numbers and IBANs must pass checksum validation. Names are detected after a title, or as a known
given name followed by a capitalized word, for the scripts in :mod:`turfworks.llm.names`.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    conv,
    left,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    struct,
    substr,
    transform,
    when,
)

from turfworks.llm.names import SCRIPTS, TITLES
from turfworks.llm.rows import ROW_KEY, select_keyed_texts

NAME_KINDS = ["given_name", "surname"]
NUMBER_KINDS = ["phone", "card", "national_id", "iban"]


def _regex_alternation(alternatives: Iterable[str]) -> str:
    return f"(?:{'|'.join(alternatives)})"


_GIVEN_NAMES = {
    gender: [name for script in SCRIPTS for name in script.given_names[gender]]
    for gender in "fm"
}
_TITLE = rf"(?=\p{{Lu}}){_regex_alternation(title for titles in TITLES.values() for title in titles)}\.? "
_GIVEN_NAME = (
    rf"(?=\p{{Lu}}){_regex_alternation(_GIVEN_NAMES['f'] + _GIVEN_NAMES['m'])}"
)
_NAME = r"(?:O['’]|Ma?c)?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_SECRET_NAME = r"(?i:token|secret|passw(?:or)?d|(?:api|access|secret|private)[_-]?key)"

# Each detector is a list of (kind, pattern) parts; parts with no kind are preserved. The first match is used.
DETECTORS: list[list[tuple[str | None, str]]] = [
    [
        (
            "email",
            r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
        )
    ],
    [("ipv4", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)")],
    [("national_id", r"\d{3}-\d{2}-\d{4}")],
    [
        (None, r"(?:\+1[ .-]?)?"),
        ("phone", r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"),
    ],
    [
        (None, r"\+\d{1,3}[ .-]"),
        (
            "phone",
            r"(?=(?:\D{0,2}\d){7})(?:\(\d{1,4}\) ?)?\d{1,10}(?:[ .-]\d{2,8}){0,4}",
        ),
    ],
    [(None, r"\+\d{2}"), ("phone", r"\d{7,13}")],
    [("card", r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}")],
    [("iban", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?")],
    [
        (
            "hex_address",
            r"\p{XDigit}{1,4}+(?::\p{XDigit}{1,4}){7}|\p{XDigit}{2}(?::\p{XDigit}{2}){5}",
        )
    ],
    [
        (None, rf"{_SECRET_NAME}[\"']? ?[:=] ?[\"']"),
        ("secret", r"[^\s\"']{5,}[\p{L}\p{N}]"),
    ],
    [
        (None, rf"{_SECRET_NAME} ?[:=] ?|Bearer "),
        ("secret", r"(?=[\w./+-]{0,63}\d)[\w./+-]{7,}[^\W_]"),
    ],
    [
        (None, r"AKIA|gh[pousr]_|xox[abps]-|sk_(?:live|test)_"),
        ("secret", r"[^\W_][\w-]{15,}"),
    ],
    [(None, r"[\"']"), ("secret", r"\p{XDigit}{32,}"), (None, r"[\"']")],
    [(None, _TITLE), ("given_name", _NAME), (None, " "), ("surname", _NAME)],
    [(None, _TITLE), ("surname", _NAME)],
    [("given_name", _GIVEN_NAME), (None, " "), ("surname", _NAME)],
]

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
MENTION_PATTERN = (
    WORD_START
    + _regex_alternation(
        "".join(f"(?:{part})" for _, part in parts) for parts in DETECTORS
    )
    + WORD_END
)


def extract_mention_parts(docs: DataFrame) -> DataFrame:
    """Return one row per mention part, with the row key, ``mention`` and ``part`` indices, and ``surface`` text.

    Entities are identified by ``kind`` and ``value``. For names, ``gender`` is inferred from the mention.
    """
    matches = regexp_extract_all("text", lit(MENTION_PATTERN), 0)
    mentions = select_keyed_texts(docs).select(
        *ROW_KEY, posexplode(matches).alias("mention", "found")
    )
    parts = mentions.select(
        *ROW_KEY,
        "mention",
        _infer_gender(col("found")).alias("gender"),
        posexplode(_cut(col("found"))).alias("part", "piece"),
    ).select(*ROW_KEY, "mention", "part", "gender", "piece.*")

    kind = col("kind")
    surface = col("surface")
    value = col("value")
    normalized = (
        when(kind.isin(NUMBER_KINDS), regexp_replace(surface, "[^0-9A-Z]", ""))
        .when(kind == "secret", surface)
        .otherwise(lower(surface))
    )
    is_valid = when(kind == "card", luhn_checksum(value) == 0).when(
        kind == "iban", iban_remainder(value) == 1
    )
    return parts.withColumn("value", normalized).withColumn(
        "kind", when(is_valid.otherwise(True), kind)
    )


def split_characters(text: Column) -> Column:
    """Split a string column into an array of characters."""
    return regexp_extract_all(text, lit("(?s)."), 0)


def luhn_checksum(digits: Column) -> Column:
    """Compute the Luhn checksum, which is 0 for a valid card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (position % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    return (
        aggregate(
            transform(split_characters(reverse(digits)), weight_digit),
            lit(0),
            lambda a, b: a + b,
        )
        % 10
    )


def iban_remainder(iban: Column) -> Column:
    """Compute the ISO 7064 mod-97 remainder, which is 1 for a valid IBAN."""
    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    numbers = transform(
        split_characters(rotated), lambda character: conv(character, 36, 10).cast("int")
    )
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )


def _cut(mention: Column) -> Column:
    """Split a mention into parts using the first matching detector, or treat it as a secret if none match."""

    def make_part(kind: str | None, surface: Column) -> Column:
        return struct(lit(kind).cast("string").alias("kind"), surface.alias("surface"))

    candidates = []
    for detector in DETECTORS:
        regex = "^" + "".join(f"({pattern})" for _, pattern in detector) + "$"
        parts = (
            make_part(kind, regexp_extract(mention, regex, group))
            for group, (kind, _) in enumerate(detector, 1)
        )
        candidates.append(when(mention.rlike(regex), array(*parts)))
    return coalesce(*candidates, array(make_part("secret", mention)))


def _infer_gender(mention: Column) -> Column:
    by_title = [
        when(mention.rlike(rf"^{_regex_alternation(TITLES[gender])}\.? "), gender)
        for gender in "fm"
    ]
    by_name = [
        when(
            mention.rlike(f"(?:^| ){_regex_alternation(_GIVEN_NAMES[gender])} "), gender
        )
        for gender in "fm"
    ]
    return coalesce(*by_title, *by_name)
