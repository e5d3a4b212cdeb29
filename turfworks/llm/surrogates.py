"""Pseudonymise personal data with keyed surrogates, using only native Spark expressions.

Each surrogate is derived from an HMAC of its entity, so it can only be reproduced with the key.
Surrogates preserve format: names keep their gender and script, numbers keep their layout and valid
check digits, and addresses and secrets keep their character classes.

Surrogates are assigned once for the whole corpus, so every mention of an entity gets the same one
(coreference), no two entities share one, and none matches a real entity in the corpus (uniqueness).
Collisions are retried with a new seed. If a format's value space is nearly exhausted, later attempts
generate longer values to preserve uniqueness.

Null text stays null, and text without entities is unchanged.
"""

from collections.abc import Callable, Sequence
from hashlib import sha256
from itertools import count
from string import digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    format_string,
    get,
    initcap,
    left,
    length,
    lit,
    mode,
    pmod,
    regexp_count,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from turfworks.llm import pii
from turfworks.llm.names import CASELESS_LETTERS, LATIN, SCRIPTS, Script
from turfworks.llm.rows import ROW_KEY, row_key_condition
from turfworks.operators.joins import broadcast_if_small, lookup_join
from turfworks.plans.scratch import materialise, materialise_and_measure

_ENTITY_KEY = ["kind", "value"]
_FULL_LENGTH_ATTEMPTS = 8
_HMAC_BLOCK_BYTES = 64


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id``, the pseudonymised ``text``, and the detected ``n_entities`` and ``kinds``.

    Once a name is detected in a document, its standalone occurrences there are also replaced.
    """
    parts = materialise(pii.extract_mention_parts(docs))
    entities = parts.filter(col("kind").isNotNull())
    replaced = lookup_join(
        entities, assign_surrogates(entities, key), _ENTITY_KEY
    ).withColumn("text", _format_surrogate())
    unchanged = parts.filter(col("kind").isNull()).withColumn("text", col("surface"))
    edits = broadcast_if_small(
        replaced.unionByName(unchanged, allowMissingColumns=True)
        .groupBy(*ROW_KEY)
        .agg(
            collect_set(struct("mention", "part", "text", "kind")).alias("pieces"),
            collect_set(
                when(col("kind").isin(pii.NAME_KINDS), struct("surface", "text"))
            ).alias("names"),
        )
    )
    texts = docs.select("doc_id", "text")
    kinds = coalesce(array_compact("pieces.kind"), array().cast("array<string>"))
    return texts.join(edits, row_key_condition(texts, edits), "left").select(
        texts["doc_id"],
        when(col("pieces").isNull(), col("text"))
        .otherwise(_rebuild_text())
        .alias("text"),
        size(kinds).cast("long").alias("n_entities"),
        sort_array(array_distinct(kinds)).alias("kinds"),
    )


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``value``, using ``gender`` for names.

    If several entities generate the same unused surrogate, it goes to the smallest entity key.
    """
    family = (
        when(col("kind").isin(pii.NAME_KINDS), "name")
        .otherwise(col("kind"))
        .alias("family")
    )
    pending = mentions.groupBy(*_ENTITY_KEY, family).agg(
        mode("gender", True).alias("gender")
    )
    pending, pending_count = materialise_and_measure(pending, F.count("*"))
    reserved = pending.select("family", col("value").alias("surrogate"))
    for attempt in count():
        seed = hmac_sha256(key, concat_ws(":", lit(attempt), *_ENTITY_KEY))
        candidates = pending.withColumn("seed", seed).withColumn(
            "surrogate", explode(array(_generate_candidate(attempt)))
        )
        assigned, assigned_count = materialise_and_measure(
            candidates.join(
                reserved.select("family", "surrogate"),
                ["family", "surrogate"],
                "left_anti",
            )
            .groupBy("family", "surrogate")
            .agg(F.min(struct(*_ENTITY_KEY)).alias("entity"))
            .select("family", "surrogate", "entity.*"),
            F.count("*"),
        )
        reserved = reserved.unionByName(assigned, allowMissingColumns=True)
        pending_count = pending_count - assigned_count
        if pending_count == 0:
            return reserved.filter(col("kind").isNotNull()).select(
                *_ENTITY_KEY, "surrogate"
            )
        pending = materialise(
            pending.join(assigned.select(*_ENTITY_KEY), _ENTITY_KEY, "left_anti")
        )


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex HMAC-SHA-256 of a string. Query plans expose the padded key, so keep them private."""
    padded_key = (sha256(key).digest() if len(key) > _HMAC_BLOCK_BYTES else key).ljust(
        _HMAC_BLOCK_BYTES, b"\0"
    )
    inner_pad, outer_pad = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(inner_pad, message.cast("binary")), 256))
    return sha2(concat(outer_pad, inner_hash), 256)


def _generate_candidate(attempt: int) -> Column:
    """Generate a candidate surrogate for the entity's ``value`` from its ``seed``."""
    kind, value = col("kind"), col("value")
    extra_digits = _randomise_characters(
        lit("0" * max(0, attempt + 1 - _FULL_LENGTH_ATTEMPTS)), "growth"
    )
    randomised = concat(_randomise_characters(value, "value"), extra_digits)

    card = concat(left(value, lit(1)), substr(randomised, lit(3)))
    card = concat(
        card, ((10 - pii.luhn_checksum(concat(card, lit("0")))) % 10).cast("string")
    )
    country = left(value, lit(2))
    account = substr(randomised, lit(5))
    check_digits = 98 - pii.iban_remainder(concat(country, lit("00"), account))
    tld = substring_index(value, ".", -1)
    email_prefix = left(randomised, length(value) - length(tld))
    octets = [
        _seeded_int(bound, "octet", index) + 1
        for index, bound in enumerate((223, 254, 254, 254))
    ]
    return (
        when(
            kind.isin(pii.NAME_KINDS),
            _dispatch_by_script(value, lambda script: _generate_name(script, attempt)),
        )
        .when(kind == "card", card)
        .when(kind == "iban", format_string("%s%02d%s", country, check_digits, account))
        .when(kind == "email", concat(extra_digits, email_prefix, tld))
        .when(kind == "ipv4", concat(concat_ws(".", *octets), extra_digits))
        .otherwise(randomised)
    )


def _generate_name(script: Script, attempt: int) -> Column:
    """Pick a predefined name on the first attempt, then synthesise a longer one on each retry."""
    syllables = concat(
        *(
            _seeded_letter(lit(letters), "syllable", letters, index)
            for index in range(attempt + 1)
            for letters in (script.consonants, script.vowels)
        )
    )

    def sample_name(names: Sequence[str]) -> Column:
        return get(
            lit([name.lower() for name in names]), _seeded_int(len(names), "name")
        )

    def build_gendered_name(gender: str) -> Column:
        surname = concat(
            sample_name(script.surname_stems), lit(script.surname_endings[gender])
        )
        given_name = sample_name(script.given_names[gender])
        if attempt:
            given_name = concat(syllables, lit(script.given_endings[gender]))
            surname = concat(syllables, surname)
        return when(col("kind") == "surname", surname).otherwise(given_name)

    is_female = coalesce(col("gender") == "f", _seeded_int(2, "gender") == 0)
    return when(is_female, build_gendered_name("f")).otherwise(build_gendered_name("m"))


def _randomise_characters(text: Column, salt: str) -> Column:
    """Randomise digits and letters, preserving character class, script and case. Hex strings stay hex."""
    is_hex = text.rlike(r"^[\p{XDigit}:]*$")

    def replace_character(character: Column, index: Column) -> Column:
        caseless = (
            when(character.rlike(rf"\p{{Is{name}}}"), letters)
            for name, letters in CASELESS_LETTERS.items()
        )
        cased = _dispatch_by_script(
            character, lambda script: lit(script.consonants + script.vowels)
        )
        alphabet = (
            when(character.rlike(r"\p{N}"), digits)
            .when(~character.rlike(r"\p{L}"), character)
            .when(is_hex, hexdigits[10:16])
            .otherwise(coalesce(*caseless, cased))
        )
        return _seeded_letter(
            when(character.rlike(r"\p{Lu}"), upper(alphabet)).otherwise(alphabet),
            salt,
            index,
        )

    return array_join(transform(pii.split_characters(text), replace_character), "")


def _dispatch_by_script(text: Column, build_expr: Callable[[Script], Column]) -> Column:
    non_latin = (
        when(text.rlike(rf"\p{{Is{script.name}}}"), build_expr(script))
        for script in SCRIPTS
        if script is not LATIN
    )
    return coalesce(*non_latin, build_expr(LATIN))


def _seeded_letter(alphabet: Column, *salts: Column | str | int) -> Column:
    return substr(alphabet, _seeded_int(length(alphabet), *salts) + 1, lit(1))


def _seeded_int(bound: Column | int, *salts: Column | str | int) -> Column:
    return pmod(xxhash64("seed", *map(lit, salts)), lit(bound)).cast("int")


def _format_surrogate() -> Column:
    """Format the ``surrogate`` with the separators and case of the original ``surface`` form."""
    kind = col("kind")
    surface = col("surface")
    surrogate = col("surrogate")

    def replace_alphanumeric(character: Column, index: Column) -> Column:
        position = regexp_count(left(surface, index + 1), lit("[0-9A-Z]"))
        return when(
            character.rlike("[0-9A-Z]"), substr(surrogate, position, lit(1))
        ).otherwise(character)

    number = array_join(
        transform(pii.split_characters(surface), replace_alphanumeric), ""
    )
    return (
        when(
            kind.isin(pii.NUMBER_KINDS),
            concat(number, substr(surrogate, length("value") + 1)),
        )
        .when(kind.isin(pii.NAME_KINDS), initcap(surrogate))
        .when(surface == upper(surface), upper(surrogate))
        .otherwise(surrogate)
    )


def _rebuild_text() -> Column:
    """Rebuild ``text`` by interleaving the segments between mentions with the replacement ``pieces``."""

    def replace_name(segment: Column, name: Column) -> Column:
        pattern = concat(
            lit(pii.WORD_START + r"\Q"), name.surface, lit(r"\E" + pii.WORD_END)
        )
        return when(
            segment.contains(name.surface), regexp_replace(segment, pattern, name.text)
        ).otherwise(segment)

    def build_piece(segment: Column, index: Column) -> Column:
        replaced = aggregate(sort_array("names"), segment, replace_name)
        null_kind = lit(None).cast("string")
        return struct(
            index.alias("mention"),
            lit(-1).alias("part"),
            replaced.alias("text"),
            null_kind.alias("kind"),
        )

    pieces = concat(
        transform(split("text", pii.MENTION_PATTERN), build_piece), "pieces"
    )
    return array_join(sort_array(pieces).text, "")
