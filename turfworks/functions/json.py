"""Parse the top-level members of a JSON object, preserving numbers and nested values verbatim.

``from_json`` validates the syntax and decodes keys and strings, but it reformats other values (1.50
becomes 1.5, 10000000.0 becomes 1.0E7), loses their JSON type and ignores trailing text. Migration
checks need to detect all three, so each value's raw text is extracted from the payload.

Most payloads have no escapes and nest at most one flat object. A fast path validates and splits those
in a single regex pass, and only the rest also go through ``from_json``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    from_json,
    get,
    lit,
    map_entries,
    map_from_arrays,
    regexp_extract_all,
    reverse,
    rtrim,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
    zip_with,
)

from turfworks.functions.arrays import bind

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITE_SPACE = " \t\r\n"
_OPTIONAL_SPACE = f"[{_WHITE_SPACE}]*+"
_STRING = r'"(?:[^"\\]++|\\.)*+"'


def _build_nested_pattern(depth: int) -> str:
    """Build a regex matching an array or object nested at most ``depth`` levels deep."""
    nested = f"|{_build_nested_pattern(depth - 1)}" if depth > 1 else ""
    return rf'[\[{{](?:{_STRING}|[^"\[\]{{}}]++{nested})*+[\]}}]'


_MEMBER = (
    rf"\G{_OPTIONAL_SPACE}[{{,]{_OPTIONAL_SPACE}{_STRING}{_OPTIONAL_SPACE}:{_OPTIONAL_SPACE}"
    rf"({_STRING}|[\w.+-]++|{_build_nested_pattern(4)})"
    rf"(?={_OPTIONAL_SPACE}(?:,|\}}{_OPTIONAL_SPACE}\z))"
)
_TOKEN = rf'(?s)(?:{_STRING}|[^"\[\]{{}},:]++)++|.'

_PLAIN_STRING = r'"[^"\\\x00-\x1F]*+"'
_PLAIN_SCALAR = rf"(?:{_PLAIN_STRING}|-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|true|false|null)"
_PLAIN_KEY = f"{_OPTIONAL_SPACE}{_PLAIN_STRING}{_OPTIONAL_SPACE}:{_OPTIONAL_SPACE}"
_FLAT_OBJECT = rf"\{{{_PLAIN_KEY}{_PLAIN_SCALAR}{_OPTIONAL_SPACE}(?:,{_PLAIN_KEY}{_PLAIN_SCALAR}{_OPTIONAL_SPACE})*+\}}"
_PLAIN_MEMBER_OR_REST = rf"(?s)(?:\A{_OPTIONAL_SPACE}\{{|(?!\A),){_PLAIN_KEY}(?:{_PLAIN_SCALAR}|{_FLAT_OBJECT}){_OPTIONAL_SPACE}|.++"


def object_members(payload: Column) -> Column:
    """Return an array of (name, kind, value), one per distinct key, or null if the payload is not an object.

    ``kind`` is 'array', 'boolean', 'number', 'object' or 'string', or null for a JSON null. Strings
    are decoded and other values keep their raw text. For duplicate keys, the last member is kept.
    """

    def parse_plain_member(fragment: Column) -> Column:
        raw_value = trim(split(fragment, '"', 3)[2], lit(f":{_WHITE_SPACE}"))
        name = substring_index(substring_index(fragment, '"', 2), '"', -1)
        return bind(
            raw_value, lambda raw: _build_member_struct(name, raw, trim(raw, lit('"')))
        )

    def build_members_from_map(decoded: Column) -> Column:
        entries = map_entries(decoded)
        raw_values = _extract_raw_values(payload, decoded)
        members = zip_with(
            entries,
            raw_values,
            lambda entry, raw: _build_member_struct(entry["key"], raw, entry["value"]),
        )
        return when(decoded.isNotNull(), members)

    def parse_members(fragments: Column) -> Column:
        member_count = size(fragments) - 1
        is_plain = (member_count > 0) & (
            rtrim(get(fragments, member_count), lit(_WHITE_SPACE)) == "}"
        )
        return when(
            is_plain, transform(F.slice(fragments, 1, member_count), parse_plain_member)
        ).otherwise(
            bind(
                from_json(payload, "map<string,string>", _STRICT_JSON_OPTIONS),
                build_members_from_map,
            )
        )

    fragments = regexp_extract_all(payload, lit(_PLAIN_MEMBER_OR_REST), 0)
    return bind(bind(fragments, parse_members), _deduplicate_members)


def object_values(payload: Column) -> Column:
    """Return the result of :func:`object_members` as a map from key to value."""
    return bind(
        object_members(payload),
        lambda members: map_from_arrays(members["name"], members["value"]),
    )


def _build_member_struct(name: Column, raw_value: Column, decoded: Column) -> Column:
    kind = (
        when(raw_value.startswith('"'), "string")
        .when(raw_value.startswith("{"), "object")
        .when(raw_value.startswith("["), "array")
        .when(raw_value.isin("true", "false"), "boolean")
        .when(raw_value != "null", "number")
    )
    value = when(raw_value.startswith('"'), decoded).when(
        raw_value != "null", raw_value
    )
    return struct(name.alias("name"), kind.alias("kind"), value.alias("value"))


def _deduplicate_members(members: Column) -> Column:
    names = members["name"]
    deduplicated = F.filter(
        members,
        lambda member, i: array_position(reverse(names), member["name"])
        == size(names) - i,
    )
    return when(size(array_distinct(names)) == size(members), members).otherwise(
        deduplicated
    )


def _extract_raw_values(payload: Column, decoded: Column) -> Column:
    """Extract raw values with a single regex, falling back to bracket counting for unusual payloads."""
    return bind(
        regexp_extract_all(payload, lit(_MEMBER), 1),
        lambda raw_values: when(
            (size(raw_values) == size(decoded)) & (size(raw_values) > 0), raw_values
        ).otherwise(_extract_raw_values_any_depth(payload)),
    )


def _extract_raw_values_any_depth(payload: Column) -> Column:
    """Extract the raw text between each top-level colon and the end of its member."""

    def extract_values(tokens: Column) -> Column:
        def slice_value(colon: Column, end: Column) -> Column:
            raw_value = array_join(F.slice(tokens, colon + 1, end - colon - 1), "")
            return trim(raw_value, lit(_WHITE_SPACE))

        return bind(
            _find_top_level_delimiters(tokens),
            lambda delims: zip_with(delims.colons, delims.ends, slice_value),
        )

    body = substr(trim(payload, lit(_WHITE_SPACE)), lit(2))
    return bind(regexp_extract_all(body, lit(_TOKEN), 0), extract_values)


def _find_top_level_delimiters(tokens: Column) -> Column:
    """Return the 1-based token positions of each member's colon and end, or null if text follows the object."""

    def build_state(
        position: Column, depth: Column, colons: Column, ends: Column
    ) -> Column:
        return struct(
            position.alias("place"),
            depth.alias("depth"),
            colons.alias("colons"),
            ends.alias("ends"),
        )

    def consume_token(acc: Column, token: Column) -> Column:
        def append_position_if(positions: Column, condition: Column) -> Column:
            return when(
                (acc.depth == 1) & condition, array_append(positions, acc.place)
            ).otherwise(positions)

        depth_delta = (
            when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        )
        colons = append_position_if(acc.colons, token == ":")
        ends = append_position_if(
            acc.ends, token.isin(",", "}") & (size(acc.colons) > 0)
        )
        return when(
            acc.depth > 0,
            build_state(acc.place + 1, acc.depth + depth_delta, colons, ends),
        )

    empty_array = array().cast("array<int>")
    return aggregate(
        tokens, build_state(lit(1), lit(1), empty_array, empty_array), consume_token
    )
