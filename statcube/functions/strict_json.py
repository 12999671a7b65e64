"""Strict JSON parsing on top of Spark's lenient parser."""

from collections.abc import Iterable

from statcube.functions.sql import let, literal

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches everything up to and including the next bracket that is not inside a string.
_NEXT_BRACKET_PATTERN = rf'(?s)(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)*+.?'

# Spark stops reading after the first JSON value and ignores trailing content. Parsing
# ``[<text>, <sentinel>]`` instead verifies that the text is exactly one value.
_END_SENTINEL = "statcube:end-of-text"


def parse_object_array(text: str, element_type: str, field: str) -> str:
    """Parse ``text`` as an array of ``element_type``; null unless it is one JSON array of objects.

    ``element_type`` must be a struct or map type in which ``field`` is a string.
    """
    wrapped = f"""concat('[', {text}, ',[{{"{field}":"{_END_SENTINEL}"}}]]')"""
    parsed = (
        f"from_json({wrapped}, 'array<array<{element_type}>>', {_STRICT_JSON_OPTIONS})"
    )
    has_sentinel = f"get(get(parts, 1), 0)['{field}'] = '{_END_SENTINEL}'"
    return _first_element_if_valid(
        parsed, f"{has_sentinel} AND NOT exists(parts[0], item -> item IS NULL)"
    )


def parse_object_fields(text: str, value_type: str) -> str:
    """Parse ``text`` as a map of field name to ``value_type``; null unless it is one JSON object."""
    wrapped = f"""concat('[', {text}, ',{{"{_END_SENTINEL}":0}}]')"""
    parsed = f"from_json({wrapped}, 'array<map<string,{value_type}>>', {_STRICT_JSON_OPTIONS})"
    return _first_element_if_valid(
        parsed, f"map_contains_key(get(parts, 1), '{_END_SENTINEL}')"
    )


def is_json_object_response(status: str, body: str) -> str:
    """Return true if the status is below 400 and the entire body is one JSON object, else false."""
    return (
        f"IF({status} < 400, {parse_object_fields(body, 'string')} IS NOT NULL, false)"
    )


def quote_numbers(text: str, fields: Iterable[str]) -> str:
    """Quote bare numbers under the given keys so that parsing preserves their formatting."""
    pattern = (
        rf"""("(?:{"|".join(fields)})"\s*+:\s*+)({_NUMBER_PATTERN})(?=\s*+[,}}])"""
    )
    return f"""regexp_replace({text}, {literal(pattern)}, '$1"$2"')"""


def quote_values(text: str, fields: Iterable[str]) -> str:
    """Quote the values in a JSON array of objects that parsing would otherwise reformat.

    These are each object's top-level numbers under the given keys, and entire nested values, which
    lose only the whitespace between their tokens. Invalid input never becomes a valid array.
    """
    depth_delta = "CASE WHEN right(t, 1) IN ('[', '{') THEN 1 WHEN right(t, 1) IN (']', '}') THEN -1 END"
    depths = _prefix_sum(
        f"array_prepend(transform(tokens, t -> coalesce({depth_delta}, 0)), 0)"
    )
    minified = f"regexp_replace(t, {literal(rf'({_STRING_PATTERN})|\s++')}, '$1')"
    escaped = let(
        "json", f"to_json(array({minified}))", "substring(json, 3, length(json) - 4)"
    )
    numbers_quoted = quote_numbers("t", fields)
    rewritten = f"""CASE
        WHEN depth > 2 THEN concat({escaped}, IF(depth + {depth_delta} = 2, '"', ''))
        WHEN depth + {depth_delta} = 3 THEN regexp_replace({numbers_quoted}, r'.\\z', '"$0')
        ELSE {numbers_quoted}
    END"""
    joined_tokens = (
        f"array_join(zip_with(tokens, {depths}, (t, depth) -> {rewritten}), '')"
    )
    nested_quoted = let(
        "tokens",
        f"regexp_extract_all({text}, {literal(_NEXT_BRACKET_PATTERN)}, 0)",
        joined_tokens,
    )
    return f"""CASE
        WHEN NOT {text} RLIKE {literal(r":\s*+[\[{]")} THEN {quote_numbers(text, fields)}
        WHEN {parse_object_array(text, "struct<_:string>", "_")} IS NOT NULL THEN {nested_quoted}
    END"""


def get_variant_string(variant: str, path: str = "$") -> str:
    """Return the JSON string at ``path`` of a variant, or null for any other type."""
    return _get_variant_typed(variant, path, "STRING")


def get_variant_integer(variant: str, path: str = "$") -> str:
    """Return the JSON integer at ``path`` of a variant, or null for any other type."""
    return _get_variant_typed(variant, path, "BIGINT")


def get_variant_array(variant: str, path: str = "$") -> str:
    """Return the JSON array at ``path`` as an array of variants, or null for any other type."""
    return f"try_variant_get({variant}, '{path}', 'array<variant>')"


def _get_variant_typed(variant: str, path: str, sql_type: str) -> str:
    actual_type = f"schema_of_variant(variant_get({variant}, '{path}'))"
    return f"IF({actual_type} = '{sql_type}', try_variant_get({variant}, '{path}', '{sql_type}'), NULL)"


def _prefix_sum(values: str) -> str:
    """Compute prefix sums by stride doubling, since an array cannot be extended in place."""
    strides = "sequence(0, int(log2(size(terms))))"
    step = "transform(sums, (x, i) -> x + coalesce(get(sums, i - shiftleft(1, stride)), 0))"
    return let(
        "terms", values, f"aggregate({strides}, terms, (sums, stride) -> {step})"
    )


def _first_element_if_valid(parsed: str, condition: str) -> str:
    return let("parts", parsed, f"IF(size(parts) = 2 AND {condition}, parts[0], NULL)")
