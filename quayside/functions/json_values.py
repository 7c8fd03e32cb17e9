"""Strict, lossless JSON parsing on top of Spark's ``VARIANT`` parser.

By default, that parser ignores trailing text after the first value and normalizes numbers (``10.50`` becomes
``10.5``, and very long numbers become rounded doubles). These expressions work around both issues, and
``json_fallback`` handles input that the parser rejects. Members of nested objects are returned sorted by key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix for values encoded as a string of their raw JSON. U+FDD0 is a Unicode noncharacter reserved for internal use.
VERBATIM_TAG = "\ufdd0json:"
_VERBATIM_TAG_PATTERN = rf'\A{VERBATIM_TAG}|"{VERBATIM_TAG}([-+.0-9eE]+)"'

# Characters with special meaning in a nested path, which must be backslash-escaped in field names.
PATH_SPECIAL_CHARS_PATTERN = r"[.\[\\]"

# JSON token patterns. A safe number is one that round-trips through the parser unchanged.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SAFE_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9][0-9]{0,17})\.[0-9]{0,17}[1-9]|-?[1-9][0-9]{0,36}|0)(?![0-9.eE])"
)
_NEXT_UNSAFE_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{_STRING_PATTERN}|{_SAFE_NUMBER_PATTERN})*+)({_NUMBER_PATTERN})(?=\s*+[,\]}}])'

# Maps variant types to JSON types. Unlisted types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}

# Maps the first character of a verbatim value to its JSON type. Any other character starts a number.
_VERBATIM_JSON_TYPES = {"{": "object", "[": "array", "t": "boolean", "f": "boolean"}


def parse_json_with_checksum(text: Column, *, exact_numbers: bool = True) -> Column:
    """Parse ``[<text>, <hash of text>]`` as a variant, or return null on failure. The value is at ``$[0]``.

    With ``exact_numbers``, numbers that the parser would normalize are preserved as tagged strings, which
    :func:`json_text` and :func:`json_type` recognize. Jobs that only read keys can disable it to skip a regex pass.
    """
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
    )
    if exact_numbers:
        wrapped_json = F.regexp_replace(
            wrapped_json, _NEXT_UNSAFE_NUMBER_PATTERN, f'$1"{VERBATIM_TAG}$2"'
        )
    return F.try_parse_json(wrapped_json)


def is_single_json_value(parsed: Column, text: Column) -> Column:
    """Return whether the text was exactly one JSON value, in which case its checksum is the second parsed element."""
    return F.try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(
        F.xxhash64(text)
    ) & F.is_valid_utf8(text)


def json_type(value: Column) -> Column:
    """Return a parsed value's JSON type: ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``."""
    variant_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    text = value.cast("string")
    verbatim_type = _lookup_json_type(
        _VERBATIM_JSON_TYPES, F.substring(text, len(VERBATIM_TAG) + 1, 1)
    )
    return F.when(text.startswith(VERBATIM_TAG), verbatim_type).otherwise(
        _lookup_json_type(_JSON_TYPES, variant_type)
    )


def json_text(value: Column) -> Column:
    """Convert a parsed value to text: strings are unquoted and unescaped, nulls stay null, the rest is compact JSON."""
    return _strip_verbatim_tags(value.cast("string"))


def json_text_map(variant_map: Column) -> Column:
    """Convert each parsed value in a map to text, as :func:`json_text` does."""
    return F.transform_values(
        variant_map.cast("map<string,string>"),
        lambda _, text: _strip_verbatim_tags(text),
    )


def is_bigint(number: Column) -> Column:
    """Return whether a numeric string is an integer that fits in 64 bits, e.g. ``12``, ``12.0`` or ``1.2e1``."""
    n_integer_digits = F.length(F.regexp_extract(number, "[0-9]+", 0))
    n_digits_to_last_nonzero = F.length(
        F.regexp_replace(number, r"[.0]*(?:[eE].*)?\z|[-.]", "")
    )
    exponent = F.coalesce(
        F.regexp_substr(number, F.lit("(?<=[eE]).+")).cast("double"), F.lit(0)
    )
    return (
        F.when(
            number.rlike(r"\A-?[0-9]{1,18}\z") | (n_digits_to_last_nonzero == 0), True
        )
        .when(n_digits_to_last_nonzero > n_integer_digits + exponent, False)
        .otherwise(number.try_cast("decimal(38,0)").try_cast("bigint").isNotNull())
    )


def _lookup_json_type(type_map: dict[str, str], key: Column) -> Column:
    return F.coalesce(
        F.create_map(*(F.lit(item) for pair in type_map.items() for item in pair))[key],
        F.lit("number"),
    )


def _strip_verbatim_tags(text: Column) -> Column:
    return F.when(
        text.contains(VERBATIM_TAG), F.regexp_replace(text, _VERBATIM_TAG_PATTERN, "$1")
    ).otherwise(text)
