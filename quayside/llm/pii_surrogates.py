"""Column expressions that generate keyed, format-preserving surrogates for PII values.

An entity is identified by its kind and its normalized identity: the lowercased letters and digits of the value.
"""

from __future__ import annotations

import hashlib
import hmac
import string
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.llm.words import evaluate_once


def _char_range(first: str, length: int) -> str:
    return "".join(chr(ord(first) + offset) for offset in range(length))


# Replacement alphabet for each character class. Vowels map to vowels so that names stay pronounceable.
ALPHABETS = {
    r"\p{N}": string.digits,
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюяіїє]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхш",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": _char_range("ت", 17),
    r"\p{IsHebrew}": _char_range("א", 10),
    r"\p{IsDevanagari}": _char_range("क", 20),
    r"\p{IsHiragana}": _char_range("か", 60),
    r"\p{IsKatakana}": _char_range("カ", 60),
    r"\p{IsHangul}": _char_range("가", 200),
    r"\p{IsHan}": _char_range("一", 200),
    ".": "bcdfghjklmnprstvwz",
}

# After this many collisions, a format's value space is assumed exhausted and each further attempt adds a character.
FORMAT_PRESERVING_ATTEMPTS = 12


def build_given_name_mapping(
    given_names: Mapping[str, Sequence[str]], key: str
) -> dict[str, str]:
    """Build a keyed cyclic permutation of each name pool, so surrogates are unique and no name maps to itself."""
    mapping: dict[str, str] = {}
    for pool in given_names.values():
        names = {name.lower() for name in pool if name.isalpha()} - mapping.keys()
        cycle = sorted(
            names,
            key=lambda name: hmac.digest(key.encode(), name.encode(), hashlib.sha256),
        )
        if len(cycle) > 1:
            mapping |= zip(cycle, cycle[1:] + cycle[:1], strict=True)
    return mapping


def normalize_identity(kind: Column, value: Column) -> Column:
    """Return a value's canonical form. Emails, IP addresses and names keep punctuation; secrets are unchanged."""
    alphanumeric = F.lower(F.regexp_replace(value, r"[^\p{L}\p{N}]", ""))
    keeps_punctuation = kind.isin("email", "ipv4", "ipv6", "name")
    return (
        F.when(kind == "secret", value)
        .when(keeps_punctuation, F.lower(value))
        .otherwise(alphanumeric)
    )


def generate_surrogate(
    kind: Column, identity: Column, attempt: Column, key: str
) -> Column:
    """Generate a surrogate identity of the same kind, script and format, seeded by the key and attempt number."""
    seed = F.sha2(
        F.concat_ws("\x1f", F.lit(key), kind, identity, attempt, F.lit(key)), 256
    )
    template = F.concat(
        identity,
        F.repeat(F.right(identity, F.lit(1)), attempt - FORMAT_PRESERVING_ATTEMPTS + 1),
    )

    def generate_from_seed(seed: Column) -> Column:
        is_hex = (kind == "ipv6") | (kind == "secret") & identity.rlike(
            "^[0-9A-Fa-f-]+$"
        )
        characters = F.transform(
            F.split(template, ""),
            lambda char, i: _substitute_char(char, _seeded_random_int(seed, i), is_hex),
        )
        # Addresses from 240.0.0.0 upward are reserved, so the surrogate never matches a real host.
        octets = [
            240 + _seeded_random_int(seed, F.lit(0)) % 15,
            *(_seeded_random_int(seed, F.lit(i)) % 256 for i in (1, 2, 3)),
        ]
        return evaluate_once(
            F.array_join(characters, ""),
            lambda surrogate: F.when(kind == "ipv4", F.concat_ws(".", *octets))
            .when(kind == "card", _preserve_card_format(surrogate, identity))
            .otherwise(surrogate),
        )

    return evaluate_once(seed, generate_from_seed)


def apply_original_format(kind: Column, surrogate: Column, value: Column) -> Column:
    """Apply the original value's punctuation and capitalization to its surrogate."""

    def append_char(acc: Column, char: Column) -> Column:
        consumes_char = char.rlike(r"[\p{L}\p{N}]") | (
            char == F.left(acc["rest"], F.lit(1))
        )
        new_char = F.when(consumes_char, F.left(acc["rest"], F.lit(1))).otherwise(char)
        output = F.concat(
            acc["written"],
            F.when(char != F.lower(char), F.upper(new_char)).otherwise(new_char),
        )
        return F.struct(
            output.alias("written"),
            F.substr(acc["rest"], 1 + consumes_char.cast("int")).alias("rest"),
        )

    initial = F.struct(F.lit("").alias("written"), surrogate.alias("rest"))
    formatted = F.aggregate(
        F.split(value, ""),
        initial,
        append_char,
        lambda acc: F.concat(acc["written"], acc["rest"]),
    )
    return F.when(kind.isin("ipv4", "secret"), surrogate).otherwise(formatted)


def _seeded_random_int(seed: Column, index: Column) -> Column:
    return F.conv(
        F.left(F.sha2(F.concat(seed, index.cast("string")), 256), F.lit(8)), 16, 10
    ).cast("bigint")


def _substitute_char(char: Column, random_int: Column, is_hex: Column) -> Column:
    special_cases = F.when(~char.rlike(r"[\p{L}\p{N}]"), char).when(
        is_hex & char.rlike("[A-Fa-f]"), "abcdef"
    )
    alphabet = reduce(
        lambda acc, pattern: acc.when(F.lower(char).rlike(pattern), ALPHABETS[pattern]),
        ALPHABETS,
        special_cases,
    )
    new_char = evaluate_once(
        alphabet,
        lambda chars: F.substr(
            chars, (random_int % F.length(chars) + 1).cast("int"), F.lit(1)
        ),
    )
    return evaluate_once(
        new_char,
        lambda letter: F.when(char != F.lower(char), F.upper(letter)).otherwise(letter),
    )


def _preserve_card_format(surrogate: Column, original: Column) -> Column:
    """Keep the first digit (the card network) and set the check digit to preserve the original's Luhn result."""
    payload = F.concat(
        F.left(original, F.lit(1)),
        F.substr(surrogate, F.lit(2), F.length(surrogate) - 2),
    )
    return F.concat(
        payload,
        F.pmod(
            _luhn_sum(original) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
        ).cast("string"),
    )


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, string.digits, "0246813579"))
            .cast("int")
        )

    return F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weight_digit),
        F.lit(0),
        lambda acc, x: acc + x,
    )
