"""Helpers for identifiers and strings that come from source data and may contain any character."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps lowercase letters that share an uppercase form with another letter (e.g. final sigma) to that letter.
_CASE_FOLD_MAP = {
    letter: letter.upper().lower()
    for letter in map(chr, range(0x2000))
    if letter.islower()
    and len(letter.upper()) == 1
    and letter.upper().lower() != letter
}


def quote(name: str) -> str:
    """Escape and backtick-quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifier(name: Column) -> Column:
    """Escape and backtick-quote each value in a column as a SQL identifier."""
    return F.format_string("`%s`", F.replace(name, F.lit("`"), F.lit("``")))


def fold_case(name: Column) -> Column:
    """Case-fold a name so that names Spark resolves to the same column compare equal."""
    lowered = F.lower(F.translate(name, "İ", "i"))
    return F.translate(
        lowered, "".join(_CASE_FOLD_MAP), "".join(_CASE_FOLD_MAP.values())
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant string array, passed to Spark as a single literal regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def fully_matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string matches the regex, or false for null.

    Unlike with a ``$`` anchor, a trailing newline is not ignored.
    """
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z")).eqNullSafe(True)
