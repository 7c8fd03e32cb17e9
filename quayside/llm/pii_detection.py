"""PII detection using Spark's built-in regular expression functions.

Names are detected after a title or a listed given name, and then matched everywhere else in the same text.
For example, "Anna Weber" also flags a later "Weber", but capitalisation alone never marks a word as a name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender. Pass longer lists for the languages of your corpus.
GIVEN_NAMES = {
    "Latin, female": """Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma
        Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary
        Monika Nathalie Olivia Patricia Petra Priya Sabine Sarah Sophie Susan""".split(),
    "Latin, male": """Ahmed Andrew Antonio Bob Carlos Charles Daniel David Diego François George Hans Henry Jacques
        James Javier John José Joseph Juan Jürgen Klaus Louis Luis Mark Matthew Michael Miguel Nicolas Pablo Paul
        Peter Pierre Rahul Richard Robert Stefan Thomas William Wolfgang""".split(),
    "Cyrillic, female": "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    "Cyrillic, male": "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    "Greek, female": "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    "Greek, male": "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics in English, German, French and Spanish.
_TITLE = r"(?:Mrs?|Ms|Dra?|Prof|Mme|Mlle|Sra?|Srta)\.?|Miss|Herrn?|Frau|Monsieur|Madame|Señora?"

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"
_NAME = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30})?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_SECRET_LABEL = r"(?i:token|secret|passw(?:or)?d|(?:api|access|secret)[_-]?key)[\"']?[ ]{0,3}[=:][ ]{0,3}[\"']?"

# Gendered surname suffixes in Russian, Polish, Czech, Greek and Icelandic.
_GENDERED_SUFFIX = "(?:ов|ев|ёв|ин)а?|ск(?:ий|ая)|[sc]k[ia]|ová|[οόηήαά]ς|ο[υύ]|dóttir"


class PiiKind(NamedTuple):
    """Regex patterns for one kind of PII. Only ``value`` is replaced; the ``label`` prefix is preserved."""

    value: str
    label: str = ""


# Ordered by precedence: the first kind that matches wins.
PII_KINDS = {
    "email": PiiKind(
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
    ),
    "secret": PiiKind(
        r"(?=[A-Za-z_+/.-]{0,99}\d)[\w+/-]{8,}+(?:\.[\w-]{8,}+){0,4}",
        rf"{_SECRET_LABEL}|Bearer |AKIA|gh[pous]_|sk[-_]|xox[abp]-",
    ),
    "iban": PiiKind(
        r"\d\d ?[A-Z\d]{4}(?: ?\d{4}){2}(?: ?[A-Z\d]{0,3}\d){0,5}", "[A-Z]{2}"
    ),
    "ipv6": PiiKind(
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|[12Ff][0-9A-Fa-f]{{2}}\d(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}"
    ),
    "ipv4": PiiKind(rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    "card": PiiKind(
        r"(?<!\d\.)(?:\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{15,19})"
    ),
    "ssn": PiiKind(r"\d{3}-\d\d-\d{4}"),
    "phone": PiiKind(r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}", r"(?:\+?1[ .-]?)?"),
    "world_phone": PiiKind(
        r"\(?\d(?:[ .()-]{0,2}\d){6,11}", r"\+(?:[17]|\d\d\d?(?=\D)|\d\d)[ .-]?"
    ),
}


def build_mention_pattern(
    text: Column, given_names: Mapping[str, Sequence[str]]
) -> Column:
    """Build a per-row regex that matches every PII mention in ``text``, including the names detected in it."""
    given_name = (
        "|".join(rf"\Q{name}\E" for pool in given_names.values() for name in pool)
        or "(?!)"
    )
    titled_name = rf"(?:(?:{_TITLE}) ){{1,3}}+{_NAME}(?: {_NAME}){{0,2}}"
    full_name = rf"(?:{given_name})(?: (?:{given_name}))?(?: \p{{Lu}}\.)? {_NAME}"
    person_pattern = rf"(?=\p{{Lu}}\p{{Ll}}{{1,30}}+\.? \p{{Lu}}){_WORD_START}(?:{titled_name}|{full_name}){_WORD_END}"
    person_matches = F.array_join(
        F.regexp_extract_all(text, F.lit(person_pattern), 0), " "
    )
    names = F.array_distinct(
        F.regexp_extract_all(
            person_matches, F.lit(rf"(?<!\S)(?!(?:{_TITLE}) ){_NAME}"), 0
        )
    )
    any_pii_kind = "|".join(
        f"(?:{kind.label})(?:{kind.value})" for kind in PII_KINDS.values()
    )
    any_name = F.concat_ws("|", F.lit("(?!)"), names)
    return F.concat(
        F.lit(rf"{_WORD_START}(?:{any_pii_kind}|(?=\p{{Lu}})(?:"),
        any_name,
        F.lit(f")){_WORD_END}"),
    )


def parse_mention(mention: Column) -> Column:
    """Parse a mention into its ``kind``, the ``value`` to replace, and the ``label`` and ``ending`` to preserve.

    The ending is the top-level domain of an e-mail address or the gendered suffix of a surname.
    """
    patterns = {
        name: rf"\A({kind.label})((?:{kind.value}))()\z"
        for name, kind in PII_KINDS.items()
    }
    patterns["email"] = r"\A()(.+@.+)(\.\p{L}+)\z"
    patterns["name"] = rf"\A()(.{{2,}}?)((?:{_GENDERED_SUFFIX})?)\z"

    def parse_as(kind: str) -> Column:
        groups = enumerate(("label", "value", "ending"), 1)
        fields = (
            F.regexp_extract(mention, patterns[kind], group).alias(field_name)
            for group, field_name in groups
        )
        return F.struct(F.lit(kind.removeprefix("world_")).alias("kind"), *fields)

    return reduce(
        lambda acc, kind: acc.when(mention.rlike(patterns[kind]), parse_as(kind)),
        patterns,
        F,
    )
