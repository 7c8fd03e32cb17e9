"""Tests for PII pseudonymization. All names, numbers and secrets here are synthetic."""

import re

import pytest

from quayside.llm import queries
from quayside.llm.datasets import read_table
from quayside.llm.pii import pseudonymize_pii
from quayside.llm.pii_detection import GIVEN_NAMES
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_edge_case_documents,
    make_documents,
)

# Maps each input text to the regex that its pseudonymized output must match.
REPLACEMENT_PATTERNS = {
    "Write to Jo.Lee7@mail.example.org.": r"Write to [A-Z][a-z]\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.org\.",
    "почта@пример.рф": r"[а-я]{5}@[а-я]{6}\.рф",
    "Call +1 (415) 555-0134!": r"Call \+1 \(\d{3}\) \d{3}-\d{4}!",
    "+49 30 1234567": r"\+49 \d\d \d{7}",
    "4111 1111 1111 1111": r"4\d{3}( \d{4}){3}",
    "SSN 078-05-1120": r"SSN \d{3}-\d\d-\d{4}",
    "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d",
    "from 192.0.2.17:8080": r"from 2[45]\d(\.\d{1,3}){3}:8080",
    "2001:db8::8a2e:370": r"\d{4}:[a-f]{2}\d::\d[a-f]\d[a-f]:\d{3}",
    'TOKEN = "9F3a77c0deadbeef"': r'TOKEN = "\d[A-F]\d[a-f]\d\d[a-f]\d[a-f]{8}"',
    "Bearer eyJhbGci.eyJzdWIi0.SflKxwRJ": r"Bearer (?!eyJhbGci)\w{8}\.(?!eyJzdWIi0)\w{9}\.(?!SflKxwRJ)\w{8}",
    "Dr. Jane McAllister-Smith": r"Dr\. [A-Z][a-z]+ [A-Z][a-z][A-Z][a-z]{7}-[A-Z][a-z]{4}",
    "Ольга Петрова и Иван Петров": r"[А-Я][а-я]+ ([А-Я][а-я]{3})ова и [А-Я][а-я]+ \1ов",
}
NON_PII_TEXTS = [
    "Version 1.2.3.4.5 of 2024-01-15 at 12:30:45",
    "pi is 3.1415926535897932",
    "Mark the spot. Weber grills.",
]
RELATED_PII_TEXTS = [
    "Anna Weber met Peter Weber. Ms Weber left, and Anna's dog followed Weber.",
    *(
        "jo.lee7@MAIL.example.org",
        "415.555.0134",
        "4111111111111111",
        "4111111111111112",
    ),
]


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str | None, str | None]:
    texts = [
        *REPLACEMENT_PATTERNS,
        *NON_PII_TEXTS,
        *RELATED_PII_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return {
        texts[row.doc_id]: row.text
        for row in pseudonymize_pii(make_documents(spark, texts), "one").collect()
    }


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + pos % 2), 10))
            for pos, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


@pytest.mark.parametrize("text", REPLACEMENT_PATTERNS)
def test_surrogate_preserves_format_and_script(replaced, text):
    assert replaced[text] != text and re.fullmatch(
        REPLACEMENT_PATTERNS[text], replaced[text]
    )


def test_texts_without_pii_are_unchanged(replaced):
    assert [
        replaced[text] for text in NON_PII_TEXTS + EDGE_CASE_TEXTS
    ] == NON_PII_TEXTS + EDGE_CASE_TEXTS


def test_name_surrogates_preserve_gender_and_coreference(replaced):
    pattern = r"(\w+) (\w+) met (\w+) \2\. Ms \2 left, and \1's dog followed \2\."
    female_name, surname, male_name = re.fullmatch(
        pattern, replaced[RELATED_PII_TEXTS[0]]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["Latin, female"]
        and male_name in GIVEN_NAMES["Latin, male"]
    )
    assert {female_name, surname, male_name}.isdisjoint({"Anna", "Weber", "Peter"})
    assert (
        replaced["Ольга Петрова и Иван Петров"].split()[0]
        in GIVEN_NAMES["Cyrillic, female"]
    )


def test_surrogate_is_consistent_across_documents_and_formats(replaced):
    assert (
        replaced["jo.lee7@MAIL.example.org"].lower()
        in replaced["Write to Jo.Lee7@mail.example.org."].lower()
    )
    assert "1" + extract_digits(replaced["415.555.0134"]) == extract_digits(
        replaced["Call +1 (415) 555-0134!"]
    )
    assert replaced["4111111111111111"] == extract_digits(
        replaced["4111 1111 1111 1111"]
    )


def test_card_surrogate_preserves_luhn_validity(replaced):
    assert passes_luhn(replaced["4111111111111111"]) and not passes_luhn(
        replaced["4111111111111112"]
    )


def test_surrogates_are_deterministic_per_key(cluster, replaced):
    same_key_text, other_key_text = (
        pseudonymize_pii(make_documents(cluster, RELATED_PII_TEXTS[:1]), key)
        .first()
        .text
        for key in ("one", "two")
    )
    assert replaced[RELATED_PII_TEXTS[0]] == same_key_text != other_key_text


def test_collision_prone_entities_get_unique_surrogates_disjoint_from_originals(spark):
    names = [consonant + vowel for consonant in "BCDF" for vowel in "aeiou"]
    text = (
        pseudonymize_pii(
            make_documents(spark, [", ".join(f"Mr {name}" for name in names)]), "one"
        )
        .first()
        .text
    )
    surrogates = set(re.findall(r"Mr (\w+)", text))
    assert len(surrogates) == len(names) and surrogates.isdisjoint(names)


def test_replaces_every_mention_in_long_text(spark):
    text = "".join(f"{'and so on ' * 50}user{i}@example.org " for i in range(2000))
    row = pseudonymize_pii(make_documents(spark, [text]), "one").first()
    assert (
        len(row.text) == len(text)
        and "example" not in row.text
        and len(set(row.surrogates)) == 2000
    )


def test_changes_only_sample_documents_with_pii_and_uses_no_python_udfs(
    spark, corpus_dir
):
    pii_pattern = r"(?i)\S+@\w+\.example\.com|\d{16}|\d+\.\d+\.\d+\.\d+|\(\d+\) 555-\d+|[0-9a-f]{40}"
    original_texts = dict(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    result_df = queries.pii_surrogates(spark, corpus_dir)
    for doc_id, text, _ in result_df.collect():
        pii_values = re.findall(pii_pattern, original_texts[doc_id])
        assert (text != original_texts[doc_id]) == bool(pii_values) and not any(
            value in text for value in pii_values
        )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df))


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(cluster, replaced):
    result_df = pseudonymize_pii(
        make_edge_case_documents(cluster, "SSN 078-05-1120"), "one"
    )
    expected = replaced["SSN 078-05-1120"]
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [
            (1, expected),
            (1, expected),
            (2, expected),
            (None, expected),
            (3, None),
            (4, ""),
        ],
    )
    assert_columns_preserved(result_df, "surrogates")
    assert pseudonymize_pii(make_documents(cluster, []), "one").collect() == []
