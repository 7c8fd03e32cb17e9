"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.datasets import DOCUMENTS_SCHEMA
from tests.helpers import make_df

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\t \r\x0b\x0c",
        "a",
        "  two  spaces ",
        "12 345 !!!",
        "\x00\x1c\x85\xa0\u2028\u3000",
    ),
    *(
        "It's they'LL we've",
        "Ünï çödé İ ß ǅ",
        "😀👩\u200d👩\u200d👧 漢字かな 한글",
        "e\u0301 ﬁ ½",
    ),
    *("<s> </s> <unk> <0x41>", "\U00013000"),
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """n_tokens score toxic_terms row piece_ids n_pieces decoded_text kept_text n_words n_removed spans
    text_hash digest component_id leaks surrogates pattern kept distance point group lang_pred words host path winners
    _key_0 _ways a.b""".split()


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None] | Mapping[int, str | None],
    **column_values: str,
) -> DataFrame:
    """Create a documents DataFrame. IDs are sequential from 0 unless ``texts`` is a mapping of ID to text."""
    id_text_pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        *(
            {"doc_id": doc_id, "text": text, **column_values}
            for doc_id, text in id_text_pairs
        ),
    )


def make_edge_case_documents(spark: SparkSession, text: str) -> DataFrame:
    """Create documents with ``text`` under IDs 1 (twice), 2 and null, null and empty texts, and conflicting columns."""
    rows = [(1, text), (1, text), (2, text), (None, text), (3, None), (4, "")]
    return with_conflicting_columns(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            *({"doc_id": doc_id, "text": text} for doc_id, text in rows),
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_columns_preserved(result_df: DataFrame, *output_columns: str) -> None:
    """Assert that the edge-case documents' columns are preserved and only ``output_columns`` are added or overwritten."""
    assert set(result_df.columns) == {
        *DOCUMENTS_SCHEMA,
        *CONFLICTING_COLUMN_NAMES,
        *output_columns,
    }
    first_row = result_df.first().asDict()
    assert {
        name for name in CONFLICTING_COLUMN_NAMES if first_row[name] != "mine"
    } == set(output_columns) & set(CONFLICTING_COLUMN_NAMES)


def generate_prose(
    rng: random.Random, n_words: int, letters: str = "abcdefghilmnoprstu"
) -> str:
    """Generate sentences of random pseudo-words."""
    words = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()
