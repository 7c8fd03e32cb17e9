"""Test splitting rows with a bitmap filter on their keys."""

import pytest
from pyspark.sql import functions as F

from quayside.llm import screens


@pytest.mark.parametrize(
    ("n_words", "n_needless"),
    [(screens.SCREEN_WORDS, 0), (1, 500)],
    ids=["sparse", "full"],
)
def test_bitmap_filter_has_no_false_negatives(spark, monkeypatch, n_words, n_needless):
    monkeypatch.setattr(screens, "SCREEN_WORDS", n_words)
    df = spark.range(1000).selectExpr("nullif(id, 0) AS id")
    splits = screens.split_by_bitmap_filter(
        df, F.col("id"), df.filter("id IS NULL OR id < 500")
    )
    candidate_ids, excluded_ids = (
        {row.id for row in split_df.collect()} for split_df in splits
    )
    assert (
        candidate_ids >= {None, *range(1, 500)}
        and len(candidate_ids) == 500 + n_needless
    )
    assert excluded_ids == set(range(1, 1000)) - candidate_ids
