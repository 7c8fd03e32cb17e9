"""Tests for the Jaccard join and its connected components, checked against a brute-force all-pairs comparison."""

import pytest

from quayside.llm import cliques, jaccard_join
from quayside.llm.components import connected_components
from quayside.llm.jaccard_join import (
    choose_size_boundary,
    drop_near_duplicates,
    find_similarity_groups,
)
from quayside.operators.materialize import ScratchDir
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_edge_case_documents,
    make_documents,
    generate_prose,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def mutate_text(rng, text: str) -> str:
    words = text.split()
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = rng.sample(
            ["new", "NEW", "other"], rng.randrange(2)
        )
    return " ".join(words)


@pytest.mark.parametrize(
    ("n", "threshold", "boundary"),
    [(3, "0.9", None), (1, "0.5", 0), (1, "0.5", 10**6), (2, "0.7", 30)],
    ids=["by cost", "all heavy", "all light", "mixed"],
)
def test_groups_and_links_match_brute_force(
    cluster, rng, monkeypatch, n, threshold, boundary
):
    monkeypatch.setattr(jaccard_join, "CELL_SHINGLES", 512)
    originals = [
        generate_prose(rng, length, "abc")
        for length in (1, 2, 3, 5, 10, 30, 31, 60, 200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        "A",
        *(mutate_text(rng, text) for text in originals * 12 + [originals[-2]] * 50),
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    groups_df = find_similarity_groups(
        make_documents(cluster, texts).repartition(3),
        n,
        float(threshold),
        boundary=boundary,
    )
    assert_same_rows(
        groups_df.select(*RESULT_COLUMNS),
        brute_force.similarity_groups(texts, n, threshold),
    )


def test_links_within_and_near_cliques_match_brute_force(spark, rng, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CELL_SETS", 8)
    # This limit fits the clique center of only one of the two large groups.
    monkeypatch.setattr(cliques, "MAX_CENTRE_SHINGLES", 200)
    texts = dict(
        enumerate(
            mutate_text(rng, mutate_text(rng, text))
            for text in [generate_prose(rng, 60), generate_prose(rng, 70)] * 120
        )
    )
    groups_df = find_similarity_groups(make_documents(spark, texts), 3, 0.8)
    assert_same_rows(
        groups_df.select(*RESULT_COLUMNS),
        brute_force.similarity_groups(texts, 3, "0.8"),
    )


def test_links_large_near_duplicate_group_without_pairwise_verification(
    spark, rng, monkeypatch
):
    def assert_no_candidates(
        members, candidates, ratio, original_verify=jaccard_join._verified_links
    ):
        assert candidates.isEmpty()
        return original_verify(members, candidates, ratio)

    monkeypatch.setattr(jaccard_join, "_verified_links", assert_no_candidates)
    words = generate_prose(rng, 200).split()
    texts = [
        " ".join([*words[: n % 200], f"edit{n % 1400}", *words[n % 200 + 1 :]])
        for n in range(2000)
    ]
    groups_df = find_similarity_groups(make_documents(spark, texts), 3, 0.9)
    assert_same_rows(
        groups_df.groupBy("component_id", "n_links").count(), [(0, 1999, 2000)]
    )


def test_links_long_texts_at_exact_threshold_but_not_below(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 2))

    docs_df = make_documents(
        spark,
        [
            make_text("a", 50_000),
            make_text("a", 45_000),
            make_text("b", 50_000),
            make_text("b", 44_999),
        ],
    )
    expected = [
        (0, 50_000, 0, 1),
        (1, 45_000, 0, 1),
        (2, 50_000, 2, 0),
        (3, 44_999, 3, 0),
    ]
    assert_same_rows(
        find_similarity_groups(docs_df, 3, 0.9).select(*RESULT_COLUMNS), expected
    )


def test_size_boundary_minimizes_total_cost():
    assert (
        choose_size_boundary(
            {4: 10, 64: 500, 1024: 90_000}, {4: 7_000, 64: 600, 1024: 800}
        )
        == 1024
    )
    assert choose_size_boundary({4: 10, 64: 500}, {4: 5, 64: 5}) == 4
    assert choose_size_boundary({4: 10}, {4: 50}) > 7


def test_long_chain_forms_single_connected_component(spark):
    edges_df = (
        spark.range(60).filter("id <> 50").selectExpr("id AS node", "id + 1 AS other")
    )
    with ScratchDir(spark) as scratch:
        component_sizes = (
            connected_components(edges_df, scratch)
            .groupBy("root")
            .count()
            .select("count")
            .collect()
        )
    assert_same_rows(component_sizes, [(51,), (10,)])


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark):
    docs_df = make_edge_case_documents(spark, "a b")
    expected = [
        (1, 1, 1, 3),
        (1, 1, 1, 3),
        (2, 1, 1, 3),
        (None, 1, 1, 3),
        (3, 0, 3, 0),
        (4, 0, 4, 0),
    ]
    assert_same_rows(find_similarity_groups(docs_df).select(*RESULT_COLUMNS), expected)
    deduplicated_df = drop_near_duplicates(
        docs_df.union(docs_df.replace("a b", "A  B"))
    )
    assert_same_rows(deduplicated_df.select("doc_id"), [(1,), (3,), (4,)])
    assert_columns_preserved(deduplicated_df)
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []
