"""Test the generic operators against plain Python, on both the default and the skew-handling code paths."""

import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from quayside.functions.times import (
    seconds_between,
    start_of_hour,
    timestamp_ntz_literal,
)
from quayside.operators import graphs
from quayside.operators.graphs import (
    find_roots,
    find_longest_path_lengths,
    find_shortest_paths,
)
from quayside.operators.intervals import Tiling
from quayside.operators.joins import LookupTable
from quayside.operators.merge import merge_latest, update_where
from quayside.operators.ordered import (
    assign_sequential_keys,
    with_lookback_columns,
    with_running_aggregates,
    running_max,
    running_min,
    running_sum,
)
from quayside.operators.skew import split_hot_groups
from tests.helpers import assert_same_rows, make_df

NUMBERS_SCHEMA = {"grp": "bigint", "id": "bigint", "value": "bigint"}
EDGES_SCHEMA = {"origin": "bigint", "target": "bigint"}


@pytest.fixture
def numbers() -> list[dict]:
    """Return skewed rows with two hot groups (one with a null key) and many small groups."""
    rng = random.Random(3)
    groups = [*[1] * 20, *[None] * 12, *range(2, 30)]
    return [
        {"grp": rng.choice(groups), "id": n, "value": rng.choice([None, *range(-9, 9)])}
        for n in range(400)
    ]


def get_preceding_values(
    rows: list[dict], row: dict, *, descending: bool = False
) -> list:
    group_rows = [
        other for other in rows if other["grp"] == row["grp"] and other is not row
    ]
    return [
        other["value"]
        for other in group_rows
        if (other["id"] > row["id"]) == descending
    ]


def test_split_hot_groups_separates_skewed_keys(spark, cluster, numbers):
    regular_df, hot_df = split_hot_groups(
        make_df(cluster, NUMBERS_SCHEMA, *numbers), ["grp"]
    )
    assert {row.grp for row in hot_df.collect()} == {1, None}
    assert regular_df.count() + hot_df.count() == len(numbers)
    assert (
        split_hot_groups(make_df(spark, NUMBERS_SCHEMA, *numbers), ["grp"])[1] is None
    )


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates(any_session, numbers, descending):
    aggregates = {
        "total": running_sum("value"),
        "least": running_min("value"),
        "most": running_max("value"),
    }
    expected = []
    for row in numbers:
        values = [
            value
            for value in get_preceding_values(numbers, row, descending=descending)
            if value is not None
        ]
        expected.append(
            (
                *row.values(),
                sum(values),
                min(values, default=None),
                max(values, default=None),
            )
        )
    df = make_df(any_session, NUMBERS_SCHEMA, *numbers)
    assert_same_rows(
        with_running_aggregates(
            df, ["grp"], ["id"], descending=descending, **aggregates
        ),
        expected,
    )


def test_lookback_crosses_block_boundaries(any_session, numbers):
    def build_lag_columns(window):
        return {"earlier": F.lag("value", 3).over(window)}

    result_df = with_lookback_columns(
        make_df(any_session, NUMBERS_SCHEMA, *numbers),
        ["grp"],
        ["id"],
        build_lag_columns,
        reach=3,
        block_rows=7,
    )
    assert_same_rows(
        result_df,
        [
            (*row.values(), [None, None, None, *get_preceding_values(numbers, row)][-3])
            for row in numbers
        ],
    )


def test_sequential_keys_have_no_gaps_across_partitions(cluster, numbers):
    keyed_df = assign_sequential_keys(
        make_df(cluster, NUMBERS_SCHEMA, *reversed(numbers)), ["id"], "key", after=2**40
    )
    assert keyed_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        keyed_df.select("id", "key"), [(n, 2**40 + n + 1) for n in range(len(numbers))]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(any_session, numbers, how):
    df = make_df(any_session, NUMBERS_SCHEMA, *numbers)
    limits = [
        {"grp": group, "most": max_value}
        for group in (1, 2, 99, None)
        for max_value in (-3, 4)
    ]
    lookup_df = make_df(any_session, {"grp": "bigint", "most": "bigint"}, *limits)
    expected_df = df.join(
        lookup_df, df.grp.eqNullSafe(lookup_df.grp) & (df.value <= lookup_df.most), how
    ).drop(lookup_df.grp)
    assert_same_rows(
        LookupTable(lookup_df, ["grp"], nulls_match=True).join(
            df, how, where=F.expr("value <= most")
        ),
        expected_df,
    )


def test_lookup_broadcasts_by_measured_size(cluster):
    cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    assert LookupTable(
        cluster.range(50).withColumn("text", F.lit("short")), ["id"]
    ).is_broadcast
    assert not LookupTable(
        cluster.range(50).withColumn("text", F.array(F.lit("long" * 100))), ["id"]
    ).is_broadcast


def test_lookup_distributes_hot_key_across_partitions(cluster):
    cluster.conf.set("spark.sql.shuffle.partitions", "12")
    skewed_df = cluster.range(6000).withColumn(
        "key", F.when(F.col("id") < 2000, F.col("id")).otherwise(7)
    )
    joined_df = LookupTable(cluster.range(2000).toDF("key"), ["key"]).join(skewed_df)
    assert (
        max(Counter(joined_df.select(F.spark_partition_id()).collect()).values()) < 1200
    )


def test_tiling_finds_exactly_the_intervals_containing_each_point(any_session):
    rng = random.Random(5)
    positions = [None, *range(40)]
    intervals = [
        {
            "grp": n % 2,
            "n": n,
            "low": rng.choice(positions),
            "high": rng.choice(positions),
        }
        for n in range(150)
    ]
    points = [
        {"grp": n % 3, "id": n, "point": rng.choice([*positions, -1, 40])}
        for n in range(200)
    ]
    tiling = Tiling(
        make_df(any_session, dict.fromkeys(intervals[0], "bigint"), *intervals), ["grp"]
    )
    tiles_df = tiling.pieces.groupBy("tile").agg(F.collect_list("n").alias("owners"))
    result_df = tiling.locate(
        make_df(any_session, dict.fromkeys(points[0], "bigint"), *points),
        "id",
        tiles_df,
        holders=F.flatten(F.collect_list("owners")),
    )

    def contains(interval, point):
        bounds = interval["low"], point["point"], interval["high"]
        return (
            interval["grp"] == point["grp"]
            and None not in bounds
            and bounds[0] < bounds[1] <= bounds[2]
        )

    expected = {
        point["id"]: [
            interval["n"] for interval in intervals if contains(interval, point)
        ]
        for point in points
    }
    assert {
        row.id: sorted(row.holders or []) for row in result_df.collect()
    } == expected


def test_find_roots_handles_deep_chains_and_cycles(spark):
    parents = {
        0: None,
        **{n: n - 1 for n in range(1, 300)},
        400: 999,
        500: 500,
        501: 502,
        502: 501,
        503: 502,
    }
    rows = [{"node": node, "parent": parent} for node, parent in parents.items()]
    nodes_df = make_df(spark, {"node": "bigint", "parent": "bigint"}, *rows)
    expected = [
        *((n, 0, n) for n in range(300)),
        (400, 400, 0),
        *((n, None, None) for n in range(500, 504)),
    ]
    assert_same_rows(find_roots(nodes_df), expected)


@pytest.fixture
def links() -> set[tuple[int, int]]:
    """Return the edges of a long chain with shortcuts, plus a reachable cycle and a node downstream of it."""
    chain = {(n, n + 1) for n in range(70)} | {(3, 9), (5, 7), (40, 60), (100, 50)}
    return chain | {
        (20, 200),
        (200, 201),
        (201, 202),
        (202, 200),
        (202, 203),
        (30, 203),
    }


def test_shortest_paths(spark, links):
    hops, frontier, length = {}, links, 1
    while frontier:
        hops |= dict.fromkeys(frontier, length)
        frontier = {
            (a, d) for a, b in frontier for c, d in links if b == c and a != d
        } - hops.keys()
        length += 1
    result_df = find_shortest_paths(
        make_df(spark, EDGES_SCHEMA, *({"origin": a, "target": b} for a, b in links))
    )
    assert_same_rows(result_df, [(*pair, n) for pair, n in hops.items()])


def test_shortest_path_joins_on_dense_layers_never_exceed_edge_self_join_size(
    spark, monkeypatch
):
    def lookup_spy(*args, join=graphs.lookup):
        joined_df = join(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(graphs, "lookup", lookup_spy)
    join_row_counts, width, nodes = [], 8, range(48)
    expected = [
        (a, b, b // width - a // width)
        for a in nodes
        for b in nodes
        if a // width < b // width
    ]
    edges_df = make_df(
        spark,
        EDGES_SCHEMA,
        *({"origin": a, "target": b} for a, b, hops in expected if hops == 1)
    )
    assert_same_rows(find_shortest_paths(edges_df), expected)
    assert max(join_row_counts) == join_row_counts[0] == 4 * width**3


def test_longest_path_lengths(spark, links):
    result_df = find_longest_path_lengths(
        make_df(spark, EDGES_SCHEMA, *({"origin": a, "target": b} for a, b in links))
    )
    assert_same_rows(
        result_df,
        [*((n, n) for n in range(1, 71)), *((n, None) for n in range(200, 204))],
    )


def test_longest_path_lengths_across_many_fully_connected_layers(spark):
    edges = [
        {"origin": n - n % 2 - offset, "target": n}
        for n in range(2, 54)
        for offset in (1, 2)
    ]
    assert_same_rows(
        find_longest_path_lengths(make_df(spark, EDGES_SCHEMA, *edges)),
        [(n, n // 2) for n in range(2, 54)],
    )


def test_update_where_evaluates_against_original_values(spark):
    df = make_df(
        spark, NUMBERS_SCHEMA, {"grp": 1, "id": 2, "value": 3}, {"id": 4, "value": 5}
    )
    swapped_df = update_where(
        df,
        F.col("grp") == 1,
        {"grp": F.lit("9"), "id": F.col("value"), "value": F.col("id")},
    )
    assert swapped_df.dtypes == df.dtypes
    assert_same_rows(swapped_df, [(9, 3, 2), (None, 4, 5)])
    with pytest.raises(ValueError, match="unknown columns: other"):
        update_where(df, F.lit(True), {"other": F.lit(1)})


def test_merge_latest_never_overwrites_newer_row_with_older(spark):
    existing_df = make_df(
        spark,
        NUMBERS_SCHEMA,
        {"grp": 1, "id": 5},
        {"grp": None, "id": 1},
        {"grp": 3, "id": 1},
    )
    staged_df = make_df(
        spark,
        NUMBERS_SCHEMA,
        {"grp": 1, "id": 4},
        {"grp": None, "id": 2},
        {"grp": 4, "id": 1},
    )
    assert_same_rows(
        merge_latest(existing_df, staged_df, ["grp"], ["id"]).drop("value"),
        [(1, 5), (None, 2), (3, 1), (4, 1)],
    )


def test_time_arithmetic_ignores_daylight_saving(cluster):
    before_gap = timestamp_ntz_literal(datetime(2019, 10, 6, 1, 30))
    in_gap = timestamp_ntz_literal(datetime(2019, 10, 6, 2, 30, 0, 1))
    seconds, hour = (
        cluster.range(1)
        .select(seconds_between(before_gap, in_gap), start_of_hour(in_gap))
        .first()
    )
    assert (str(seconds), hour) == ("3600.000001", datetime(2019, 10, 6, 2))
    with pytest.raises(ValueError, match="without a zone"):
        timestamp_ntz_literal(datetime.now(UTC))
