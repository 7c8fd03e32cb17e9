"""Tests for shuffle volume when a load has too many runs to broadcast."""

import pytest

from quayside.audit.ledger import Ledger
from quayside.operators.skew import HOT_KEY_ROWS_CONF
from quayside.plans.audited import ChangeLoader
from quayside.plans.extract import BY_TIME, ExtractWindows
from quayside.schemas import (
    RUN_REQUESTS_SCHEMA,
    SOURCE_COLUMNS,
    SOURCE_CHANGES_SCHEMA,
    TARGET_ROWS_SCHEMA,
)
from quayside.sources.tables import Warehouse
from tests.helpers import (
    Stopped,
    assert_same_rows,
    make_change,
    day,
    make_destination,
    make_df,
    make_request,
    count_shuffled_rows,
    source,
    stop,
)

SOURCE_ROW_COUNTS = {"hot": 3000, **{f"source{i}": 300 for i in range(30)}}


@pytest.fixture
def loader(cluster) -> ChangeLoader:
    """Return a loader whose broadcast threshold fits the runs of a few sources, but not all of them."""
    cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", "600")
    cluster.conf.set(HOT_KEY_ROWS_CONF, "800")
    warehouse = Warehouse.scratch(cluster)
    return ChangeLoader(
        Ledger(warehouse).create(), warehouse.namespace("dw__core"), n_partitions=2
    )


def test_resuming_many_sources_shuffles_each_change_once(cluster, loader, monkeypatch):
    rows = [
        make_change(n, name, n, day(1 + n % 3))
        for name, size in SOURCE_ROW_COUNTS.items()
        for n in range(size)
    ]
    changes_df = make_df(cluster, SOURCE_CHANGES_SCHEMA, *rows, *rows[::100])
    requests_df = make_df(
        cluster,
        RUN_REQUESTS_SCHEMA,
        *(make_request(i, name) for i, name in enumerate(SOURCE_ROW_COUNTS)),
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(loader.ledger, "close_runs", stop)
        loader.append(requests_df, changes_df, day(2))

    shuffled_count = count_shuffled_rows(
        cluster, lambda: loader.resume(requests_df, changes_df, day(3))
    )
    expected = [(row["source_tbl"], row["user_id"], day(3)) for row in rows]
    assert_same_rows(
        loader.target.read().select("dest_tbl", "user_id", "inserted_at"), expected
    )
    assert loader.quarantine.read().count() == len(rows) * 2 // 3
    assert len(rows) <= shuffled_count < 1.5 * len(rows)


def test_upserting_many_destinations_on_named_keys_shuffles_each_row_about_once(
    cluster, loader
):
    """Every existing row has a duplicate key. Users with ID >= 50 have changes, and those with ID >= 100 are new."""
    rows = [
        make_change(n, name, n, day(1), email=f"e{n}")
        for name, size in SOURCE_ROW_COUNTS.items()
        for n in range(50, size)
    ]
    existing_rows = [
        {
            **make_destination(name),
            "user_id": n,
            "email": f"e{n}",
            "user_name": "old",
            "insert_task_key": task_key,
        }
        for name in (*SOURCE_ROW_COUNTS, "unasked")
        for n in range(100)
        for task_key in (None, -7)
    ]
    loader.target.append(make_df(cluster, TARGET_ROWS_SCHEMA, *existing_rows))
    requests = (
        make_request(n, name, primary_join_keys=("email", "user_id")[n % 2])
        for n, name in enumerate(SOURCE_ROW_COUNTS)
    )
    requests_df = make_df(cluster, RUN_REQUESTS_SCHEMA, *requests)
    changes_df = make_df(cluster, SOURCE_CHANGES_SCHEMA, *rows)

    shuffled_count = count_shuffled_rows(
        cluster, lambda: loader.upsert_on_named_keys(requests_df, changes_df, day(2))
    )
    unchanged_rows = [
        row
        for row in existing_rows
        if row["user_id"] < 50 or row["dest_tbl"] == "unasked"
    ]
    expected = [
        (row["dest_tbl"], row["user_id"], "old", row["insert_task_key"])
        for row in unchanged_rows
    ]
    for task_key, (name, size) in enumerate(SOURCE_ROW_COUNTS.items(), start=1):
        expected += [
            (name, n, f"v{n}", -7 if n < 100 else task_key) for n in range(50, size)
        ]
    assert_same_rows(
        loader.target.read().select(
            "dest_tbl", "user_id", "user_name", "insert_task_key"
        ),
        expected,
    )
    counts_df = loader.ledger.runs().select(
        "dest_tbl", "extract_row_count", "target_final_row_count"
    )
    assert_same_rows(
        counts_df,
        [(name, size - 50, size + 50) for name, size in SOURCE_ROW_COUNTS.items()],
    )
    assert len(rows) <= shuffled_count < 1.4 * (2 * len(rows) + len(existing_rows))


def test_initial_load_of_one_source_does_not_shuffle_history_of_all_sources(cluster):
    schema = {
        **dict.fromkeys(SOURCE_COLUMNS, "string"),
        "cdc_min_date": "timestamp_ntz",
        "cdc_max_date": "timestamp_ntz",
    }
    rows = [
        make_change(n, name, n, day(2 + n % 10))
        for name in SOURCE_ROW_COUNTS
        for n in range(200)
    ]
    min_dates = {name: day(1 if name == "hot" else 10) for name in SOURCE_ROW_COUNTS}
    runs = (
        {**source(name), "cdc_min_date": min_date, "cdc_max_date": day(11)}
        for name, min_date in min_dates.items()
    )
    extracted_df = ExtractWindows(make_df(cluster, schema, *runs), BY_TIME).extract(
        make_df(cluster, SOURCE_CHANGES_SCHEMA, *rows)
    )
    expected = [
        (row["source_tbl"], row["change_id"])
        for row in rows
        if row["modified_at"] > min_dates[row["source_tbl"]]
    ]
    shuffled_count = count_shuffled_rows(
        cluster,
        lambda: assert_same_rows(
            extracted_df.select("source_tbl", "change_id"), expected
        ),
    )
    assert len(expected) <= shuffled_count < len(rows) / 4
