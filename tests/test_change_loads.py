"""Test the state of the target table, audit ledger and message log across multiple audited loads."""

import pyarrow.parquet as pq
import pytest

from quayside.audit.ledger import Ledger
from quayside.plans.audited import ChangeLoader
from quayside.plans.batches import run_batches
from quayside.plans.downstream import load_downstream
from quayside.plans.export import export_sorted
from quayside.plans.keyed_merge import KeyedMerge
from quayside.plans.rollback import Rollback
from quayside.plans.surrogate_keys import SurrogateKeyTable, get_distinct_source_rows
from quayside.schemas import (
    RUN_REQUESTS_SCHEMA,
    SOURCE_CHANGES_SCHEMA,
    AUDIT_COLUMNS_SCHEMA,
    TARGET_ROWS_SCHEMA,
)
from tests.helpers import (
    Stopped,
    assert_same_rows,
    make_change,
    day,
    make_destination,
    with_failing_column,
    make_df,
    make_request,
    stop,
    simulate_catalog_loss,
)

ROW_COUNT_COLUMNS = (
    "task_key",
    "target_initial_row_count",
    "extract_row_count",
    "target_final_row_count",
)


@pytest.fixture
def loader(warehouse, ledger) -> ChangeLoader:
    return ChangeLoader(ledger, warehouse.namespace("dw__core"), n_partitions=2)


def make_requests_df(spark, *rows):
    return make_df(spark, RUN_REQUESTS_SCHEMA, *rows)


def make_changes_df(spark, *rows):
    return make_df(spark, SOURCE_CHANGES_SCHEMA, *rows)


def test_failed_merge_leaves_target_unchanged_and_next_run_reprocesses_window(
    spark, loader, monkeypatch
):
    changes_df = make_changes_df(
        spark,
        make_change(1, "a", 1, day(1)),
        make_change(2, "a", 1, day(2)),
        make_change(3, "a", 2, day(3)),
    )
    requests_df = make_requests_df(
        spark, make_request(1, "a", task_name="people", pipeline_run_id="night")
    )
    loader.upsert(requests_df, changes_df, day(1))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the task died"
    ):
        original_replace = loader.target.replace
        patch.setattr(
            loader.target,
            "replace",
            lambda rows, partitions: original_replace(
                with_failing_column(rows, "email"), partitions
            ),
        )
        loader.upsert(requests_df, changes_df, day(2))
    assert_same_rows(loader.target.read().select("user_name"), [("v1",)])
    log_entry = loader.ledger.log.read().first()
    assert (log_entry.task_key, log_entry.task_name, log_entry.pipeline_run_id) == (
        2,
        "people",
        "night",
    )

    loader.upsert(requests_df, changes_df, day(3))
    assert_same_rows(
        loader.target.read().select("user_name", *AUDIT_COLUMNS_SCHEMA),
        [
            ("v2", 1, day(1), "loader", 3, day(3), "loader"),
            ("v3", 3, day(3), "loader", 3, day(3), "loader"),
        ],
    )
    assert_same_rows(
        loader.ledger.runs().select(*ROW_COUNT_COLUMNS),
        [(1, 0, 1, 1), (2, 1, None, None), (3, 1, 2, 2)],
    )


def test_resume_after_interruption_does_not_duplicate_changes(
    spark, warehouse, loader, monkeypatch
):
    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    changes_df = make_changes_df(
        spark,
        make_change(1, "a", 1, day(1)),
        make_change(2, "a", 1, day(2)),
        make_change(3, "b", 1, day(1)),
    )
    monkeypatch.setattr(loader.ledger, "close_runs", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        loader.append(
            make_requests_df(spark, make_request(1, "a"), make_request(2, "b")),
            changes_df,
            day(1),
        )

    warehouse = simulate_catalog_loss(warehouse)
    restarted_loader = ChangeLoader(
        Ledger(warehouse).create(), warehouse.namespace("dw__core"), n_partitions=2
    )
    restarted_loader.resume(
        make_requests_df(spark, make_request(1, "a"), make_request(2, "silent")),
        changes_df,
        day(2),
    )
    assert_same_rows(
        restarted_loader.target.read().select("user_name", "etl_task_key"),
        [("v1", 3), ("v2", 3), ("v3", 2)],
    )
    assert_same_rows(
        restarted_loader.quarantine.read().select("user_name", "etl_task_key"),
        [("v1", 1)],
    )
    assert_same_rows(
        restarted_loader.ledger.runs().select(*ROW_COUNT_COLUMNS).dropna(),
        [(3, 0, 2, 2), (4, 0, 0, 0)],
    )


def test_upsert_by_version_loads_changes_with_null_timestamps_once(spark, loader):
    changes_df = make_changes_df(spark, make_change(4, "a", 1, None))
    requests_df = make_requests_df(spark, make_request(1, "a", cdc_type="2"))
    for run_time in (day(1), day(2)):
        loader.upsert_by_version(requests_df, changes_df, run_time)
    versions_df = loader.ledger.runs().select(
        "sys_change_version_start", "sys_change_version_end", "extract_row_count"
    )
    assert_same_rows(versions_df, [(-1, 4, 1), (4, 4, 0)])


@pytest.mark.parametrize("load", [ChangeLoader.append, ChangeLoader.upsert_by_version])
def test_existing_row_with_same_task_key_is_not_counted_as_loaded(spark, loader, load):
    loader.target.append(
        make_df(
            spark,
            TARGET_ROWS_SCHEMA,
            {**make_destination("a"), "user_id": 9, "etl_task_key": 1},
        )
    )
    load(
        loader,
        make_requests_df(spark, make_request(1, "a", cdc_type="2")),
        make_changes_df(spark, make_change(1, "a", 1, day(1))),
        day(2),
    )
    assert_same_rows(loader.ledger.runs().select(*ROW_COUNT_COLUMNS), [(1, 1, 1, 2)])


def test_run_with_invalid_join_keys_is_logged_without_blocking_other_runs(
    spark, loader
):
    existing_rows = [
        {**make_destination("a"), "email": "x", "insert_task_key": key}
        for key in (None, -7)
    ]
    loader.target.append(make_df(spark, TARGET_ROWS_SCHEMA, *existing_rows))
    keyed_requests = [
        make_request(1, "a", primary_join_keys="Email "),
        make_request(2, "b", primary_join_keys="fax"),
    ]
    changes_df = make_changes_df(
        spark, *(make_change(1, name, 1, day(1), email="x") for name in "abc")
    )
    loader.upsert_on_named_keys(
        make_requests_df(
            spark, *keyed_requests, make_request(3, "c", source_type="Master")
        ),
        changes_df,
        day(2),
    )
    merged_df = loader.target.read().select(
        "dest_tbl", "insert_task_key", "etl_task_key", "updated_at", "updated_by"
    )
    assert_same_rows(merged_df, [("a", -7, 1, day(2), "loader")])
    assert_same_rows(
        loader.ledger.runs().select(*ROW_COUNT_COLUMNS),
        [(1, 2, 1, 1), (2, 0, None, None), (3, 0, 0, 0)],
    )
    assert_same_rows(
        loader.ledger.log.read().select("task_key", "message"),
        [(2, 'Unknown key columns: ["fax"]')],
    )


def test_load_downstream_propagates_through_all_layers_and_skips_cycles(spark, loader):
    loader.target.append(
        make_df(
            spark,
            TARGET_ROWS_SCHEMA,
            *({**make_destination(name), "updated_at": day(1)} for name in "ax")
        )
    )
    requests = [
        make_request(
            request_id,
            target,
            source_db="dw",
            source_schema="raw",
            source_tbl=source,
            source_type="Warehouse",
        )
        for request_id, (source, target) in enumerate(
            ["bc", "ac", "ab", "xx", "xc", "ec"]
        )
    ]
    load_downstream(loader, make_requests_df(spark, *requests), day(2))
    appended_df = loader.target.read().select("dest_tbl", "etl_task_key").dropna()
    assert_same_rows(appended_df, [("b", 3), ("c", 1), ("c", 2)])
    closed_runs_df = loader.ledger.runs().select(*ROW_COUNT_COLUMNS).dropna()
    assert_same_rows(
        closed_runs_df, [(1, 0, 1, 2), (2, 0, 1, 2), (3, 0, 1, 1), (6, 0, 0, 2)]
    )
    assert_same_rows(loader.ledger.log.read().select("task_key"), [(4,), (5,)])


def test_reload_overwrites_only_destinations_flagged_for_full_load(spark, loader):
    loader.target.append(
        make_df(
            spark,
            TARGET_ROWS_SCHEMA,
            *({**make_destination(name), "user_name": "old"} for name in "aabcd")
        )
    )
    requests_df = make_requests_df(
        spark,
        make_request(1, "a", full_load_ind="Y"),
        make_request(2, "b", full_load_ind="Y"),
        make_request(3, "c"),
    )
    loader.reload(
        requests_df,
        make_changes_df(
            spark, make_change(1, "a", 1, day(1)), make_change(2, "c", 1, day(1))
        ),
        day(2),
    )
    assert_same_rows(
        loader.target.read().select("dest_tbl", "user_name"),
        [("a", "v1"), ("c", "old"), ("d", "old")],
    )
    assert_same_rows(
        loader.ledger.runs().select(*ROW_COUNT_COLUMNS), [(1, 2, 1, 1), (2, 1, 0, 0)]
    )


def test_loader_supports_custom_columns_and_keys(spark, warehouse, ledger):
    columns = {"sku": "string", "unit price": "int"}
    loader = ChangeLoader(
        ledger,
        warehouse.namespace("dw__core"),
        "prices",
        columns=columns,
        keys=["sku"],
        user="me",
    )
    rows = [
        {**make_change(n, "a", None, day(1)), "sku": "x", "unit price": n}
        for n in (1, 2)
    ]
    loader.upsert(
        make_requests_df(spark, make_request(1, "a")),
        make_df(spark, {**SOURCE_CHANGES_SCHEMA, **columns}, *rows),
    )
    assert_same_rows(
        loader.target.read().select(*columns, "updated_by"), [("x", 2, "me")]
    )


def test_failed_load_leaves_only_its_own_master_run_open(spark, loader):
    requests_df = make_requests_df(
        spark,
        make_request(1, "a", pipeline_run_id="sound"),
        make_request(2, "b", pipeline_run_id="faulty", cdc_type="x"),
        make_request(3, "c", pipeline_run_id="faulty"),
    )
    run_batches(
        loader,
        requests_df,
        make_changes_df(spark, make_change(1, "c", 1, day(1))),
        day(2),
    )
    runs_df = loader.ledger.runs().select(
        "task_key", "parent_task_key", "source_tbl", "extract_row_count"
    )
    assert_same_rows(
        runs_df,
        [(1, None, "NA", 0), (2, None, "NA", None), (3, "1", "a", 0), (4, "2", "c", 1)],
    )
    messages_df = loader.ledger.log.read().select("task_key", "message")
    assert_same_rows(
        messages_df, [(2, "Request 2 was not run: cdc_type is not a number")]
    )


def test_rerunning_keyed_merge_changes_only_action_column(spark, warehouse):
    merge = KeyedMerge(warehouse.namespace("dw__core"), n_partitions=1)
    merge.target.append(
        make_df(
            spark,
            {**TARGET_ROWS_SCHEMA, "action": "string"},
            {**make_destination("b"), "user_name": "old"},
        )
    )
    requests_df = make_requests_df(
        spark,
        make_request(1, "a", primary_join_keys=" EMAIL"),
        make_request(2, "b", primary_join_keys="email,fax"),
    )
    changes_df = make_changes_df(
        spark,
        make_change(1, "a", 1, day(1)),
        make_change(2, "a", 2, day(1)),
        make_change(3, "b", 1, day(1)),
    )
    for action in ("inserted", "updated"):
        merge.merge(requests_df, changes_df)
        assert_same_rows(
            merge.target.read().select("user_name", "action"),
            [("v2", action), ("old", None)],
        )
    assert_same_rows(
        merge.skipped.read().select("dest_tbl", "reason"),
        [("b", 'Unknown key columns: ["fax"]')],
    )


def test_interrupted_rollback_can_be_retried(spark, loader, monkeypatch):
    task_key_pairs = [(1, 1), (1, 1), (2, 1), (None, None)]
    rows = [
        {
            **make_destination("a"),
            "insert_task_key": insert_key,
            "etl_task_key": etl_key,
        }
        for insert_key, etl_key in task_key_pairs
    ]
    loader.target.append(make_df(spark, TARGET_ROWS_SCHEMA, *rows))
    rollback = Rollback(make_df(spark, {"task_key": "bigint"}, {"task_key": 1}))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(loader.target, "replace", stop)
        rollback.apply(loader.target, loader.quarantine)
    assert loader.target.read().count() == 4
    assert [
        rollback.apply(loader.target, loader.quarantine).count() for _ in range(2)
    ] == [2, 0]
    assert (loader.target.read().count(), loader.quarantine.read().count()) == (2, 2)


def test_surrogate_keys_are_stable_across_loads(spark, warehouse):
    key_table = SurrogateKeyTable(warehouse.namespace("dw__core"))
    initial_change = make_change(2, "a", 7, day(2))
    late_arriving_change = make_change(1, "a", 8, day(1))
    for load_round, changes in enumerate(
        (
            [initial_change],
            [initial_change, late_arriving_change],
            [initial_change, late_arriving_change],
        ),
        start=1,
    ):
        key_table.assign(
            get_distinct_source_rows(make_changes_df(spark, *changes)), load_round
        )
    assert_same_rows(
        key_table.table.read().select("user_id", "load_round", "surrogate_key"),
        [(7, 1, 1), (8, 2, 2)],
    )


def test_export_splits_skewed_sort_key_across_files_and_preserves_order(
    cluster, tmp_path
):
    skewed_df = cluster.range(900).selectExpr("IF(id < 800, 850, id) AS rank", "id")
    export_sorted(skewed_df, ["rank"], str(tmp_path / "out"))
    ranks_per_file = [
        pq.read_table(path)["rank"].to_pylist()
        for path in sorted((tmp_path / "out").glob("*.parquet"))
    ]
    assert max(map(len, ranks_per_file)) < 500
    assert sum(ranks_per_file, []) == sorted(row.rank for row in skewed_df.collect())


def test_export_caps_file_count_so_file_names_sort_in_order(
    cluster, tmp_path, monkeypatch
):
    monkeypatch.setattr("quayside.plans.export.MAX_SORTED_FILES", 2)
    export_sorted(cluster.range(900), ["id"], str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("*.parquet"))) == 2
