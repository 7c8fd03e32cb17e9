"""Tests for catalog tables: naming, snapshots, partitioning and crash recovery."""

import re

import pytest
from pyspark.sql import functions as F

from quayside.sources.snapshots import SnapshotStore
from quayside.sources.tables import Partitioning, Table, to_catalog_name
from tests.helpers import (
    Stopped,
    assert_same_rows,
    with_failing_column,
    make_df,
    stop,
    simulate_catalog_loss,
)

TABLE_SCHEMA = {"id": "bigint", "text": "varchar(5)"}


def make_rows_df(spark, *pairs):
    return make_df(
        spark, TABLE_SCHEMA, *({"id": row_id, "text": text} for row_id, text in pairs)
    )


def open_table(warehouse, *, partitioned=False, replace=False):
    partitioning = (
        Partitioning("tens", F.floor(F.col("id") / 10)) if partitioned else None
    )
    return warehouse.table("DW", "core", "It's mine").create(
        TABLE_SCHEMA, partitioning=partitioning, replace=replace
    )


def test_distinct_names_map_to_distinct_valid_catalog_names():
    names = [
        "users",
        "Users",
        "users ",
        "a.b",
        "a_b",
        "é",
        "",
        "x" * 300,
        "x" * 301,
        to_catalog_name("Users"),
    ]
    catalog_names = [to_catalog_name(name) for name in names]
    assert catalog_names[0] == "users" and len(set(catalog_names)) == len(names)
    assert all(re.fullmatch("[a-z0-9_]{1,100}", name) for name in catalog_names)


def test_column_names_support_special_characters(warehouse):
    columns = dict.fromkeys(
        ["a.b", "x`y", " pad ", "it's", "${user.name}", "b\\", "備考"], "string"
    )
    table = warehouse.table("dw", "core", "odd").create(columns)
    table.replace(
        make_df(
            warehouse.spark, dict.fromkeys("abcdefg", "string"), {"e": "kept"}
        ).toDF(*columns)
    )
    assert table.columns() == columns
    assert table.read().first()["${user.name}"] == "kept"


def test_append_enforces_table_schema(spark, warehouse):
    table = open_table(warehouse)
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        table.append(make_rows_df(spark, (1, "too long")))
    with pytest.raises(ValueError, match="lack the columns text"):
        table.append(spark.range(1))
    assert table.read().isEmpty()


@pytest.mark.parametrize("partitioned", [False, True])
def test_failed_rewrite_preserves_existing_rows(spark, warehouse, partitioned):
    table = open_table(warehouse, partitioned=partitioned)
    table.append(make_rows_df(spark, (1, "a"), (11, "b")))
    with pytest.raises(Exception, match="the task died"):
        table.rewrite(lambda df: with_failing_column(df, "text"))
    assert_same_rows(
        open_table(simulate_catalog_loss(warehouse), partitioned=partitioned).read(),
        [(1, "a"), (11, "b")],
    )
    table.rewrite(lambda df: df.filter("id = 1").withColumn("text", F.upper("text")))
    assert_same_rows(table.read(), [(1, "A")])


@pytest.mark.parametrize("partitioned", [False, True])
def test_table_is_restored_from_storage_after_catalog_loss(
    spark, warehouse, partitioned
):
    table = open_table(warehouse, partitioned=partitioned)
    table.append(make_rows_df(spark, (1, "old"), (11, "old")))
    table.replace(make_rows_df(spark, (2, "new"), (21, "new")))
    table.append(make_rows_df(spark, (3, "more"), (12, "more"), (31, "more")))
    restored_table = open_table(
        simulate_catalog_loss(warehouse), partitioned=partitioned
    )
    assert_same_rows(
        restored_table.read().select("id"), [(2,), (21,), (3,), (12,), (31,)]
    )

    open_table(warehouse, partitioned=partitioned, replace=True).append(
        make_rows_df(spark, (4, "fresh"))
    )
    assert_same_rows(
        open_table(simulate_catalog_loss(warehouse), partitioned=partitioned).read(),
        [(4, "fresh")],
    )


def test_partition_rewrite_leaves_other_partitions_untouched(spark, warehouse):
    table = open_table(warehouse, partitioned=True)
    table.append(make_rows_df(spark, (1, "a"), (11, "b"), (21, "c")))
    original_files = table.read([2]).select(F.input_file_name()).collect()
    _, partitions = table.place(make_rows_df(spark, (5, None), (15, None)))
    table.rewrite(lambda df: df.filter("id > 10"), partitions)
    assert partitions == [0, 1]
    assert_same_rows(table.read(), [(11, "b"), (21, "c")])
    assert table.read([2]).select(F.input_file_name()).collect() == original_files

    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace(make_rows_df(spark, (22, "stray")), [1])
    assert_same_rows(table.read(), [(11, "b"), (21, "c")])


@pytest.mark.parametrize(("partitioned", "numbers"), [(False, [0, 1, 2]), (True, [2])])
def test_only_snapshots_without_current_rows_are_superseded(
    spark, warehouse, partitioned, numbers
):
    table = open_table(warehouse, partitioned=partitioned)
    for row_id in (1, 11, 12):
        table.replace(
            make_rows_df(spark, (row_id, "a")), [row_id // 10] if partitioned else None
        )
    assert [
        int(folder.rpartition("/")[2]) for folder in table.superseded_folders()
    ] == numbers


@pytest.mark.parametrize(
    ("partitioned", "owner", "step", "n_passed", "text"),
    [
        (False, SnapshotStore, "mark_complete", 0, "old"),
        (False, Table, "_point_at", 0, "new"),
        (True, SnapshotStore, "mark_complete", 0, "old"),
        (True, Table, "_point_at", 0, "new"),
        (True, Table, "_move_partition", 1, "new"),
    ],
)
@pytest.mark.parametrize("reopened", [False, True])
def test_interrupted_rewrite_is_atomic_and_later_append_is_preserved(
    spark, warehouse, monkeypatch, partitioned, owner, step, n_passed, text, reopened
):
    table = open_table(warehouse, partitioned=partitioned)
    table.append(make_rows_df(spark, (1, "old"), (11, "old")))
    side_effects = iter([*[getattr(owner, step)] * n_passed, stop])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            owner, step, lambda *args, **kwargs: next(side_effects)(*args, **kwargs)
        )
        table.replace(make_rows_df(spark, (1, "new"), (11, "new")))

    (open_table(warehouse, partitioned=partitioned) if reopened else table).append(
        make_rows_df(spark, (12, "more"))
    )
    expected = [(1, text), (11, text), (12, "more")]
    assert_same_rows(spark.table(table.name).select("id", "text"), expected)
    assert_same_rows(
        open_table(simulate_catalog_loss(warehouse), partitioned=partitioned).read(),
        expected,
    )
    active_paths = " ".join(table.read().inputFiles())
    assert not any(
        f"/{folder.rpartition('/')[2]}/" in active_paths
        for folder in table.superseded_folders()
    )


@pytest.mark.parametrize("partitioned", [False, True])
def test_compaction_preserves_rows_and_reduces_file_count(
    spark, warehouse, partitioned
):
    table = open_table(warehouse, partitioned=partitioned)
    for row_id in range(3):
        table.append(make_rows_df(spark, (row_id, "a")))
    table.compact()
    assert_same_rows(table.read(), [(row_id, "a") for row_id in range(3)])
    assert table.read().select(F.input_file_name()).distinct().count() == 1


def test_append_writes_one_file_per_partition(spark, warehouse):
    table = warehouse.table("dw", "core", "t").create(
        {"id": "bigint"}, partitioning=Partitioning.hashed(["id"], 20)
    )
    table.append(spark.range(0, 2000, numPartitions=4))
    assert table.read().select(F.input_file_name()).distinct().count() == 20


def test_create_rejects_mismatched_partitioning(spark, warehouse):
    table = warehouse.table("dw", "core", "t").create(
        TABLE_SCHEMA, partitioning=Partitioning.hashed(["id"], 2)
    )
    table.append(make_rows_df(spark, (1, "a")))
    for current_warehouse in (warehouse, simulate_catalog_loss(warehouse)):
        with pytest.raises(ValueError, match="is partitioned by"):
            current_warehouse.table("dw", "core", "t").create(
                TABLE_SCHEMA, partitioning=Partitioning.hashed(["id"], 3)
            )


def test_added_columns_are_null_for_existing_rows(spark, warehouse):
    table = open_table(warehouse)
    table.append(make_rows_df(spark, (1, "a")))
    table.add_columns({**TABLE_SCHEMA, "note": "string"})
    assert_same_rows(table.read(), [(1, "a", None)])
