"""Tables shared by multiple destinations: rewrite isolation and recovery from interrupted writes."""

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayside.plans.audited import ChangeLoader
from quayside.schemas import DESTINATION_COLUMNS
from quayside.sources.datasets import AS_OF, read_dataset
from quayside.sources.destinations import DestinationTable
from quayside.sources.snapshots import SnapshotStore
from tests.helpers import (
    Stopped,
    assert_same_rows,
    make_destination,
    make_df,
    simulate_catalog_loss,
)

TABLE_SCHEMA = {**dict.fromkeys(DESTINATION_COLUMNS, "string"), "n": "bigint"}


def open_table(warehouse) -> DestinationTable:
    return DestinationTable(
        warehouse.namespace("dw__core"), "stacked", TABLE_SCHEMA, n_partitions=1
    )


def make_rows_df(spark, **values_by_destination):
    return make_df(
        spark,
        TABLE_SCHEMA,
        *(
            {**make_destination(name), "n": n}
            for name, n in values_by_destination.items()
        )
    )


def add_ten(spark, table, *destinations) -> None:
    scope = table.scope(make_rows_df(spark, **dict.fromkeys(destinations)))
    table.rewrite(lambda df: df.withColumn("n", F.col("n") + 10), scope)


def content(table):
    return table.read().select("dest_tbl", "n")


def test_rows_are_preserved_when_destinations_move_to_separate_partitions(
    spark, warehouse
):
    table = open_table(warehouse)
    backing_table = warehouse.namespace("dw__core").table("stacked_stored")
    table.append(make_rows_df(spark, a=1, b=2, c=3))
    add_ten(spark, table, "a", "b")
    table.append(make_rows_df(spark, a=4, c=5))
    add_ten(spark, table, "a")
    add_ten(spark, table, "b")
    expected = [("a", 21), ("a", 14), ("b", 22), ("c", 3), ("c", 5)]
    assert_same_rows(content(open_table(simulate_catalog_loss(warehouse))), expected)

    # The partition that a and b shared is empty again; the only stale rows left are their two original ones.
    assert backing_table.read().count() == len(expected) + 2
    table.compact()
    assert_same_rows(content(backing_table), expected)
    assert_same_rows(content(table), expected)


def test_rewrite_is_not_visible_until_partition_moves_are_committed(
    spark, warehouse, monkeypatch
):
    def fail_on_moves_commit(snapshots, folder, **options):
        if "_moves/" in folder:
            raise Stopped
        mark_complete(snapshots, folder, **options)

    table = open_table(warehouse)
    mark_complete = SnapshotStore.mark_complete
    table.append(make_rows_df(spark, a=1, b=2))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(SnapshotStore, "mark_complete", fail_on_moves_commit)
        add_ten(spark, table, "a", "b")
    for table_handle in (table, open_table(simulate_catalog_loss(warehouse))):
        assert_same_rows(content(table_handle), [("a", 1), ("b", 2)])


@pytest.mark.parametrize("load", [ChangeLoader.reload, ChangeLoader.upsert_by_version])
def test_load_does_not_rewrite_other_destinations(
    spark, warehouse, ledger, data_root, load
):
    def list_data_files() -> set[Path]:
        return set(
            Path(urlsplit(warehouse.root).path).glob(
                "dw__core/target_rows_stored/**/*.parquet"
            )
        )

    folder = data_root / "sf0.01"
    loader = ChangeLoader(ledger, warehouse.namespace("dw__core"))
    dataset_names = ("target_rows", "run_requests", "source_changes")
    initial_df, requests_df, changes_df = (
        read_dataset(spark, folder, name) for name in dataset_names
    )
    loader.target.append(initial_df)
    files_before = list_data_files()
    loaded_df = load(loader, requests_df, changes_df, AS_OF).select(
        *DESTINATION_COLUMNS
    )
    new_rows = (
        row
        for file in list_data_files() - files_before
        for row in pq.ParquetFile(file).read(DESTINATION_COLUMNS).to_pylist()
    )
    rewritten_destinations = {tuple(row.values()) for row in new_rows}
    assert files_before < list_data_files() and rewritten_destinations <= set(
        loaded_df.collect()
    )
    final_df = loader.target.read().select(initial_df.columns)
    other_destination_dfs = [
        df.join(loaded_df, list(DESTINATION_COLUMNS), "left_anti")
        for df in (initial_df, final_df)
    ]
    assert_same_rows(*other_destination_dfs)
