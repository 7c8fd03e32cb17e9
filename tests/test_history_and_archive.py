"""Row version history (SCD Type 2) and audit ledger archiving."""

import pytest

from quayside.audit.archive import AuditArchive
from quayside.audit.checkpoints import get_source_checkpoints
from quayside.plans.row_history import RowHistory
from quayside.schemas import SOURCE_CHANGES_SCHEMA
from quayside.sources.datasets import AS_OF, read_dataset
from tests.helpers import Stopped, assert_same_rows, make_change, day, make_df, stop


def test_late_arriving_change_splits_version_and_retry_is_idempotent(
    spark, warehouse, monkeypatch
):
    history = RowHistory(warehouse.namespace("dw__core"), n_partitions=2)
    history.merge(
        make_df(
            spark,
            SOURCE_CHANGES_SCHEMA,
            *(make_change(n, "a", 1, day(n), user_name="Ann") for n in (1, 3))
        )
    )
    assert history.versions.read().count() == 1

    late_df = make_df(
        spark, SOURCE_CHANGES_SCHEMA, make_change(2, "a", 1, day(4), user_name="Bea")
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(history.versions, "replace", stop)
        history.merge(late_df)
    history.merge(late_df)
    versions_df = history.versions.read().select(
        "version_no", "user_name", "valid_from", "valid_to"
    )
    assert_same_rows(
        versions_df,
        [
            (1, "Ann", day(1), day(4)),
            (2, "Bea", day(4), day(4)),
            (3, "Ann", day(4), None),
        ],
    )


def test_archiving_preserves_rows_and_checkpoints_after_interruption(
    spark, warehouse, ledger, supplied_dir, monkeypatch
):
    dataset_names = ("etl_task", "etl_message_log", "target_rows")
    runs_df, messages_df, targets_df = (
        read_dataset(spark, supplied_dir, name) for name in dataset_names
    )
    ledger.import_history(runs_df)
    ledger.log.import_history(messages_df)
    checkpoints = get_source_checkpoints(ledger.runs()).drop("n_successes").collect()
    archive = AuditArchive(ledger, warehouse.namespace("dw__audit"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(ledger.log.table, "replace", stop)
        archive.move_older_than(AS_OF, targets_df)
    n_archived = archive.runs.read().count()

    archive.move_older_than(AS_OF, targets_df)
    assert 0 < n_archived == archive.runs.read().count()
    assert_same_rows(ledger.etl_task.read().union(archive.runs.read()), runs_df)
    assert_same_rows(ledger.log.read().union(archive.messages.read()), messages_df)
    assert_same_rows(
        get_source_checkpoints(ledger.runs()).drop("n_successes"), checkpoints
    )
