"""Tests for streaming queries across stops, restarts and micro-batch replays."""

import json
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quayside.schemas import SOURCE_CHANGES_SCHEMA
from quayside.sources.datasets import SCHEMAS, read_parquet_stream
from quayside.sources.files import list_files
from quayside.streaming import landing, monitors
from quayside.streaming.audited import AuditedAppendSink
from quayside.streaming.latest import LatestStateSink
from quayside.streaming.options import StreamOptions
from tests.awkward_data import to_arrow_table
from tests.helpers import assert_same_rows, make_change, day, write_landing_files, stop


class Inbox:
    """A Parquet input folder that acts as the streaming source for one dataset."""

    def __init__(self, spark, root: Path, name: str, files_per_batch: int = 100):
        self._folder, self._name = root / name, name
        self._folder.mkdir()
        self.stream = read_parquet_stream(
            spark, str(self._folder), SCHEMAS[name], files_per_batch
        )

    def deliver(self, *rows) -> None:
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            to_arrow_table(SCHEMAS[self._name], rows),
            self._folder / f"{file_index}.parquet",
        )


@pytest.fixture
def options(tmp_path) -> StreamOptions:
    return StreamOptions(str(tmp_path / "progress"), state_partitions=2)


def delete_batch_commit(options: StreamOptions, batch_id: int) -> None:
    """Delete a batch's commit files to force a replay, simulating a crash just after its output was written."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (Path(options.checkpoint) / "commits" / name).unlink()


def test_replayed_batch_reuses_its_run_and_adds_no_rows(
    spark, warehouse, ledger, tmp_path, options, monkeypatch
):
    inbox = Inbox(spark, tmp_path, "source_changes")
    sink = AuditedAppendSink(
        ledger,
        warehouse,
        ("crm", "dbo", "all"),
        ("dw", "raw", "all"),
        SOURCE_CHANGES_SCHEMA,
    )
    inbox.deliver(make_change(1, "a", 1, day(1)), make_change(1, "a", 1, day(1)))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(ledger, "close_runs", stop)
        sink.start(inbox.stream, options).awaitTermination()
    assert ledger.log.read().first().task_key == 1

    inbox.deliver(make_change(2, "a", 1, day(2)))
    sink.start(inbox.stream, options).awaitTermination()
    delete_batch_commit(options, 1)
    sink.start(inbox.stream, options).awaitTermination()
    loaded_df = sink.rows_with_runs().select(
        "change_id", "etl_task_key", "run_succeeded", "run_extract_row_count"
    )
    assert_same_rows(loaded_df, [(1, 1, True, 2), (1, 1, True, 2), (2, 2, True, 1)])
    assert_same_rows(
        ledger.runs().select("target_initial_row_count", "target_final_row_count"),
        [(0, 2), (2, 3)],
    )


def test_latest_state_reflects_both_pending_and_merged_batches(
    spark, warehouse, tmp_path, options
):
    inbox = Inbox(spark, tmp_path, "source_changes")
    namespace = warehouse.namespace("dw__raw")
    modified_at = day(1)

    def load_changes(*changes) -> LatestStateSink:
        inbox.deliver(*changes)
        sink = LatestStateSink(namespace, "latest", pending_share=2)
        sink.start(inbox.stream, options).awaitTermination()
        return sink

    load_changes(
        make_change(5, "a", 1, modified_at),
        make_change(6, "a", None, modified_at, operation="D"),
        make_change(2, "a", 2, modified_at),
    )
    sink = load_changes(
        make_change(4, "a", 1, modified_at),
        make_change(7, "a", None, modified_at),
        make_change(1, "b", 1, modified_at, operation="D"),
    )
    expected = [(5, False), (7, False), (2, False), (1, True)]
    assert sink.pending.read().count() == 3
    assert_same_rows(sink.read().select("change_id", "is_deleted"), expected)

    delete_batch_commit(options, 1)
    sink = load_changes(make_change(3, "a", 1, modified_at))
    assert sink.pending.read().isEmpty()
    assert_same_rows(sink.read().select("change_id", "is_deleted"), expected)


def test_multi_batch_stream_loses_no_rows_between_merges(
    spark, warehouse, tmp_path, options
):
    inbox = Inbox(spark, tmp_path, "source_changes", files_per_batch=1)
    for i in range(4):
        inbox.deliver(make_change(i, "a", i, day(1)))
    sink = LatestStateSink(warehouse.namespace("dw__raw"), "latest", pending_share=1)
    sink.start(inbox.stream, options).awaitTermination()
    assert (sink.merged.read().count(), sink.pending.read().count()) == (3, 1)
    assert_same_rows(sink.read().select("user_id"), [(i,) for i in range(4)])


def test_field_discovery_emits_each_field_once_even_from_late_files(
    spark, tmp_path, options
):
    root = tmp_path / "landing"
    output_dir = str(tmp_path / "fields")
    for name, record, modified_at in (
        ("new", {"a": 1, "id": 1}, day(30)),
        ("old", {"a": 1, "A": None}, day(1)),
    ):
        write_landing_files(
            root,
            {
                f"users/{name}": json.dumps({"users": {"1": record, "2": {}}}),
                f"users/{name}.bad": "{",
            },
            modified_at,
        )
        files_df = landing.read_landing_stream(spark, str(root), options)
        landing.stream_discover_fields(files_df, output_dir, options).awaitTermination()
    assert_same_rows(
        landing.read_discovered_fields(spark, output_dir),
        [("users", "a"), ("users", "A")],
    )


def test_only_notified_files_are_read_regardless_of_name(spark, tmp_path, options):
    root = write_landing_files(
        tmp_path / "landing",
        {"users/_a:b": json.dumps({"users": {"7": {}}}), "users/.empty": ""},
    )
    notifications_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "records")
    list_files(spark, root).write.parquet(notifications_dir)
    write_landing_files(
        tmp_path / "landing", {"users/not yet": json.dumps({"users": {"8": {}}})}
    )
    landing.stream_landing_records(
        landing.read_notified_files_stream(spark, root, notifications_dir),
        output_dir,
        options,
    ).awaitTermination()
    assert [
        row.source_file
        for row in landing.read_landed_records(spark, output_dir).collect()
    ] == ["users/_a:b"]
    assert [
        row.source_file
        for row in landing.read_quarantined_files(spark, output_dir).collect()
    ] == ["users/.empty"]


def test_landing_stream_reads_every_new_file_regardless_of_name(spark, tmp_path):
    root = write_landing_files(
        tmp_path / "landing", {"users/_x.json": json.dumps({"users": {"7": {}}})}
    )
    output_dir = str(tmp_path / "records")
    options = StreamOptions(str(tmp_path / "progress"), "1 second")
    query = landing.stream_landing_records(
        landing.read_landing_stream(spark, root, options), output_dir, options
    )
    try:
        query.processAllAvailable()
        write_landing_files(tmp_path / "landing", {"users/.empty": ""})
        deadline = time.monotonic() + 120
        while landing.read_quarantined_files(spark, output_dir).isEmpty():
            assert not query.awaitTermination(1) and time.monotonic() < deadline
    finally:
        for active_query in spark.streams.active:
            active_query.stop()
    assert [
        row.source_file
        for row in landing.read_landed_records(spark, output_dir).collect()
    ] == ["users/_x.json"]
    assert [
        row.source_file
        for row in landing.read_quarantined_files(spark, output_dir).collect()
    ] == ["users/.empty"]


def test_records_and_quarantined_files_are_written_exactly_once(
    cluster, tmp_path, options
):
    files = {
        "users/a b%20+.json": json.dumps({"users": {"7": {"id": 7, "n": [1.5]}}}),
        "users/x/cut": '{"users"',
    }
    root = write_landing_files(tmp_path / "landing zone", files, day(1, 5))
    output_dir = str(tmp_path / "records")
    for _ in range(2):
        files_df = landing.read_landing_stream(cluster, root, options)
        landing.stream_landing_records(files_df, output_dir, options).awaitTermination()
        delete_batch_commit(options, 0)
    (record,) = landing.read_landed_records(cluster, output_dir).collect()
    assert record == ("users", "users/a b%20+.json", day(1, 5), "7", {"n": "[1.5]"}, 1)
    quarantined_df = landing.read_quarantined_files(cluster, output_dir)
    assert_same_rows(
        quarantined_df, [("users", "users/x/cut", day(1, 5), "bad_json", '{"users"')]
    )


def test_close_call_joins_to_run_start_once_regardless_of_arrival_order(
    spark, tmp_path, options
):
    starts_inbox = Inbox(spark, tmp_path, "etl_task")
    calls_inbox = Inbox(spark, tmp_path, "close_calls")
    output_dir = str(tmp_path / "completions")
    past_cutoff = day(2) + timedelta(microseconds=1)
    for started_task_key, calls in (
        (1, [(1, "2", day(2))]),
        (2, [(1, "2", day(2)), (2, "1", day(1)), (3, "1", past_cutoff)]),
    ):
        starts_inbox.deliver(
            {"task_key": started_task_key, "execution_start_date": day(1)}
        )
        calls_inbox.deliver(
            *(
                {"call_id": call_id, "task_key": task_key, "called_at": called_at}
                for call_id, task_key, called_at in calls
            )
        )
        monitors.stream_run_completions(
            starts_inbox.stream, calls_inbox.stream, output_dir, options
        ).awaitTermination()
    completed_df = monitors.read_completed_runs(spark, output_dir).select(
        "call_id", "task_key", "seconds"
    )
    assert_same_rows(completed_df, [(1, 2, 86400.0), (2, 1, 0.0)])


def test_late_failure_is_counted_once_in_its_event_time_hour(
    spark, warehouse, tmp_path, options
):
    inbox = Inbox(spark, tmp_path, "etl_message_log")
    counts_table = warehouse.table("dw", "audit", "failure_counts")
    last_minute = day(1) + timedelta(minutes=59)
    for batch_id, event_times in enumerate(([last_minute, day(30)], [day(1)])):
        inbox.deliver(
            *(
                {"message_type": "FAILURE", "message_date": event_time}
                for event_time in event_times
            )
        )
        monitors.stream_failure_counts(
            inbox.stream, counts_table, options
        ).awaitTermination()
        delete_batch_commit(options, batch_id)
    assert_same_rows(
        counts_table.read(),
        [(day(1), None, 2, last_minute), (day(30), None, 1, day(30))],
    )
