"""Tests for the shared folder, temporary Spark settings and concurrent jobs."""

import time
from unittest.mock import Mock

import pytest

from quayside.operators.materialize import ScratchDir, write_out
from quayside.session import (
    run_concurrently,
    settings_applied,
    get_shared_folder,
    new_work_folder,
)
from quayside.sources.locations import Location
from tests.helpers import Stopped, stop


def test_work_folders_are_under_configured_checkpoint_dir(cluster, tmp_path):
    cluster.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    cluster.conf.set("spark.checkpoint.dir", f"{tmp_path}/")
    first = new_work_folder(cluster, "stage")
    second = new_work_folder(cluster, "stage")
    assert first.startswith(f"{tmp_path}/stage-") and first != second


def test_checkpoint_dir_is_required_unless_session_is_local():
    def make_mock_session(master: str) -> Mock:
        return Mock(
            conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
        )

    local_session = make_mock_session("local[2]")
    folder = get_shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(folder)
    with pytest.raises(RuntimeError, match="Set spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn"))


def test_settings_are_restored_after_error(spark):
    original_value = spark.conf.get("spark.sql.shuffle.partitions")
    with pytest.raises(KeyError), settings_applied(
        spark, {"spark.sql.shuffle.partitions": "77", "my.setting": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "77"
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("my.setting", None),
    ) == (original_value, None)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []

    def slow_action():
        time.sleep(0.2)
        completed.append("slow")

    assert run_concurrently(spark, lambda: 1, lambda: 2) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_action)
    assert completed == ["slow"]


def test_scratch_dir_deletes_only_its_own_files_on_exit(spark):
    unrelated_df = write_out(spark.range(3))
    with pytest.raises(Stopped), ScratchDir(spark) as scratch:
        folder = scratch.write_out(spark.range(3)).inputFiles()[0].rpartition("/")[0]
        stop()
    assert not Location(spark, folder).exists() and unrelated_df.count() == 3
