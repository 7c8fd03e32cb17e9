from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quayside.audit.ledger import Ledger
from quayside.operators.intervals import MAX_DIRECT_INTERVALS_CONF
from quayside.operators.skew import HOT_KEY_ROWS_CONF
from quayside.session import build_session
from quayside.sources.tables import Warehouse
from tests.awkward_data import write_edge_case_tables, write_tables
from tests.helpers import assert_matches_sql

# Make small inputs exercise the large-data code paths: disable automatic broadcast joins, lower the hot-key
# threshold, and keep sorted data in multiple range partitions. The time zone has a half-hour offset and
# observes daylight saving time.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Australia/Adelaide",
    HOT_KEY_ROWS_CONF: "20",
    MAX_DIRECT_INTERVALS_CONF: "40",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "quayside-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests are short-lived, so favor fast JIT compilation over full optimization.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def cluster(spark) -> SparkSession:
    """Return a session that runs small inputs through the large-data code paths."""
    return _create_session(spark, CLUSTER_LIKE_SETTINGS)


@pytest.fixture(params=["spark", "cluster"])
def any_session(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def ledger(warehouse) -> Ledger:
    return Ledger(warehouse).create()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def supplied_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["supplied", "awkward", "empty"])
def comparisons(request, spark):
    """Compare a test module's selected ``CASES`` against DuckDB concurrently and yield the futures by case name.

    The edge-case ("awkward") dataset runs with cluster-like settings.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    settings = CLUSTER_LIKE_SETTINGS if request.param == "awkward" else {}
    selected_cases = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and "comparisons" in item.fixturenames
        if item.callspec.params["comparisons"] == request.param
    ]

    def compare_case(name: str) -> None:
        query, sql = request.module.CASES[name]
        assert_matches_sql(
            query(_create_session(spark, settings), data_dir), sql, data_dir
        )

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(compare_case, name) for name in selected_cases}
    pool.shutdown(cancel_futures=True)


def _create_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
