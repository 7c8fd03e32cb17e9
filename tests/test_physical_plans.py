"""Tests for physical plan properties that matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from quayside.audit.ledger import Ledger
from quayside.calendars.dimension import DEFAULT_CALENDAR
from quayside.catalog import QUERIES
from quayside.functions.times import timestamp_ntz_literal
from quayside.landing.records import parse_documents, get_rejected_documents
from quayside.plans.extract import BY_TIME, ExtractWindows
from quayside.schemas import SOURCE_COLUMNS
from quayside.sources.datasets import read_dataset
from quayside.sources.tables import Warehouse
from tests.helpers import day, make_destination, make_df, get_query_plan, source


def count_operators(plan: str, name_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name_pattern}\b", plan, re.MULTILINE))


def test_calendar_is_built_and_joined_without_shuffle(cluster, supplied_dir):
    assert (
        count_operators(get_query_plan(DEFAULT_CALENDAR.dimension(cluster)), "Exchange")
        == 0
    )
    join_plan = get_query_plan(QUERIES["attach_calendar"](cluster, supplied_dir))
    assert (
        count_operators(join_plan, "Exchange"),
        count_operators(join_plan, "BroadcastHashJoin"),
    ) == (0, 2)
    assert (
        "ReadSchema: struct<invoice_id:bigint,invoice_date:date,paid_date:date>"
        in join_plan
    )


def test_extract_pushes_down_window_bounds_without_shuffle(spark, supplied_dir):
    run_df = make_df(spark, dict.fromkeys(SOURCE_COLUMNS, "string"), source("a"))
    run_df = run_df.withColumns(
        {
            "cdc_min_date": timestamp_ntz_literal(day(1)),
            "cdc_max_date": timestamp_ntz_literal(day(2)),
        }
    )
    plan = get_query_plan(
        ExtractWindows(run_df, BY_TIME).extract(
            read_dataset(spark, supplied_dir, "source_changes")
        )
    )
    assert "GreaterThan(modified_at,2021-03-01T00:00)" in plan
    assert "LessThanOrEqual(modified_at,2021-03-02T00:00)" in plan
    assert count_operators(plan, "Exchange") == 0


@pytest.mark.parametrize(
    "name", ["record_fields", "field_coverage", "field_type_profile", "record_shapes"]
)
def test_landed_files_are_scanned_and_parsed_once_and_only_parse_failures_reach_udf(
    spark, supplied_dir, name
):
    plan = get_query_plan(QUERIES[name](spark, supplied_dir))
    assert (count_operators(plan, "Scan parquet"), plan.count("parseJson")) == (1, 1)
    assert (
        count_operators(plan, r"\w*(?:Python|Arrow|Pandas)\w*") == 1
        and "judged(refused#" in plan
    )


def test_filtering_on_rejection_reason_does_not_reparse(spark, supplied_dir):
    rejected_df = get_rejected_documents(
        parse_documents(read_dataset(spark, supplied_dir, "landed_files"))
    )
    assert (
        get_query_plan(rejected_df.where(F.col("reason") == "bad_json")).count(
            "parseJson"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    ["checkpoint_as_of", "overlapping_runs", "row_lineage", "weekly_year_over_year"],
)
def test_plan_has_no_cartesian_join_or_single_partition_shuffle(
    cluster, supplied_dir, name
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition,",
        get_query_plan(QUERIES[name](cluster, supplied_dir)),
    )


def test_destination_filter_is_pushed_down_to_ledger_scan(cluster):
    cluster.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_query_plan(
        Ledger(Warehouse.scratch(cluster)).create().runs(**make_destination("people"))
    )
    for column, name in (("database", "dw"), ("schema", "raw"), ("table", "people")):
        assert f"EqualTo(destination_{column}_name,{name})" in plan
