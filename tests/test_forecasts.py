"""Forecast accuracy on a holdout month, and checks for leakage of future data."""

import math
from datetime import date, datetime
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from quayside.audit.runs import read_runs
from quayside.forecasts import queries, runs, volumes
from quayside.functions.times import timestamp_ntz_literal
from quayside.schemas import SOURCE_CHANGES_SCHEMA
from quayside.sources.datasets import LATEST_PERIOD
from tests.helpers import assert_same_rows, make_change, day, query_duckdb, make_df

RUNS_SQL = """(
    SELECT *, execution_start_date >= '2019-12-01' AS is_scored,
        successful_processing_ind IS TRUE AND execution_stop_date IS NOT NULL AS is_success,
        greatest(epoch_us(execution_stop_date) - epoch_us(execution_start_date), 0) / 1e6 AS seconds
    FROM etl_task WHERE source_type IS DISTINCT FROM 'Master'
)"""


def area_under_curve(scores: list[tuple[bool, float]]) -> float:
    positives = [score for is_positive, score in scores if is_positive]
    negatives = [score for is_positive, score in scores if not is_positive]
    return fmean((p > n) + (p == n) / 2 for p in positives for n in negatives)


def test_failure_risk_meets_auc_threshold_on_holdout(spark, data_root):
    scored_runs = (
        queries.run_failure_risk(spark, str(data_root / "sf0.01"))
        .select("unsuccessful", "risk")
        .collect()
    )
    assert len(scored_runs) >= 1000
    assert area_under_curve(scored_runs) >= 0.62


def test_duration_forecast_beats_median_baseline_on_holdout(spark, data_root):
    folder = str(data_root / "sf0.01")
    training_sql = f"{RUNS_SQL} WHERE is_success AND execution_stop_date < '2019-12-01'"
    ((median,),) = query_duckdb(folder, f"SELECT median(seconds) FROM {training_sql}")
    forecast = queries.run_duration_forecast(spark, folder).collect()

    def mean_absolute_log_error(predict) -> float:
        return fmean(
            abs(math.log1p(predict(run)) - math.log1p(run.actual_seconds))
            for run in forecast
        )

    assert mean_absolute_log_error(
        lambda run: run.predicted_seconds
    ) <= 0.6 * mean_absolute_log_error(lambda run: median)


def test_volume_forecast_beats_per_source_mean_baseline_on_holdout(spark, data_root):
    folder = str(data_root / "sf0.01")
    sql = """SELECT (source_db, source_schema, source_tbl), arrived_at::DATE, count(DISTINCT change_id)
        FROM source_changes GROUP BY ALL"""
    daily_counts = {
        (source, arrival_date): n
        for source, arrival_date, n in query_duckdb(folder, sql)
    }
    means = {}
    for (source, arrival_date), n in daily_counts.items():
        if date(2019, 10, 1) <= arrival_date < date(2019, 12, 1):
            means[source] = means.get(source, 0) + n / 61
    forecast = queries.change_volume_forecast(spark, folder).collect()
    holdout_dates = [date(2019, 12, day_of_month) for day_of_month in range(1, 32)]
    actuals = [
        (*source, arrival_date, daily_counts.get((source, arrival_date), 0))
        for source in means
        for arrival_date in holdout_dates
    ]
    assert_same_rows([row[:5] for row in forecast], actuals)
    squared_error = sum(
        (row.predicted_changes - row.actual_changes) ** 2 for row in forecast
    )
    assert squared_error <= 0.85 * sum(
        (means[row[:3]] - row.actual_changes) ** 2 for row in forecast
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_edge_case_runs_all_get_valid_predictions(spark, request, tables):
    folder = request.getfixturevalue(tables)
    risks = queries.run_failure_risk(spark, folder).collect()
    expected_outcomes = query_duckdb(
        folder, f"SELECT task_key, NOT is_success FROM {RUNS_SQL} WHERE is_scored"
    )
    assert_same_rows([row[:2] for row in risks], expected_outcomes)
    durations = queries.run_duration_forecast(spark, folder).collect()
    expected_durations = query_duckdb(
        folder,
        f"SELECT task_key, seconds FROM {RUNS_SQL} WHERE is_scored AND is_success",
    )
    assert_same_rows([row[:2] for row in durations], expected_durations)
    assert all(0 <= row.risk <= 1 for row in risks)
    assert all(0 <= row.predicted_seconds < math.inf for row in durations)
    assert all(
        0 <= row.predicted_changes < math.inf
        for row in queries.change_volume_forecast(spark, folder).collect()
    )


@pytest.mark.parametrize(
    "forecast", [runs.run_failure_risk, runs.run_duration_forecast]
)
def test_predictions_are_independent_of_future_outcomes_and_partitioning(
    spark, cluster, supplied_dir, forecast
):
    cutoff = timestamp_ntz_literal(datetime(2019, 12, 16))
    stop_time = F.col("execution_stop_date")
    delayed_columns = {
        "execution_stop_date": F.when(
            stop_time > cutoff, stop_time + F.expr("INTERVAL 9 HOURS")
        ).otherwise(stop_time)
    }
    run_dfs = read_runs(spark, supplied_dir), read_runs(
        cluster, supplied_dir
    ).withColumns(delayed_columns)
    early_keys = {
        run.task_key
        for run in run_dfs[0].filter(F.col("execution_start_date") <= cutoff).collect()
    }
    before, after = (
        {key: score for key, _, score in forecast(df, LATEST_PERIOD).collect()}
        for df in run_dfs
    )
    assert early_keys & before.keys()
    assert all(
        before[key] == pytest.approx(after[key], rel=1e-4)
        for key in early_keys & before.keys()
    )


def test_volume_forecast_uses_weekday_pattern_from_training_period_only(spark):
    monday_changes = [
        make_change(day_of_month, "a", 1, day(day_of_month))
        for day_of_month in (1, 8, 15)
    ]
    holdout_changes = [
        make_change(100 + n, name, 1, day(23)) for n, name in enumerate("aaab")
    ]
    changes_df = make_df(
        spark, SOURCE_CHANGES_SCHEMA, *monday_changes, *monday_changes, *holdout_changes
    )
    forecast_df = volumes.forecast_change_volume(
        changes_df, date(2021, 3, 1), date(2021, 3, 22), date(2021, 3, 24)
    )
    expected = [("a", date(2021, 3, 22), 0, 1.0), ("a", date(2021, 3, 23), 3, 0.0)]
    assert_same_rows(forecast_df.drop("source_db", "source_schema"), expected)
