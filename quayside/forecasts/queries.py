"""Forecast queries over a directory of input datasets, trained on earlier data and backtested on the latest month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.audit.runs import read_runs
from quayside.forecasts import runs, volumes
from quayside.sources.datasets import AS_OF, LATEST_PERIOD, read_dataset

FIRST_TRAINING_DAY = date(2019, 10, 1)


def run_failure_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each recent run's probability of not succeeding, as of its start time."""
    return runs.run_failure_risk(read_runs(spark, sf_dir), LATEST_PERIOD)


def run_duration_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each recent successful run's actual duration and the duration predicted at its start."""
    return runs.run_duration_forecast(read_runs(spark, sf_dir), LATEST_PERIOD)


def change_volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each source's actual daily change counts and the forecast as of the start of the month."""
    changes_df = read_dataset(spark, sf_dir, "source_changes")
    return volumes.forecast_change_volume(
        changes_df, FIRST_TRAINING_DAY, LATEST_PERIOD.date(), AS_OF.date()
    )
