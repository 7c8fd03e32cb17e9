"""Predict a run's failure risk and duration as of its start time.

Features are point-in-time correct: they use only the run's own start columns and the outcomes of
runs of the same load that had finished by the time it started.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.audit.runs import duration_seconds, is_success, filter_load_runs
from quayside.functions.rows import stack_rows
from quayside.functions.times import MIN_TIMESTAMP, timestamp_ntz_literal
from quayside.operators.aggregates import zero_if_null
from quayside.operators.materialize import checkpoint_with_metrics
from quayside.operators.ordered import (
    with_running_aggregates,
    running_count,
    running_max,
    running_sum,
)
from quayside.schemas import ROUTE_COLUMNS

# Source types that are one-hot encoded as features.
_SOURCE_TYPES = ("Api", "File", "Warehouse")

# Smoothing prior for the failure rate: a load with no history is assumed to have 0.5 failures in 5 runs.
_PRIOR_FAILURES, _PRIOR_RUNS = 0.5, 5

_RIDGE_PENALTY = 0.001


def build_point_in_time_features(runs: DataFrame) -> DataFrame:
    """Return each run with its outcome and aggregates of its load's history strictly before its start."""
    load_runs_df = filter_load_runs(runs).select(
        *ROUTE_COLUMNS,
        "task_key",
        "source_type",
        "target_initial_row_count",
        (F.col("cdc_min_date") == timestamp_ntz_literal(MIN_TIMESTAMP)).alias(
            "is_full_load"
        ),
        F.col("execution_start_date").alias("started"),
        F.when(is_success(), F.col("execution_stop_date")).alias("succeeded_at"),
        F.when(
            is_success(), F.greatest(duration_seconds().cast("double"), F.lit(0.0))
        ).alias("seconds"),
    )
    # Clamp the stop time so that clock skew cannot sort a stop event before its own start event.
    events = stack_rows(
        ("moment", "is_stop"),
        ("started", False),
        (F.greatest("started", "succeeded_at"), True),
    )
    is_stop = F.col("is_stop")
    history_df = with_running_aggregates(
        load_runs_df.select("*", events).filter(
            "NOT is_stop OR succeeded_at IS NOT NULL"
        ),
        ROUTE_COLUMNS,
        ["moment", "is_stop", "task_key"],
        n_started=running_count(~is_stop),
        n_succeeded=running_count(is_stop),
        total_log_seconds=running_sum(
            F.when(is_stop, F.log1p("seconds").cast("decimal(8,6)"))
        ),
        last_start=running_max("started"),
        last_successful_start=running_max(F.when(is_stop, F.col("started"))),
    )
    return history_df.filter(~is_stop).drop(*ROUTE_COLUMNS, "moment", "is_stop")


def run_failure_risk(runs: DataFrame, cutoff: datetime) -> DataFrame:
    """Score runs started at or after ``cutoff`` with a logistic regression trained on earlier runs."""
    is_training = F.col("started") < timestamp_ntz_literal(cutoff)
    is_unsuccessful = F.isnull("succeeded_at")
    failure_label = is_unsuccessful | (
        F.col("succeeded_at") >= timestamp_ntz_literal(cutoff)
    )
    features_df, metrics = checkpoint_with_metrics(
        build_point_in_time_features(runs),
        n_runs=F.count_if(is_training),
        n_failures=F.count_if(is_training & failure_label),
    )
    n_failures = metrics["n_failures"]
    n_successes = metrics["n_runs"] - metrics["n_failures"]
    if n_failures and n_successes:
        estimator = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4)
        log_odds = _fit_linear_model(
            estimator, features_df.filter(is_training), _risk_features(), failure_label
        )
    else:
        log_odds = F.lit(math.log((n_failures + 1) / (n_successes + 1)))
    risk = 1 / (1 + F.exp(-log_odds))
    return features_df.filter(~is_training).select(
        "task_key", is_unsuccessful.alias("unsuccessful"), risk.alias("risk")
    )


def run_duration_forecast(runs: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict durations of successful runs started at or after ``cutoff`` by regression on earlier log durations."""
    is_training = F.greatest("started", "succeeded_at") < timestamp_ntz_literal(cutoff)
    training_seconds = F.when(is_training, F.col("seconds"))
    features_df, metrics = checkpoint_with_metrics(
        build_point_in_time_features(runs).filter("succeeded_at IS NOT NULL"),
        shortest=zero_if_null(F.min(training_seconds)),
        longest=zero_if_null(F.max(training_seconds)),
    )
    if metrics["shortest"] < metrics["longest"]:
        estimator = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal")
        log_seconds = _fit_linear_model(
            estimator,
            features_df.filter(is_training),
            _duration_features(),
            F.log1p("seconds"),
        )
    else:
        log_seconds = F.coalesce(
            _mean_log_seconds(), F.lit(math.log1p(metrics["longest"]))
        )
    return features_df.filter(F.col("started") >= timestamp_ntz_literal(cutoff)).select(
        "task_key",
        F.col("seconds").alias("actual_seconds"),
        F.expm1(F.greatest(log_seconds, F.lit(0.0))).alias("predicted_seconds"),
    )


def _start_features() -> list[Column]:
    log_target_rows = F.log1p(F.greatest("target_initial_row_count", F.lit(0)))
    return [
        F.col("is_full_load"),
        log_target_rows,
        *(
            F.equal_null("source_type", F.lit(source_type))
            for source_type in _SOURCE_TYPES
        ),
    ]


def _risk_features() -> list[Column]:
    n_started = F.col("n_started")
    previous_not_closed = ~F.equal_null("last_start", "last_successful_start")
    failure_rate = (n_started - F.col("n_succeeded") + _PRIOR_FAILURES) / (
        n_started + _PRIOR_RUNS
    )
    return [previous_not_closed, failure_rate, *_start_features()]


def _duration_features() -> list[Column]:
    """Return duration features. A load's history is the best predictor; start-time features are the cold-start fallback."""
    is_cold_start = F.col("n_succeeded") == 0
    fallback_features = [
        F.when(is_cold_start, feature.cast("double")).otherwise(0)
        for feature in _start_features()
    ]
    return [
        zero_if_null(_mean_log_seconds()),
        is_cold_start,
        ~is_cold_start & F.col("is_full_load"),
        *fallback_features,
    ]


def _mean_log_seconds() -> Column:
    return F.try_divide(F.col("total_log_seconds").cast("double"), "n_succeeded")


def _fit_linear_model(
    estimator: LogisticRegression | LinearRegression,
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
) -> Column:
    """Fit a linear model and return its linear predictor as a column expression.

    Weights are rounded to six decimals to suppress floating-point noise caused by task completion order.
    """
    feature_cols = [feature.cast("double") for feature in features]
    model = estimator.fit(
        train_df.select(
            array_to_vector(F.array(*feature_cols)), label.cast("double")
        ).toDF("features", "label")
    )
    weights = [round(weight, 6) for weight in model.coefficients.toArray().tolist()]
    return round(model.intercept, 6) + sum(
        weight * feature for weight, feature in zip(weights, feature_cols, strict=True)
    )
