"""Per-group minimum covariance determinant (MCD) estimation using only DataFrame operations.

A group's estimate is the mean and covariance of the subset of its points with the smallest covariance determinant.
It is initialized from medians and quartiles, refined by concentration steps (Rousseeuw and Van Driessen, 1999)
and then reweighted. Each step is one aggregation, so no group has to fit in a single task's memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.joins import LookupTable
from quayside.operators.materialize import write_out

MAX_STEPS = 30

# A group has converged once a step reduces its log-determinant by less than this.
TOLERANCE = 0.01

_REWEIGHTING_QUANTILE = 0.975
_NORMAL_IQR = 1.349
_BINS_PER_LOG_UNIT = 20


def fit_mcd(
    points: DataFrame, resolutions: Sequence[float], support: float
) -> DataFrame:
    """Compute ``n_points``, ``mean`` and ``precision`` for each ``group`` from its ``point`` arrays.

    ``precision`` is the inverse covariance matrix in row-major order. ``support`` is the fraction of points
    assumed to be inliers. The squared ``resolutions`` are added to the variances, which keeps the covariance
    invertible when a coordinate is constant and stops differences of that size from producing large distances.
    """
    n_dims = len(resolutions)
    estimates = LookupTable(
        _initialize_from_quartiles(points, resolutions),
        ["group"],
        n_moving=F.count("*"),
    )
    for _ in range(MAX_STEPS):
        if not estimates.measured["n_moving"]:
            break
        distances = (
            estimates.join(points, "inner")
            .filter("is_moving")
            .withColumn("distance", squared_mahalanobis_distance(n_dims))
        )
        refitted = _estimate_from_moments(
            _compute_support_moments(distances, n_dims, support), resolutions, support
        )
        previous = estimates.pinned.select(
            "group", "n_points", F.col("log_det").alias("earlier_log_det")
        )
        is_improving = F.col("log_det") < F.col("earlier_log_det") - TOLERANCE
        updated = (
            refitted.join(previous, "group")
            .withColumn("is_moving", is_improving)
            .drop("earlier_log_det")
        )
        converged = estimates.pinned.filter("NOT is_moving")
        estimates = LookupTable(
            write_out(updated.unionByName(converged)),
            ["group"],
            n_moving=F.count_if("is_moving"),
        )
    is_inlier = squared_mahalanobis_distance(n_dims) <= chi2_quantile(
        _REWEIGHTING_QUANTILE, n_dims
    )
    inliers = estimates.join(points, "inner").filter(is_inlier)
    reweighted = _estimate_from_moments(
        inliers.groupBy("group").agg(*_moment_aggregates(n_dims)),
        resolutions,
        _REWEIGHTING_QUANTILE,
    )
    return reweighted.join(estimates.pinned.select("group", "n_points"), "group").drop(
        "log_det"
    )


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``mean``, given the ``precision`` matrix."""
    terms = (
        f"{1 + (i != j)} * precision[{i * n_dims + j}] * (point[{i}] - mean[{i}]) * (point[{j}] - mean[{j}])"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.abs(F.expr(" + ".join(terms)))


def chi2_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, half_value = dof / 2, value / 2
    return sum(
        math.exp(
            (shape + k) * math.log(half_value) - half_value - math.lgamma(shape + k + 1)
        )
        for k in range(400)
    )


def chi2_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile: the squared distance enclosing that fraction of normally distributed points."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if chi2_cdf(middle, dof) < probability else (low, middle)
        )
    return high


def _initialize_from_quartiles(
    points: DataFrame, resolutions: Sequence[float]
) -> DataFrame:
    """Compute initial estimates. Coordinates are quantized so that exact quartiles track few distinct values."""
    dims = range(len(resolutions))
    quantized = (
        f"round(point[{i}] / {step / 4}D) * {step / 4}D"
        for i, step in enumerate(resolutions)
    )
    quartiles = [
        F.expr(f"percentile({coordinate}, array(0.25, 0.5, 0.75)) AS q{i}")
        for i, coordinate in enumerate(quantized)
    ]
    variances = [
        f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, 2) + pow({resolutions[i]}, 2)"
        for i in dims
    ]
    diagonal_precision = (
        f"1 / ({variances[i]})" if i == j else "0D" for i, j in product(dims, dims)
    )
    return (
        points.groupBy("group")
        .agg(F.count("*").alias("n_points"), *quartiles)
        .selectExpr(
            "group",
            "n_points",
            f"array({', '.join(f'q{i}[1]' for i in dims)}) AS mean",
            f"array({', '.join(diagonal_precision)}) AS precision",
            "double('Infinity') AS log_det",
            "true AS is_moving",
        )
    )


def _moment_aggregates(n_dims: int) -> list[Column]:
    pairs = combinations_with_replacement(range(n_dims), 2)
    sums = [f"sum(point[{i}]) AS s{i}" for i in range(n_dims)]
    sums += [f"sum(point[{i}] * point[{j}]) AS s{i}_{j}" for i, j in pairs]
    return [F.expr(moment) for moment in ("count(*) AS n", *sums)]


def _compute_support_moments(
    distances: DataFrame, n_dims: int, support: float
) -> DataFrame:
    """Compute the moments of the closest ``support`` fraction of each group's points.

    Moments are aggregated into narrow distance bins to avoid sorting the points. The bin that crosses the
    ``support`` cutoff gets a fractional weight.
    """
    distance_bin = F.floor(F.log1p("distance") * _BINS_PER_LOG_UNIT).alias("ring")
    bins = distances.groupBy("group", distance_bin).agg(*_moment_aggregates(n_dims))
    group_window = Window.partitionBy("group")
    n_closer = F.sum("n").over(group_window.orderBy("ring")) - F.col("n")
    weighted = bins.withColumn(
        "taken",
        F.least(
            F.lit(1.0),
            (support * F.sum("n").over(group_window) - n_closer) / F.col("n"),
        ),
    )
    sums = [F.expr(f"sum(taken * {name}) AS {name}") for name in bins.columns[2:]]
    return weighted.filter("taken > 0").groupBy("group").agg(*sums)


def _estimate_from_moments(
    moments: DataFrame, resolutions: Sequence[float], fraction: float
) -> DataFrame:
    """Compute ``mean``, ``precision`` and ``log_det`` from the moments of each group's central ``fraction``."""
    n_dims = len(resolutions)
    consistency_factor = fraction / chi2_cdf(
        chi2_quantile(fraction, n_dims), n_dims + 2
    )
    covariances = (
        f"{consistency_factor}D * (s{min(i, j)}_{max(i, j)} / n - s{i} / n * s{j} / n) + {(i == j) * resolutions[i] ** 2}D"
        for i, j in product(range(n_dims), repeat=2)
    )
    # Sweep operator: sweeping all pivots of a symmetric matrix gives its negated inverse; their product is its determinant.
    pivot = f"state.cells[k * {n_dims + 1}]"
    sweep_expr = f"""aggregate(
        sequence(0, {n_dims - 1}),
        named_struct('cells', array({", ".join(covariances)}), 'log_det', 0D),
        (state, k) -> named_struct(
            'cells', transform(state.cells, (cell, at) -> CASE
                WHEN at = k * {n_dims + 1} THEN -1 / cell
                WHEN at DIV {n_dims} = k OR at % {n_dims} = k THEN cell / {pivot}
                ELSE cell - state.cells[at - at % {n_dims} + k] * state.cells[k * {n_dims} + at % {n_dims}] / {pivot} END),
            'log_det', state.log_det + ln({pivot})))"""
    mean_expr = f"array({', '.join(f's{i} / n' for i in range(n_dims))})"
    inverted = moments.selectExpr(
        "group", f"{mean_expr} AS mean", f"{sweep_expr} AS swept"
    )
    return inverted.selectExpr(
        "group",
        "mean",
        "transform(swept.cells, cell -> -cell) AS precision",
        "swept.log_det",
    )
