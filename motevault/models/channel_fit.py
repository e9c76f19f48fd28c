"""Per-sensor Huber regression of PM2.5 channel b on channel a.

Sensors with few distinct (a, b) pairs are fitted directly. Other sensors may have more pairs than
fit in one task, and scanning them on every optimizer step would be slow. For those, each pass bins
the pairs by a and by their residual from the current line, then refits the line on the bin
centroids, whose number is bounded.

In both cases, a fit is returned only once its exact loss is within tolerance of a lower bound
derived from the dual problem. The loss is convex, so a bound for the centroids also holds for the
pairs. The bins are refined until this check succeeds, which usually takes two passes.
"""

from collections.abc import Callable
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.functions.measures import PM25_RANGE, in_range_sql
from motevault.scratch import materialize, materialize_with_count
from motevault.session import get_task_count

RELATIVE_TOLERANCE = 5e-4
ABSOLUTE_TOLERANCE = 5e-7
MAX_UNBINNED_PAIRS = 50_000

# Bin width starts at about 3% of the binned value and shrinks with every pass.
_BINS_PER_LOG_UNIT = 32

# Damping factors for the Hessian contribution of pairs outside the quadratic region. 1 gives an
# IRLS step, which is always safe; near 0 gives a Newton step, which converges much faster.
_DAMPINGS = np.logspace(0, -9, 19)

_LOSS = "if(abs(residual) <= 1, residual * residual / 2, abs(residual) - 0.5D)"
_FIT = (
    "sensor string, pair_count bigint, slope double, intercept double, mean_loss double"
)
_PASS_RESULT = f"{_FIT}, finished boolean, next_slope double, next_intercept double"


def fit_channels(
    readings: DataFrame, min_pairs: int = 30, max_unbinned: int = MAX_UNBINNED_PAIRS
) -> DataFrame:
    """Return ``slope``, ``intercept`` and ``mean_loss`` for each sensor with enough pairs."""
    pairs = materialize(
        readings.selectExpr("sensor", "pm2_5_atm_a AS a", "pm2_5_atm_b AS b")
        .filter(f"{in_range_sql('a', PM25_RANGE)} AND {in_range_sql('b', PM25_RANGE)}")
        .groupBy("sensor", "a", "b")
        .agg(F.expr("count(*) AS copies"))
    )
    lines, large_sensor_count = materialize_with_count(
        pairs.groupBy("sensor")
        .agg(
            F.expr(f"sum(copies) >= {min_pairs} AND min(a) < max(a) AS has_line"),
            F.expr(f"count(*) > {max_unbinned} AS is_crowded"),
        )
        .filter("has_line")
        .selectExpr("sensor", "is_crowded", "1D AS slope", "0D AS intercept"),
        where=F.col("is_crowded"),
    )
    fits = _fit_per_sensor(
        pairs.join(lines.filter("NOT is_crowded"), "sensor"), _fit_pairs, _FIT
    )
    return (
        fits.union(_fit_iteratively(pairs, lines.filter("is_crowded")))
        if large_sensor_count
        else fits
    )


def _fit_iteratively(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    converged_fits = []
    for iteration in count(1):
        refitted = _refit_binned(
            pairs.join(lines, "sensor"), _BINS_PER_LOG_UNIT * iteration
        )
        fits, unconverged_count = materialize_with_count(
            refitted, where=~F.col("finished")
        )
        if not unconverged_count:
            break
        converged_fits.append(fits.filter("finished"))
        fits = fits.filter("NOT finished")
        lines = fits.selectExpr(
            "sensor", "next_slope AS slope", "next_intercept AS intercept"
        )
    return reduce(DataFrame.union, converged_fits, fits).drop(
        "finished", "next_slope", "next_intercept"
    )


def _refit_binned(pairs: DataFrame, resolution: int) -> DataFrame:
    bins = (
        pairs.withColumn("residual", F.expr("b - slope * a - intercept"))
        .groupBy(
            "sensor",
            "slope",
            "intercept",
            F.expr(f"floor(asinh(a) * {resolution}) AS a_bin"),
            F.expr(f"floor(asinh(residual * 100) * {resolution}) AS residual_bin"),
        )
        .agg(
            F.expr("sum(copies) AS copies"),
            F.expr("sum(copies * a) / sum(copies) AS a"),
            F.expr("sum(copies * b) / sum(copies) AS b"),
            F.expr(f"sum(copies * {_LOSS}) AS loss"),
        )
    )
    return _fit_per_sensor(bins, _fit_bins, _PASS_RESULT)


def _fit_per_sensor(
    points: DataFrame, fit_fn: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    by_sensor = points.repartition(
        get_task_count(points.sparkSession), "sensor"
    ).groupBy("sensor")
    return by_sensor.applyInArrow(
        lambda group: pa.Table.from_pylist([fit_fn(group)]), schema
    )


def _fit_pairs(points: pa.Table) -> dict:
    return _fit_optimal_line(points)[0]


def _fit_bins(bins: pa.Table) -> dict:
    """Return the current line, its exact loss, a convergence flag and the next line to try."""
    best_fit, lower_bound = _fit_optimal_line(bins)
    loss = float(bins["loss"].to_numpy().sum()) / best_fit["pair_count"]
    return best_fit | {
        "slope": bins["slope"][0].as_py(),
        "intercept": bins["intercept"][0].as_py(),
        "mean_loss": loss,
        "finished": _is_within_tolerance(loss, lower_bound),
        "next_slope": best_fit["slope"],
        "next_intercept": best_fit["intercept"],
    }


def _is_within_tolerance(loss: float, lower_bound: float) -> bool:
    return loss <= lower_bound * (1 + RELATIVE_TOLERANCE) + ABSOLUTE_TOLERANCE


def _fit_optimal_line(points: pa.Table) -> tuple[dict, float]:
    """Fit a line to weighted points and return it with the lower bound certifying optimality."""
    a, b, counts = (points[name].to_numpy() for name in ("a", "b", "copies"))
    sensor, slope, intercept = (
        points[key][0].as_py() for key in ("sensor", "slope", "intercept")
    )
    weights = counts / counts.sum()
    mean_a = weights @ a
    design = np.stack([a - mean_a, np.ones_like(a)])
    coefs, loss = _minimize(
        design, b, weights, np.array([slope, intercept + slope * mean_a])
    )

    lower_bound = _loss_lower_bound(design, b - coefs @ design, weights)
    if not _is_within_tolerance(loss, lower_bound):
        raise ArithmeticError(
            f"No line can be proven to be the best for sensor {sensor}"
        )
    fit = {"slope": float(coefs[0]), "intercept": float(coefs[1] - coefs[0] * mean_a)}
    return {
        "sensor": sensor,
        "pair_count": int(counts.sum()),
        **fit,
        "mean_loss": loss,
    }, lower_bound


def _minimize(
    design: np.ndarray, b: np.ndarray, weights: np.ndarray, coefs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Take damped Newton steps from ``coefs`` until the Huber loss stops decreasing."""

    def huber_loss(candidate_coefs: np.ndarray) -> np.ndarray:
        abs_error = np.abs(b - candidate_coefs @ design)
        return (
            np.where(abs_error <= 1, abs_error * abs_error / 2, abs_error - 0.5)
            @ weights
        )

    loss = huber_loss(coefs)
    while True:
        residual = b - coefs @ design
        is_inlier = np.abs(residual) <= 1
        irls_weights = weights / np.maximum(np.abs(residual), 1)
        inlier_hessian = (design * (irls_weights * is_inlier)) @ design.T
        damping_matrix = (design * (irls_weights * ~is_inlier)) @ design.T
        hessians = inlier_hessian + _DAMPINGS[:, None, None] * damping_matrix
        trials = coefs + np.linalg.pinv(hessians, hermitian=True) @ (
            design @ (irls_weights * residual)
        )
        trial_losses = huber_loss(trials)
        best_idx = trial_losses.argmin()
        if trial_losses[best_idx] >= loss * (1 - 1e-14):
            return coefs, float(loss)
        coefs = trials[best_idx]
        loss = trial_losses[best_idx]


def _loss_lower_bound(
    design: np.ndarray, residual: np.ndarray, weights: np.ndarray
) -> float:
    """Return a dual lower bound on the Huber loss of any line.

    The loss of a residual r is at least p * r - p * p / 2 for any dual variable p in [-1, 1]. If
    the dual variables are orthogonal to the weighted design matrix, the weighted sum of those
    terms is the same for every line.
    """
    dual = np.clip(residual, -1, 1)
    weighted_design = design * weights
    dual -= (
        np.linalg.pinv(weighted_design @ design.T, hermitian=True)
        @ (weighted_design @ dual)
        @ design
    )
    dual /= max(np.abs(dual).max(), 1)
    return float(weights @ (dual * residual - dual * dual / 2))
