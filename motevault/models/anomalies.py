"""Multivariate anomaly detection for sensor readings.

The log-transformed measures are modelled as a multivariate t distribution, whose heavy tails make
the fit robust to faulty readings. A reading's score is its Mahalanobis distance over its non-null
measures. Smoke raises all particle measures together and scores low; a channel that diverges from
the others scores high, even if each value is plausible on its own.

The model is fitted by expectation maximization (EM). In each pass, tasks aggregate their rows into
sufficient statistics. Most iterations run on a small sample, so few full passes are needed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.operators.sampling import sample_by_hash
from motevault.schema import MEASURES, READING_COLUMNS, READING_KEYS

_NUM_MEASURES = len(MEASURES)
_DEGREES_OF_FREEDOM = 5

# Some measures are derived from others. A variance floor stops rounding errors inflating scores.
_RELATIVE_FLOOR = 1e-3
_ABSOLUTE_FLOOR = 1e-6

# Measures that most sensors lack need hundreds of iterations to converge; these are cheap on a sample.
_WARM_START_TOLERANCE = 5e-5
_STEPS_BETWEEN_PASSES = 10

_SCORES_SCHEMA = (
    "station string, date date, sensor string, time_stamp timestamp, measure_count int, "
    "anomaly_score double, top_measure string"
)


@dataclass(frozen=True)
class ReadingModel:
    """The centre and precision (inverse scatter) matrix of the log-transformed measures."""

    centre: np.ndarray
    precision: np.ndarray

    @classmethod
    def from_scatter(cls, centre: np.ndarray, scatter: np.ndarray) -> "ReadingModel":
        floor = np.diag(_RELATIVE_FLOOR * np.diag(scatter) + _ABSOLUTE_FLOOR)
        return cls(centre, np.linalg.inv(scatter + floor))

    def complete(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return deviations from the centre, imputing missing values with their conditional means.

        Also returns the conditional covariance of the imputed values, summed over all rows. Rows
        with the same missingness pattern are imputed together.
        """
        missing = np.isnan(values)
        deviations = np.where(missing, 0.0, values - self.centre)
        conditional_cov = np.zeros((_NUM_MEASURES, _NUM_MEASURES))
        patterns = missing @ (1 << np.arange(_NUM_MEASURES))
        for pattern in np.unique(patterns[patterns > 0]):
            rows = np.flatnonzero(patterns == pattern)
            missing_cols = np.flatnonzero(missing[rows[0]])
            covariance = np.linalg.inv(
                self.precision[np.ix_(missing_cols, missing_cols)]
            )
            cross_terms = deviations[rows] @ self.precision[:, missing_cols]
            deviations[np.ix_(rows, missing_cols)] = -cross_terms @ covariance
            conditional_cov[np.ix_(missing_cols, missing_cols)] += (
                len(rows) * covariance
            )
        return deviations, conditional_cov

    def scores(self, values: np.ndarray, deviations: np.ndarray) -> np.ndarray:
        """Return distances normalized by measure count, given ``deviations`` from `complete`."""
        squared_distances = np.abs(
            (deviations @ self.precision * deviations).sum(axis=1)
        )
        return np.sqrt(
            squared_distances / np.maximum((~np.isnan(values)).sum(axis=1), 1)
        )

    def improved(self, moments: np.ndarray) -> "ReadingModel":
        """Return the M-step update, given weighted moments of the deviations from this model."""
        moments = moments / moments[0, 0]
        shift = moments[0, 1:]
        return self.from_scatter(
            self.centre + shift, moments[1:, 1:] - np.outer(shift, shift)
        )


def fit_reading_model(
    readings: DataFrame, tolerance: float = 1e-3, start_rows: int = 4000
) -> ReadingModel:
    """Fit the model to all readings, until a pass changes the scores by less than ``tolerance``.

    The tolerance applies to the RMS relative change. The fit is warm-started on a sample of at most
    ``start_rows`` readings, which affects the run time but not the solution it converges to.
    """
    measures = readings.selectExpr(*MEASURES)
    counts, sums, sum_squares = _sum_over_rows(
        measures, _marginal_moments, (3, _NUM_MEASURES)
    )
    centre = sums / np.maximum(counts, 1)
    variances = np.where(
        counts > 0, np.abs(sum_squares / np.maximum(counts, 1) - centre**2), 1
    )
    diagonal_model = ReadingModel.from_scatter(centre, np.diag(variances))
    if not counts.any():
        return diagonal_model

    sample_df = sample_by_hash(
        measures, F.xxhash64(*MEASURES), start_rows, int(counts.max())
    )
    sample = _signed_log1p(sample_df.toArrow())
    return _fit_until_converged(
        _fit_sample(diagonal_model, sample), measures, sample, tolerance
    )


def score_readings(readings: DataFrame, model: ReadingModel) -> DataFrame:
    """Return each reading's ``anomaly_score`` and its most anomalous measure, ``top_measure``.

    The score is normalized by the number of non-null measures, so a typical reading scores near 1
    however many it has. The score is null if all measures are null.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _signed_log1p(batch)
            present = ~np.isnan(values)
            counts = present.sum(axis=1, dtype=np.int32)
            deviations, _ = model.complete(values)
            weighted_devs = deviations @ model.precision
            scores = model.scores(values, deviations)
            z_scores = np.where(
                present, np.abs(weighted_devs) / np.sqrt(np.diag(model.precision)), -1
            )
            top_measure = pa.array(MEASURES).take(
                pa.array(z_scores.argmax(axis=1), mask=counts == 0)
            )
            yield (
                batch.select(READING_KEYS)
                .append_column("measure_count", pa.array(counts))
                .append_column("anomaly_score", pa.array(scores, mask=counts == 0))
                .append_column("top_measure", top_measure)
            )

    return readings.selectExpr(*READING_COLUMNS).mapInArrow(
        score_batches, _SCORES_SCHEMA
    )


def _fit_sample(model: ReadingModel, sample: np.ndarray) -> ReadingModel:
    previous, change = None, np.inf
    while len(sample) and change > _WARM_START_TOLERANCE:
        stats = _compute_sufficient_stats(model, previous, sample)
        change = _rms_score_change(stats) if previous else np.inf
        previous = model
        model = model.improved(stats[:-1])
    return model


def _fit_until_converged(
    model: ReadingModel, measures: DataFrame, sample: np.ndarray, tolerance: float
) -> ReadingModel:
    """Alternate full EM passes with iterations on the sample until ``model`` converges."""
    previous = None
    change = np.inf
    n_steps = _STEPS_BETWEEN_PASSES
    while True:
        summarize = partial(_compute_sufficient_stats, model, previous)
        stats = _sum_over_rows(
            measures, summarize, (_NUM_MEASURES + 2, _NUM_MEASURES + 1)
        )
        prev_change = change
        change = _rms_score_change(stats) if previous else np.inf
        if change <= tolerance:
            return model.improved(stats[:-1])
        # Plain EM always converges, so halve the sample steps whenever the change fails to shrink.
        n_steps = n_steps // 2 if previous and change >= prev_change else n_steps
        previous = model
        model = _run_bias_corrected_steps(model, stats, sample, n_steps)


def _run_bias_corrected_steps(
    model: ReadingModel, stats: np.ndarray, sample: np.ndarray, n_steps: int
) -> ReadingModel:
    """Run one exact EM step, then up to ``n_steps`` more using bias-corrected sample moments."""

    def estimate_moments(current: ReadingModel) -> np.ndarray:
        return (
            _compute_sufficient_stats(current, None, sample)[:-1]
            * stats[-1, 0]
            / max(len(sample), 1)
        )

    bias = estimate_moments(model) - stats[:-1]
    updated = model.improved(stats[:-1])
    for _ in range(n_steps if len(sample) else 0):
        candidate = updated.improved(estimate_moments(updated) - bias)
        if np.linalg.eigvalsh(candidate.precision).min() <= 0:
            break
        updated = candidate
    return updated


def _rms_score_change(stats: np.ndarray) -> float:
    if not np.isfinite(stats).all():
        raise ArithmeticError("The model of the readings does not converge")
    n_rows, squared_change = stats[-1, :2]
    return np.sqrt(squared_change / n_rows)


def _compute_sufficient_stats(
    model: ReadingModel, previous: ReadingModel | None, values: np.ndarray
) -> np.ndarray:
    """Return the total weight, sums and cross products in one matrix, downweighting outliers.

    The last row holds the row count and the sum of squared score changes relative to ``previous``.
    """
    deviations, conditional_cov = model.complete(values)
    scores = model.scores(values, deviations)
    counts = (~np.isnan(values)).sum(axis=1)
    weights = (_DEGREES_OF_FREEDOM + counts) / (
        _DEGREES_OF_FREEDOM + counts * scores**2
    )
    augmented = np.column_stack([np.ones(len(values)), deviations])
    stats = np.vstack(
        [(augmented.T * weights) @ augmented, np.zeros(_NUM_MEASURES + 1)]
    )
    stats[1:-1, 1:] += conditional_cov
    if previous:
        prev_scores = previous.scores(values, previous.complete(values)[0])
        stats[-1, :2] = len(values), np.sum(
            ((scores - prev_scores) / np.maximum(prev_scores, 1)) ** 2
        )
    return stats


def _signed_log1p(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    values = np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in MEASURES]
    )
    return np.sign(values) * np.log1p(np.abs(values))


def _marginal_moments(values: np.ndarray) -> np.ndarray:
    present = ~np.isnan(values)
    filled = np.where(present, values, 0.0)
    return np.stack([present.sum(axis=0), filled.sum(axis=0), (filled**2).sum(axis=0)])


def _sum_over_rows(
    measures: DataFrame,
    summarize: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Compute a small summary matrix per batch and sum the matrices element-wise in Spark."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (summarize(_signed_log1p(batch)) for batch in batches), np.zeros(shape)
        )
        yield pa.record_batch(
            {"entry": np.arange(partial_sum.size), "value": partial_sum.ravel()}
        )

    total = np.zeros(shape)
    partial_sums = measures.mapInArrow(
        aggregate_partition, "entry bigint, value double"
    )
    for entry, value in partial_sums.groupBy("entry").sum("value").take(total.size):
        total.flat[entry] = value
    return total
