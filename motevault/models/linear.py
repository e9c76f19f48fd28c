"""Ridge regression that returns the fitted model as a column expression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# L2 regularization strength: the zero-weight prior counts as this many training rows.
_RIDGE_PENALTY = 1.0


def fit_linear(training: DataFrame, features: Sequence[str], label: str) -> Column:
    """Regress ``label`` on the ``features`` columns in one pass and return the prediction column.

    Weights are shrunk towards zero and approach least squares as the row count grows, so labels
    should be expressed as corrections to a baseline, and features should have roughly unit scale.
    """
    terms = ["1D", *features]
    sum_exprs = (f"coalesce(sum({a} * {b}), 0)" for a in terms for b in [*terms, label])
    sums = np.reshape(training.selectExpr(*sum_exprs).first(), (len(terms), -1))
    weights = np.linalg.solve(
        sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(terms)), sums[:, -1]
    )
    weighted_terms = zip(weights.tolist(), terms, strict=True)
    return F.expr(
        " + ".join(f"{weight!r}D * {term}" for weight, term in weighted_terms)
    )
