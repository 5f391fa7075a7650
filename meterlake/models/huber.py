"""Linear regression with Huber loss, fitted for multiple groups at once.

MLlib's Huber regression rescales the threshold and fits one group per run. Here the threshold is
fixed, and each iteration is a single aggregation across all groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    covar_pop,
    get,
    lit,
    when,
)

from meterlake.functions.numeric import clamp
from meterlake.models.convergence import Progress, StalledFitError
from meterlake.sources.scratch import cached

# Ten rejected steps raise the damping from its minimum to 1, where every step must reduce the loss.
MAX_STALLED_ITERATIONS = 30


@dataclass
class HuberFit:
    """Solver state for one group's ``coefficients``, with the intercept first.

    The loss is piecewise quadratic, so Newton's method converges once the outliers are identified,
    but may overshoot until then. Iteratively reweighted least squares (IRLS) never overshoots but
    is slow. ``damping`` moves from IRLS (1) toward Newton (0), and increases after a rejected step.
    """

    rows: int
    is_determined: bool
    coefficients: np.ndarray
    step: np.ndarray
    sums: Row | None = None
    damping: float = 1.0
    is_done: bool = False
    progress: Progress = field(default_factory=lambda: Progress(MAX_STALLED_ITERATIONS))

    def advance(self, trial: Row, tolerance: float) -> None:
        """Accept or reject the step using the trial point's aggregates, then compute the next."""
        if (
            self.damping == 1
            or trial.loss <= self.sums.loss
            or self.step @ trial.pull >= 0
        ):
            self.damping = 1.0 if self.sums is None else max(self.damping / 20, 1e-9)
            self.coefficients, self.sums = self.coefficients + self.step, trial
        else:
            self.damping = min(self.damping * 8, 1.0)
        hessian = _to_symmetric_matrix(
            self.sums.inner
        ) + self.damping * _to_symmetric_matrix(self.sums.outer)
        scale = np.sqrt(np.diag(hessian))
        scale[scale == 0] = 1.0
        solution = np.linalg.lstsq(
            hessian / scale / scale[:, None], self.sums.pull / scale, 1e-14
        )
        self.step = solution[0] / scale
        # Very large coefficients exhaust floating-point precision before steps reach the tolerance.
        is_negligible = (
            np.abs(self.step * scale).max()
            <= 1e-15 * np.abs(self.coefficients * scale).max()
        )
        decrement = self.step @ self.sums.pull
        self.is_done = is_negligible or decrement <= self.rows * tolerance**2
        if not self.is_done and self.progress.has_stalled(self.sums.loss):
            # The remaining improvement may be smaller than the rounding error in the total loss.
            self.is_done = decrement <= 1e-12 * abs(self.sums.loss) < np.inf
            if not self.is_done:
                raise StalledFitError(
                    f"a Huber fit is stuck at a loss of {self.sums.loss}"
                )


def fit_huber(
    df: DataFrame, features: Sequence[str], threshold: float, tolerance: float = 1e-8
) -> dict[int, HuberFit]:
    """Regress ``target`` on the features for each ``group``, a small non-negative integer.

    A fit converges when another step would change its fitted values by about ``tolerance`` or less,
    and raises ``StalledFitError`` if it stalls first. Unless ``df`` is already cached, the required
    columns are cached across iterations, of which there are typically about five.
    """
    if df.is_cached:
        return _fit_until_converged(df, features, threshold, tolerance)
    with cached(df.select("group", "target", *features)) as cached_df:
        return _fit_until_converged(cached_df, features, threshold, tolerance)


def linear_prediction(
    coefficients: Mapping[int, np.ndarray], features: Sequence[str]
) -> Column:
    """Return each row's fitted value, using the coefficients of its ``group``."""
    # Array literals aren't inlined in generated code, so Spark reuses that code across iterations.
    matrix = np.zeros((len(features) + 1, max(coefficients) + 1))
    for group, values in coefficients.items():
        matrix[:, group] = values
    intercept, *slopes = (get(lit(row), col("group")) for row in matrix)
    return sum((slope * col(name) for slope, name in zip(slopes, features)), intercept)


def _fit_until_converged(
    df: DataFrame, features: Sequence[str], threshold: float, tolerance: float
) -> dict[int, HuberFit]:
    aggregations = _huber_sums(features, threshold)
    initial_groups = df.withColumn("fitted", lit(0.0)).groupBy("group")
    results = initial_groups.agg(
        *aggregations, *_feature_statistics(features)
    ).collect()
    zeros = np.zeros(len(features) + 1)
    fits = {
        row.group: HuberFit(row.rows, _is_full_rank(row), zeros, zeros)
        for row in results
    }

    while True:
        for result in results:
            fits[result.group].advance(result, tolerance)
        trials = {
            g: fit.coefficients + fit.step for g, fit in fits.items() if not fit.is_done
        }
        if not trials:
            return fits
        unconverged = df.where(array_contains(lit(list(trials)), col("group")))
        fitted = unconverged.withColumn("fitted", linear_prediction(trials, features))
        results = fitted.groupBy("group").agg(*aggregations).collect()


def _feature_statistics(features: Sequence[str]) -> list[Column]:
    pairs = combinations_with_replacement(features, 2)
    return [
        count("*").alias("rows"),
        array(*(F.min(name) < F.max(name) for name in features)).alias("varies"),
        array(*(covar_pop(a, b) for a, b in pairs)).alias("covariance"),
    ]


def _is_full_rank(statistics: Row) -> bool:
    """Return whether a group's features and the intercept are linearly independent."""
    covariance = _to_symmetric_matrix(statistics.covariance)
    stddev = np.sqrt(np.diag(covariance))
    if not (all(statistics.varies) and stddev.all()):
        return False
    return bool(np.linalg.eigvalsh(covariance / stddev / stddev[:, None])[0] > 1e-12)


def _huber_sums(features: Sequence[str], threshold: float) -> list[Column]:
    """Build aggregates for the loss, negative gradient, and inlier and outlier curvature terms."""
    target, fitted = col("target"), col("fitted")
    residual = target - fitted
    clipped = clamp(residual, -threshold, threshold)
    is_inlier = F.abs(residual) <= threshold
    # Subtract the constant threshold * target so that a very large target can't dominate the sum.
    loss = (clipped - threshold) * target - clipped * (fitted + clipped / 2)
    inlier_weight = is_inlier.cast("double")
    outlier_weight = when(is_inlier, 0.0).otherwise(threshold / F.abs(residual))
    terms = [lit(1.0), *map(col, features)]
    products = [a * b for a, b in combinations_with_replacement(terms, 2)]
    return [
        F.sum(loss).alias("loss"),
        array(*(F.sum(clipped * term) for term in terms)).alias("pull"),
        array(*(F.sum(inlier_weight * product) for product in products)).alias("inner"),
        array(*(F.sum(outlier_weight * product) for product in products)).alias(
            "outer"
        ),
    ]


def _to_symmetric_matrix(upper_triangle: Sequence[float]) -> np.ndarray:
    size = int(np.sqrt(2 * len(upper_triangle)))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T
