"""Ridge and lasso regression on standardized features, with cross-validated tuning of the penalty.

Both objectives depend on the data only through its moments, so any number of penalties and folds can be
evaluated in a single pass.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from eigenmill.errors import FitError
from eigenmill.functions.sampling import assign_fold
from eigenmill.operators.features import CONSTANT
from eigenmill.operators.linear import LinearModel, pseudo_inverse
from eigenmill.operators.moments import Moments, merge_moments, compute_grouped_moments
from eigenmill.operators.scaling import Scaler

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class StandardizedLinearFit:
    """A linear fit on standardized features, with its objective value and convergence status."""

    scaler: Scaler
    target: str
    intercept: float
    weights: np.ndarray
    objective: float
    steps: int = 1
    converged: bool = True

    @property
    def terms(self) -> list[tuple[str, float]]:
        return [
            (CONSTANT, float(self.intercept)),
            *zip(self.scaler.features, self.weights.tolist()),
        ]

    @property
    def model(self) -> LinearModel:
        """The equivalent linear model in the original feature units."""
        weights = self.weights / self.scaler.scale
        intercept = float(self.intercept - self.scaler.mean @ weights)
        return LinearModel(self.scaler.features, self.target, weights, intercept)


@dataclass(frozen=True, eq=False)
class PenaltyTuningResult:
    """Validation RMSE per penalty and fold, the index of the best penalty, and its refit on all rows."""

    penalties: tuple[float, ...]
    fold_rmse: np.ndarray
    best: int
    refit: StandardizedLinearFit


def ridge(
    moments: Moments, features: Sequence[str], target: str, alpha: float
) -> StandardizedLinearFit:
    """Minimize the sum of squared residuals plus `alpha` times the sum of squared weights."""
    scaler, target_mean, gram, covariance, variance = _standardize_moments(
        moments, features, target
    )
    inverse, _ = pseudo_inverse(gram + alpha / moments.count * np.eye(len(gram)))
    weights = inverse @ covariance * (scaler.std > 0) + 0.0
    return StandardizedLinearFit(
        scaler,
        target,
        target_mean,
        weights,
        float(moments.count * (variance - weights @ covariance)),
    )


def lasso(
    moments: Moments,
    features: Sequence[str],
    target: str,
    alpha: float,
    *,
    tolerance: float = 1e-13,
    max_sweeps: int = 100_000,
) -> StandardizedLinearFit:
    """Minimize half the mean squared residual plus `alpha` times the sum of absolute weights.

    Uses coordinate descent with covariance updates (Friedman, Hastie and Tibshirani 2010), which sets the weights
    of unselected features to exactly 0.
    """
    scaler, target_mean, gram, covariance, variance = _standardize_moments(
        moments, features, target
    )
    weights = np.zeros(len(features))
    sweeps = 0
    converged = False
    while not converged and sweeps < max_sweeps:
        prev_weights = weights.copy()
        for j in np.flatnonzero(scaler.std):
            partial_residual_cov = covariance[j] - gram[j] @ weights + weights[j]
            weights[j] = partial_residual_cov - np.clip(
                partial_residual_cov, -alpha, alpha
            )
        sweeps = sweeps + 1
        converged = bool(
            np.abs(weights - prev_weights).max() <= tolerance * math.sqrt(variance)
        )
    if not converged:
        log.warning("lasso stopped after %d sweeps without converging", sweeps)
    objective = (
        (variance + weights @ gram @ weights) / 2
        - weights @ covariance
        + alpha * np.abs(weights).sum()
    )
    return StandardizedLinearFit(
        scaler, target, target_mean, weights, float(objective), sweeps, converged
    )


def tune_penalty(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    fit: Callable[[Moments, float], StandardizedLinearFit],
    penalties: Sequence[float],
    folds: int = 3,
) -> PenaltyTuningResult:
    """Cross-validate `fit(moments, penalty)` with folds assigned by an integer key, then refit the best penalty.

    The best penalty has the lowest mean RMSE; ties go to the smaller penalty.
    """
    fold_moments = compute_grouped_moments(
        df.withColumn("_fold", assign_fold(key, folds)), columns, "_fold"
    )
    if empty_folds := [fold for fold in range(folds) if not fold_moments[fold].count]:
        raise FitError(f"cross-validation folds {empty_folds} are empty")

    def compute_validation_rmse(penalty: float, fold: int) -> float:
        train_moments = merge_moments(
            (fold_moments[other] for other in range(folds) if other != fold), columns
        )
        return math.sqrt(
            fit(train_moments, penalty).model.squared_error(fold_moments[fold])
            / fold_moments[fold].count
        )

    fold_rmse = np.array(
        [
            [compute_validation_rmse(penalty, fold) for fold in range(folds)]
            for penalty in penalties
        ]
    )
    best_idx = min(
        range(len(penalties)), key=lambda i: (fold_rmse[i].mean(), penalties[i])
    )
    return PenaltyTuningResult(
        tuple(penalties),
        fold_rmse,
        best_idx,
        fit(merge_moments(fold_moments.values(), columns), penalties[best_idx]),
    )


def _standardize_moments(
    moments: Moments, features: Sequence[str], target: str
) -> tuple[Scaler, float, np.ndarray, np.ndarray, float]:
    """Return the scaler, mean(y), cov(z, z), cov(z, y) and var(y) for standardized features z and target y."""
    if not moments.count:
        raise FitError("there are no rows to fit")
    joint_moments = moments.select([*features, target])
    correlation = joint_moments.correlation
    target_std = joint_moments.std[-1]
    scaler = Scaler.from_moments(moments.select(features))
    return (
        scaler,
        float(joint_moments.mean[-1]),
        correlation[:-1, :-1],
        correlation[:-1, -1] * target_std,
        target_std**2,
    )
