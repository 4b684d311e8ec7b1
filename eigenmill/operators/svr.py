"""Support vector regression, linear or with a Gaussian (RBF) kernel, trained in the primal (Chapelle 2007).

The epsilon-insensitive loss is smoothed so that Newton's method applies. Each step takes one distributed pass
to compute the gradient and Hessian, and only a few steps are needed. The smoothing width is reduced until the
duality gap is within tolerance.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill.functions.blocks import squared_distances
from eigenmill.functions.columns import column, require_numeric
from eigenmill.operators.linear import PREDICTED
from eigenmill.operators.penalized import StandardizedLinearFit
from eigenmill.operators.point_cloud import PointCloud
from eigenmill.operators.scaling import Scaler
from eigenmill.settings import SEED

log = logging.getLogger(__name__)

_MIN_DAMPING = 1e-6
# Added to the diagonal of the kernel matrix, which near-duplicate landmarks would otherwise make singular.
_JITTER = 1e-6


@dataclass(frozen=True, eq=False)
class KernelSvr:
    """A weighted sum of Gaussian basis functions centered on landmarks in standardized space, plus an intercept."""

    scaler: Scaler
    gamma: float
    landmarks: np.ndarray
    weights: np.ndarray
    intercept: float
    converged: bool

    def transform(self, df: DataFrame, output: str = PREDICTED) -> DataFrame:
        """Add the prediction column, which is null where any feature is null or NaN."""
        require_numeric(df, self.scaler.features)
        mean = self.scaler.mean[:, None]
        scale = self.scaler.scale[:, None]
        gamma = self.gamma
        landmarks = self.landmarks
        weights = self.weights
        intercept = self.intercept

        @F.arrow_udf("double")
        def predict(*features: pa.Array) -> pa.Array:
            points = (
                np.array([np.asarray(values) for values in features]) - mean
            ) / scale
            predictions = np.full(points.shape[1], intercept)
            # Element-wise operations, unlike a matrix product, give identical rows exactly the same prediction.
            for landmark, weight in zip(landmarks, weights):
                predictions += weight * np.exp(
                    -gamma * np.square(points - landmark[:, None]).sum(axis=0)
                )
            return pa.array(predictions, from_pandas=True)

        return df.withColumn(
            output,
            predict(*(column(name).cast("double") for name in self.scaler.features)),
        )


class _Solution(NamedTuple):
    weights: np.ndarray
    intercept: float
    objective: float
    passes: int
    converged: bool


class _ObjectiveEvaluation(NamedTuple):
    """The exact objective value, and the smoothed objective's value, duality gap, gradient and Hessian."""

    exact: float
    smooth: float
    gap: float
    gradient: np.ndarray
    hessian: np.ndarray


@dataclass(frozen=True, eq=False)
class _Objective:
    """mean(loss) + w' `penalty` w, for a model that is linear in a `basis` expansion of the features.

    A parameter vector holds the weights w followed by the intercept, which is relative to the target mean `level`.
    """

    basis: Callable[[np.ndarray], np.ndarray]
    level: float
    penalty: np.ndarray
    epsilon: float

    @property
    def padded_penalty(self) -> np.ndarray:
        return np.pad(self.penalty, (0, 1))

    def products(self, cloud: PointCloud) -> np.ndarray:
        """Compute the mean cross-products of the basis values, intercept column and centered target in one pass."""
        return (
            cloud.total(lambda block: _compute_gram_matrix(self._extended(block)))
            / cloud.count
        )

    def evaluate(
        self, cloud: PointCloud, params: np.ndarray, smoothing_width: float
    ) -> _ObjectiveEvaluation:
        """Evaluate the objective and its derivatives at `params` in one pass."""
        means = (
            cloud.total(
                lambda block: _compute_loss_sums(
                    self._extended(block), params, self.epsilon, smoothing_width
                )
            )
            / cloud.count
        )
        (exact_loss, smoothed_loss, gap), loss_gradient, loss_hessian = np.split(
            means, [3, 3 + len(params)]
        )
        penalty = self.padded_penalty
        reg_term = params @ penalty @ params
        hessian = loss_hessian.reshape(penalty.shape) + 2 * penalty
        return _ObjectiveEvaluation(
            exact_loss + reg_term,
            smoothed_loss + reg_term,
            gap,
            loss_gradient + 2 * penalty @ params,
            hessian,
        )

    def _extended(self, block: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [self.basis(block[:, :-1]), np.ones(len(block)), block[:, -1] - self.level]
        )


def fit_linear_svr(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    epsilon: float = 0.1,
    penalty: float = 1e-3,
    *,
    tolerance: float = 2e-4,
    max_passes: int = 200,
) -> StandardizedLinearFit:
    """Minimize mean(max(0, |residual| - epsilon)) + penalty * sum(weight²) over standardized features."""
    with PointCloud.from_columns(df, [*features, target]) as cloud:
        scaler, target_mean = _fit_scaler_and_target_mean(cloud, features)
        objective = _Objective(
            scaler.apply, target_mean, penalty * np.eye(len(features)), epsilon
        )
        solution = _minimize(cloud, objective, tolerance, max_passes)
    return StandardizedLinearFit(
        scaler,
        target,
        solution.intercept,
        solution.weights,
        solution.objective,
        solution.passes,
        solution.converged,
    )


def fit_kernel_svr(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    epsilon: float = 0.1,
    c: float = 10.0,
    *,
    gamma: float | None = None,
    n_landmarks: int = 96,
    tolerance: float = 2e-3,
    max_passes: int = 200,
    seed: int = SEED,
) -> KernelSvr:
    """Fit an SVR model with the kernel exp(-gamma * distance²). A larger `c` means weaker regularization.

    The basis functions are centered on a small random sample of landmark rows (the Nyström method of Williams
    and Seeger 2001), so training uses all rows at a cost linear in the row count.
    """
    gamma = 0.25 / len(features) if gamma is None else gamma
    with PointCloud.from_columns(df, [*features, target]) as cloud:
        scaler, target_mean = _fit_scaler_and_target_mean(cloud, features)
        landmarks = scaler.apply(
            np.unique(cloud.distinct_points(n_landmarks, seed)[:, :-1], axis=0)
        )
        kernel = np.exp(
            -gamma * squared_distances(landmarks, landmarks)
        ) + _JITTER * np.eye(len(landmarks))
        # The basis functions are highly correlated. Whitening them keeps the Newton systems well conditioned.
        whitening = np.linalg.inv(np.linalg.cholesky(kernel)).T

        def compute_basis(x: np.ndarray) -> np.ndarray:
            return (
                np.exp(-gamma * squared_distances(scaler.apply(x), landmarks))
                @ whitening
            )

        objective = _Objective(
            compute_basis,
            target_mean,
            np.eye(len(landmarks)) / (2 * c * cloud.count),
            epsilon,
        )
        solution = _minimize(cloud, objective, tolerance, max_passes)
    return KernelSvr(
        scaler,
        gamma,
        landmarks,
        whitening @ solution.weights,
        solution.intercept,
        solution.converged,
    )


def _fit_scaler_and_target_mean(
    cloud: PointCloud, features: Sequence[str]
) -> tuple[Scaler, float]:
    mean, std = cloud.mean_and_std()
    return Scaler(tuple(features), cloud.count, mean[:-1], std[:-1]), float(mean[-1])


def _minimize(
    cloud: PointCloud, objective: _Objective, tolerance: float, max_passes: int
) -> _Solution:
    """Take damped Newton steps from the ridge solution until the Newton decrement and duality gap are within tolerance."""
    cross_products = objective.products(cloud)
    gram = cross_products[:-1, :-1]
    xty = cross_products[:-1, -1]
    params = np.linalg.solve(gram + objective.padded_penalty, xty)
    residual_scale = math.sqrt(max(cross_products[-1, -1] - params @ xty, 0)) or 1.0

    def compute_newton_step(
        evaluation: _ObjectiveEvaluation, damping: float
    ) -> np.ndarray:
        return -np.linalg.solve(
            evaluation.hessian + damping / residual_scale * gram, evaluation.gradient
        )

    smoothing_width, damping = residual_scale * math.sqrt(tolerance), _MIN_DAMPING
    current = objective.evaluate(cloud, params, smoothing_width)
    n_passes = 2
    converged = False
    while not converged and n_passes < max_passes:
        abs_tolerance = tolerance * current.exact or math.inf
        if (
            -current.gradient @ compute_newton_step(current, _MIN_DAMPING)
            > abs_tolerance
        ):
            trial_params = params + compute_newton_step(current, damping)
            trial = objective.evaluate(cloud, trial_params, smoothing_width)
            n_passes = n_passes + 1
            if trial.smooth < current.smooth:
                params, current, damping = (
                    trial_params,
                    trial,
                    max(damping / 5, _MIN_DAMPING),
                )
            else:
                damping = max(damping * 5, 0.2)
        elif current.gap > abs_tolerance:
            smoothing_width /= 4
            current = objective.evaluate(cloud, params, smoothing_width)
            n_passes = n_passes + 1
        else:
            converged = True
    if not converged:
        log.warning(
            "support vector regression stopped after %d passes without converging",
            n_passes,
        )
    return _Solution(
        params[:-1] + 0.0,
        float(params[-1] + objective.level),
        float(current.exact),
        n_passes,
        converged,
    )


def _compute_gram_matrix(block: np.ndarray) -> np.ndarray:
    return block.T @ block


def _compute_loss_sums(
    augmented_block: np.ndarray,
    params: np.ndarray,
    epsilon: float,
    smoothing_width: float,
) -> np.ndarray:
    """Return a block's exact loss, smoothed loss and duality gap, then the smoothed loss's gradient and flattened Hessian.

    The loss is the sum of two hinge losses, one per side of the margin, each smoothed to a quadratic within
    `smoothing_width` of its hinge point.
    """
    design = augmented_block[:, :-1]
    residuals = augmented_block[:, -1] - design @ params
    violations = np.stack([residuals, -residuals]) - epsilon
    slope = np.clip((violations + smoothing_width) / (2 * smoothing_width), 0, 1)
    exact_loss = np.maximum(violations, 0).sum()
    linearized_loss = np.vdot(slope, violations)
    smoothed_loss = linearized_loss + smoothing_width * np.vdot(slope, 1 - slope)
    quadratic_rows = design[np.nonzero(np.abs(violations) < smoothing_width)[1]]
    gradient = (slope[1] - slope[0]) @ design
    return np.concatenate(
        [
            [exact_loss, smoothed_loss, exact_loss - linearized_loss],
            gradient,
            _compute_gram_matrix(quadratic_rows).ravel() / (2 * smoothing_width),
        ]
    )
