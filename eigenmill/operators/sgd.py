"""Linear regression by parallel stochastic gradient descent (Zinkevich et al. 2010).

In each epoch, every task makes one SGD pass over its partition in random mini-batches of increasing size, and the
tasks' averaged weights initialize the next epoch. This runs thousands of steps per Spark job, with network traffic
linear in the number of features. The result is the optimal weighted average of the per-epoch weights, which cancels
their noise.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill.functions.columns import column, select_columns, require_columns
from eigenmill.operators.penalized import StandardizedLinearFit
from eigenmill.operators.point_cloud import PointCloud
from eigenmill.operators.scaling import Scaler
from eigenmill.settings import SEED

log = logging.getLogger(__name__)

# A task's mini-batch size grows by one row every this many steps, up to `batch_size`.
_STEPS_PER_LEARNING_RATE = 16
# A change in error below this fraction of the target's variance is floating-point noise.
_PERFECT_FIT_TOLERANCE = 1e-14


def sgd_regression(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    *,
    batch_size: int = 64,
    rate: float = 0.5,
    tolerance: float = 1e-4,
    max_epochs: int = 50,
    seed: int = SEED,
) -> StandardizedLinearFit:
    """Minimize the mean squared error over standardized features and report it as the fit's `objective`.

    Rows are hash-partitioned by `key`, so each task gets a representative sample regardless of input order.
    The fit has converged when two epochs reduce the error by less than the relative `tolerance`.
    """
    columns = [*features, target]
    require_columns(df, [key, *columns])
    sort_key = F.xxhash64(F.lit(seed), column(key))
    shuffled_df = (
        select_columns(df, [key, *columns])
        .repartition(column(key))
        .sortWithinPartitions(sort_key)
    )
    with PointCloud.from_columns(shuffled_df, columns) as cloud:
        mean, std = cloud.mean_and_std()
        scaler = Scaler(tuple(features), cloud.count, mean[:-1], std[:-1])
        optimizer = _LocalSgd(scaler, rate / len(columns), batch_size)
        weights = np.append(np.zeros(len(features)), mean[-1])
        iterates, neg_gradients, mse_history, n_steps, converged = [], [], [], 0, False
        while not converged and len(iterates) < max_epochs:
            totals = cloud.aggregate(
                partial(optimizer.epoch, weights, [seed, len(iterates)]), np.add
            )
            iterates.append(weights)
            neg_gradient, weights = np.split(totals[2:] / cloud.count, 2)
            neg_gradients.append(neg_gradient)
            best_weights, mse_reduction = _compute_optimal_average(
                np.array(iterates), np.array(neg_gradients)
            )
            mse_history.append(totals[0] / cloud.count - mse_reduction)
            min_improvement = (
                tolerance * mse_history[-1] + _PERFECT_FIT_TOLERANCE * std[-1] ** 2
            )
            converged = len(mse_history) > 2 and bool(
                mse_history[-3] - mse_history[-1] <= min_improvement
            )
            n_steps += int(totals[1])
        mse = float(cloud.total(optimizer.squared_error, best_weights) / cloud.count)
    if not converged:
        log.warning(
            "gradient descent stopped after %d epochs without converging", max_epochs
        )
    return StandardizedLinearFit(
        scaler,
        target,
        float(best_weights[-1]),
        best_weights[:-1],
        mse,
        n_steps,
        converged,
    )


def _compute_optimal_average(
    iterates: np.ndarray, neg_gradients: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weighted average of the iterates that minimizes the MSE, and its improvement over the last iterate.

    `neg_gradients` holds half the negative gradient at each iterate. The MSE is quadratic, so the result is exact.
    """
    weight_deltas = iterates - iterates[-1]
    gradient_deltas = neg_gradients[-1] - neg_gradients
    step = (
        np.linalg.lstsq(
            weight_deltas @ gradient_deltas.T,
            weight_deltas @ neg_gradients[-1],
            rcond=1e-12,
        )[0]
        @ weight_deltas
    )
    return iterates[-1] + step, float(step @ neg_gradients[-1])


@dataclass(frozen=True)
class _LocalSgd:
    """Mini-batch SGD within a single task. The last element of each weight vector is the intercept."""

    scaler: Scaler
    rate: float
    batch_size: int

    def epoch(
        self,
        initial_weights: np.ndarray,
        seed: Sequence[int],
        blocks: Iterator[np.ndarray],
    ) -> np.ndarray:
        """Run one epoch and return the squared error, step count, half negative gradient and sum of iterates.

        The error and gradient are evaluated at `initial_weights`. Iterates are weighted by batch size.
        """
        rng = np.random.default_rng(seed)
        weights = initial_weights.copy()
        neg_gradient = np.zeros_like(initial_weights)
        iterate_sum = np.zeros_like(initial_weights)
        squared_error, n_steps = 0.0, 0
        for block in blocks:
            design = self._design(block)
            residuals = block[:, -1] - design @ initial_weights
            squared_error += residuals @ residuals
            neg_gradient += residuals @ design
            remaining_indices = rng.permutation(len(block))
            while len(remaining_indices):
                batch_size = min(
                    1 + n_steps // _STEPS_PER_LEARNING_RATE, self.batch_size
                )
                batch_indices = remaining_indices[:batch_size]
                remaining_indices = remaining_indices[batch_size:]
                x = design[batch_indices]
                y = block[batch_indices, -1]
                # Cap the step size so that a batch with an outlier does not overshoot.
                weights += min(self.rate / len(batch_indices), 1 / np.vdot(x, x)) * (
                    (y - x @ weights) @ x
                )
                iterate_sum += len(batch_indices) * weights
                n_steps += 1
        return np.array([squared_error, n_steps, *neg_gradient, *iterate_sum])

    def squared_error(self, block: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.square(block[:, -1] - self._design(block) @ weights).sum()

    def _design(self, block: np.ndarray) -> np.ndarray:
        return np.column_stack([self.scaler.apply(block[:, :-1]), np.ones(len(block))])
