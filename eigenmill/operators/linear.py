"""Ordinary least squares regression and fit statistics, computed from `Moments`.

The data is scanned only to compute the moments. Fitting any subset of columns or union of groups, and
evaluating on any other group, then needs only linear algebra whose cost is independent of the row count.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill.errors import FitError
from eigenmill.functions.columns import column, linear, require_numeric
from eigenmill.functions.distributions import zero_negligible_p_value, t_p_value
from eigenmill.functions.numeric import safe_divide, zero_if_rounding_noise
from eigenmill.operators.association import f_test
from eigenmill.operators.features import CONSTANT
from eigenmill.operators.moments import Moments, compute_moments
from eigenmill.sources.storage import Folder
from eigenmill.sources.tables import create_local_df

PREDICTED = "predicted"
# Predictors are collinear if their scaled cross-product matrix has an eigenvalue below this threshold.
_COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear model with an intercept and one weight per feature, in the original feature units."""

    features: tuple[str, ...]
    target: str
    weights: np.ndarray
    intercept: float

    @classmethod
    def through_means(cls, moments: Moments, weights: np.ndarray) -> Self:
        """Build the model with these weights that passes through the means. The target is the last column."""
        *features, target = moments.columns
        return cls(
            tuple(features),
            target,
            weights,
            float(moments.mean[-1] - moments.mean[:-1] @ weights),
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        saved = folder.read_document("linear_model")
        return cls(
            tuple(saved["features"]),
            saved["target"],
            np.array(saved["weights"]),
            saved["intercept"],
        )

    def save(self, folder: Folder) -> None:
        folder.write_document("linear_model", asdict(self))

    def prediction(self) -> Column:
        return linear(self.features, self.weights, self.intercept)

    def transform(self, df: DataFrame, output: str = PREDICTED) -> DataFrame:
        """Add the prediction column, which is null if any feature is null. Supports streaming DataFrames."""
        require_numeric(df, self.features)
        return df.withColumn(output, self.prediction())

    def squared_error(self, moments: Moments) -> float:
        """Return the sum of squared residuals over the rows summarized by `moments`."""
        moments = moments.select([*self.features, self.target])
        contrast = np.append(-self.weights, 1)
        bias = contrast @ moments.mean - self.intercept
        return zero_if_rounding_noise(
            contrast @ moments.scatter @ contrast + moments.count * bias**2,
            moments.scatter[-1, -1],
        )

    def r2(self, moments: Moments) -> float | None:
        """Return R-squared relative to the target mean in `moments`, or None if the target is constant."""
        unexplained_ratio = safe_divide(
            self.squared_error(moments), moments.select([self.target]).scatter[0, 0]
        )
        return None if unexplained_ratio is None else 1 - unexplained_ratio


class CoefficientStats(NamedTuple):
    """A regression coefficient with its classical t-test and standardized value (`beta`)."""

    term: str
    coefficient: float
    std_error: float | None
    t_value: float | None
    p_value: float | None
    beta: float | None


class FitSummary(NamedTuple):
    """Model-level fit statistics. A statistic is None if it would require division by zero."""

    n_rows: int
    r: float | None
    r2: float | None
    adj_r2: float | None
    mse: float
    error_variance: float | None
    f_value: float | None
    p_value: float | None


@dataclass(frozen=True, eq=False)
class LeastSquaresFit:
    """A least-squares model and its fit statistics."""

    model: LinearModel
    moments: Moments
    summary: FitSummary
    terms: tuple[CoefficientStats, ...]

    def summary_table(self, spark: SparkSession) -> DataFrame:
        stats_schema = ", ".join(f"{name} double" for name in FitSummary._fields[1:])
        return create_local_df(spark, [self.summary], f"n_rows bigint, {stats_schema}")

    def term_table(self, spark: SparkSession) -> DataFrame:
        stats_schema = ", ".join(
            f"{name} double" for name in CoefficientStats._fields[1:]
        )
        return create_local_df(spark, self.terms, f"term string, {stats_schema}")


def fit_linear_regression(
    df: DataFrame, features: Sequence[str], target: str, intercept: bool = True
) -> LeastSquaresFit:
    """Fit all rows in one pass. Raises `FitError` if the fit has no unique solution."""
    return fit_least_squares(
        compute_moments(df, [*features, target]), features, target, intercept
    )


def fit_least_squares(
    moments: Moments, features: Sequence[str], target: str, intercept: bool = True
) -> LeastSquaresFit:
    """Fit least squares from precomputed moments. Without an intercept, R-squared and F are uncentred."""
    moments = moments.select([*features, target])
    n = moments.count
    n_features = len(features)
    mean = moments.mean
    cross_products = (
        moments.scatter if intercept else moments.scatter + n * np.outer(mean, mean)
    )
    inverse, rank = pseudo_inverse(cross_products[:-1, :-1])
    if rank < n_features:
        raise FitError(
            f"least squares has no unique solution: over {n} rows, some of {list(features)} are constant "
            "or collinear"
        )
    weights = inverse @ cross_products[:-1, -1]
    sst = cross_products[-1, -1]
    sse = zero_if_rounding_noise(sst - weights @ cross_products[:-1, -1], sst)
    residual_dof = n - n_features - intercept
    summary = _build_fit_summary(n, sse, sst, n_features, residual_dof)

    def build_term_stats(
        name: str, weight: float, variance_factor: float, beta: float | None
    ) -> CoefficientStats:
        std_error = (
            None
            if summary.error_variance is None
            else math.sqrt(summary.error_variance * variance_factor)
        )
        t_value = safe_divide(weight, std_error)
        return CoefficientStats(
            name,
            float(weight),
            std_error,
            t_value,
            zero_negligible_p_value(t_p_value(t_value, residual_dof)),
            beta,
        )

    betas = (
        safe_divide(weight * std, moments.std[-1])
        for weight, std in zip(weights, moments.std)
    )
    terms = tuple(map(build_term_stats, features, weights, np.diag(inverse), betas))
    if not intercept:
        return LeastSquaresFit(
            LinearModel(tuple(features), target, weights, 0.0), moments, summary, terms
        )
    model = LinearModel.through_means(moments, weights)
    intercept_term = build_term_stats(
        CONSTANT, model.intercept, 1 / n + mean[:-1] @ inverse @ mean[:-1], None
    )
    return LeastSquaresFit(model, moments, summary, (intercept_term, *terms))


def fit_min_norm_model(
    moments: Moments, features: Sequence[str], target: str
) -> LinearModel:
    """Fit minimum-norm least squares for prediction only, allowing constant or collinear features."""
    if not moments.count:
        raise FitError("there are no rows to fit")
    moments = moments.select([*features, target])
    inverse, _ = pseudo_inverse(moments.scatter[:-1, :-1])
    return LinearModel.through_means(moments, inverse @ moments.scatter[:-1, -1])


def predict_residuals(model: LinearModel, df: DataFrame) -> DataFrame:
    """Add the `predicted` and `residual` (actual minus predicted) columns."""
    return model.transform(df).withColumn(
        "residual", column(model.target) - F.col(PREDICTED)
    )


def pseudo_inverse(cross_products: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the generalized inverse and rank of a cross-product matrix, normalizing for column scale."""
    diagonal = np.diag(cross_products)
    scale = np.sqrt(np.where(diagonal > 0, diagonal, 1))
    eigenvalues, eigenvectors = np.linalg.eigh(cross_products / np.outer(scale, scale))
    is_nonzero = eigenvalues > _COLLINEARITY_TOLERANCE
    eigenvectors = eigenvectors[:, is_nonzero] / scale[:, None]
    return eigenvectors / eigenvalues[is_nonzero] @ eigenvectors.T, int(
        is_nonzero.sum()
    )


def _build_fit_summary(
    n: int, sse: float, sst: float, model_dof: int, residual_dof: int
) -> FitSummary:
    r2 = safe_divide(sst - sse, sst)
    error_variance = safe_divide(sse, residual_dof)
    unexplained_ratio = safe_divide(
        error_variance, safe_divide(sst, model_dof + residual_dof)
    )
    return FitSummary(
        n,
        None if r2 is None else math.sqrt(max(r2, 0)),
        r2,
        None if unexplained_ratio is None else 1 - unexplained_ratio,
        sse / n,
        error_variance,
        *f_test(sst - sse, model_dof, sse, residual_dof),
    )
