"""Principal component analysis of standardized features.

Fitting takes one pass to compute moments and an eigendecomposition of the d x d correlation matrix. The model
stores the full spectrum, so changing the number of components never requires a refit. Projection is a column
expression with no shuffle, and also supports streaming DataFrames.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Literal, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill.errors import FitError, SchemaError
from eigenmill.functions.columns import (
    apply_affine_transform,
    all_finite,
    column,
    number,
    quote,
    require_columns,
    require_numeric,
)
from eigenmill.functions.numeric import TIE_TOLERANCE, stable_argmax
from eigenmill.operators.moments import Moments, rough_centre, compute_moments
from eigenmill.operators.scaling import Scaler
from eigenmill.sources.storage import Folder

# A component count, an explained variance ratio to exceed, 'mle' for Minka's estimate, or None for all.
ComponentChoice = int | float | Literal["mle"] | None

DEFAULT_EXPLAINED_VARIANCE_RATIO = 0.8
_MIN_VARIANCE = 1e-15


@dataclass(frozen=True, eq=False)
class PcaModel:
    """A fitted scaler and all principal axes (rows of `axes`), of which the first `n_components` are retained.

    `eigenvalues` are the population variances of the standardized rows along the axes, in descending order.
    """

    scaler: Scaler
    eigenvalues: np.ndarray
    axes: np.ndarray
    n_components: int

    @classmethod
    def from_moments(
        cls, moments: Moments, n_components: ComponentChoice = None
    ) -> Self:
        if moments.count < 2:
            raise FitError(
                f"principal components need at least two complete rows, found {moments.count}"
            )
        if not moments.std.any():
            raise FitError("principal components need a feature that is not constant")
        eigenvalues, axes = principal_axes(moments.correlation)
        return cls(Scaler.from_moments(moments), eigenvalues, axes, len(axes)).keep(
            n_components
        )

    @classmethod
    def load(cls, folder: Folder) -> Self:
        document = folder.read_document("pca_model")
        eigenvalues = np.array(document["eigenvalues"])
        axes = np.array(document["axes"])
        return cls(
            Scaler.from_dict(document["scaler"]),
            eigenvalues,
            axes,
            document["n_components"],
        )

    def save(self, folder: Folder) -> None:
        folder.write_document("pca_model", asdict(self))

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    @property
    def n_rows(self) -> int:
        return self.scaler.n_rows

    @property
    def names(self) -> list[str]:
        """Column names of the retained components: PC1, PC2 and so on."""
        return [component_name(i) for i in range(self.n_components)]

    @property
    def kept_axes(self) -> np.ndarray:
        return self.axes[: self.n_components]

    @property
    def ratios(self) -> np.ndarray:
        """Explained variance ratio of every component."""
        return self.eigenvalues / self.eigenvalues.sum()

    @property
    def correlation(self) -> np.ndarray:
        """Correlation matrix of the features."""
        return np.clip(self.axes.T * self.eigenvalues @ self.axes, -1, 1)

    def axis(self, name: str) -> np.ndarray:
        """Return the feature weights of a retained component."""
        if name not in self.names:
            raise SchemaError(f"the model has no axis {name!r}; it keeps {self.names}")
        return self.axes[self.names.index(name)]

    def keep(self, n_components: ComponentChoice) -> Self:
        """Return a copy of the model with a different number of retained components, without refitting."""
        n_features = len(self.axes)
        if n_components is None:
            count = n_features
        elif n_components == "mle":
            count = select_n_components_mle(self.eigenvalues, self.n_rows)
        elif isinstance(n_components, float) and 0 < n_components < 1:
            count = int(count_components_for_variance(self.ratios, n_components))
        elif isinstance(n_components, int) and 1 <= n_components <= n_features:
            count = n_components
        else:
            raise ValueError(
                f"n_components is 1 to {n_features}, a fraction, 'mle' or None, not {n_components!r}"
            )
        return replace(self, n_components=count)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the scores PC1..PCk; all are null for a row with a null, NaN or infinite feature."""
        require_numeric(df, self.features)
        return apply_affine_transform(
            df,
            self.features,
            self.kept_axes / self.scaler.scale,
            self.names,
            self.scaler.mean,
        )


def fit_pca(
    df: DataFrame,
    features: Sequence[str],
    n_components: ComponentChoice = None,
    missing: Literal["error", "drop"] = "error",
) -> PcaModel:
    """Fit a PCA model. Rows with a null, NaN or infinite feature raise `FitError` or are dropped, per `missing`."""
    require_numeric(df, features)
    train_df = df.filter(all_finite(features)) if missing == "drop" else df
    return PcaModel.from_moments(
        compute_moments(train_df, features, rough_centre(df, features)), n_components
    )


def pca_scores(model: PcaModel, df: DataFrame, key: str, target: str) -> DataFrame:
    """Return the key, the scores PC1..PCk and the target, which is passed through to avoid a join."""
    require_columns(df, [key, target])
    return model.transform(df).select(
        column(key), *model.names, column(target).alias("target")
    )


def pca_reconstruct(model: PcaModel, df: DataFrame) -> DataFrame:
    """Add `rebuilt`, the features reconstructed from the retained scores in original units, and `squared_error`.

    Both are derived from the residual: the projection of the standardized row onto the dropped axes.
    """
    require_numeric(df, model.features)
    dropped_axes = model.axes[model.n_components :]
    scale = model.scaler.scale
    residual_cols = [f"_lost{i}" for i in range(len(scale))]
    reconstructed_exprs = (
        f"{quote(name)} - {residual} * {number(factor)}"
        for name, residual, factor in zip(model.features, residual_cols, scale)
    )
    error_expr = " + ".join(f"{residual} * {residual}" for residual in residual_cols)
    return (
        apply_affine_transform(
            df,
            model.features,
            dropped_axes.T @ dropped_axes / scale,
            residual_cols,
            model.scaler.mean,
        )
        .withColumns(
            {
                "rebuilt": F.expr(f"array({', '.join(reconstructed_exprs)})"),
                "squared_error": F.expr(error_expr),
            }
        )
        .drop(*residual_cols)
    )


def component_name(index: int) -> str:
    return f"PC{index + 1}"


def principal_axes(correlation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and sign-normalized unit axes. Each constant feature gets its own trailing axis."""
    n_features = len(correlation)
    has_variance = np.diag(correlation) > 0
    values, vectors = np.linalg.eigh(correlation[np.ix_(has_variance, has_variance)])
    eigenvalues = np.zeros(n_features)
    axes = np.zeros((n_features, n_features))
    eigenvalues[: len(values)] = np.where(values > TIE_TOLERANCE / 10, values, 0)[::-1]
    axes[: len(values), has_variance] = normalize_axis_signs(vectors.T[::-1])
    axes[len(values) :, ~has_variance] = np.eye(n_features - len(values))
    return eigenvalues, axes


def normalize_axis_signs(axes: np.ndarray) -> np.ndarray:
    """Flip each axis so that its largest-magnitude weight is positive; ties go to the first feature."""
    dominant_weights = axes[np.arange(len(axes)), stable_argmax(np.abs(axes))]
    return axes * np.sign(dominant_weights)[:, None] + 0.0


def count_components_for_variance(ratios: np.ndarray, threshold: float) -> np.ndarray:
    """Return the fewest leading components whose cumulative explained variance ratio strictly exceeds `threshold`."""
    below_threshold = np.cumsum(ratios, axis=-1)[..., :-1] <= threshold + TIE_TOLERANCE
    return below_threshold.sum(axis=-1) + 1


def select_n_components_mle(eigenvalues: np.ndarray, n_rows: int) -> int:
    """Return the number of components with the highest log evidence; ties go to the smaller number."""
    evidence = {
        k: value
        for k, value in log_evidence(eigenvalues, n_rows).items()
        if value is not None
    }
    if not evidence:
        raise FitError("the evidence is undefined for every number of components")
    return max(evidence, key=evidence.get)


def log_evidence(eigenvalues: np.ndarray, n_rows: int) -> dict[int, float | None]:
    """Compute the Laplace-approximated log evidence of probabilistic PCA with 1 to d - 1 components (Minka 2000).

    A value is None where the last retained variance is effectively zero or tied variances leave it undefined.
    """
    n_features = len(eigenvalues)
    if n_rows < n_features:
        raise FitError(
            f"choosing by likelihood needs at least {n_features} complete rows, found {n_rows}"
        )
    variances = eigenvalues * n_rows / (n_rows - 1)
    return {k: _log_evidence(variances, k, n_rows) for k in range(1, n_features)}


def _log_evidence(variances: np.ndarray, k: int, n_rows: int) -> float | None:
    if variances[k - 1] < _MIN_VARIANCE:
        return None
    n_features = len(variances)
    model_variances = variances.copy()
    model_variances[k:] = max(variances[k:].mean(), _MIN_VARIANCE)
    i, j = np.triu_indices(k, 1, n_features)
    hessian_diag = (variances[i] - variances[j]) * (
        1 / model_variances[j] - 1 / model_variances[i]
    )
    if (hessian_diag <= 0).any():
        return None
    half_dims = (n_features - np.arange(k)) / 2
    log_prior = (
        sum(map(math.lgamma, half_dims))
        - half_dims.sum() * math.log(math.pi)
        - k * math.log(2)
    )
    log_likelihood = -n_rows / 2 * np.log(model_variances).sum()
    log_volume = (len(i) + k) / 2 * math.log(2 * math.pi / n_rows) - np.log(
        hessian_diag
    ).sum() / 2
    return float(log_prior + log_likelihood + log_volume)
