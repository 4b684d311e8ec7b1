"""Linear discriminant analysis (LDA): a multiclass classifier fitted from per-class moments."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill.errors import FitError
from eigenmill.functions.columns import (
    apply_affine_transform,
    as_array,
    column,
    require_columns,
    require_numeric,
)
from eigenmill.operators.linear import PREDICTED, pseudo_inverse
from eigenmill.operators.moments import merge_moments, compute_grouped_moments

# Fraction of the total scatter added to the within-class scatter, so a perfectly separating feature is not ignored.
_SHRINKAGE = 1e-6


@dataclass(frozen=True, eq=False)
class DiscriminantClassifier:
    """Fitted LDA model with one linear discriminant function per class, in ascending class order."""

    features: tuple[str, ...]
    classes: tuple[Any, ...]
    weights: np.ndarray
    intercepts: np.ndarray

    def transform(self, df: DataFrame, output: str = PREDICTED) -> DataFrame:
        """Add the highest-scoring class as the prediction, or null if any feature is null."""
        require_numeric(df, self.features)
        score_cols = [f"_score{i}" for i in range(len(self.classes))]
        best_position = F.array_position(
            as_array(score_cols), F.array_max(as_array(score_cols))
        ).cast("int")
        scored_df = apply_affine_transform(
            df, self.features, self.weights, score_cols, offsets=self.intercepts
        )
        return scored_df.withColumn(
            output, F.element_at(F.lit(list(self.classes)), best_position)
        ).drop(*score_cols)


def fit_discriminant(
    df: DataFrame, features: Sequence[str], label: str
) -> DiscriminantClassifier:
    """Fit one Gaussian per class with a shared covariance matrix, in one pass over the labelled rows."""
    require_columns(df, [label])
    class_moments = compute_grouped_moments(
        df.filter(column(label).isNotNull()), features, label
    )
    if not class_moments:
        raise FitError("there are no labelled rows to fit")
    classes = sorted(class_moments)
    total_moments = merge_moments(class_moments.values(), features)
    within_scatter = (
        sum(moments.scatter for moments in class_moments.values())
        + _SHRINKAGE * total_moments.scatter
    )
    centred_means = np.array(
        [class_moments[name].mean - total_moments.mean for name in classes]
    )
    weights = centred_means @ pseudo_inverse(within_scatter / total_moments.count)[0]
    log_priors = np.log(
        [class_moments[name].count / total_moments.count for name in classes]
    )
    intercepts = log_priors - (weights * (total_moments.mean + centred_means / 2)).sum(
        axis=1
    )
    return DiscriminantClassifier(tuple(features), tuple(classes), weights, intercepts)
