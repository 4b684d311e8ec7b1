"""Standardization to mean 0 and population standard deviation 1."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill.errors import FitError
from eigenmill.functions.columns import (
    all_finite,
    finite_sql,
    number,
    quote,
    require_numeric,
)
from eigenmill.operators.moments import Moments
from eigenmill.operators.profiling import STD_DEV, aggregate_per_column


@dataclass(frozen=True, eq=False)
class Scaler:
    """Fitted means and standard deviations. A constant feature is only centered, so its training values become 0."""

    features: tuple[str, ...]
    n_rows: int
    mean: np.ndarray
    std: np.ndarray

    @classmethod
    def from_moments(cls, moments: Moments) -> Self:
        return cls(moments.columns, moments.count, moments.mean, moments.std)

    @classmethod
    def from_dict(cls, data: dict) -> Self:
        return cls(
            tuple(data["features"]),
            data["n_rows"],
            np.array(data["mean"]),
            np.array(data["std"]),
        )

    @property
    def scale(self) -> np.ndarray:
        """The standard deviations, with 0 replaced by 1 to avoid division by zero."""
        return np.where(self.std > 0, self.std, 1.0)

    def apply(self, block: np.ndarray) -> np.ndarray:
        """Standardize a NumPy block inside a task."""
        return (block - self.mean) / self.scale

    def transform(
        self, df: DataFrame, output_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Standardize the features in place, or into `output_cols` if given. NaN and infinity become null."""
        require_numeric(df, self.features)
        scaled_exprs = (
            F.expr(
                f"if({finite_sql(name)}, ({quote(name)} - {number(mean)}) / {number(scale)}, NULL)"
            )
            for name, mean, scale in zip(self.features, self.mean, self.scale)
        )
        return df.withColumns(
            dict(zip(output_cols or self.features, scaled_exprs, strict=True))
        )


def fit_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler on the rows in which every feature is finite."""
    require_numeric(df, features)
    agg_exprs = {
        "n": "count(*)",
        "mean": "avg(double({x}))",
        "low": "double(min({x}))",
        "std": STD_DEV,
    }
    rows = aggregate_per_column(
        df.filter(all_finite(features)), features, agg_exprs
    ).collect()
    if not rows[0].n:
        raise FitError(f"no row has a finite value in all of {list(features)}")
    mean = np.array([row.mean if row.std else row.low for row in rows])
    return Scaler(tuple(features), rows[0].n, mean, np.array([row.std for row in rows]))


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit a scaler on the complete rows and apply it to all rows."""
    return fit_scaler(df, features).transform(df)
