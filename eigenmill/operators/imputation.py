"""Impute missing values in numeric features so that a model can score every row."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill.functions.columns import (
    finite_sql,
    null_if_not_finite,
    number,
    quote,
    require_numeric,
)
from eigenmill.operators.profiling import aggregate_per_column


@dataclass(frozen=True)
class Imputer:
    """Replaces null, NaN and infinite values with a per-feature fill value."""

    fills: dict[str, float]

    def transform(self, df: DataFrame) -> DataFrame:
        require_numeric(df, list(self.fills))
        imputed_columns = {
            name: F.expr(
                f"if({finite_sql(name)}, double({quote(name)}), {number(fill_value)})"
            )
            for name, fill_value in self.fills.items()
        }
        return df.withColumns(imputed_columns)


def fit_imputer(df: DataFrame, features: Sequence[str]) -> Imputer:
    """Fit an imputer that fills with each feature's mean, or 0 if the feature has no finite values."""
    require_numeric(df, features)
    means = aggregate_per_column(
        null_if_not_finite(df, features),
        features,
        {"fill": "coalesce(avg(double({x})), 0D)"},
    )
    return Imputer(dict(means.collect()))
