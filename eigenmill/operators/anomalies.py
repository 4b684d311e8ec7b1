"""Outlier detection on activity measures.

Counts span orders of magnitude, so both detectors work on ln(1 + measure), standardized over all rows. Both scan
the input several times.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill.functions.columns import as_array, column, require_numeric
from eigenmill.operators.dbscan import classify_by_density
from eigenmill.operators.moments import compute_moments
from eigenmill.operators.scaling import Scaler


def flag_zscore_outliers(
    df: DataFrame, measures: Sequence[str], threshold: float = 3.0
) -> DataFrame:
    """Add `score`, the row's largest z-score, and `unusual`, which is true if it exceeds the threshold."""
    scaled_df, scaled_cols = _log_standardize(df, measures)
    score = F.array_max(as_array(scaled_cols))
    return (
        scaled_df.withColumn("score", score)
        .withColumn("unusual", F.col("score") > threshold)
        .drop(*scaled_cols)
    )


def flag_density_outliers(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    radius: float = 0.5,
    min_samples: int = 5,
) -> DataFrame:
    """Add the DBSCAN `point_kind`, where 'noise' marks an outlier with few or no neighbours."""
    scaled_df, scaled_cols = _log_standardize(df, measures)
    return classify_by_density(scaled_df, keys, scaled_cols, radius, min_samples).drop(
        *scaled_cols
    )


def _log_standardize(
    df: DataFrame, measures: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    require_numeric(df, measures)
    scaled_cols = [f"_scaled{i}" for i in range(len(measures))]
    log_df = df.withColumns(
        {name: F.log1p(column(measure)) for name, measure in zip(scaled_cols, measures)}
    )
    return (
        Scaler.from_moments(compute_moments(log_df, scaled_cols)).transform(log_df),
        scaled_cols,
    )
