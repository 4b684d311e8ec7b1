"""Summary tables for interpreting a fitted PCA model. Their size depends on the feature count, not the row count."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eigenmill.functions.numeric import TIE_DECIMALS
from eigenmill.operators.pca import (
    PcaModel,
    component_name,
    select_n_components_mle,
    log_evidence,
)
from eigenmill.sources.tables import create_local_df

# Conventional threshold above which an absolute loading is considered significant.
SIGNIFICANT_LOADING = 0.3


def explained_variance(spark: SparkSession, model: PcaModel) -> DataFrame:
    """Return each component's sample variance, explained and cumulative ratios, and whether it is retained."""
    variances = model.eigenvalues * model.n_rows / (model.n_rows - 1)
    cumulative = np.minimum(np.cumsum(model.ratios), 1.0)
    rows = (
        (i + 1, component_name(i), *stats, i < model.n_components)
        for i, stats in enumerate(zip(variances, model.ratios, cumulative))
    )
    return create_local_df(
        spark,
        rows,
        "component int, component_name string, variance double, ratio double, cumulative double, kept boolean",
    )


def component_evidence(spark: SparkSession, model: PcaModel) -> DataFrame:
    """Return the log evidence for each candidate number of components, flagging the maximum-likelihood choice."""
    best_k = select_n_components_mle(model.eigenvalues, model.n_rows)
    cumulative = np.cumsum(model.ratios)
    evidence = log_evidence(model.eigenvalues, model.n_rows)
    rows = ((k, cumulative[k - 1], value, k == best_k) for k, value in evidence.items())
    return create_local_df(
        spark,
        rows,
        "n_components int, cumulative double, log_evidence double, chosen boolean",
    )


def loadings(spark: SparkSession, model: PcaModel) -> DataFrame:
    """Return each feature's loading on each retained component and its correlation with the component scores."""
    rows = (
        (
            i + 1,
            feature,
            loading,
            loading * np.sqrt(variance) if std and variance else None,
        )
        for i, (axis, variance) in enumerate(zip(model.kept_axes, model.eigenvalues))
        for feature, loading, std in zip(model.features, axis, model.scaler.std)
    )
    return create_local_df(
        spark, rows, "component int, feature string, loading double, correlation double"
    )


def significant_loadings(
    spark: SparkSession, model: PcaModel, threshold: float = SIGNIFICANT_LOADING
) -> DataFrame:
    """Return loadings above `threshold` in absolute value. Features with the same `direction` increase together."""
    significant_df = loadings(spark, model).filter(F.abs("loading") > threshold)
    return significant_df.select(
        "component",
        "feature",
        "loading",
        F.signum("loading").cast("int").alias("direction"),
    )


def top_loadings(spark: SparkSession, model: PcaModel, n: int = 2) -> DataFrame:
    """Return the top `n` features by absolute loading for each retained component, breaking ties by name."""
    rank_window = Window.partitionBy("component").orderBy(
        F.round(F.abs("loading"), TIE_DECIMALS).desc(), "feature"
    )
    ranked_df = loadings(spark, model).withColumn(
        "loading_rank", F.row_number().over(rank_window)
    )
    return ranked_df.filter(F.col("loading_rank") <= n).select(
        "component", "loading_rank", "feature", "loading"
    )
