"""Fit a separate PCA per group on the executors, for any number of groups."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill.functions import blocks
from eigenmill.functions.columns import (
    all_finite,
    build_double_projection,
    column,
    quote,
    require_columns,
    require_numeric,
)
from eigenmill.functions.numeric import stable_argmax
from eigenmill.operators.joins import LookupTable
from eigenmill.operators.moments import (
    moments_from_sums,
    scatter_to_correlation,
    product_sums_sql,
)
from eigenmill.operators.pca import (
    DEFAULT_EXPLAINED_VARIANCE_RATIO,
    count_components_for_variance,
)
from eigenmill.sources.storage import checkpoint


def pca_by_group(
    df: DataFrame,
    key: str,
    group: str,
    features: Sequence[str],
    variance_threshold: float = DEFAULT_EXPLAINED_VARIANCE_RATIO,
    min_rows: int = 30,
) -> DataFrame:
    """Summarize the PCA of each group with at least `min_rows` complete rows and a non-constant feature.

    Returns the first two explained variance ratios, the number of components needed to exceed
    `variance_threshold`, and the feature with the largest absolute loading on the first component. Each group is
    aggregated to one row of sums before it is sent to Python. Values are shifted by their group's minima before
    summing, so other groups cannot affect precision. The unique `key` spreads large groups over several tasks.
    """
    require_numeric(df, features)
    require_columns(df, [key, group])
    n_features = len(features)
    if n_features < 2:
        raise ValueError("comparing components needs at least two features")
    aliases, feature_exprs = build_double_projection(features)
    complete_df = df.filter(column(group).isNotNull() & all_finite(features))
    features_df = complete_df.selectExpr(
        f"{quote(key)} AS id", f"{quote(group)} AS part", *feature_exprs
    )
    minima = features_df.groupBy("part").agg(
        F.count("*").alias("n"), *(F.min(x).alias(f"low_{x}") for x in aliases)
    )
    origins = LookupTable(
        checkpoint(minima.filter(F.col("n") >= min_rows).drop("n")), ["part"]
    )
    shifted_df = origins.attach(features_df, "inner").selectExpr(
        "part", *(f"{x} - low_{x} AS {x}" for x in aliases)
    )
    sums_df = shifted_df.groupBy("part").agg(
        F.expr(product_sums_sql(aliases)).alias("sums")
    )

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = blocks.list_array_to_matrix(
                batch["sums"], (n_features + 1) * (n_features + 2) // 2
            )
            counts, _, scatter = moments_from_sums(sums, np.zeros(n_features))
            has_variance = scatter.any(axis=(1, 2))
            eigenvalues, eigenvectors = np.linalg.eigh(
                scatter_to_correlation(scatter[has_variance])
            )
            eigenvalues = np.maximum(eigenvalues[:, ::-1], 0)
            ratios = eigenvalues / eigenvalues.sum(axis=1, keepdims=True)
            pc1_abs_loadings = np.abs(eigenvectors[:, :, -1])
            yield pa.record_batch(
                {
                    group: batch["part"].filter(has_variance),
                    "n_rows": counts[has_variance].astype(np.int64),
                    "pc1_ratio": ratios[:, 0],
                    "pc2_ratio": ratios[:, 1],
                    "n_components": count_components_for_variance(
                        ratios, variance_threshold
                    ).astype(np.int32),
                    "lead_feature": pa.array(features).take(
                        stable_argmax(pc1_abs_loadings)
                    ),
                    "lead_weight": pc1_abs_loadings.max(axis=1),
                }
            )

    return sums_df.mapInArrow(
        decompose,
        f"{quote(group)} {df.schema[group].dataType.simpleString()}, n_rows bigint, pc1_ratio double, "
        "pc2_ratio double, n_components int, lead_feature string, lead_weight double",
    )
