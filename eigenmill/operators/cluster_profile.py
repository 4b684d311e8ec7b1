"""Cluster profiling: summary statistics that show which features distinguish each cluster."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill.functions.columns import (
    all_finite,
    column,
    number,
    quote,
    require_columns,
    require_numeric,
)
from eigenmill.functions.numeric import TIE_DECIMALS
from eigenmill.operators.scaling import Scaler, fit_scaler


def cluster_profile(
    df: DataFrame, cluster: str, features: Sequence[str], scaler: Scaler | None = None
) -> DataFrame:
    """Return one row per cluster and feature, computed over complete rows with a non-null cluster.

    Each row has the cluster's size and share, its `mean_value`, that mean's distance from the overall mean in
    standard deviations (`z_gap`), and `gap_rank` by descending absolute gap (ties go to the earlier feature).
    Pass `scaler` to reuse one already fitted on exactly these rows. There is no limit on the number of clusters.
    """
    require_numeric(df, features)
    require_columns(df, [cluster])
    complete_df = df.filter(column(cluster).isNotNull() & all_finite(features))
    scaler = scaler or fit_scaler(complete_df, features)
    inv_scale = np.where(scaler.std > 0, 1 / scaler.scale, 0)
    mean_exprs = ", ".join(f"avg(double({quote(name)}))" for name in features)
    gap_exprs = (
        f"(_means[{i}] - {number(m)}) * {number(w)} + 0D"
        for i, (m, w) in enumerate(zip(scaler.mean, inv_scale))
    )
    ranked_expr = f"array_sort(transform(_gaps, (gap, i) -> struct(-round(abs(gap), {TIE_DECIMALS}) AS size, i AS at)))"
    return (
        complete_df.groupBy(column(cluster))
        .agg(
            F.count("*").alias("n_rows"), F.expr(f"array({mean_exprs})").alias("_means")
        )
        .withColumns(
            {
                "_gaps": F.expr(f"array({', '.join(gap_exprs)})"),
                "_names": F.lit(list(features)),
            }
        )
        .selectExpr("*", f"posexplode({ranked_expr}) AS (_rank, _entry)")
        .selectExpr(
            quote(cluster),
            "_names[_entry.at] AS feature",
            "n_rows",
            f"n_rows / {number(scaler.n_rows)} AS share",
            "_means[_entry.at] AS mean_value",
            "_gaps[_entry.at] AS z_gap",
            "_rank + 1 AS gap_rank",
        )
    )
