"""Customer segmentation by the category mix of purchases."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill.errors import FitError
from eigenmill.functions.columns import as_array, column, quote, require_columns
from eigenmill.operators.kmeans import CLUSTER, fit_kmeans
from eigenmill.sources.storage import checkpoint
from eigenmill.sources.tables import create_local_df


@dataclass(frozen=True)
class Segmentation:
    """Each customer's `units`, category shares (`taste`) and `segment_id`, and each segment's size and mean shares."""

    customers: DataFrame
    segments: DataFrame


def segment_customers(
    purchases: DataFrame,
    customer: str,
    category: str,
    quantity: str,
    categories: Sequence[str],
    k: int,
) -> Segmentation:
    """Cluster customers by their share of units purchased in each of `categories`. Quantities must be positive.

    Customers are weighted equally, and map-side aggregation limits the skew from large accounts.
    """
    require_columns(purchases, [customer, category, quantity])
    if not categories:
        raise FitError("there are no categories to describe a taste by")
    share_cols = [f"share{i}" for i in range(len(categories))]
    category_position = F.array_position(F.lit(list(categories)), column(category))
    sum_exprs = (
        f"sum(if(_position = {i}, {quote(quantity)}, 0)) AS {name}"
        for i, name in enumerate(share_cols, 1)
    )
    shares_df = checkpoint(
        purchases.withColumn("_position", category_position)
        .filter("_position > 0")
        .groupBy(column(customer))
        .agg(F.sum(column(quantity)).alias("units"), *map(F.expr, sum_exprs))
        .selectExpr(
            quote(customer),
            "units",
            *(f"{name} / units AS {name}" for name in share_cols),
        )
    )
    model = fit_kmeans(shares_df, share_cols, k)
    share_vector = as_array(share_cols).alias("taste")
    segment_id = F.col(CLUSTER).alias("segment_id")
    segments_df = create_local_df(
        purchases.sparkSession,
        (
            (i, model.sizes[i], centroid.tolist(), categories[centroid.argmax()])
            for i, centroid in enumerate(model.means)
        ),
        "segment_id int, n_customers bigint, mean_taste array<double>, favourite string",
    )
    return Segmentation(
        model.transform(shares_df).select(
            column(customer), "units", share_vector, segment_id
        ),
        segments_df,
    )
