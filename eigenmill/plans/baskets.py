"""PCA on order-level basket measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill.functions.columns import all_finite, as_array
from eigenmill.operators.pca import DEFAULT_EXPLAINED_VARIANCE_RATIO, fit_pca
from eigenmill.sources.storage import checkpoint
from eigenmill.sources.tables import load_table

__all__ = ["order_basket_pca"]

# Means use sum / count to share aggregation buffers. Each `avg` would shuffle its own sum and count.
BASKET_MEASURES = {
    "n_lines": "count(*)",
    "quantity_sum": "sum(l_quantity)",
    "quantity_mean": "sum(l_quantity) / count(*)",
    "quantity_max": "max(l_quantity)",
    "price_sum": "sum(l_extendedprice)",
    "price_mean": "sum(l_extendedprice) / count(*)",
    "price_max": "max(l_extendedprice)",
    "discount_mean": "sum(l_discount) / count(*)",
    "discount_max": "max(l_discount)",
    "tax_mean": "sum(l_tax) / count(*)",
    "return_share": "count_if(l_returnflag = 'R') / count(*)",
}


def order_basket_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce 11 line item aggregates per order to the components that explain over 80% of the variance.

    Each order's revenue is returned as `target`.
    """
    line_items_df = load_table(spark, data_dir, "lineitem")
    valid_df = line_items_df.filter(
        all_finite(["l_quantity", "l_extendedprice", "l_discount", "l_tax"])
    )
    agg_exprs = {**BASKET_MEASURES, "target": "sum(l_extendedprice * (1 - l_discount))"}
    grouped = valid_df.groupBy(F.col("l_orderkey").alias("row_id"))
    baskets_df = checkpoint(
        grouped.agg(*(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()))
    )
    model = fit_pca(baskets_df, list(BASKET_MEASURES), DEFAULT_EXPLAINED_VARIANCE_RATIO)
    return model.transform(baskets_df).select(
        "row_id", as_array(model.names).alias("scores"), "target"
    )
