"""Customer segmentation for the wine shop, based on product category preferences."""

from pyspark.sql import DataFrame, SparkSession

from eigenmill.operators.encoding import fit_one_hot
from eigenmill.operators.joins import LookupTable
from eigenmill.operators.segments import segment_customers
from eigenmill.sources.storage import Folder
from eigenmill.sources.tables import load_table

__all__ = ["segment_shoppers_by_taste"]

N_SEGMENTS = 5


def segment_shoppers_by_taste(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster shoppers into five segments by the mix of product categories they buy.

    Excludes guest purchases, returns and uncategorized products. Saves each segment's size and mean category mix.
    """
    catalogue = load_table(spark, data_dir, "shop_products").select(
        "product_id", "category"
    )
    categories = fit_one_hot(catalogue, "category", drop_first=False).levels
    purchases = (
        load_table(spark, data_dir, "shop_purchases")
        .filter("shopper_id IS NOT NULL AND quantity > 0")
        .select("purchase_id", "shopper_id", "product_id", "quantity")
        .distinct()
    )
    categorized_purchases = LookupTable(catalogue, ["product_id"]).attach(
        purchases, "inner"
    )
    segmentation = segment_customers(
        categorized_purchases,
        "shopper_id",
        "category",
        "quantity",
        categories,
        N_SEGMENTS,
    )
    with Folder.for_output(spark, output_dir).new_run() as run:
        run.write_table("segments", segmentation.segments)
    return segmentation.customers
