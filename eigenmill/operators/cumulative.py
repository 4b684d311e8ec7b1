"""Distributed cumulative sums that avoid the single-task bottleneck of a global window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eigenmill.functions.columns import column
from eigenmill.sources.storage import checkpoint


def running_totals(
    df: DataFrame,
    order_by: Column,
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum `<value>_so_far` and the group total `<value>_total` for each value column.

    `order_by` must be unique within a group. Rows are range-partitioned, and each partition's cumulative sum is
    offset by the totals of the preceding partitions.
    """
    keyed_df = df.withColumn("_group", F.struct(F.lit(0), *map(column, group_cols)))
    partitioned_df = checkpoint(
        keyed_df.repartitionByRange("_group", order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_sums_df = partitioned_df.groupBy("_group", "_range").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    group_window = Window.partitionBy("_group")
    offset_cols = (
        (F.sum(name).over(group_window.orderBy("_range")) - F.col(name)).alias(
            f"{name}_so_far"
        )
        for name in value_cols
    )
    offsets_df = partition_sums_df.select(
        "_group",
        "_range",
        *offset_cols,
        *(F.sum(x).over(group_window).alias(f"{x}_total") for x in value_cols),
    )
    partition_window = Window.partitionBy("_group", "_range").orderBy(order_by)
    cumulative_cols = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(partition_window)
        for name in value_cols
    }
    return (
        partitioned_df.join(offsets_df, ["_group", "_range"])
        .withColumns(cumulative_cols)
        .drop("_group", "_range")
    )
