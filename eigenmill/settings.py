"""Defaults shared by all operators, and size thresholds that can be overridden in the Spark configuration."""

from pyspark.sql import SparkSession

SEED = 52

BROADCAST_BYTES_KEY = "spark.eigenmill.broadcastBytes"
BLOCK_ROWS_KEY = "spark.eigenmill.blockRows"


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast instead of shuffled."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 2**20)))


def get_block_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per key processed in one block; skewed keys above this limit are split."""
    return int(spark.conf.get(BLOCK_ROWS_KEY, "200000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
