"""Joins and cogroups that handle data skew by salting.

A skewed key is salted across several tasks, and the other side's rows for that key are replicated to each
of them. Salts are deterministic row hashes, so a retried task sends every row to the same partition.
"""

import math
from collections.abc import Callable, Sequence
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from eigenmill import settings
from eigenmill.functions.columns import column, select_columns, quote, require_columns
from eigenmill.sources.tables import create_local_df

# The list of skewed keys is broadcast, so its size is capped. If the cap is reached, every unlisted key is salted
# like the smallest listed key.
MAX_HEAVY_KEYS = 500_000

BLOCK = "_block"
_LEFT_ROW = "_from_left"
# Approximate number of rows sampled per block to estimate key frequencies.
_SAMPLES_PER_BLOCK = 100


class LookupTable:
    """A lookup table with one row per join key, for joining to a large DataFrame.

    The constructor scans the table once to estimate its size, so checkpoint it first if it is expensive to
    compute. Small tables are broadcast; large ones use a shuffle join with skewed keys salted.
    """

    def __init__(self, table: DataFrame, on: Sequence[str]):
        self.table = table
        self.on = list(on)
        row_bytes_sql = " + ".join(map(_estimate_bytes_sql, table.schema))
        size_bytes = (
            table.selectExpr(f"sum(bigint(16 + {row_bytes_sql}))").first()[0] or 0
        )
        self.broadcast = size_bytes <= settings.get_broadcast_bytes(table.sparkSession)

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join `df` to the lookup table. `how` is 'left', 'inner' or 'anti'.

        Identical rows get the same salt, so `df` must include a unique key if its duplicates are unbounded.
        """
        if self.broadcast:
            return df.join(F.broadcast(self.table), self.on, how)
        key_hash = F.xxhash64(*map(column, self.on))
        fraction = min(
            1.0, _SAMPLES_PER_BLOCK / settings.get_block_rows(df.sparkSession)
        )
        counts = (
            df.select(key_hash.alias(BLOCK))
            .sample(fraction, seed=settings.SEED)
            .groupBy(BLOCK)
            .count()
        )
        sizes = counts.select(
            BLOCK, (F.col("count") / fraction).alias("left"), F.lit(1).alias("right")
        )
        df, lookup_df, salt_columns = BlockPartitioner(sizes).spread(
            df, self.table, key_hash
        )
        return df.join(lookup_df.hint("merge"), [*self.on, *salt_columns], how).drop(
            *salt_columns
        )


class BlockPartitioner:
    """Splits two DataFrames that share a bigint `BLOCK` column into pairs of bounded-size salt buckets."""

    def __init__(self, sizes: DataFrame, together: Sequence[str] = ()):
        """Compute bucket counts from `sizes`, which holds the `left` and `right` row counts of each block.

        If `together` is given, rows on the same side with equal values in those columns share a bucket.
        """
        self._sizes, self._together = sizes, together
        spark = sizes.sparkSession
        max_rows = settings.get_block_rows(spark)
        larger_size = F.greatest("left", "right")
        skewed = (
            sizes.filter(larger_size > max_rows)
            .orderBy(larger_size.desc())
            .take(MAX_HEAVY_KEYS)
        )
        bucket_counts = [
            (block, *(max(math.ceil(n / max_rows), 1) for n in counts))
            for block, *counts in skewed
        ]
        self._unlisted = {"_left": 1, "_right": 1}
        if len(skewed) == MAX_HEAVY_KEYS:
            max_sizes = (
                sizes.filter(larger_size <= max(skewed[-1][1:]))
                .agg(F.max("left"), F.max("right"))
                .first()
            )
            self._unlisted = {
                side: max(math.ceil(n / max_rows), 1)
                for side, n in zip(self._unlisted, max_sizes)
            }
        schema = "_heavy bigint, _left_pieces int, _right_pieces int"
        self._pieces = (
            create_local_df(spark, bucket_counts, schema) if bucket_counts else None
        )

    @classmethod
    def measure(
        cls, left: DataFrame, right: DataFrame, earlier: Self | None = None
    ) -> Self:
        """Build a partitioner from per-block row counts.

        If `earlier` is a partitioner for the same right table, its counts are reused instead of recounting
        `right`, and the buckets are sized to fit both left tables.
        """
        if earlier is None:
            return cls(cls.sizes(left, right))
        grouped = cls.left_sizes(left).union(earlier._sizes).groupBy(BLOCK)
        return cls(
            grouped.agg(F.max("left").alias("left"), F.max("right").alias("right")),
            earlier._together,
        )

    @property
    def any_split(self) -> bool:
        return self._pieces is not None

    @staticmethod
    def sizes(left: DataFrame, right: DataFrame) -> DataFrame:
        """Count the rows per block in both DataFrames."""
        combined_df = left.select(BLOCK, F.lit(True).alias(_LEFT_ROW)).union(
            right.select(BLOCK, F.lit(False))
        )
        is_left = F.col(_LEFT_ROW)
        counts = F.count_if(is_left).alias("left"), F.count_if(~is_left).alias("right")
        return combined_df.groupBy(BLOCK).agg(*counts)

    @staticmethod
    def left_sizes(left: DataFrame) -> DataFrame:
        """Count only left rows per block, for use when the right side is bounded per block and must not be split."""
        return left.groupBy(BLOCK).agg(
            F.count("*").alias("left"), F.lit(1).alias("right")
        )

    def spread(
        self, left: DataFrame, right: DataFrame, block: Column
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Add salt columns so that each left row is paired with each right row in its block exactly once."""
        if self._pieces is None:
            return left, right, []
        salts = ["_left", "_right"]
        return (
            self._salted(left, block, *salts),
            self._salted(right, block, *reversed(salts)),
            salts,
        )

    def cogroup(
        self,
        left: DataFrame,
        right: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply `kernel` to each pair of buckets. The caller must merge the partial results of a split block."""
        left, right, salts = self.spread(left, right, F.col(BLOCK))
        # Kernels cost far more per byte than adaptive query execution assumes when it coalesces small partitions.
        spark = left.sparkSession
        n_partitions = max(
            settings.get_shuffle_partitions(spark),
            3 * spark.sparkContext.defaultParallelism,
        )
        # `toDF` assigns new attribute IDs, avoiding ambiguous columns when both sides derive from one DataFrame.
        partitioned_dfs = (
            df.toDF(*df.columns).repartition(n_partitions, BLOCK, *salts)
            for df in (left, right)
        )
        left_groups, right_groups = (
            df.groupBy(BLOCK, *salts) for df in partitioned_dfs
        )

        def apply_kernel(left_bucket: pa.Table, right_bucket: pa.Table) -> pa.Table:
            return kernel(
                left_bucket.drop_columns(salts), right_bucket.drop_columns(salts)
            )

        return left_groups.cogroup(right_groups).applyInArrow(apply_kernel, schema)

    def _salted(
        self, df: DataFrame, block: Column, side: str, other_side: str
    ) -> DataFrame:
        hash_sql = f"xxhash64({', '.join(map(quote, self._together or df.columns))})"
        return df.join(
            F.broadcast(self._pieces), block == F.col("_heavy"), "left"
        ).selectExpr(
            *map(quote, df.columns),
            f"int(pmod({hash_sql}, coalesce({side}_pieces, {self._unlisted[side]}))) AS {side}",
            f"explode(sequence(0, coalesce({other_side}_pieces, {self._unlisted[other_side]}) - 1)) AS {other_side}",
        )


def find_skewed_blocks(df: DataFrame) -> DataFrame:
    """Return the `BLOCK` values estimated to have too many rows for one task. Use only as a planning hint."""
    max_rows = settings.get_block_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_BLOCK / max_rows)
    counts = (
        df.select(BLOCK).sample(fraction, seed=settings.SEED).groupBy(BLOCK).count()
    )
    return counts.filter(F.col("count") > fraction * max_rows).select(BLOCK)


def attach_target(
    scores: DataFrame, source: DataFrame, key: str, target: str
) -> DataFrame:
    """Left join the `target` column from `source` onto `scores`. `key` must be unique in `source`."""
    require_columns(scores, [key])
    require_columns(source, [key, target])
    targets = source.select(column(key), column(target).alias("target"))
    return select_columns(
        LookupTable(targets, [key]).attach(scores), [*scores.columns, "target"]
    )


def _estimate_bytes_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"8 + coalesce(octet_length({quote(field.name)}), 0)"
    if isinstance(field.dataType, ArrayType | StructType):
        return f"8 + coalesce(octet_length(string({quote(field.name)})), 0)"
    return "8"
