"""Skew-tolerant sorting, prefix sums and joins in the DataFrame API, where a hot key may hold a third of the rows."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eigenmill import settings

_SAMPLES_PER_RANGE = 64
_MAX_SAMPLES = 1_000_000


@dataclass(frozen=True)
class RangeBounds:
    """Ascending boundaries for range partitioning. Range i holds the keys in [`cuts[i - 1]`, `cuts[i]`)."""

    cuts: Sequence[int] | Sequence[str]
    key_type: str = "bigint"

    @classmethod
    def sample(cls, df: DataFrame, key: Column) -> Self:
        """Compute balanced ranges for a short, non-null key: one per shuffle partition, or more for a large table.

        At most about a million keys are sampled. The sample affects only how evenly the ranges are balanced.
        """
        spark, count = df.sparkSession, df.count()
        num_ranges = max(
            settings.get_shuffle_partitions(spark),
            math.ceil(count / settings.get_block_rows(spark)),
        )
        fraction = min(num_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES, count) / max(
            count, 1
        )
        sample_df = df.sample(fraction, seed=settings.SEED).select(key)
        sorted_keys = sorted(value for (value,) in sample_df.collect())
        cuts = {
            sorted_keys[len(sorted_keys) * i // num_ranges]
            for i in range(1, num_ranges)
            if sorted_keys
        }
        return cls(sorted(cuts), sample_df.dtypes[0][1])

    @property
    def ranges(self) -> int:
        return len(self.cuts) + 1

    def cut(self, index: Column) -> Column:
        """Return the boundary at the zero-based `index`, or null if the index is out of bounds."""
        return F.get(
            F.from_json(F.lit(json.dumps(list(self.cuts))), f"array<{self.key_type}>"),
            index,
        )

    def range_of(self, key: Column) -> Column:
        """Return the index of the range that contains `key`, using binary search."""
        steps = F.array(
            *(F.lit(1 << bit) for bit in reversed(range(self.ranges.bit_length())))
        )
        return F.aggregate(
            steps,
            F.lit(0),
            lambda acc, step: acc
            + F.when(self.cut(acc + step - 1) <= key, step).otherwise(0),
        )


def with_offsets(
    df: DataFrame,
    output_col: str,
    group: str,
    chunk: str,
    order: Sequence[str],
    size: Column,
) -> DataFrame:
    """Add the exclusive prefix sum of `size` within each group, ordered by `chunk` and then by `order`.

    Each window partition holds either one chunk or one total per chunk, never an entire group.
    """
    chunk_totals = df.groupBy(group, chunk).agg(F.sum(size).alias("_total"))
    running_total = F.sum("_total").over(Window.partitionBy(group).orderBy(chunk))
    chunk_offsets = chunk_totals.select(
        group, chunk, (running_total - F.col("_total")).alias("_start")
    )
    chunk_window = (
        Window.partitionBy(group, chunk)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.col("_start") + F.sum(size).over(chunk_window) - size
    return (
        df.join(chunk_offsets, [group, chunk])
        .withColumn(output_col, offset)
        .drop("_start")
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, salting the join key to spread skewed keys across tasks.

    The salt is a hash of `salt_by`, and each lookup row is replicated only for the salts that occur with its key.
    No statistics are collected and nothing is broadcast. `df` is read twice, so checkpoint it if it is expensive.
    """
    salted = df.withColumn(
        "_salt",
        F.pmod(F.hash(salt_by), settings.get_shuffle_partitions(df.sparkSession)),
    )
    replicated = salted.select(on, "_salt").distinct().join(lookup_df, on)
    return salted.join(replicated, [on, "_salt"], how).drop("_salt")
