"""Numeric rows cached on the executors for iterative algorithms.

An expression that embeds the current centres or weights must be replanned and recompiled on every pass.
Instead, the points are packed into binary values once; each pass streams them through a NumPy function and
merges one small result per task. The cache retains its lineage, so losing an executor only costs a recompute.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import Any, Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eigenmill.errors import FitError
from eigenmill.functions import blocks
from eigenmill.functions.columns import build_double_projection, require_numeric
from eigenmill.operators.passes import tree_aggregate

T = TypeVar("T")

# Packing about this many doubles per binary value gives Arrow batches that are large but can still be streamed.
_NUMBERS_PER_VALUE = 256
# Maximum points per block passed to a function, so that its temporary arrays fit in the CPU cache.
_BLOCK_POINTS = 4096
_MIN_TASK_NUMBERS = 100_000


class PointCloud:
    """Context manager that caches the points for the duration of a fit."""

    def __init__(
        self,
        df: DataFrame,
        width: int,
        to_block: Callable[[pa.RecordBatch], np.ndarray],
    ):
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in map(to_block, batches):
                points = blocks.pack(block, max(_NUMBERS_PER_VALUE // width, 1))
                is_finite = np.full(len(points), np.isfinite(block).all())
                yield pa.record_batch({"points": points, "finite": is_finite})

        self.width = width
        self.count = 0
        self.tasks = 0
        self._packed = df.mapInArrow(pack_batches, "points binary, finite boolean")
        self._points = self._packed.select("points")

    @classmethod
    def from_columns(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        require_numeric(df, columns)
        coord_cols, coord_exprs = build_double_projection(columns)
        return cls(
            df.selectExpr(*coord_exprs),
            len(coord_cols),
            lambda batch: blocks.from_columns(batch, coord_cols),
        )

    def __enter__(self) -> Self:
        agg_exprs = "sum(length(points))", "max(task) + 1", "bool_and(finite)"
        try:
            with_partition_id = self._packed.persist().selectExpr(
                "*", "spark_partition_id() AS task"
            )
            total_bytes, num_partitions, is_finite = with_partition_id.selectExpr(
                *agg_exprs
            ).first()
            if not total_bytes:
                raise FitError("there are no rows to fit")
            if not is_finite:
                raise FitError("the rows hold null, NaN or infinite values")
        except BaseException:
            self._packed.unpersist()
            raise
        self.count = total_bytes // (8 * self.width)
        self.tasks = min(
            num_partitions, math.ceil(self.count * self.width / _MIN_TASK_NUMBERS)
        )
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._packed.unpersist()

    def aggregate(
        self,
        partition_fn: Callable[[Iterator[np.ndarray]], T],
        merge_fn: Callable[[T, T], T],
    ) -> T:
        """Apply `partition_fn` to each partition's blocks and tree-aggregate the results in one pass."""
        width = self.width

        def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for batch in batches:
                points = blocks.unpack(batch["points"], width)
                yield from np.split(
                    points, range(_BLOCK_POINTS, len(points), _BLOCK_POINTS)
                )

        return tree_aggregate(
            self._points,
            self.tasks,
            lambda batches: partition_fn(iter_blocks(batches)),
            merge_fn,
        )

    def total(self, block_fn: Callable[..., np.ndarray], *args: Any) -> np.ndarray:
        """Sum `block_fn(block, *args)` over all blocks in one pass."""
        return self.aggregate(
            lambda partition: sum(block_fn(block, *args) for block in partition), np.add
        )

    def mean_and_std(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute each coordinate's mean and population standard deviation (exactly 0 if constant) in one pass."""
        count, mean, m2 = self.aggregate(
            lambda partition: reduce(
                _merge_moments, map(_compute_block_moments, partition)
            ),
            _merge_moments,
        )
        return mean, np.sqrt(m2 / count)

    def distinct_points(self, size: int, seed: int) -> np.ndarray:
        """Sample `size` distinct points in one pass, or return all distinct points if there are fewer.

        Selects the points with the smallest hashes, so duplicates and partitioning do not affect the sample.
        """
        multipliers = (
            np.random.default_rng(seed).integers(0, 2**64, self.width, dtype=np.uint64)
            | 1
        )

        def merge_bottom_k(sample: np.ndarray, block: np.ndarray) -> np.ndarray:
            points = np.concatenate([sample, block]) + 0.0
            bits = points.view(np.uint64)
            hashes = ((bits ^ (bits >> 32)) * multipliers).sum(axis=1)
            return points[np.unique(hashes, return_index=True)[1][:size]]

        empty_sample = np.empty((0, self.width))
        return self.aggregate(
            lambda partition: reduce(merge_bottom_k, partition, empty_sample),
            merge_bottom_k,
        )


def _compute_block_moments(block: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    shifted = block - block[0]
    offset = shifted.mean(axis=0)
    shifted -= offset
    return len(block), block[0] + offset, np.einsum("ij,ij->j", shifted, shifted)


def _merge_moments(left: tuple, right: tuple) -> tuple[int, np.ndarray, np.ndarray]:
    (left_n, left_mean, left_m2), (right_n, right_mean, right_m2) = left, right
    delta = right_mean - left_mean
    return (
        left_n + right_n,
        left_mean + delta * (right_n / (left_n + right_n)),
        left_m2 + right_m2 + delta**2 * (left_n * right_n / (left_n + right_n)),
    )
