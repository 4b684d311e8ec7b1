"""Tree aggregation of small per-task results, used for each pass of an iterative fit."""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame

T = TypeVar("T")

# Maximum number of partial results merged by a single task or collected to the driver.
_FAN_IN = 128


def tree_aggregate(
    df: DataFrame,
    num_tasks: int,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], T],
    merge_fn: Callable[[T, T], T],
) -> T | None:
    """Run `partition_fn` on at most `num_tasks` partitions and merge the results. Return None if `df` is empty."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            yield _serialize_result(partition_fn(chain([first], batches)))

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            pickle.loads(value.as_buffer())
            for batch in batches
            for value in batch["result"]
        )
        for first in results:
            yield _serialize_result(reduce(merge_fn, results, first))

    partials = df.coalesce(num_tasks).mapInArrow(aggregate_partition, "result binary")
    while num_tasks > _FAN_IN:
        num_tasks = math.ceil(num_tasks / _FAN_IN)
        partials = partials.repartition(num_tasks).mapInArrow(
            merge_partials, "result binary"
        )
    rows = partials.collect()
    return (
        reduce(merge_fn, (pickle.loads(row.result) for row in rows)) if rows else None
    )


def _serialize_result(result: object) -> pa.RecordBatch:
    return pa.record_batch({"result": pa.array([pickle.dumps(result)], pa.binary())})
