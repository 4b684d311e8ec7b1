"""Spatial partitioning of query and candidate points for nearest-neighbour search.

The feature space is split into regions with roughly equal candidate counts, using boundaries from a sample of the
candidates, as in range partitioning. The sample only sets the boundaries: every candidate is assigned to exactly one
region. Each query is also assigned to one home region, and is replicated to the other regions that lie within a known
upper bound on its neighbour distance.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eigenmill import settings
from eigenmill.functions import blocks
from eigenmill.functions.kdtree import KdTree
from eigenmill.functions.sampling import uniform
from eigenmill.operators.joins import BLOCK, BlockPartitioner
from eigenmill.operators.moments import Moments
from eigenmill.operators.pca import principal_axes
from eigenmill.operators.scaling import Scaler
from eigenmill.sources.storage import checkpoint, checkpoint_with_shuffle_cleanup

# Sample points per region. Approximate search needs more because it also uses them to estimate distances.
_GUIDES_PER_REGION = 64
_GUIDES_PER_APPROXIMATE_REGION = 256
_MIN_REGION_ROWS = 4096
# Typical region size relative to the limit after recursive median splits.
_REGION_FILL_FACTOR = 0.75

_RouteFn = Callable[[pa.Table, KdTree], pa.Table]


@dataclass(frozen=True, eq=False)
class FeatureSpace:
    """The candidates' scaler and principal axes. Raw features are stored packed in the `point` column."""

    scaler: Scaler
    axes: np.ndarray

    @classmethod
    def from_moments(cls, moments: Moments, standardize: bool = True) -> Self:
        scaler = Scaler.from_moments(moments)
        if standardize:
            return cls(scaler, principal_axes(moments.correlation)[1])
        return cls(
            replace(scaler, std=np.ones_like(scaler.std)),
            principal_axes(moments.scatter / moments.count)[1],
        )

    def raw(self, table: pa.Table) -> np.ndarray:
        return blocks.unpack(table["point"], len(self.axes))

    def placed(self, raw_features: np.ndarray) -> np.ndarray:
        """Standardize and rotate onto the principal axes. Rotation preserves distances and suits axis-aligned splits."""
        return self.scaler.apply(raw_features) @ self.axes.T


@dataclass(frozen=True, eq=False)
class _PartitionLevel:
    """One level of the partitioning, with boundaries computed from a fraction `sampled` of the candidates."""

    space: FeatureSpace
    k: int
    reach: float
    guides_per_region: int
    sampled: float

    def guides(self, candidates: DataFrame) -> DataFrame:
        return candidates.filter(uniform("id") < self.sampled)

    def regions(self, sample_points: np.ndarray) -> KdTree:
        """Build the k-d tree of regions. The same sample gives the same tree in every task, regardless of row order."""
        return KdTree(
            self.space.placed(np.unique(sample_points, axis=0)),
            self.guides_per_region,
            self.k,
        )

    def route_home(self, table: pa.Table, tree: KdTree) -> pa.Table:
        return _assign_subregion_ids(
            table, tree.locate(self.space.placed(self.space.raw(table)))
        )

    def route_around(self, table: pa.Table, tree: KdTree) -> pa.Table:
        """Replicate each query to every region that can contain a neighbour, or is likely to if `reach` is below 1."""
        points = self.space.placed(self.space.raw(table))
        bound = np.asarray(table["bound"])
        if self.reach < 1:
            # Neighbour distances in the full data are typically those in the sample times fraction ** (1 / dimensions).
            shrink_factor = self.sampled ** (1 / points.shape[1])
            bound = np.minimum(
                bound, shrink_factor * tree.enclosing_radius(points, self.k)
            )
        row_indices, leaves = tree.leaves_within(points, bound * self.reach)
        return _replace_columns(
            _assign_subregion_ids(table.take(row_indices), leaves),
            {"bound": bound[row_indices]},
        )


class RegionPartitioning:
    """The fitted partition levels and the checkpointed `candidates`, with packed features and region ids in `BLOCK`."""

    def __init__(
        self, candidates: DataFrame, space: FeatureSpace, k: int, reach: float
    ):
        """Partition the candidates, which must have a unique `id` and are scanned twice."""
        spark = candidates.sparkSession
        self._names = space.scaler.features
        self._first, *sublevels = _plan_cuts(spark, space, k, reach)
        # The top-level tree is sent to every task, so limit its sample to one block.
        sample = (
            self._first.guides(candidates)
            .select(*self._names)
            .limit(settings.get_block_rows(spark))
            .toArrow()
        )
        self._top = self._first.regions(blocks.from_columns(sample, self._names))

        self._further: list[tuple[_PartitionLevel, DataFrame]] = []
        self.candidates = checkpoint_with_shuffle_cleanup(
            self.at_home(_prune_duplicate_points(candidates, self._names, k))
        )
        for level in sublevels:
            sample = checkpoint(level.guides(self.candidates).select(BLOCK, "point"))
            self._further.append((level, sample))
            self.candidates = _subpartition_regions(
                self.candidates, level, level.route_home, sample
            )

    def at_home(self, points: DataFrame) -> DataFrame:
        """Pack each point's features and add its home region id in `BLOCK`."""
        partitioned_df = _partition_globally(
            points, self._first.route_home, self._top, self._names
        )
        for level, sample_df in self._further:
            partitioned_df = _subpartition_regions(
                partitioned_df, level, level.route_home, sample_df
            )
        return partitioned_df

    def abroad(self, queries: DataFrame) -> DataFrame:
        """Replicate queries from `at_home` to the other regions within `bound`, keeping the original region in `home`."""
        replicas_df = _partition_globally(
            queries.withColumnRenamed(BLOCK, "home"),
            self._first.route_around,
            self._top,
        )
        for level, sample_df in self._further:
            replicas_df = _subpartition_regions(
                replicas_df, level, level.route_around, sample_df
            )
        return replicas_df.filter(F.col(BLOCK) != F.col("home"))


def _plan_cuts(
    spark: SparkSession, space: FeatureSpace, k: int, reach: float
) -> list[_PartitionLevel]:
    """Plan the fewest levels that reduce regions to half a block, sampling at most half a block per tree."""
    n_rows = space.scaler.n_rows
    block_rows = settings.get_block_rows(spark)
    region_rows = min(
        block_rows / 2,
        max(_MIN_REGION_ROWS, n_rows / spark.sparkContext.defaultParallelism),
    )
    n_regions = max(n_rows / region_rows, 1)
    target_samples = (
        _GUIDES_PER_REGION if reach == 1 else _GUIDES_PER_APPROXIMATE_REGION
    )
    samples_per_region = max(min(target_samples, block_rows // 16), 4 * k)
    max_fan_out = max(block_rows // (2 * samples_per_region), 2)
    n_levels = max(math.ceil(math.log(n_regions, max_fan_out)), 1)
    sample_sizes = (
        _REGION_FILL_FACTOR * samples_per_region * n_regions ** (level / n_levels)
        for level in range(1, n_levels + 1)
    )
    return [
        _PartitionLevel(space, k, reach, samples_per_region, min(size / n_rows, 1.0))
        for size in sample_sizes
    ]


def _prune_duplicate_points(
    candidates: DataFrame, names: Sequence[str], k: int
) -> DataFrame:
    """Keep the k smallest ids among candidates with identical features, since the rest can never be selected."""
    row_number = F.row_number().over(Window.partitionBy(*names).orderBy("id"))
    return (
        candidates.withColumn("place", row_number)
        .filter(F.col("place") <= k)
        .drop("place")
    )


def _partition_globally(
    df: DataFrame, route_fn: _RouteFn, tree: KdTree, columns_to_pack: Sequence[str] = ()
) -> DataFrame:
    """Assign rows to top-level regions, packing any `columns_to_pack` into the `point` column."""

    def pack_and_route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            if columns_to_pack:
                points = blocks.pack(blocks.from_columns(table, columns_to_pack))
                table = table.drop_columns(columns_to_pack).append_column(
                    "point", points
                )
            yield from route_fn(table, tree).to_batches()

    root_df = df.withColumn(BLOCK, F.lit(0).cast("bigint"))
    schema = (
        f"{root_df.drop(*columns_to_pack).schema.toDDL()}, point binary"
        if columns_to_pack
        else root_df.schema
    )
    return root_df.mapInArrow(pack_and_route, schema)


def _subpartition_regions(
    df: DataFrame, level: _PartitionLevel, route_fn: _RouteFn, sample_df: DataFrame
) -> DataFrame:
    """Subpartition each region using its own sample, which is replicated in full to every chunk of the region."""

    def route_to_subregions(rows: pa.Table, region_sample: pa.Table) -> pa.Table:
        return route_fn(rows, level.regions(level.space.raw(region_sample)))

    return checkpoint_with_shuffle_cleanup(
        BlockPartitioner(BlockPartitioner.left_sizes(df)).cogroup(
            df, sample_df, route_to_subregions, df.schema
        )
    )


def _assign_subregion_ids(table: pa.Table, leaves: np.ndarray) -> pa.Table:
    """Derive each row's new region id from its parent region id and leaf index."""
    return _replace_columns(
        table, {BLOCK: np.asarray(table[BLOCK]) * 1_000_003 + leaves}
    )


def _replace_columns(table: pa.Table, columns: dict[str, np.ndarray]) -> pa.Table:
    for name, values in columns.items():
        table = table.set_column(
            table.column_names.index(name), table.field(name), pa.array(values)
        )
    return table
