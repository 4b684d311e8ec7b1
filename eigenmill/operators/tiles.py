"""Grid partitioning of points, with tiles sized so that a tile and its halo of nearby points fit in one task."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill import settings
from eigenmill.functions.columns import number
from eigenmill.operators.joins import BLOCK

_INITIAL_SIDE_RADII = 20
_INITIAL_SPLIT_FEATURES = 3
_MIN_SIDE_RADII = 2
_MARGIN = 1e-6


class GridLoad(NamedTuple):
    """Load statistics for a grid.

    Holds the number of rows to shuffle, the largest tile size, the per-feature standard deviations in the tile that
    owns the most points, and whether any point is flagged `crowded`.
    """

    traffic: int
    largest: int
    spreads: list[float]
    crowded: bool


@dataclass(frozen=True)
class TileGrid:
    """A grid over the coordinate columns `names`. Only the columns with a side length in `sides` are partitioned."""

    names: Sequence[str]
    radius: float
    sides: Mapping[str, float]

    @classmethod
    def fitted(
        cls, points: DataFrame, names: Sequence[str], radius: float
    ) -> tuple[Self, GridLoad]:
        """Fit a grid by repeatedly splitting along the highest-variance feature of the most populated tile.

        Splitting continues while the largest tile exceeds a block and a split reduces the shuffle size. Smaller tiles
        replicate more points to their neighbours, while an oversized tile replicates its points once per chunk.
        """
        grid = cls(
            names,
            radius,
            dict.fromkeys(
                names[:_INITIAL_SPLIT_FEATURES], _INITIAL_SIDE_RADII * radius
            ),
        )
        load = grid._load(points)
        while load.largest > settings.get_block_rows(points.sparkSession):
            max_std, split_col = max(zip(load.spreads, names))
            side = min(grid.sides.get(split_col, math.inf) / 2, 2 * max_std)
            refined_grid = cls(names, radius, {**grid.sides, split_col: side})
            if (
                side < _MIN_SIDE_RADII * radius
                or (refined_load := refined_grid._load(points)).traffic >= load.traffic
            ):
                break
            grid, load = refined_grid, refined_load
        return grid, load

    def at_home(self, points: DataFrame) -> DataFrame:
        """Return each point with the id of its containing tile in `BLOCK`."""
        return points.selectExpr("id", *self.names, f"{self._home} AS {BLOCK}")

    def around(self, points: DataFrame, radii: int) -> DataFrame:
        """Replicate each point to every tile within `radii` times the radius.

        Adds three flags: `near` if the tile is within one radius, `home` if it contains the point, and `inside` if it
        contains the point and no other tile is within one radius.
        """
        replicas_df = points
        near_conditions = []
        inside_conditions = []
        for name, side in self.sides.items():
            scaled_coord = f"{name} / {number(side)}"
            scaled_radius = self.radius * (1 + _MARGIN) / side
            tile_range = f"sequence(floor({scaled_coord} - {number(radii * scaled_radius)}), floor({scaled_coord} + {number(radii * scaled_radius)}))"
            replicas_df = replicas_df.selectExpr(
                "*", f"explode({tile_range}) AS tile_{name}"
            )
            near_conditions.append(
                f"abs({scaled_coord} - tile_{name} - 0.5D) <= {number(0.5 + scaled_radius)}"
            )
            inside_conditions.append(
                f"abs({scaled_coord} - tile_{name} - 0.5D) < {number(0.5 - scaled_radius)}"
            )
        tile_id = f"xxhash64({', '.join(f'tile_{name}' for name in self.sides)})"
        flag_exprs = (
            f"{' AND '.join(near_conditions)} AS near",
            f"{tile_id} = {self._home} AS home",
            f"{' AND '.join(inside_conditions)} AS inside",
        )
        return replicas_df.selectExpr(
            *points.columns, f"{tile_id} AS {BLOCK}", *flag_exprs
        )

    def loads(self, points: DataFrame) -> DataFrame:
        """Return each tile's `size`, including points within two radii, and whether any of them is flagged `crowded`."""
        stddev_expr = f"array({', '.join(f'stddev_pop(if(home, {name}, NULL))' for name in self.names)}) AS spreads"
        agg_exprs = (
            "count(*) AS size",
            "bool_or(crowded) AS crowded",
            "count_if(home) AS own",
            stddev_expr,
        )
        return self.around(points, radii=2).groupBy(BLOCK).agg(*map(F.expr, agg_exprs))

    def _load(self, points: DataFrame) -> GridLoad:
        shuffle_rows_expr = (
            f"sum(size * ceil(size / {settings.get_block_rows(points.sparkSession)}))"
        )
        agg_exprs = (
            shuffle_rows_expr,
            "coalesce(max(size), 0)",
            "max_by(spreads, own)",
            "count_if(crowded) > 0",
        )
        return GridLoad(*self.loads(points).selectExpr(*agg_exprs).first())

    @property
    def _home(self) -> str:
        return f"xxhash64({', '.join(f'floor({name} / {number(side)})' for name, side in self.sides.items())})"
