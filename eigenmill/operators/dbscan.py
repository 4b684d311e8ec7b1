"""Exact DBSCAN (Ester et al. 1996) that avoids enumerating all point pairs in dense regions.

Points are indexed by two grids. Cells are small enough that all points in a cell are neighbours (Gan and Tao 2015).
A cell with enough points is therefore entirely core and connected, so only a bounded number of its points (probes)
need a neighbour search. The remaining points are called surplus points. Tiles are much larger and are the unit of
parallelism: each task clusters the probes in and around one tile, and local clusters are then merged on shared points.

Tiles are split along any feature for as long as their measured load shows a benefit. A tile that still exceeds the
block size, or that has surplus points, is processed in pairs of bounded sub-blocks. The neighbour counts of its
probes are computed beforehand using the same partitioning scheme.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eigenmill import settings
from eigenmill.functions import blocks
from eigenmill.functions.columns import (
    all_finite,
    build_double_projection,
    number,
    quote,
    require_columns,
    require_integer_key,
    require_numeric,
)
from eigenmill.functions.proximity import any_within_radius, pairs_within
from eigenmill.operators.components import connected_components, merge_labels
from eigenmill.operators.joins import BLOCK, BlockPartitioner, LookupTable
from eigenmill.operators.kmeans import CLUSTER
from eigenmill.operators.tiles import TileGrid
from eigenmill.sources.storage import checkpoint

NOISE_LABEL = -1

_JOINED_CELL_FEATURES = 3
_MIN_PROBES_PER_CELL = 24
_MARGIN = 1e-6


def classify_by_density(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    radius: float,
    min_samples: int,
) -> DataFrame:
    """Add `point_kind` to each row with finite features, without assigning clusters. `keys` must identify a row.

    A row is 'core' if at least `min_samples` rows, including itself, are within the radius. A non-core row is
    'border' if it has a core neighbour and 'noise' otherwise. The input is scanned twice.
    """
    require_columns(df, keys)
    id_expr = f"struct({', '.join(map(quote, keys))})"
    grid = _Grid(
        df, id_expr, features, radius, min_samples, probes_per_cell=min_samples
    )
    counts_df = grid.count_neighbours(
        grid.sparse_probes(), grid.points
    ).withColumnRenamed("neighbours", "overall")
    non_core_df = checkpoint(counts_df.filter(F.col("overall") < min_samples))
    # A point has a core neighbour if and only if its total neighbour count exceeds its non-core neighbour count.
    point_kinds_df = grid.count_neighbours(non_core_df, non_core_df).selectExpr(
        "id AS _id", "if(overall > neighbours, 'border', 'noise') AS _kind"
    )
    joined_df = (
        df.filter(all_finite(features))
        .selectExpr("*", f"{id_expr} AS _id")
        .join(point_kinds_df, "_id", "left")
    )
    return joined_df.selectExpr(
        *map(quote, df.columns), "coalesce(_kind, 'core') AS point_kind"
    )


def dbscan(
    df: DataFrame, key: str, features: Sequence[str], radius: float, min_samples: int
) -> DataFrame:
    """Return the `key` (a unique integer), `point_kind` and `cluster_id` of each row with finite features.

    See `classify_by_density` for the point kinds. A cluster's ID is the smallest key among its core points. Border
    points get the smallest cluster ID among their core neighbours, and noise points get -1.
    """
    require_integer_key(df, key)
    probes_per_cell = max(min_samples, _MIN_PROBES_PER_CELL)
    grid = _Grid(
        df, f"bigint({quote(key)})", features, radius, min_samples, probes_per_cell
    )

    local_labels_df = _cluster_within_tiles(grid)
    # A core point processed by multiple tasks creates edges between their local labels.
    edges_df = local_labels_df.filter("core AND NOT single").select(
        "label", F.min("label").over(Window.partitionBy("id"))
    )
    labelled_df = _relabel(local_labels_df, edges_df)
    # The only edges that probes can miss are those between surplus points of two different cells.
    if grid.load.crowded:
        candidate_pairs_df = _find_candidate_cell_pairs(
            grid, grid.last_probes.join(labelled_df, "id")
        )
        if not candidate_pairs_df.isEmpty():
            labelled_df = _relabel(
                labelled_df, _find_connected_cells(grid, candidate_pairs_df)
            )

    deduplicated_df = (
        labelled_df.filter("NOT single")
        .groupBy("id")
        .agg(F.max("core"), F.min("label"))
    )
    return (
        labelled_df.filter("single")
        .select("id", "core", "label")
        .union(deduplicated_df)
        .selectExpr(
            f"id AS {quote(key)}",
            "CASE WHEN core THEN 'core' WHEN label IS NULL THEN 'noise' ELSE 'border' END AS point_kind",
            f"coalesce(label, {NOISE_LABEL}) AS {CLUSTER}",
        )
    )


class _Grid:
    """Spatial index that assigns the input points (`id`, x0, x1, ...) to cells and tiles."""

    def __init__(
        self,
        df: DataFrame,
        id_expr: str,
        features: Sequence[str],
        radius: float,
        min_samples: int,
        probes_per_cell: int,
    ):
        if not 0 < radius < math.inf:
            raise ValueError(f"the radius must be positive and finite, not {radius}")
        require_numeric(df, features)
        self.names, coordinate_exprs = build_double_projection(features)
        self.work = _TileProcessor(self.names, radius, min_samples)
        self.points = checkpoint(
            df.selectExpr(f"{id_expr} AS id", *coordinate_exprs)
        ).filter(all_finite(self.names))

        cell_width = number(radius * (1 - _MARGIN) / math.sqrt(len(features)))
        self.cells = {
            f"cell_{x}": F.expr(f"floor({x} / {cell_width})") for x in self.names
        }
        self.cell_id = f"xxhash64({', '.join(self.cells)}) AS cell"

        # Spark also applies this rank filter before the shuffle, so a dense cell is never shuffled in full to one task.
        cell_window = Window.partitionBy(*self.cells)
        ranked_df = self.points.withColumns(self.cells).withColumn(
            "place", F.row_number().over(cell_window.orderBy("id"))
        )
        probes_df = ranked_df.filter(F.col("place") <= probes_per_cell)
        self.probes = checkpoint(
            probes_df.withColumn("cell_probes", F.count("*").over(cell_window)).drop(
                *self.cells
            )
        )
        self.last_probes = self.probes.filter(F.col("place") == probes_per_cell)
        self._marked = self.probes.withColumn(
            "crowded", F.col("place") == probes_per_cell
        )
        self.tiles, self.load = TileGrid.fitted(self._marked, self.names, radius)

    def divided_tiles(self) -> LookupTable | None:
        """Return the tiles that must be split into sub-blocks (`whole` is false), or None if there are none."""
        max_block_rows = settings.get_block_rows(self.points.sparkSession)
        if not self.load.crowded and self.load.largest <= max_block_rows:
            return None
        split_tiles_df = self.tiles.loads(self._marked).filter(
            F.col("crowded") | (F.col("size") > max_block_rows)
        )
        return LookupTable(
            checkpoint(split_tiles_df.select(BLOCK, F.lit(False).alias("whole"))),
            [BLOCK],
        )

    def surplus(self) -> DataFrame:
        """Return the non-probe points: those with a higher ID than their cell's last probe."""
        full_cells_df = checkpoint(
            self.last_probes.withColumns(self.cells).selectExpr(
                self.cell_id, "id AS last_id"
            )
        )
        points_df = self.points.withColumns(self.cells).selectExpr(
            "id", *self.names, self.cell_id
        )
        surplus_df = (
            LookupTable(full_cells_df, ["cell"])
            .attach(points_df, "inner")
            .filter("id > last_id")
        )
        return checkpoint(surplus_df.select("id", *self.names))

    def sparse_probes(self) -> DataFrame:
        """Return all points in cells with fewer than `min_samples` points."""
        return self.probes.filter(F.col("cell_probes") < self.work.min_samples).select(
            "id", *self.names
        )

    def count_neighbours(self, probes_df: DataFrame, points_df: DataFrame) -> DataFrame:
        """Count each probe's `neighbours` in `points_df`, dropping probes that have none."""
        join_sides = self.tiles.at_home(points_df), self.tiles.around(
            probes_df, radii=1
        ).select(*probes_df.columns, BLOCK)
        block_sizes_df = checkpoint(
            BlockPartitioner.sizes(*join_sides).filter(F.least("left", "right") > 0)
        )
        matched_blocks = LookupTable(block_sizes_df.select(BLOCK), [BLOCK])
        schema = f"{probes_df.schema.toDDL()}, neighbours bigint"
        counts_df = BlockPartitioner(block_sizes_df).cogroup(
            *(matched_blocks.attach(side, "inner") for side in join_sides),
            self.work.count,
            schema,
        )
        return counts_df.groupBy(probes_df.columns).agg(
            F.sum("neighbours").alias("neighbours")
        )


def _cluster_within_tiles(grid: _Grid) -> DataFrame:
    """Return (`id`, `core`, `label`) for every point, with one row per tile-local cluster it belongs to or borders.

    `single` flags rows that need no deduplication. Given all probes within two radii of a tile, a task can determine
    which probes within one radius are core. For a split tile, each task instead receives precomputed `neighbours`
    counts and a sub-block of the tile's core points.
    """
    tiles = grid.tiles
    point_cols = ["id", *grid.names]
    if split_tiles := grid.divided_tiles():
        sparse_probes_df = (
            split_tiles.attach(tiles.around(grid.sparse_probes(), radii=1), "inner")
            .select(point_cols)
            .distinct()
        )
        counts_df = checkpoint(
            grid.count_neighbours(checkpoint(sparse_probes_df), grid.points).select(
                "id", "neighbours"
            )
        )
        probes_df = LookupTable(counts_df, ["id"]).attach(grid.probes)
        probes_df = checkpoint(
            probes_df.select(
                *point_cols, F.greatest("neighbours", "cell_probes").alias("neighbours")
            )
        )
        replicated_probes_df = (
            split_tiles.attach(tiles.around(probes_df, radii=2))
            .fillna({"whole": True})
            .filter("whole OR near")
        )
        core_probes_df = split_tiles.attach(
            tiles.at_home(
                probes_df.filter(F.col("neighbours") >= grid.work.min_samples)
            ),
            "inner",
        )
        core_df = tiles.at_home(grid.surplus()).unionByName(
            core_probes_df.drop("whole")
        )
    else:
        probes_df = grid.probes.selectExpr(
            *point_cols, "cell_probes AS neighbours", "true AS whole"
        )
        replicated_probes_df = tiles.around(probes_df, radii=2)
        core_df = tiles.at_home(grid.points.filter(F.lit(False)))
    partitioner = BlockPartitioner.measure(
        core_df, replicated_probes_df.filter("NOT whole")
    )
    schema = "id bigint, core boolean, label bigint, single boolean"
    return checkpoint(
        partitioner.cogroup(core_df, replicated_probes_df, grid.work.cluster, schema)
    )


def _relabel(labelled_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Replace each label with the smallest label in its connected component."""
    components = LookupTable(
        connected_components(edges_df).toDF("label", "component"), ["label"]
    )
    return components.attach(labelled_df).selectExpr(
        "id", "core", "coalesce(component, label) AS label", "single"
    )


def _find_candidate_cell_pairs(grid: _Grid, labelled_df: DataFrame) -> DataFrame:
    """Return pairs of the given points' cells that have different labels and may contain neighbouring points."""
    cell_cols = list(grid.cells)
    cells_df = checkpoint(
        labelled_df.withColumns(grid.cells)
        .selectExpr(grid.cell_id, "label", *cell_cols)
        .distinct()
    )
    max_offset = math.isqrt(len(cell_cols)) + 1
    nearby_df = cells_df.withColumnsRenamed({"cell": "other", "label": "other_label"})
    for name in cell_cols[:_JOINED_CELL_FEATURES]:
        nearby_df = nearby_df.withColumn(
            name,
            F.expr(f"explode(sequence({name} - {max_offset}, {name} + {max_offset}))"),
        )
    pairs_df = cells_df.join(nearby_df, cell_cols[:_JOINED_CELL_FEATURES]).filter(
        "label < other_label"
    )
    return checkpoint(pairs_df.select("cell", "label", "other", "other_label"))


def _find_connected_cells(grid: _Grid, pairs_df: DataFrame) -> DataFrame:
    """Return the labels of cell pairs connected by neighbouring points, checking all distinct points in each cell."""
    endpoints_df = pairs_df.selectExpr(
        f"xxhash64(cell, other) AS {BLOCK}",
        "stack(2, cell, label, true, other, other_label, false) AS (cell, label, first)",
    )
    # The size of each collected list is bounded by the number of surrounding cells.
    pairs_by_cell_df = checkpoint(
        endpoints_df.groupBy("cell").agg(
            F.collect_list(F.struct(BLOCK, "label", "first")).alias("roles")
        )
    )
    cell_points_df = (
        grid.points.withColumns(grid.cells)
        .selectExpr(grid.cell_id, *grid.names)
        .distinct()
    )
    pair_points_df = checkpoint(
        LookupTable(pairs_by_cell_df, ["cell"])
        .attach(cell_points_df, "inner")
        .selectExpr(*grid.names, "inline(roles)")
    )
    left_df = pair_points_df.filter("first")
    right_df = pair_points_df.filter("NOT first")
    return BlockPartitioner.measure(left_df, right_df).cogroup(
        left_df, right_df, grid.work.link, "label bigint, other_label bigint"
    )


@dataclass(frozen=True)
class _TileProcessor:
    """Executor-side functions applied to each cogrouped pair of sub-blocks."""

    names: Sequence[str]
    radius: float
    min_samples: int

    def count(self, points: pa.Table, probes: pa.Table) -> pa.Table:
        counts = self._counts(probes, points)
        return (
            probes.drop_columns(BLOCK)
            .append_column("neighbours", pa.array(counts))
            .filter(counts > 0)
        )

    def cluster(self, core_block: pa.Table, probes: pa.Table) -> pa.Table:
        """Label the tile's core points and their neighbouring probes with the smallest locally connected core key."""
        near_probes = probes.filter(probes["near"])
        is_whole_tile = np.asarray(probes["whole"]).all()
        neighbour_counts = np.maximum(
            np.asarray(near_probes["neighbours"]),
            self._counts(near_probes, probes) if is_whole_tile else 0,
        )
        core_probes = near_probes.filter(neighbour_counts >= self.min_samples)
        non_core_probes = near_probes.filter(neighbour_counts < self.min_samples)
        core_points = (
            core_probes.filter(core_probes["home"]) if is_whole_tile else core_block
        )

        ids, nodes = np.unique(
            np.concatenate([core_probes["id"], core_points["id"]]), return_inverse=True
        )
        probe_nodes, core_nodes = np.split(nodes, [len(core_probes)])
        labels = np.arange(len(ids))
        for i, j in self._pairs(core_probes, core_points):
            labels = merge_labels(labels, probe_nodes[i], core_nodes[j])
        is_connected = np.isin(labels, labels[core_nodes])

        encoded_pairs = [
            np.unique(i * len(ids) + labels[core_nodes[j]])
            for i, j in self._pairs(non_core_probes, core_points)
        ]
        border_indices, border_labels = np.divmod(
            np.unique(np.concatenate([labels[:0], *encoded_pairs])), max(len(ids), 1)
        )
        # Emit unlabelled rows so that noise points appear in the output.
        unlabelled_indices = np.setdiff1d(
            np.flatnonzero(non_core_probes["home"]), border_indices
        )
        label_table = pa.concat_tables(
            [
                _build_label_table(ids[is_connected], True, ids[labels[is_connected]]),
                _build_label_table(
                    non_core_probes["id"].take(border_indices),
                    False,
                    ids[border_labels],
                ),
                _build_label_table(
                    non_core_probes["id"].take(unlabelled_indices), False
                ),
            ]
        )
        unique_ids, inverse_indices, row_counts = np.unique(
            label_table["id"], return_inverse=True, return_counts=True
        )
        is_single = (
            is_whole_tile
            & (row_counts == 1)
            & np.isin(unique_ids, near_probes["id"].filter(near_probes["inside"]))
        )
        return label_table.append_column(
            "single", pa.array(is_single[inverse_indices])
        ).combine_chunks()

    def link(self, left: pa.Table, right: pa.Table) -> pa.Table:
        """Return one row with both labels if any left and right points are neighbours, otherwise an empty table."""
        is_connected = any_within_radius(
            self._block(left), self._block(right), self.radius
        )
        return pa.table(
            {
                "label": left["label"][: int(is_connected)],
                "other_label": right["label"][: int(is_connected)],
            }
        )

    def _counts(self, probes: pa.Table, points: pa.Table) -> np.ndarray:
        counts = np.zeros(len(probes), dtype=np.int64)
        for i, _ in self._pairs(probes, points):
            counts += np.bincount(i, minlength=len(probes))
        return counts

    def _pairs(
        self, probes: pa.Table, points: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return pairs_within(self._block(probes), self._block(points), self.radius)

    def _block(self, table: pa.Table) -> np.ndarray:
        return blocks.from_columns(table, self.names)


def _build_label_table(
    ids: Sequence[int], is_core: bool, labels: np.ndarray | None = None
) -> pa.Table:
    label_array = pa.nulls(len(ids), pa.int64()) if labels is None else labels
    return pa.table(
        {"id": ids, "core": np.full(len(ids), is_core), "label": label_array}
    )
