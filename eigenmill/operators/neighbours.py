"""Exact or approximate nearest-neighbour search and regression between two large tables.

Both tables are spatially partitioned into `regions`. An initial search in a query's home region gives an upper bound
on its neighbour distances, so the query is replicated only to the few regions within that bound. Remote matches are
shuffled back and merged with a final local search. Most neighbours are local, and searching twice avoids shuffling them.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eigenmill import settings
from eigenmill.functions.columns import (
    all_finite,
    build_double_projection,
    select_columns,
    quote,
    require_integer_key,
    require_numeric,
)
from eigenmill.functions.kdtree import KdTree
from eigenmill.operators.joins import BLOCK, BlockPartitioner, LookupTable
from eigenmill.operators.linear import PREDICTED
from eigenmill.operators.moments import rough_centre, compute_moments
from eigenmill.operators.regions import RegionPartitioning, FeatureSpace
from eigenmill.sources.storage import (
    cached,
    checkpoint,
    checkpoint_with_shuffle_cleanup,
)

_NEIGHBOURS_TYPE = "array<struct<distance: double, id: bigint, value: double>>"
_RESULT_SCHEMA = f"id bigint, home bigint, neighbours {_NEIGHBOURS_TYPE}"
_LEAF_SIZE = 192
_QUERY_BATCH_SIZE = 30_000
# Any k candidates give an upper bound on the k-th neighbour distance, so the initial search can be approximate.
_BOUNDING_REACH = 0.5


def nearest_neighbours(
    train: DataFrame,
    queries: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    k: int = 5,
    reach: float = 1.0,
    keep: Sequence[str] = (),
    standardize: bool = True,
) -> DataFrame:
    """Return the `key` and `keep` columns of each complete query row, with its `k` nearest training rows.

    The `neighbours` array is sorted nearest first; each entry has a `distance`, key (`id`) and target (`value`).
    Distance is Euclidean; `standardize` divides each feature by its standard deviation in the training data.
    Ties are broken by the smaller `key`, which must be a unique integer. With `reach` 1 the search is exact;
    a lower value searches only that fraction of the distance to the k-th neighbour, which in high dimensions
    saves most of the work with little loss of recall.
    The queries are scanned twice. The training rows are cached, unless they already are.
    """
    if k < 1 or not 0 < reach <= 1:
        raise ValueError(f"k must be positive and reach in (0, 1], not {k} and {reach}")
    require_numeric(train, [*features, target])
    require_numeric(queries, features)
    require_integer_key(train, key)
    require_integer_key(queries, key)

    coord_cols, coord_exprs = build_double_projection(features)
    id_expr = f"bigint({quote(key)}) AS id"
    valid_queries = queries.filter(all_finite(features))
    valid_train = train.filter(all_finite([*features, target]))
    passthrough_df = select_columns(valid_queries, [key, *keep])
    aliases = {f"kept{i}": name for i, name in enumerate(passthrough_df.columns)}
    query_df = valid_queries.selectExpr(
        id_expr,
        *coord_exprs,
        *(f"{quote(name)} AS {alias}" for alias, name in aliases.items()),
    )
    candidate_df = valid_train.selectExpr(
        id_expr, *coord_exprs, f"double({quote(target)}) AS value"
    )
    with nullcontext() if train.is_cached else cached(candidate_df):
        moments = compute_moments(
            candidate_df, coord_cols, rough_centre(candidate_df, coord_cols)
        )
        if not moments.count:
            return passthrough_df.withColumn(
                "neighbours", F.array().cast(_NEIGHBOURS_TYPE)
            )
        space = FeatureSpace.from_moments(moments, standardize)
        regions = RegionPartitioning(candidate_df, space, k, reach)

    search = _RegionSearch(space, k, reach)
    local_queries = regions.at_home(query_df)
    region_join = _HomeRegionJoin(local_queries, regions.candidates)
    bounded_df = region_join.search(
        local_queries,
        search.bound,
        f"{local_queries.schema.toDDL()}, bound double",
        F.min("bound"),
    )
    local_queries = checkpoint_with_shuffle_cleanup(bounded_df)

    remote_matches = region_join.receive(
        regions.abroad(local_queries.drop(*aliases)), search.visit, _RESULT_SCHEMA
    )
    # Spark converts consecutive null lists to Arrow many times slower than consecutive empty lists.
    padded_queries = local_queries.withColumn(
        "neighbours", F.array().cast(_NEIGHBOURS_TYPE)
    )
    combined_df = padded_queries.unionByName(
        remote_matches.withColumnRenamed("home", BLOCK), allowMissingColumns=True
    )

    schema = f"{query_df.select('id', *aliases).schema.toDDL()}, neighbours {_NEIGHBOURS_TYPE}"
    top_k_expr = F.slice(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("neighbours")))), 1, k
    )
    return (
        region_join.search(combined_df, search.complete, schema, top_k_expr)
        .drop("id")
        .toDF(*aliases.values(), "neighbours")
    )


def knn_regression(
    train: DataFrame,
    queries: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    k: int = 5,
    reach: float = 1.0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Run `nearest_neighbours` and add the neighbours' mean target as `predicted` (null without training rows)."""
    mean = F.expr(
        "try_divide(aggregate(neighbours.value, 0D, (total, value) -> total + value), size(neighbours))"
    )
    return nearest_neighbours(
        train, queries, key, features, target, k, reach, keep
    ).withColumn(PREDICTED, mean)


class _HomeRegionJoin:
    """Cogroups queries with the candidates in their region, splitting both sides into chunks of bounded size."""

    def __init__(self, queries: DataFrame, candidates: DataFrame):
        sizes = checkpoint(BlockPartitioner.sizes(queries, candidates))
        self._candidates = candidates
        self._pieces = BlockPartitioner(sizes, together=["id"])
        split_blocks = sizes.filter(
            F.col("right") > settings.get_block_rows(sizes.sparkSession)
        ).select(BLOCK)
        self._divided = (
            LookupTable(split_blocks, [BLOCK])
            if self._pieces.any_split and not split_blocks.isEmpty()
            else None
        )

    def receive(
        self,
        remote_queries: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply the kernel to remote queries. The next `search` reuses this partitioning and the candidate shuffle."""
        self._pieces = BlockPartitioner.measure(
            remote_queries, self._candidates, earlier=self._pieces
        )
        return self._pieces.cogroup(remote_queries, self._candidates, kernel, schema)

    def search(
        self,
        df: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        merge_expr: Column,
    ) -> DataFrame:
        """Return one kernel row per query. Where candidates are split, `merge_expr` aggregates the last column."""
        sides = df, self._candidates
        if not self._divided:
            return self._pieces.cogroup(*sides, kernel, schema)
        unsplit_df, split_df = (
            self._pieces.cogroup(
                *(self._divided.attach(side, how) for side in sides), kernel, schema
            )
            for how in ("anti", "inner")
        )
        return unsplit_df.union(
            split_df.groupBy("id").agg(
                *map(F.first, split_df.columns[1:-1]), merge_expr
            )
        )


@dataclass(frozen=True, eq=False)
class _RegionSearch:
    """Cogroup kernels that search one chunk of a region's candidates for one chunk of its queries."""

    space: FeatureSpace
    k: int
    reach: float

    def bound(self, queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Add a `bound` such that `k` candidates lie within `reach * bound`; infinite if there are fewer than `k`."""
        matches = self._nearest(
            queries,
            candidates,
            np.full(len(queries), np.inf),
            min(self.reach, _BOUNDING_REACH),
        )
        has_k_matches = np.asarray(matches.value_lengths()) == self.k
        distance = np.full(len(queries), np.inf)
        distance[has_k_matches] = np.asarray(matches.values.field("distance"))[
            np.asarray(matches.offsets)[1:][has_k_matches] - 1
        ]
        return queries.append_column("bound", pa.array(distance / self.reach))

    def visit(self, remote_queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return the `neighbours` of each remote query that has a match within its bound."""
        matches = self._nearest(
            remote_queries, candidates, np.asarray(remote_queries["bound"]), self.reach
        )
        has_match = np.asarray(matches.value_lengths()) > 0
        return (
            remote_queries.select(["id", "home"])
            .append_column("neighbours", matches)
            .filter(has_match)
        )

    def complete(self, rows: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return each query's merged `neighbours`. Rows with a null point hold the remote matches for their `id`."""
        id_codes = np.asarray(
            rows["id"].combine_chunks().dictionary_encode("encode").indices
        )
        is_query = np.asarray(rows["point"].is_valid(), dtype=bool)
        queries = rows.drop_columns("neighbours").filter(is_query)
        local_matches = self._nearest(
            queries, candidates, np.asarray(queries["bound"]), self.reach
        )
        matches = pa.concat_arrays(
            [
                local_matches,
                *rows["neighbours"].filter(~is_query).cast(local_matches.type).chunks,
            ]
        )
        query_idx = np.concatenate([id_codes[is_query], id_codes[~is_query]])[
            np.asarray(matches.value_parent_indices())
        ]
        result = queries.drop_columns([BLOCK, "point", "bound"]).take(
            np.unique(id_codes[is_query], return_index=True)[1]
        )
        return result.append_column(
            "neighbours", self._best(query_idx, matches.flatten(), len(result))
        )

    def _nearest(
        self, queries: pa.Table, candidates: pa.Table, bound: np.ndarray, reach: float
    ) -> pa.ListArray:
        """Return each query's nearest candidates within its bound. Duplicate query points are searched only once."""
        point_codes = queries["point"].combine_chunks().dictionary_encode().indices
        unique_idx = np.unique(point_codes, return_index=True)[1]
        query_points = self.space.raw(queries)
        candidate_points = self.space.raw(candidates)
        tree = KdTree(
            self.space.placed(candidate_points), max(_LEAF_SIZE, 4 * self.k), self.k
        )
        labels = candidates.select(["id", "value"]).combine_chunks()
        batch_results = []
        for batch_idx in np.array_split(
            unique_idx, len(unique_idx) // _QUERY_BATCH_SIZE + 1
        ):
            i, j = tree.shortlist(
                self.space.placed(query_points[batch_idx]),
                self.k,
                bound[batch_idx],
                reach,
            )
            # Scale after subtracting so that rows with equal absolute differences tie exactly.
            distance = np.sqrt(
                np.square(
                    (query_points[batch_idx[i]] - candidate_points[j])
                    / self.space.scaler.scale
                ).sum(axis=1)
            )
            fields = pa.array(distance), *(
                column.combine_chunks() for column in labels.take(j).columns
            )
            batch_results.append(
                self._best(
                    i,
                    pa.StructArray.from_arrays(fields, ["distance", "id", "value"]),
                    len(batch_idx),
                )
            )
        return pa.concat_arrays(batch_results).take(point_codes)

    def _best(
        self, query_idx: np.ndarray, matches: pa.StructArray, n_queries: int
    ) -> pa.ListArray:
        """Group the matches by `query_idx` and return the top `k` per query, ordered by distance and id."""
        sort_keys = pa.record_batch(
            {
                "finder": query_idx,
                "distance": matches.field("distance"),
                "id": matches.field("id"),
            }
        )
        order = np.asarray(
            pc.sort_indices(
                sort_keys, [(name, "ascending") for name in sort_keys.column_names]
            )
        )
        counts = np.bincount(query_idx, minlength=n_queries)
        rank = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
        offsets = np.append(0, np.cumsum(np.minimum(counts, self.k))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, matches.take(order[rank < self.k]))
