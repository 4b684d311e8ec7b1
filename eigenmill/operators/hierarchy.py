"""Divisive (top-down) and agglomerative (bottom-up) hierarchical clustering."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill.functions.columns import (
    column,
    number,
    select_columns,
    quote,
    require_columns,
    require_numeric,
)
from eigenmill.operators.kmeans import CLUSTER
from eigenmill.operators.moments import Moments, block_product_sums
from eigenmill.operators.pca import normalize_axis_signs
from eigenmill.operators.point_cloud import PointCloud
from eigenmill.sources.tables import collect_bounded, create_local_df

# Merging is quadratic in the number of leaves, and cutting the tree broadcasts the leaf table.
MAX_WARD_LEAVES = 50_000


class Hyperplane(NamedTuple):
    """Assigns a point to branch '1' if its dot product with `normal` exceeds `offset`, otherwise to '0'."""

    normal: np.ndarray
    offset: float


@dataclass(frozen=True, eq=False)
class DivisiveTree:
    """Cluster tree with nodes keyed by path from the root ('') and a splitting hyperplane per internal node."""

    features: tuple[str, ...]
    nodes: dict[str, Moments]
    planes: dict[str, Hyperplane]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a `leaf_path` column identifying each row's leaf."""
        require_numeric(df, self.features)

        def build_subtree_sql(path: str) -> str:
            if path not in self.planes:
                return f"'{path}'"
            normal, offset = self.planes[path]
            dot_sql = " + ".join(
                f"{quote(name)} * {number(weight)}"
                for name, weight in zip(self.features, normal)
            )
            return f"if({dot_sql} > {number(offset)}, {build_subtree_sql(path + '1')}, {build_subtree_sql(path + '0')})"

        return df.withColumn("leaf_path", F.expr(build_subtree_sql("")))

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return each node's row count, centroid and sum of squared distances to the centroid."""
        rows = (
            (
                path,
                path not in self.planes,
                node.count,
                node.mean.tolist(),
                np.trace(node.scatter),
            )
            for path, node in sorted(self.nodes.items())
        )
        schema = "path string, leaf boolean, n_rows bigint, centre array<double>, squared_error double"
        return create_local_df(spark, rows, schema)


class Merge(NamedTuple):
    """A merge of two clusters. `merge_step` is 1-based, and the new cluster's ID is n_leaves + merge_step - 1."""

    merge_step: int
    left_id: int
    right_id: int
    height: float
    n_rows: int


@dataclass(frozen=True)
class AgglomerativeTree:
    """Dendrogram stored as its leaves (`leaf_by` column values in ascending order) and a sequence of merges."""

    leaf_by: tuple[str, ...]
    leaves: list[tuple]
    merges: list[Merge]

    def merge_table(self, spark: SparkSession) -> DataFrame:
        schema = (
            "merge_step int, left_id int, right_id int, height double, n_rows bigint"
        )
        return create_local_df(spark, self.merges, schema)

    def cut(self, df: DataFrame, k: int) -> DataFrame:
        """Add `cluster_id` by cutting the tree before the last k - 1 merges. Clusters are ordered by first leaf."""
        require_columns(df, self.leaf_by)
        members = {leaf: [leaf] for leaf in range(len(self.leaves))}
        for step, left, right, _, _ in self.merges[: max(len(self.leaves) - k, 0)]:
            members[len(self.leaves) + step - 1] = members.pop(left) + members.pop(
                right
            )
        clusters = enumerate(sorted(members.values(), key=min))
        rows = (
            (*self.leaves[leaf], cluster)
            for cluster, leaves in clusters
            for leaf in leaves
        )
        labels_df = create_local_df(
            df.sparkSession,
            rows,
            f"{select_columns(df, self.leaf_by).schema.toDDL()}, {CLUSTER} int",
        )
        return select_columns(
            df.join(F.broadcast(labels_df), list(self.leaf_by), "left"),
            [*df.columns, CLUSTER],
        )


def fit_divisive_tree(
    df: DataFrame, features: Sequence[str], leaves: int = 8, refinements: int = 2
) -> DivisiveTree:
    """Bisect clusters until there are `leaves` of them or every leaf contains only identical points.

    Each leaf is first split at its mean, perpendicular to its principal direction (Boley 1998), so neither child
    is empty. The split is then refined with `refinements` iterations of 2-means. All leaves at a level are
    processed in the same passes over the data, and those with the largest squared error take priority.
    """
    with PointCloud.from_columns(df, features) as cloud:
        origin = cloud.mean_and_std()[0]
        root = Moments.from_sums(
            features,
            cloud.total(lambda block: block_product_sums(block - origin)),
            origin,
        )
        nodes, planes, candidates = {"": root}, {}, [""]
        while selected := _select_leaves_to_split(
            candidates, nodes, leaves - len(planes) - 1
        ):
            trial_planes = {path: _principal_plane(nodes[path]) for path in selected}
            for _ in range(refinements + 1):
                children = _compute_child_moments(
                    cloud,
                    planes | trial_planes,
                    {path: nodes[path] for path in trial_planes},
                )
                for path, (left, right) in children.items():
                    planes[path], nodes[path + "0"], nodes[path + "1"] = (
                        trial_planes[path],
                        left,
                        right,
                    )
                trial_planes = {
                    path: _bisecting_plane(left.mean, right.mean)
                    for path, (left, right) in children.items()
                }
            pending = [path for path in candidates if path not in selected]
            candidates = pending + [
                path + branch for path in selected if path in planes for branch in "01"
            ]
    return DivisiveTree(tuple(features), nodes, planes)


def fit_agglomerative_tree(
    df: DataFrame,
    features: Sequence[str],
    leaf_by: Sequence[str],
    max_leaves: int = MAX_WARD_LEAVES,
) -> AgglomerativeTree:
    """Apply Ward's method (1963) to leaves formed by grouping on `leaf_by`, such as grid cells or k-means labels.

    Spark aggregates each leaf to its size and mean, which are sufficient to compute Ward distances. The closest
    pair merges first, with ties broken by the smaller left ID, then the smaller right ID. Raises `TooLargeError`
    if there are more than `max_leaves` leaves.
    """
    require_numeric(df, features)
    require_columns(df, leaf_by)
    mean = F.expr(
        f"array({', '.join(f'avg(double({quote(name)}))' for name in features)})"
    )
    leaf_stats_df = df.groupBy(*map(column, leaf_by)).agg(F.count("*"), mean)
    leaves = sorted(
        collect_bounded(
            leaf_stats_df, max_leaves, "leaves to merge; group the rows more coarsely"
        )
    )
    sizes = np.array([leaf[-2] for leaf in leaves], dtype=float)
    means = np.array([leaf[-1] for leaf in leaves])
    return AgglomerativeTree(
        tuple(leaf_by),
        [leaf[:-2] for leaf in leaves],
        _ward_linkage(sizes, means) if leaves else [],
    )


def _select_leaves_to_split(
    candidates: Sequence[str], nodes: Mapping[str, Moments], n: int
) -> list[str]:
    sse = {path: np.trace(nodes[path].scatter) for path in candidates}
    return sorted(
        (path for path in candidates if sse[path] > 0), key=lambda path: -sse[path]
    )[:n]


def _principal_plane(node: Moments) -> Hyperplane:
    normal = normalize_axis_signs(np.linalg.eigh(node.scatter).eigenvectors.T[-1:])[0]
    return Hyperplane(normal, float(normal @ node.mean))


def _bisecting_plane(left_mean: np.ndarray, right_mean: np.ndarray) -> Hyperplane:
    return Hyperplane(
        right_mean - left_mean,
        float((right_mean - left_mean) @ (right_mean + left_mean) / 2),
    )


def _compute_child_moments(
    cloud: PointCloud, planes: Mapping[str, Hyperplane], parents: Mapping[str, Moments]
) -> dict[str, tuple[Moments, Moments]]:
    """Compute the moments of each parent's two children in one pass, omitting parents with an empty child."""
    if not parents:
        return {}
    origins = {path: parent.mean for path, parent in parents.items()}

    def compute_child_sums(block: np.ndarray) -> np.ndarray:
        rows = {"": block}
        for path, (normal, offset) in sorted(planes.items()):
            # Sum term by term so the result is bit-identical to the SQL in `DivisiveTree.transform`.
            is_above = (
                sum(values * weight for values, weight in zip(rows[path].T, normal))
                > offset
            )
            rows[path + "0"], rows[path + "1"] = (
                rows[path][~is_above],
                rows[path][is_above],
            )
        return np.array(
            [
                [block_product_sums(rows[path + branch] - origin) for branch in "01"]
                for path, origin in origins.items()
            ]
        )

    return {
        path: tuple(
            Moments.from_sums(parent.columns, sums, parent.mean) for sums in child_sums
        )
        for (path, parent), child_sums in zip(
            parents.items(), cloud.total(compute_child_sums)
        )
        if child_sums[:, 0].all()
    }


def _ward_linkage(sizes: np.ndarray, means: np.ndarray) -> list[Merge]:
    """Compute the Ward merge sequence, caching each active cluster's nearest neighbour among higher IDs."""
    n_leaves = len(sizes)
    sizes, means = np.pad(sizes, (0, n_leaves - 1)), np.pad(
        means, ((0, n_leaves - 1), (0, 0))
    )
    min_distance = np.full(len(sizes), np.inf)
    nearest = np.full(len(sizes), -1)

    def compute_distances(cluster: int, others: np.ndarray) -> np.ndarray:
        a, b = sizes[cluster], sizes[others]
        return np.sqrt(
            2 * a * b / (a + b) * np.square(means[others] - means[cluster]).sum(axis=1)
        )

    def update_nearest(cluster: int) -> None:
        candidates = cluster + 1 + np.flatnonzero(sizes[cluster + 1 :])
        distances = np.round(compute_distances(cluster, candidates), 10)
        min_distance[cluster], nearest[cluster] = (
            distances.min(),
            candidates[distances.argmin()],
        )

    for leaf in range(n_leaves - 1):
        update_nearest(leaf)
    merges = []
    for new_id in range(n_leaves, len(sizes)):
        left = int(min_distance.argmin())
        pair = np.array([left, nearest[left]])
        height = float(compute_distances(left, pair[1:])[0])
        sizes[new_id], means[new_id] = sizes[pair].sum(), np.average(
            means[pair], axis=0, weights=sizes[pair]
        )
        merges.append(
            Merge(len(merges) + 1, left, int(pair[1]), height, int(sizes[new_id]))
        )
        sizes[pair], min_distance[pair], nearest[pair] = 0, np.inf, -1
        active_ids = np.flatnonzero(sizes[:new_id])
        new_distances = np.round(compute_distances(new_id, active_ids), 10)
        is_closer = new_distances < min_distance[active_ids]
        min_distance[active_ids[is_closer]], nearest[active_ids[is_closer]] = (
            new_distances[is_closer],
            new_id,
        )
        for stale_id in np.flatnonzero((nearest == pair[0]) | (nearest == pair[1])):
            update_nearest(stale_id)
    return merges
