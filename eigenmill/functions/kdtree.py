"""A k-d tree (Bentley 1975) over a bounded-size block of points, with vectorized batch queries."""

from collections.abc import Iterator

import numpy as np

from eigenmill.functions.blocks import squared_distances

# Distances computed by matrix product have rounding error, so every radius is padded by this relative margin.
_MARGIN = 1e-11
_MAX_MATRIX_ENTRIES = 2**17
_QUERY_BATCH_SIZE = 2**15


class KdTree:
    """Partitions space into leaves of at most `leaf_size` points (ties permitting) and at least `min_size`."""

    def __init__(self, points: np.ndarray, leaf_size: int, min_size: int = 1):
        root_box = np.tile([-np.inf, np.inf], (points.shape[1], 1))
        queue = [(np.arange(len(points)), root_box)]
        splits = []
        self.points, self._members = points, {}
        for node, (point_idx, box) in enumerate(queue):
            split = (
                _find_median_split(points[point_idx], min_size)
                if len(point_idx) > leaf_size
                else None
            )
            if split is None:
                self._members[node] = point_idx
                splits.append((0, 0, 0, 0, 0))
                continue
            axis, threshold = split
            splits.append((len(queue), axis, threshold, *box[axis]))
            is_above = points[point_idx, axis] > threshold
            lower_box = box.copy()
            upper_box = box.copy()
            lower_box[axis, 1] = upper_box[axis, 0] = threshold
            queue += [
                (point_idx[~is_above], lower_box),
                (point_idx[is_above], upper_box),
            ]
        first_child, axis, self._cut, self._low, self._high = np.array(
            splits, dtype=float
        ).T
        self._first_child = first_child.astype(np.int64)
        self._axis = axis.astype(np.int64)

    def locate(self, queries: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each query point."""
        nodes = np.zeros(len(queries), dtype=np.int64)
        query_idx = np.arange(len(queries))
        while len(query_idx := query_idx[self._first_child[nodes[query_idx]] > 0]):
            parents = nodes[query_idx]
            nodes[query_idx] = self._first_child[parents] + (
                queries[query_idx, self._axis[parents]] > self._cut[parents]
            )
        return nodes

    def leaves_within(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query index, leaf) pairs where the leaf's bounding box is within the query's radius."""
        sq_radius = _padded_squared_radius(queries, radius)
        query_idx = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        sq_dists = np.zeros(len(queries))
        matches = [(query_idx[:0], nodes[:0])]
        while len(query_idx):
            is_internal = self._first_child[nodes] > 0
            matches.append((query_idx[~is_internal], nodes[~is_internal]))
            query_idx = query_idx[is_internal]
            nodes = nodes[is_internal]
            sq_dists = sq_dists[is_internal]
            x = queries[query_idx, self._axis[nodes]]
            split = self._cut[nodes]
            child = self._first_child[nodes]
            far_sq_dists = (
                sq_dists
                - np.square(x - np.clip(x, self._low[nodes], self._high[nodes]))
                + np.square(x - split)
            )
            visit_far = far_sq_dists <= sq_radius[query_idx]
            nodes = np.concatenate(
                [child + (x > split), (child + (x <= split))[visit_far]]
            )
            query_idx = np.concatenate([query_idx, query_idx[visit_far]])
            sq_dists = np.concatenate([sq_dists, far_sq_dists[visit_far]])
        return tuple(map(np.concatenate, zip(*matches)))

    def enclosing_radius(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's distance to the k-th nearest point in its leaf, or infinity if the leaf has too few."""
        radius = np.full(len(queries), np.inf)
        for query_idx, point_idx in self._visits(
            np.arange(len(queries)), self.locate(queries)
        ):
            if len(point_idx) >= k:
                sq_dists = squared_distances(queries[query_idx], self.points[point_idx])
                radius[query_idx] = np.sqrt(
                    np.partition(sq_dists, k - 1, axis=1)[:, k - 1]
                )
        return radius

    def shortlist(
        self,
        queries: np.ndarray,
        k: int,
        max_distance: np.ndarray,
        radius_scale: float = 1.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query indices, point indices) for each query's `k` nearest neighbors within `max_distance`.

        Near ties are included. Only leaves within `radius_scale` times the `enclosing_radius` are searched.
        """
        radius = np.minimum(max_distance, self.enclosing_radius(queries, k))
        leaf_order = np.argsort(self.locate(queries))
        candidates = []
        for batch in np.array_split(leaf_order, len(queries) // _QUERY_BATCH_SIZE + 1):
            query_idx, point_idx = self._search(
                queries[batch], k, radius[batch], radius_scale
            )
            candidates.append((batch[query_idx], point_idx))
        return tuple(map(np.concatenate, zip(*candidates)))

    def _search(
        self, queries: np.ndarray, k: int, radius: np.ndarray, radius_scale: float
    ) -> tuple[np.ndarray, ...]:
        # Augment points and queries with two extra coordinates so their dot product is the squared distance.
        aug_points = np.column_stack(
            [
                -2 * self.points,
                np.square(self.points).sum(axis=1),
                np.ones(len(self.points)),
            ]
        )
        aug_queries = np.column_stack(
            [queries, np.ones(len(queries)), np.square(queries).sum(axis=1)]
        )
        sq_radius = _padded_squared_radius(queries, radius)
        candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        num_pending = 0
        for query_idx, point_idx in self._visits(
            *self.leaves_within(queries, radius * radius_scale)
        ):
            sq_dists = aug_points[point_idx] @ aug_queries[query_idx].T
            match_idx = np.flatnonzero(sq_dists <= sq_radius[query_idx])
            j, i = np.divmod(match_idx, len(query_idx))
            candidates.append((query_idx[i], point_idx[j], sq_dists.ravel()[match_idx]))
            if (num_pending := num_pending + len(match_idx)) > 4 * k * len(queries):
                candidates = [_prune_to_k_nearest(queries, candidates, k, sq_radius)]
                num_pending = 0
        return _prune_to_k_nearest(queries, candidates, k, sq_radius)[:2]

    def _visits(
        self, query_idx: np.ndarray, leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Group (query, leaf) pairs by leaf into (query indices, point indices) batches with small distance matrices."""
        order = np.argsort(leaves)
        unique_leaves, starts = np.unique(leaves[order], return_index=True)
        for leaf, leaf_queries in zip(
            unique_leaves, np.split(query_idx[order], starts[1:])
        ):
            if len(point_idx := self._members[leaf]):
                batch_size = max(_MAX_MATRIX_ENTRIES // len(point_idx), 1)
                yield from (
                    (leaf_queries[i : i + batch_size], point_idx)
                    for i in range(0, len(leaf_queries), batch_size)
                )


def _padded_squared_radius(queries: np.ndarray, radius: np.ndarray) -> np.ndarray:
    return np.square(radius) * (1 + _MARGIN) + _MARGIN * np.square(queries).sum(axis=1)


def _prune_to_k_nearest(
    queries: np.ndarray, candidates: list[tuple], k: int, sq_radius: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Shrink `sq_radius` in place to each query's k-th smallest squared distance and drop candidates beyond it."""
    query_idx, point_idx, sq_dists = map(np.concatenate, zip(*candidates))
    # A single integer sort orders by query and then distance, because positive floats sort like their bit patterns.
    dist_bits = np.maximum(sq_dists, 0).astype(np.float32).view(np.int32)
    sorted_keys = np.sort(query_idx << 32 | dist_bits)
    counts = np.bincount(query_idx, minlength=len(queries))
    full_idx = np.flatnonzero(counts >= k)
    kth_sq_dist = (
        (sorted_keys[(np.cumsum(counts) - counts)[full_idx] + k - 1] + 1)
        .astype(np.int32)
        .view(np.float32)
    )
    sq_radius[full_idx] = np.minimum(
        sq_radius[full_idx],
        _padded_squared_radius(queries[full_idx], np.sqrt(kth_sq_dist, dtype=float)),
    )
    keep_idx = np.flatnonzero(sq_dists <= sq_radius[query_idx])
    return query_idx[keep_idx], point_idx[keep_idx], sq_dists[keep_idx]


def _find_median_split(points: np.ndarray, min_size: int) -> tuple[int, float] | None:
    """Return (axis, threshold) for the highest-variance axis whose median split leaves `min_size` points per side."""
    middle = len(points) // 2
    for axis in np.argsort(-points[:: len(points) // 256 + 1].var(axis=0)):
        values = points[:, axis]
        median = np.partition(values, middle)[middle]
        lower_sizes = {
            median: (values <= median).sum(),
            np.nextafter(median, -np.inf): (values < median).sum(),
        }
        threshold = min(
            lower_sizes, key=lambda candidate: abs(lower_sizes[candidate] - middle)
        )
        if min_size <= lower_sizes[threshold] <= len(points) - min_size:
            return axis, threshold
    return None
