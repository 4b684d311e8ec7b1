"""Fixed-radius neighbor search between two bounded-size blocks of points."""

from collections.abc import Iterator
from itertools import product

import numpy as np

_STRIP_AXES = 2
_MARGIN = 1e-6
_PROBE_BATCH_SIZE = 2**13
_CANDIDATE_BATCH_SIZE = 2**16


def pairs_within(
    probes: np.ndarray, points: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all (probe index, point index) pairs within the radius (inclusive), in bounded-size batches.

    Points are bucketed into strips one radius wide and sorted along the first axis, so a probe's candidates form
    one short contiguous range in each adjacent strip.
    """
    if not len(probes) or not len(points):
        return
    sort_keys, offsets, strides = _project_onto_strips(probes, points, radius)
    probe_keys, point_keys = np.split(sort_keys, [len(probes)])
    point_order = np.argsort(point_keys)
    point_keys = point_keys[point_order]
    point_coords = [axis[point_order] for axis in points.T]

    for probe_idx in np.array_split(
        np.argsort(probe_keys), len(probes) // _PROBE_BATCH_SIZE + 1
    ):
        starts, counts = _find_candidate_ranges(
            probe_keys[probe_idx], offsets[probe_idx].T, strides, point_keys
        )
        probe_coords, ends = probes[probe_idx].T.copy(), np.cumsum(counts)
        for range_idx in np.split(
            np.arange(len(counts)),
            np.flatnonzero(np.diff(ends // _CANDIDATE_BATCH_SIZE)) + 1,
        ):
            lengths = counts[range_idx]
            i = np.repeat(range_idx % len(probe_idx), lengths)
            j = np.arange(len(i)) + np.repeat(
                starts[range_idx] + lengths - np.cumsum(lengths), lengths
            )
            sq_dists = sum(
                np.square(a[i] - b[j]) for a, b in zip(probe_coords, point_coords)
            )
            match_idx = np.flatnonzero(np.sqrt(sq_dists) <= radius)
            yield probe_idx[i[match_idx]], point_order[j[match_idx]]


def _project_onto_strips(
    probes: np.ndarray, points: np.ndarray, radius: float
) -> tuple[np.ndarray, ...]:
    """Return each row's sort key along the concatenated strips, each probe's offsets in its strip, and the strides."""
    scaled = np.concatenate(
        [probes[:, : 1 + _STRIP_AXES], points[:, : 1 + _STRIP_AXES]], dtype=float
    )
    scaled -= scaled.min(axis=0)
    scaled /= radius * (1 + _MARGIN)
    scaled += 1
    strides = (scaled.max() + 2) ** np.arange(1, scaled.shape[1])
    return (
        scaled[:, 0] + np.floor(scaled[:, 1:]) @ strides,
        scaled[: len(probes), 1:] % 1,
        strides,
    )


def _find_candidate_ranges(
    probe_keys: np.ndarray,
    offsets: np.ndarray,
    strides: np.ndarray,
    point_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each probe's candidate range in the sorted points, ordered by adjacent strip."""
    shifts = np.array(list(product((-1, 0, 1), repeat=len(strides))))
    sq_dists = np.square(
        np.where(shifts[..., None] < 0, offsets, shifts[..., None] * (1 - offsets))
    ).sum(axis=1)
    half_widths = np.sqrt(np.maximum(1 - sq_dists, 0))
    centers = probe_keys + (shifts @ strides)[:, None]
    starts = np.searchsorted(point_keys, centers - half_widths)
    return (
        starts.ravel(),
        (np.searchsorted(point_keys, centers + half_widths) - starts).ravel(),
    )


def any_within_radius(a: np.ndarray, b: np.ndarray, radius: float) -> bool:
    """Return whether any point in `a` is within the radius of any point in `b`, using bounding-box pruning."""
    for _ in range(2):
        if not len(a) or not len(b):
            return False
        box_deltas = a - np.clip(a, b.min(axis=0), b.max(axis=0))
        a, b = b, a[np.sqrt(np.square(box_deltas).sum(axis=1)) <= radius]
    if len(a) * len(b) <= _CANDIDATE_BATCH_SIZE:
        return bool((np.sqrt(np.square(a[:, None] - b).sum(axis=2)) <= radius).any())
    larger, smaller = (a, b) if len(a) >= len(b) else (b, a)
    sorted_points = larger[np.argsort(larger[:, np.ptp(larger, axis=0).argmax()])]
    return any(
        any_within_radius(half, smaller, radius)
        for half in np.array_split(sorted_points, 2)
    )
