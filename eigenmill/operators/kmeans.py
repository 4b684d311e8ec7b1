"""k-means clustering (Lloyd 1982), with user-supplied or automatically initialized centres.

Initialization follows k-means|| (Bahmani et al. 2012): the data is summarized by a few hundred weighted
points, and the best of many cheap fits to that summary is refined on the full dataset. Multiple values of k
share the summary and every pass over the data.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill.functions.blocks import squared_distances
from eigenmill.functions.columns import null_to_nan_sql, number, require_numeric
from eigenmill.functions.numeric import TIE_TOLERANCE
from eigenmill.operators.point_cloud import PointCloud
from eigenmill.settings import SEED

log = logging.getLogger(__name__)

CLUSTER = "cluster_id"

_SUMMARY_POINTS_PER_CLUSTER = 32
_MIN_SUMMARY_POINTS = 256
_RESTARTS = 20


@dataclass(frozen=True, eq=False)
class KMeansModel:
    """Fitted centres and exact cluster statistics for the training data.

    `means` are the actual cluster means, which equal the centres once the fit has fully converged.
    `silhouette` is the mean of (b - a) / b, where a and b are a row's distances to its two nearest centres.
    """

    features: tuple[str, ...]
    centres: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    inertia: float
    silhouette: float
    iterations: int
    converged: bool = False

    @classmethod
    def from_dict(cls, saved: dict) -> Self:
        arrays = {name: np.array(saved[name]) for name in ("centres", "sizes", "means")}
        return cls(**{**saved, **arrays, "features": tuple(saved["features"])})

    def transform(self, df: DataFrame, from_means: bool = False) -> DataFrame:
        """Add the nearest centre's `cluster_id` and the `distance` to it, breaking ties by lowest ID.

        With `from_means`, the distance is to the cluster mean instead. Both are null if a feature is missing.
        """
        require_numeric(df, self.features)
        coordinate_cols = [f"_x{i}" for i in range(len(self.features))]

        def squared_distance_sql(point: Iterable[str]) -> str:
            return " + ".join(
                f"pow({x} - {value}, 2D)" for x, value in zip(coordinate_cols, point)
            )

        distances_sql = ", ".join(
            squared_distance_sql(map(number, centre)) for centre in self.centres
        )
        mean_exprs = (
            f"get(array({', '.join(map(number, values))}), {CLUSTER})"
            for values in self.means.T
        )
        return (
            df.selectExpr(
                "*",
                *(
                    f"{null_to_nan_sql(name)} AS {x}"
                    for name, x in zip(self.features, coordinate_cols)
                ),
            )
            .selectExpr("*", f"array({distances_sql}) AS _squared")
            .selectExpr("*", "nanvl(array_min(_squared), NULL) AS _least")
            .withColumn(CLUSTER, F.expr("int(array_position(_squared, _least)) - 1"))
            .withColumn(
                "distance",
                F.expr(
                    f"sqrt({squared_distance_sql(mean_exprs) if from_means else '_least'})"
                ),
            )
            .drop(*coordinate_cols, "_squared", "_least")
        )


class _LloydStep(NamedTuple):
    """The centres for the next assignment pass and the model from the previous iteration."""

    centres: np.ndarray
    previous: KMeansModel | None = None


def fit_kmeans(
    df: DataFrame, features: Sequence[str], k: int, **options: float
) -> KMeansModel:
    """Fit `k` clusters, capped at the number of distinct rows. See `fit_kmeans_range` for options."""
    return fit_kmeans_range(df, features, [k], **options)[0]


def fit_kmeans_range(
    df: DataFrame,
    features: Sequence[str],
    ks: Iterable[int],
    *,
    tolerance: float = 0.005,
    max_iterations: int = 100,
    seed: int = SEED,
) -> list[KMeansModel]:
    """Fit one model per k, in ascending order, capping k at the number of distinct rows.

    A fit has converged when moving its centres to the cluster means would reassign at most a `tolerance`
    fraction of the rows and shift no centre by more than `5 * tolerance` times the RMS cluster radius.
    """
    ks = sorted(ks)
    with PointCloud.from_columns(df, features) as cloud:
        seeds = cloud.distinct_points(
            max(_MIN_SUMMARY_POINTS, _SUMMARY_POINTS_PER_CLUSTER * ks[-1]), seed
        )
        sizes, points = _sizes_and_means(cloud.total(_summary_sums, seeds), seeds)
        feasible_ks = sorted({min(k, len(seeds)) for k in ks})
        pending = [
            _LloydStep(_choose_initial_centres(points, np.maximum(sizes, 1), k, seed))
            for k in feasible_ks
        ]
        finished = []
        while pending:
            steps, pending = pending, []
            for step, (model, n_reassigned) in zip(
                steps, _run_assignment_pass(cloud, features, steps)
            ):
                if n_reassigned == 0 and model.sizes.all():
                    finished.append(replace(model, converged=True))
                elif n_reassigned is not None and _has_converged(
                    step.previous, n_reassigned, tolerance
                ):
                    finished.append(replace(step.previous, converged=True))
                elif model.iterations == max_iterations:
                    log.warning(
                        "k-means with %d centres did not converge", len(model.centres)
                    )
                    finished.append(model)
                else:
                    pending.append(
                        _LloydStep(
                            _reseed_empty_clusters(model.means, model.sizes, seeds),
                            model,
                        )
                    )
    return sorted(finished, key=lambda model: len(model.centres))


def refine_centres(
    df: DataFrame,
    features: Sequence[str],
    centres: Sequence[Sequence[float]],
    max_iterations: int = 20,
) -> KMeansModel:
    """Run Lloyd iterations from the given centres until assignments stop changing, up to `max_iterations`.

    Empty clusters keep their current centres.
    """
    with PointCloud.from_columns(df, features) as cloud:
        [(model, n_reassigned)] = _run_assignment_pass(
            cloud, features, [_LloydStep(np.array(centres, dtype=float))]
        )
        while n_reassigned != 0 and model.iterations <= max_iterations:
            [(model, n_reassigned)] = _run_assignment_pass(
                cloud, features, [_LloydStep(model.means, model)]
            )
    # The extra pass after the last iteration only evaluates the final centres, so it is not counted.
    return replace(
        model,
        iterations=min(model.iterations, max_iterations),
        converged=n_reassigned == 0,
    )


def best_by_silhouette(models: Iterable[KMeansModel]) -> KMeansModel:
    """Return the model with the highest silhouette score, preferring fewer clusters on ties."""
    return min(models, key=lambda model: (-model.silhouette, len(model.centres)))


def _run_assignment_pass(
    cloud: PointCloud, features: Sequence[str], steps: Sequence[_LloydStep]
) -> list[tuple[KMeansModel, int | None]]:
    """Evaluate all steps in a single pass, returning each step's model and number of reassigned rows."""
    centre_sets = [
        (step.centres, step.previous.centres if step.previous else None)
        for step in steps
    ]

    def aggregate_block(block: np.ndarray) -> np.ndarray:
        coordinates = np.ascontiguousarray(block.T)
        return np.vstack([_assignment_sums(coordinates, *pair) for pair in centre_sets])

    boundaries = np.cumsum([len(step.centres) for step in steps])
    results = []
    for (centres, previous), totals in zip(
        steps, np.split(cloud.total(aggregate_block), boundaries)
    ):
        sizes, means = _sizes_and_means(totals[:, :-3], centres)
        inertia, silhouette, n_reassigned = totals[:, -3:].sum(axis=0).tolist()
        iterations = previous.iterations + 1 if previous else 1
        model = KMeansModel(
            tuple(features),
            centres,
            sizes,
            means,
            inertia,
            silhouette / cloud.count,
            iterations,
        )
        results.append((model, int(n_reassigned) if previous else None))
    return results


def _assignment_sums(
    coordinates: np.ndarray, centres: np.ndarray, previous: np.ndarray | None
) -> np.ndarray:
    """Return each cluster's size and its sums of coordinates, squared distances, silhouettes and reassignments."""
    labels, nearest, second = _find_two_nearest_centres(coordinates, centres)
    a, b = np.sqrt(nearest), np.sqrt(second)
    silhouettes = np.divide(
        b - a, b, out=np.zeros_like(a), where=(b > 0) & (b < np.inf)
    )
    reassigned = np.zeros_like(a)
    if previous is not None:
        # A point cannot have changed cluster if its margin (b - a) exceeds twice the largest centre shift.
        recheck = np.flatnonzero(
            b - a
            <= 2 * np.linalg.norm(centres - previous, axis=1).max() + TIE_TOLERANCE * a
        )
        reassigned[recheck] = (
            labels[recheck]
            != _find_two_nearest_centres(coordinates.take(recheck, axis=1), previous)[0]
        )
    membership = labels == np.arange(len(centres))[:, None]
    return (
        membership
        @ np.vstack([np.ones_like(a), coordinates, nearest, silhouettes, reassigned]).T
    )


def _summary_sums(block: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Assign points to their nearest seed with one matrix product; return per-seed counts and coordinate sums."""
    origin = seeds.mean(axis=0)
    hyperplanes = np.column_stack(
        [seeds - origin, -np.square(seeds - origin).sum(axis=1) / 2]
    )
    scores = np.column_stack([block - origin, np.ones(len(block))]) @ hyperplanes.T
    labels = scores.argmax(axis=1)
    return np.column_stack(
        [np.bincount(labels, values, len(seeds)) for values in (None, *block.T)]
    )


def _sizes_and_means(
    totals: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute cluster sizes and means from counts and coordinate sums. An empty cluster's mean is its centre."""
    counts, sums = totals[:, :1], totals[:, 1:]
    return counts.ravel().astype(int), np.where(
        counts > 0, sums / np.maximum(counts, 1), centres
    )


def _find_two_nearest_centres(
    coordinates: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest centre (lowest index on ties) and squared distances to the two nearest.

    Distances use direct subtraction, as in `KMeansModel.transform`, so that both break ties the same way.
    """
    labels = np.zeros(coordinates.shape[1], dtype=np.intp)
    nearest, second = np.full((2, len(labels)), np.inf)
    differences = np.empty_like(coordinates)
    for label, centre in enumerate(centres):
        np.subtract(coordinates, centre[:, None], out=differences)
        sq_distances = np.einsum("ij,ij->j", differences, differences)
        np.maximum(labels, label * (sq_distances < nearest), out=labels)
        np.minimum(second, np.maximum(sq_distances, nearest), out=second)
        np.minimum(nearest, sq_distances, out=nearest)
    return labels, nearest, second


def _has_converged(model: KMeansModel, n_reassigned: int, tolerance: float) -> bool:
    n_rows = model.sizes.sum()
    max_shift = np.linalg.norm(model.means - model.centres, axis=1).max()
    radius = np.sqrt(model.inertia / n_rows)
    return bool(
        model.sizes.all()
        and n_reassigned <= tolerance * n_rows
        and max_shift <= 5 * tolerance * radius
    )


def _reseed_empty_clusters(
    centres: np.ndarray, sizes: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Move each empty cluster's centre to the seed point that is farthest from its nearest centre."""
    centres = centres.copy()
    for cluster_id in np.flatnonzero(sizes == 0):
        centres[cluster_id] = seeds[
            _find_two_nearest_centres(seeds.T, centres)[1].argmax()
        ]
    return centres


def _choose_initial_centres(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return the best centres from several weighted k-means++ (Arthur and Vassilvitskii) runs on the summary."""
    rng = np.random.default_rng([seed, k])
    origin = points.mean(axis=0)
    points = points - origin

    def fit_once() -> tuple[float, np.ndarray]:
        centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:
            sampling_weights = (
                weights * _find_two_nearest_centres(points.T, centres)[1]
                + np.finfo(float).tiny
            )
            centres = np.vstack(
                [
                    centres,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
        cost = np.inf
        while True:
            sq_distances = squared_distances(points, centres)
            previous_cost = cost
            cost = weights @ sq_distances.min(axis=1)
            if cost >= previous_cost:
                return cost, centres
            membership = (
                sq_distances.argmin(axis=1) == np.arange(k)[:, None]
            ) * weights
            cluster_weights = membership.sum(axis=1, keepdims=True)
            centres = np.where(
                cluster_weights > 0,
                membership @ points / np.maximum(cluster_weights, 1),
                centres,
            )

    return (
        min((fit_once() for _ in range(_RESTARTS)), key=lambda result: result[0])[1]
        + origin
    )
