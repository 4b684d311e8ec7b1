"""Table comparison helpers and single-machine reference implementations for tests."""

import hashlib
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eigenmill.sources.schemas import CAR_PREDICTORS, WINE_FEATURES

FEATURES = list(WINE_FEATURES)
PREDICTORS = list(CAR_PREDICTORS)


@contextmanager
def configured(spark, options):
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_df(spark, matrix=None, num_partitions=3, **columns):
    """Create a DataFrame with an `id` column, the matrix columns named a, b, c, ... and any named columns."""
    if matrix is not None:
        columns = {
            **dict(
                zip("abcdefghijklmnopqrstuvwxyz", np.asarray(matrix, dtype=float).T)
            ),
            **columns,
        }
    n_rows = len(next(iter(columns.values())))
    return spark.createDataFrame(
        pa.table({"id": np.arange(n_rows), **columns})
    ).coalesce(num_partitions)


def to_sorted_pandas(df, *sort_cols):
    """Convert a DataFrame to pandas and sort it by `sort_cols`, defaulting to the first column."""
    return (
        df.toArrow()
        .to_pandas()
        .sort_values(list(sort_cols or df.columns[:1]), ignore_index=True)
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_close(actual, expected, tolerance=1e-7):
    actual, expected = (
        np.array(list(x) if isinstance(x, pd.Series) else x, dtype=float)
        for x in (actual, expected)
    )
    np.testing.assert_allclose(actual, expected, rtol=tolerance, atol=tolerance / 10)


def assert_same_table(actual: pa.Table, expected: pa.Table):
    """Assert that two tables are equal, ignoring row order and comparing floats within a tolerance."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(sortable_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left = actual[name].combine_chunks()
        right = expected[name].combine_chunks()
        assert left.is_null().equals(right.is_null()), name
        if pa.types.is_list(left.type):
            assert left.value_lengths().equals(right.value_lengths()), name
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                np.asarray(left), np.asarray(right), rtol=1e-8, atol=1e-8, err_msg=name
            )
        else:
            assert left.to_pylist() == right.to_pylist(), name


def run_sql(data_dir, sql) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return conn.sql(sql).to_arrow_table()


def read(data_dir, name):
    """Read a table, deduplicate and sort it by its first column, and add the `train` flag for the train/test split."""
    table = pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()
    key_col = table.columns[0]
    table = table.drop_duplicates(key_col).sort_values(key_col, ignore_index=True)
    return table.assign(
        train=[
            hashlib.md5(f"52:{value}".encode()).hexdigest() < "b3333334"
            for value in table[key_col]
        ]
    )


def read_complete_wines(data_dir):
    wines = read(data_dir, "wine_samples")
    return wines[np.isfinite(wines[FEATURES]).all(axis=1)].reset_index(drop=True)


def read_priced_cars(data_dir, predictors=PREDICTORS):
    cars = read(data_dir, "car_listings")
    cars = cars[(cars[[*predictors, "price"]] >= 0).all(axis=1)].reset_index(drop=True)
    return cars.assign(y=np.log1p(cars.price.astype(float)))


def reference_standardize(values, fit_values=None):
    values = np.asarray(values, dtype=float)
    fit_values = values if fit_values is None else np.asarray(fit_values, dtype=float)
    return (values - fit_values.mean(axis=0)) / np.where(
        np.ptp(fit_values, axis=0) > 0, fit_values.std(axis=0), 1
    )


def svd_pca(values, variance_threshold=0.8):
    z = reference_standardize(values)
    _, singular_values, axes = np.linalg.svd(z, full_matrices=False)
    axes *= np.sign(axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)])[:, None]
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    n_components = int(np.argmax(np.cumsum(variance_ratios) > variance_threshold)) + 1
    return SimpleNamespace(
        z=z, axes=axes, ratios=variance_ratios, kept=n_components, scores=z @ axes.T
    )


def ols(x, y, intercept=True):
    """Fit ordinary least squares by QR decomposition of the design matrix. The intercept, if any, is the first weight."""

    def design_matrix(rows):
        return np.column_stack(
            [np.ones((len(rows), int(intercept))), np.asarray(rows, dtype=float)]
        )

    y = np.asarray(y, dtype=float)
    q, r = np.linalg.qr(design_matrix(x))
    weights = np.linalg.solve(r, q.T @ y)
    residuals = y - design_matrix(x) @ weights
    dof = len(y) - len(weights)
    sse = residuals @ residuals
    std_errors = np.sqrt(sse / dof * np.square(np.linalg.inv(r)).sum(axis=1))
    return SimpleNamespace(
        weights=weights,
        errors=std_errors,
        t=weights / std_errors,
        residuals=residuals,
        sse=sse,
        dof=dof,
        r2=r_squared(y, y - residuals),
        predict=lambda rows: design_matrix(rows) @ weights,
    )


def r_squared(actual, predicted):
    return 1 - np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2) / np.var(
        np.asarray(actual)
    )


def pairwise_distances(points, other_points):
    return np.sqrt(
        sum(
            (a[:, None] - b) ** 2
            for a, b in zip(np.asarray(points).T, np.asarray(other_points).T)
        )
    )


def cluster_quality(points, labels):
    """Compute distances to assigned centroids, the within-cluster variance ratio and the nearest-centroid match rate."""
    codes = pd.factorize(np.asarray(labels), sort=True)[0]
    centroid_distances = pairwise_distances(
        points, pd.DataFrame(points).groupby(codes).mean()
    )
    assigned_distances = centroid_distances[np.arange(len(points)), codes]
    return SimpleNamespace(
        own=assigned_distances,
        left=np.square(assigned_distances).sum()
        / np.square(points - points.mean(axis=0)).sum(),
        nearest_share=np.mean(centroid_distances.argmin(axis=1) == codes),
    )


def reference_dbscan(ids, points, radius, min_samples):
    """Return each point's kind and cluster ID using brute-force neighbour search and a traversal of the core points."""
    ids, points = np.asarray(ids), np.asfortranarray(points)
    neighbours = [
        np.flatnonzero(pairwise_distances([point], points)[0] <= radius)
        for point in points
    ]
    core_mask = np.array([len(indices) >= min_samples for indices in neighbours])
    cluster_ids = {}
    for start in sorted(np.flatnonzero(core_mask), key=ids.__getitem__):
        frontier = [start]
        while frontier:
            if (point := frontier.pop()) not in cluster_ids:
                cluster_ids[point] = ids[start]
                frontier.extend(neighbours[point][core_mask[neighbours[point]]])
    reachable_clusters = [
        [cluster_ids[i] for i in indices if core_mask[i]] for indices in neighbours
    ]
    kinds = [
        "core" if is_core else "border" if clusters else "noise"
        for is_core, clusters in zip(core_mask, reachable_clusters)
    ]
    return kinds, [min(clusters, default=-1) for clusters in reachable_clusters]


def approx(expected):
    return pytest.approx(expected, rel=1e-6, abs=1e-6)
