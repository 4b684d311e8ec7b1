"""Test neighbour search and DBSCAN against brute force, including ties, duplicates and dense regions."""

import re
import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from eigenmill import settings
from eigenmill.functions.kdtree import KdTree
from eigenmill.functions.proximity import any_within_radius, pairs_within
from eigenmill.operators import regions
from eigenmill.operators.components import connected_components
from eigenmill.operators.cumulative import running_totals
from eigenmill.operators.dbscan import dbscan, classify_by_density
from eigenmill.operators.joins import BlockPartitioner
from eigenmill.operators.neighbours import knn_regression, nearest_neighbours
from eigenmill.operators.radius import choose_radius, compute_k_distances, find_knee
from eigenmill.operators.tiles import TileGrid
from eigenmill.plans.wine.quality import NEIGHBOUR_RADIUS
from tests.support import (
    assert_close,
    reference_dbscan,
    configured,
    pairwise_distances,
    to_sorted_pandas,
    make_df,
    physical_plan,
)

LATTICE_POINTS = arrays(
    float, st.tuples(st.integers(0, 60), st.just(4)), elements=st.integers(-6, 6)
)


@given(LATTICE_POINTS, LATTICE_POINTS, st.integers(1, 4), st.integers(1, 5))
def test_pairs_within_radius_match_brute_force(queries, points, n_features, radius):
    queries, points = queries[:, :n_features], points[:, :n_features]
    pairs = sorted(
        pair for i, j in pairs_within(queries, points, radius) for pair in zip(i, j)
    )
    assert pairs == list(
        zip(*np.nonzero(pairwise_distances(queries, points) <= radius))
    )
    assert any_within_radius(queries, points, radius) == bool(pairs)


def test_pairs_within_uses_bounded_memory_on_full_blocks():
    grid_size = 58
    points = np.random.default_rng(0).permutation(
        np.indices([grid_size] * 3, dtype=float).reshape(3, -1).T
    )
    counts = np.zeros(len(points), dtype=int)
    tracemalloc.start()
    try:
        for i, _ in pairs_within(points, points, 1.0):
            np.add.at(counts, i, 1)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (counts == 7 - np.isin(points, [0, grid_size - 1]).sum(axis=1)).all()
    assert peak_bytes < 8 * points.nbytes


@given(LATTICE_POINTS, LATTICE_POINTS.filter(len), st.integers(1, 4), st.integers(1, 5))
def test_kdtree_shortlist_returns_k_nearest_including_ties(
    queries, points, n_features, k
):
    queries = queries[:, :n_features]
    points = points[:, :n_features]
    distances = pairwise_distances(queries, points)
    candidates = KdTree(points, 2 * k, k).shortlist(
        queries, k, np.full(len(queries), np.inf)
    )
    assert sorted(zip(*candidates)) == list(
        zip(*np.nonzero(distances <= np.sort(distances)[:, :k][:, -1:]))
    )


def test_knn_is_exact_with_many_duplicate_points(spark, any_limits):
    rng = np.random.default_rng(0)
    points = np.column_stack(
        [rng.integers(0, 25, 1500), rng.integers(0, 40, 1500) * 1000, np.ones(1500)]
    )
    points[rng.random(1500) < 1 / 3] = points[0]
    points[-1] = 900, -5e6, 4
    df = make_df(spark, points, y=rng.normal(size=1500))
    train_points = points[:1000]
    result = to_sorted_pandas(
        knn_regression(
            df.where("id < 1000"), df.where("id >= 1000"), "id", list("abc"), "y"
        )
    )
    distances = np.sqrt(
        np.square(
            (points[1000:, None] - train_points) / [*train_points.std(axis=0)[:2], 1]
        ).sum(axis=2)
    )
    expected = np.argsort(distances, axis=1, kind="stable")[:, :5]
    assert [
        [neighbour["id"] for neighbour in row] for row in result.neighbours
    ] == expected.tolist()


def test_approximate_search_always_returns_k_neighbours(spark, any_limits):
    points = np.random.default_rng(0).normal(size=(1200, 6))
    df = make_df(spark, points)
    result = to_sorted_pandas(
        knn_regression(
            df.where("id < 1000"),
            df.where("id >= 1000"),
            "id",
            list("abcdef"),
            "a",
            reach=0.01,
        )
    )
    assert [
        len({neighbour["id"] for neighbour in row}) for row in result.neighbours
    ] == [5] * 200


def test_approximate_search_has_high_recall_with_multilevel_regions(spark, monkeypatch):
    levels = []
    original_plan_cuts = regions._plan_cuts
    monkeypatch.setattr(
        regions,
        "_plan_cuts",
        lambda *args: levels.extend(original_plan_cuts(*args)) or levels,
    )
    points = np.random.default_rng(0).normal(size=(20_300, 8))
    df = make_df(spark, points)
    with configured(spark, {settings.BLOCK_ROWS_KEY: "2000"}):
        train_test_dfs = df.where("id >= 300"), df.where("id < 300")
        result_df = knn_regression(
            *train_test_dfs, "id", df.columns[1:], "a", reach=NEIGHBOUR_RADIUS
        )
        distances = np.array(
            [
                [neighbour["distance"] for neighbour in row]
                for row in to_sorted_pandas(result_df).neighbours
            ]
        )
    scaled = points / points[300:].std(axis=0)
    exact_k_distances = np.partition(pairwise_distances(scaled[:300], scaled[300:]), 4)[
        :, 4:5
    ]
    assert len(levels) >= 2 and (distances <= exact_k_distances + 1e-9).mean() >= 0.8


@pytest.mark.parametrize(("known", "expected"), [(0, None), (2, 15.0)])
def test_knn_handles_fewer_than_k_training_rows(spark, known, expected):
    df = make_df(spark, x=[0.0, 1.0, 5.0, np.nan], y=[10.0, 20.0, 30.0, 40.0])
    (row,) = knn_regression(
        df.where(f"id < {known}"), df.where("id >= 2"), "id", ["x"], "y"
    ).collect()
    assert (row.id, len(row.neighbours), row.predicted) == (2, known, expected)


def assert_dbscan_is_exact(spark, points, radius, min_samples):
    df = make_df(spark, points)
    result = to_sorted_pandas(dbscan(df, "id", df.columns[1:], radius, min_samples))
    expected = reference_dbscan(
        range(len(points)), np.asarray(points, dtype=float), radius, min_samples
    )
    assert (list(result.point_kind), list(result.cluster_id)) == expected
    return result


def test_dbscan_separates_two_clusters_and_an_outlier(spark):
    square = np.array([(0, 0), (0, 1), (1, 0), (1, 1)])
    result = assert_dbscan_is_exact(spark, [*square, *(square + 10), (50, 50)], 1.5, 3)
    assert list(result.cluster_id) == [0] * 4 + [4] * 4 + [-1]


def test_dbscan_handles_long_chains_duplicates_and_boundary_distances(
    spark, any_limits
):
    rng = np.random.default_rng(0)
    chain = np.column_stack([np.arange(-150, 150), np.full(300, 16), np.zeros(300)])
    points = rng.permutation(
        np.vstack([chain, rng.integers(-6, 6, (450, 3)), np.ones((400, 3))])
    )
    result = assert_dbscan_is_exact(spark, points, 1.0, 3)
    kinds = to_sorted_pandas(
        classify_by_density(make_df(spark, points), ["id"], list("abc"), 1.0, 3)
    ).point_kind
    assert kinds.equals(result.point_kind) and kinds.nunique() == 3


def test_dbscan_bounds_task_size_for_duplicate_points(spark, monkeypatch):
    def bounded_pairs_within(queries, points, radius):
        if max(len(queries), len(points)) > 200:
            raise ValueError("a piece is far larger than a block")
        return pairs_within(queries, points, radius)

    monkeypatch.setattr("eigenmill.operators.dbscan.pairs_within", bounded_pairs_within)
    with configured(spark, {settings.BLOCK_ROWS_KEY: "100"}):
        assert_dbscan_is_exact(spark, np.ones((1500, 2)), 1.0, 5)


@pytest.mark.parametrize(("gap", "clusters"), [(0.999, 1), (1.001, 2)])
def test_dbscan_merges_dense_cells_only_if_last_points_are_within_radius(
    spark, gap, clusters
):
    dense_points = np.random.default_rng(0).uniform(0, 0.05, (200, 2))
    points = [*dense_points, *(dense_points + (2.0, 0)), (0.6, 0), (0.6 + gap, 0)]
    with configured(spark, {settings.BLOCK_ROWS_KEY: "120"}):
        assert (
            assert_dbscan_is_exact(spark, points, 1.0, 4).cluster_id.nunique()
            == clusters
        )


def test_dbscan_classifies_neighbours_of_last_points_in_dense_cell(spark, any_limits):
    dense_points = np.random.default_rng(0).uniform(0, 0.05, (200, 2))
    result = assert_dbscan_is_exact(
        spark, [*dense_points, (0.6, 0), (0, 0.6), (1.5, 0), (0, 1.5), (0, 2.4)], 1.0, 3
    )
    assert list(result.point_kind[-3:]) == ["border", "core", "border"]


def test_dbscan_is_exact_with_more_than_three_features(spark):
    assert_dbscan_is_exact(
        spark, np.random.default_rng(0).normal(size=(400, 5)), 1.0, 4
    )


@pytest.mark.parametrize(("width", "radius"), [(3, 0.2), (6, 1.0)])
def test_dbscan_bounds_task_size_for_tiles_of_distinct_points(
    spark, monkeypatch, width, radius
):
    original_cogroup = BlockPartitioner.cogroup

    def bounded_cogroup(partitioner, left, right, kernel, schema):
        def bounded_kernel(*tables):
            if max(map(len, tables)) > 400:
                raise ValueError("a piece is far larger than a block")
            return kernel(*tables)

        return original_cogroup(partitioner, left, right, bounded_kernel, schema)

    monkeypatch.setattr(BlockPartitioner, "cogroup", bounded_cogroup)
    with configured(spark, {settings.BLOCK_ROWS_KEY: "300"}):
        result = assert_dbscan_is_exact(
            spark, np.random.default_rng(0).normal(2, size=(2500, width)), radius, 5
        )
    assert result.point_kind.nunique() == 3


def test_tile_grid_partitions_on_feature_with_largest_spread(spark):
    points = np.random.default_rng(0).uniform(0.1, [0.2, 0.2, 0.2, 0.2, 400], (2000, 5))
    with configured(spark, {settings.BLOCK_ROWS_KEY: "300"}):
        grid, load = TileGrid.fitted(
            make_df(spark, points, crowded=[False] * 2000), list("abcde"), 1.0
        )
    assert load.largest <= 300 and "e" in grid.sides


def test_choose_radius_returns_knee_of_exact_k_distances(spark):
    points = np.random.default_rng(0).normal(size=(500, 3)) * [5, 1, 0.2]
    points[:40] = points[0]
    k_distances = np.sort(pairwise_distances(points, points))[:, 9]
    knee_scores = (k_distances <= k_distances[:, None]).mean(axis=1) - (
        k_distances - k_distances.min()
    ) / np.ptp(k_distances)
    result = to_sorted_pandas(
        choose_radius(make_df(spark, points), "id", list("abc"), 10)
    )
    assert_close(result.k_distance, k_distances)
    assert_close(result.radius, [k_distances[knee_scores.argmax()]] * 500)
    assert (
        to_sorted_pandas(
            choose_radius(make_df(spark, points[-9:]), "id", list("abc"), 10)
        )
        .iloc[:, 1:]
        .isna()
        .all(axis=None)
    )


def test_choose_radius_skips_incomplete_rows_and_returns_duplicate_or_null_ids_once(
    spark,
):
    df = make_df(
        spark, key=[1, 1, 2, None, 4, 5, 6], x=[0.0, 0.0, 1.0, 3.0, 13.0, None, np.inf]
    )
    result = choose_radius(df, "key", ["x"], 2).orderBy("key").collect()
    assert result == [(None, 2, 2), (1, 0, 2), (2, 1, 2), (4, 10, 2)]
    assert choose_radius(df.where("key > 4"), "key", ["x"], 2).isEmpty()


def reference_knee(values):
    distinct, counts = np.unique(values, return_counts=True)
    return distinct[
        np.argmin(
            (distinct - distinct[0]) / np.ptp(distinct)
            - np.cumsum(counts) / len(values)
        )
    ]


@pytest.mark.parametrize(
    "draw",
    [
        lambda rng: rng.normal(size=2000),
        lambda rng: rng.uniform(size=2000),
        lambda rng: 1e6 + rng.exponential(size=2000),
        lambda rng: rng.exponential(size=2000) * (rng.random(2000) < 0.2),
        lambda rng: rng.poisson(40, 2000),
    ],
    ids=["both signs", "no bend", "one bin", "mostly zero", "integers"],
)
def test_find_knee_matches_reference_across_distributions(spark, draw):
    values = draw(np.random.default_rng(0))
    assert find_knee(make_df(spark, x=values), "x") == reference_knee(values)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([None, np.nan], None),
        ([3.0, None, 3.0], 3),
        ([4.0, 2.0, np.nan, 1.0, None, 0.0], 0),
    ],
    ids=["no values", "one value", "tie"],
)
def test_find_knee_handles_missing_constant_and_tied_values(spark, values, expected):
    assert find_knee(make_df(spark, x=values), "x") == expected


def test_find_knee_sorts_only_values_near_the_knee(spark, monkeypatch):
    sorted_row_counts = []

    def spy_running_totals(df, *args):
        sorted_row_counts.append(df.count())
        return running_totals(df, *args)

    monkeypatch.setattr("eigenmill.operators.radius.running_totals", spy_running_totals)
    values = np.random.default_rng(0).lognormal(size=20_000)
    assert find_knee(make_df(spark, x=values), "x") == reference_knee(values)
    assert 0 < sum(sorted_row_counts) < len(values) / 10


def test_k_distances_persist_points_once_and_reuse_shuffle(spark, monkeypatch):
    df = make_df(spark, np.random.default_rng(0).normal(size=(500, 3)))
    persisted_dfs = []
    original_persist = type(df).persist
    monkeypatch.setattr(
        type(df),
        "persist",
        lambda self: persisted_dfs.append(self) or original_persist(self),
    )
    result_df = compute_k_distances(df, "id", list("abc"), 10)
    assert len(result_df.collect()) == 500
    assert len(persisted_dfs) == 1 and "ReusedExchange" in physical_plan(result_df)


def test_k_distances_reuse_candidate_shuffle_when_skewed_region_is_split(spark):
    points = np.random.default_rng(0).normal(size=(6000, 3))
    points[:3000] = points[0]
    with configured(spark, {settings.BLOCK_ROWS_KEY: "2000"}):
        result_df = compute_k_distances(make_df(spark, points), "id", list("abc"), 10)
        result = [row.k_distance for row in sorted(result_df.collect())]
    assert_close(
        result[::10], np.partition(pairwise_distances(points[::10], points), 9)[:, 9]
    )
    assert re.search(
        r"ReusedExchange .*hashpartitioning\(_block#\w+, _left#",
        physical_plan(result_df),
    )


def test_final_search_receives_no_null_neighbour_arrays(spark, monkeypatch):
    original_cogroup = BlockPartitioner.cogroup
    null_counts = []

    def spy_cogroup(partitioner, left, *args):
        if "neighbours" in left.columns:
            null_counts.append(left.where("neighbours IS NULL").count())
        return original_cogroup(partitioner, left, *args)

    monkeypatch.setattr(BlockPartitioner, "cogroup", spy_cogroup)
    compute_k_distances(make_df(spark, x=[0.0, 1.0, 3.0]), "id", ["x"], 2)
    assert null_counts == [0]


def test_passthrough_columns_preserve_names_types_and_nulls(spark):
    passthrough_columns = {
        "kept0": ["a", None],
        "odd.name": [None, [1, None]],
        "bound": np.array([1, 2], dtype=np.int8),
    }
    df = make_df(spark, x=[0.0, 1.0], **passthrough_columns)
    result_df = nearest_neighbours(
        df, df, "id", ["x"], "x", keep=list(passthrough_columns)
    ).drop("neighbours")
    assert (
        result_df.dtypes == df.drop("x").dtypes
        and sorted(result_df.collect()) == df.drop("x").collect()
    )


def test_k_distances_limit_shuffled_rows_and_neighbours(spark, monkeypatch):
    original_cogroup = BlockPartitioner.cogroup
    shuffle_counts = []

    def spy_cogroup(partitioner, left, right, kernel, schema):
        n_neighbours = (
            left.selectExpr("sum(array_size(neighbours))").first()[0]
            if "neighbours" in left.columns
            else 0
        )
        shuffle_counts.append((left.count(), n_neighbours))
        return original_cogroup(partitioner, left, right, kernel, schema)

    monkeypatch.setattr(BlockPartitioner, "cogroup", spy_cogroup)
    points = np.random.default_rng(0).normal(size=(60_000, 5))
    with configured(spark, {settings.BLOCK_ROWS_KEY: "8000"}):
        result_df = compute_k_distances(make_df(spark, points), "id", list("abcde"), 10)
        result = to_sorted_pandas(result_df)
    assert_close(
        result.k_distance[::600],
        np.partition(pairwise_distances(points[::600], points), 9)[:, 9],
    )
    rows_per_point, neighbours_per_point = np.max(shuffle_counts, axis=0) / len(points)
    assert (
        len(result) == len(points)
        and rows_per_point < 2.5
        and neighbours_per_point < 10 / 2
    )
    assert "collect_list" not in physical_plan(result_df)


def test_knn_is_exact_when_regions_exceed_block_size(spark, monkeypatch):
    original_plan_cuts = regions._plan_cuts
    monkeypatch.setattr(
        regions,
        "_plan_cuts",
        lambda *args: [replace(original_plan_cuts(*args)[0], sampled=0.13)],
    )
    points = np.random.default_rng(0).integers(0, 12, (900, 3))
    df = make_df(spark, points)
    with configured(spark, {settings.BLOCK_ROWS_KEY: "120"}):
        result_df = nearest_neighbours(
            df, df, "id", list("abc"), "a", standardize=False
        )
        result = to_sorted_pandas(result_df)
    expected = np.argsort(pairwise_distances(points, points), axis=1, kind="stable")[
        :, :5
    ]
    assert [
        [neighbour["id"] for neighbour in row] for row in result.neighbours
    ] == expected.tolist()
    assert "collect_list" in physical_plan(result_df)


def test_connected_components_of_chain_and_star_graphs_too_large_for_one_task(spark):
    chain, star = np.split(np.random.default_rng(0).permutation(200) - 50, [120])
    edges_df = make_df(
        spark, a=[*chain[1:], *star, 999], b=[*chain[:-1], *[star[0]] * 80, 999]
    ).drop("id")
    with configured(spark, {settings.BLOCK_ROWS_KEY: "4"}):
        result = dict(connected_components(edges_df).collect())
    assert result == {
        node: component.min() for component in (chain, star) for node in component
    }
