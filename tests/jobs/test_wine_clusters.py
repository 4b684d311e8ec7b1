"""Tests for the clustering jobs, using brute-force references for deterministic results and quality metrics otherwise."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from eigenmill.errors import FitError
from eigenmill.operators.kmeans import KMeansModel
from eigenmill.plans.wine import clusters
from eigenmill.sources.storage import Folder
from tests.support import (
    FEATURES,
    assert_close,
    reference_dbscan,
    cluster_quality,
    read_complete_wines,
    pairwise_distances,
    to_sorted_pandas,
    reference_standardize,
    svd_pca,
)


def test_kmeans_converges_to_compact_clusters(spark, sample_data, tmp_path):
    result = to_sorted_pandas(
        clusters.kmeans_clusters(spark, sample_data, str(tmp_path))
    )
    quality = cluster_quality(
        reference_standardize(read_complete_wines(sample_data)[FEATURES]),
        result.cluster_id,
    )
    assert set(result.cluster_id) == {0, 1, 2, 3}
    assert quality.left <= 0.5 and quality.nearest_share >= 0.99
    assert_close(result.distance, quality.own)
    saved_model = KMeansModel.from_dict(
        Folder(spark, str(tmp_path)).latest_run().read_document("kmeans")
    )
    assert saved_model.centres.shape == (4, 11) and list(saved_model.sizes) == list(
        np.bincount(result.cluster_id)
    )


def test_kmeans_with_initial_centres_matches_lloyds_algorithm(spark, tables, tmp_path):
    z = reference_standardize(read_complete_wines(tables)[FEATURES])
    centres = z[:4].copy()
    labels = None
    iterations = 0
    converged = False
    while iterations < 20 and not converged:
        labels, prev_labels = pairwise_distances(z, centres).argmin(axis=1), labels
        for cluster in set(labels):
            centres[cluster] = z[labels == cluster].mean(axis=0)
        iterations = iterations + 1
        converged = np.array_equal(labels, prev_labels)
    result = to_sorted_pandas(
        clusters.kmeans_given_centres(spark, tables, str(tmp_path))
    )
    assert list(result.cluster_id) == list(
        pairwise_distances(z, centres).argmin(axis=1)
    )
    assert_close(result.distance, pairwise_distances(z, centres).min(axis=1))
    report = Folder(spark, str(tmp_path)).latest_run().read_document("kmeans")
    assert (report["iterations"], report["converged"]) == (iterations, converged)


def test_kmeans_rejects_fewer_rows_than_centres(spark, tables, tmp_path):
    pq.write_table(
        pq.read_table(f"{tables}/wine_samples.parquet").slice(0, 3),
        tmp_path / "wine_samples.parquet",
    )
    with pytest.raises(FitError, match="4 centres"):
        clusters.kmeans_given_centres(spark, str(tmp_path))


def test_choose_k_computes_inertia_and_silhouette_for_each_k(spark, sample_data):
    z = reference_standardize(read_complete_wines(sample_data)[FEATURES])
    result = to_sorted_pandas(clusters.kmeans_choose_k(spark, sample_data))
    assert list(result.k) == list(range(2, 9))
    assert list(result.index[result.best]) == [result.silhouette.idxmax()]
    for row in result.itertuples():
        centres = np.stack(row.centres)
        distances = pairwise_distances(z, centres)
        a, b = np.sort(distances, axis=1).T[:2]
        assert_close(
            [row.n_rows, row.inertia, row.silhouette],
            [len(z), a @ a, np.mean((b - a) / b)],
        )
        means = pd.DataFrame(z).groupby(distances.argmin(axis=1)).mean()
        assert np.linalg.norm(means - centres, axis=1).max() <= 0.1
        assert row.k < 5 or row.inertia <= 5.5 * len(z)


def test_pca_clustering_produces_compact_clusters(spark, sample_data):
    pca = svd_pca(read_complete_wines(sample_data)[FEATURES])
    result = to_sorted_pandas(clusters.pca_clustering(spark, sample_data))
    quality = cluster_quality(pca.scores[:, : pca.kept], result.cluster_id)
    assert_close(result[["pc1", "pc2"]], pca.scores[:, :2])
    assert quality.left <= 0.4 and quality.nearest_share >= 0.99


def test_dbscan_matches_brute_force(spark, sample_data):
    wines = read_complete_wines(sample_data)
    result = to_sorted_pandas(clusters.dbscan_clusters(spark, sample_data))
    points = svd_pca(wines[FEATURES]).scores[:, :3]
    point_kinds, cluster_ids = reference_dbscan(
        wines.sample_id, points, 6 / math.cbrt(len(wines)), 10
    )
    assert set(point_kinds) == {"core", "border", "noise"}
    assert (list(result.point_kind), list(result.cluster_id)) == (
        point_kinds,
        cluster_ids,
    )


def test_divisive_clustering_builds_full_binary_tree_with_eight_leaves(
    spark, sample_data, tmp_path
):
    z = reference_standardize(read_complete_wines(sample_data)[FEATURES])
    paths = to_sorted_pandas(
        clusters.hierarchical_split(spark, sample_data, str(tmp_path))
    ).leaf_path
    assert (
        paths.nunique() == 8 and sum(2.0 ** -len(path) for path in paths.unique()) == 1
    )
    assert cluster_quality(z, paths).left <= 0.5
    nodes = to_sorted_pandas(
        Folder(spark, str(tmp_path)).latest_run().read_table("tree")
    )
    assert len(nodes) == 15 and set(nodes.path[nodes.leaf]) == set(paths)
    for node in nodes.itertuples():
        members = z[paths.str.startswith(node.path)]
        assert node.n_rows == len(members)
        assert_close(node.centre, members.mean(axis=0))


def test_ward_linkage_and_dendrogram_cut_match_brute_force(spark, tables):
    pca = svd_pca(read_complete_wines(tables)[FEATURES])
    labels = np.unique(np.floor(pca.scores[:, :2]), axis=0, return_inverse=True)[1]
    active = {
        leaf: (int((labels == leaf).sum()), pca.z[labels == leaf].mean(axis=0))
        for leaf in range(labels.max() + 1)
    }

    def ward_distance(left, right):
        (n_left, left_centre), (n_right, right_centre) = active[left], active[right]
        return math.sqrt(2 * n_left * n_right / (n_left + n_right)) * math.dist(
            left_centre, right_centre
        )

    expected = []
    while len(active) > 1:
        if len(active) == 4:
            assert (
                len(
                    set(
                        zip(
                            labels,
                            to_sorted_pandas(
                                clusters.hierarchical_cut(spark, tables)
                            ).cluster_id,
                        )
                    )
                )
                == 4
            )
        min_distance, left, right = min(
            (ward_distance(*pair), *pair) for pair in combinations(active, 2)
        )
        in_merged = np.isin(labels, [left, right])
        merged_id = max(active) + 1
        labels[in_merged], active[merged_id] = merged_id, (
            int(in_merged.sum()),
            pca.z[in_merged].mean(axis=0),
        )
        del active[left], active[right]
        expected.append((len(expected) + 1, left, right, min_distance, in_merged.sum()))
    assert_close(to_sorted_pandas(clusters.hierarchical_merge(spark, tables)), expected)


def test_cluster_study_profiles_match_saved_assignments(spark, sample_data, tmp_path):
    wines = read_complete_wines(sample_data)
    profile = to_sorted_pandas(
        clusters.wine_cluster_study(spark, sample_data, str(tmp_path))
    )
    run = Folder(spark, str(tmp_path)).latest_run()
    assignments = to_sorted_pandas(run.read_table("clusters"))
    assert list(assignments.sample_id) == list(wines.sample_id)
    assert list(to_sorted_pandas(run.read_table("candidates")).k) == list(range(2, 9))
    sizes = np.bincount(assignments.cluster_id)
    assert sizes.all() and list(sizes) == sorted(sizes, reverse=True)
    wide_df = profile.pivot(index="cluster_id", columns="feature")
    assert_close(wide_df.share.ph, sizes / len(wines))
    assert_close(
        wide_df.mean_value[FEATURES],
        wines[FEATURES].groupby(assignments.cluster_id).mean(),
    )
    assert_close(
        wide_df.z_gap[FEATURES],
        reference_standardize(wide_df.mean_value[FEATURES], wines[FEATURES]),
    )
    assert (profile.share * profile.z_gap**2).sum() >= 4.4
