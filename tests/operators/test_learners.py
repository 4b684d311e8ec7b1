"""Tests for k-means, hierarchical clustering and classifiers on small datasets with known structure."""

import numpy as np
import pytest

from eigenmill.errors import FitError
from eigenmill.operators import passes, point_cloud, trees
from eigenmill.operators.cluster_profile import cluster_profile
from eigenmill.operators.discriminant import fit_discriminant
from eigenmill.operators.hierarchy import fit_agglomerative_tree, fit_divisive_tree
from eigenmill.operators.kmeans import (
    best_by_silhouette,
    fit_kmeans,
    fit_kmeans_range,
    refine_centres,
)
from eigenmill.operators.point_cloud import PointCloud
from tests.support import assert_close, to_sorted_pandas, make_df


@pytest.fixture
def blobs(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 600)
    points = np.array([(0, 0), (10, 0), (0, 10)])[labels] + rng.normal(size=(600, 2))
    return make_df(spark, points, kind=np.array(["x", "y", "z"])[labels])


def test_multilevel_tree_aggregation_merges_partial_results(spark, monkeypatch):
    monkeypatch.setattr(passes, "_FAN_IN", 2)
    monkeypatch.setattr(point_cloud, "_MIN_TASK_NUMBERS", 1)
    df = (
        spark.range(1000, numPartitions=9)
        .where("id >= 200")
        .selectExpr("id AS x", "0.1D AS same")
    )
    with PointCloud.from_columns(df, df.columns) as cloud, PointCloud.from_columns(
        df.coalesce(1), df.columns
    ) as coalesced:
        mean, std = cloud.mean_and_std()
        assert (cloud.count, cloud.tasks, mean[1], std[1]) == (800, 9, 0.1, 0)
        assert_close([mean[0], std[0]], [599.5, np.arange(800).std()])
        assert np.array_equal(
            cloud.distinct_points(20, 1), coalesced.distinct_points(20, 1)
        )


@pytest.mark.parametrize("condition", ["id < 0", "id >= 0"])
def test_kmeans_rejects_empty_input_and_missing_values(spark, condition):
    with pytest.raises(FitError):
        fit_kmeans(make_df(spark, x=[1.0, None]).where(condition), ["x"], 2)


def test_silhouette_selection_recovers_true_clusters(blobs):
    best_model = best_by_silhouette(fit_kmeans_range(blobs, ["a", "b"], range(2, 6)))
    result = to_sorted_pandas(best_model.transform(blobs))
    assert (
        best_model.converged
        and len(best_model.centres)
        == len(set(zip(result.kind, result.cluster_id)))
        == 3
    )


def test_rare_points_among_duplicates_form_singleton_clusters(spark):
    df = make_df(spark, [*[(0.1, 0.7)] * 2000, (0.1, 0.8), (5, 5)])
    model = fit_kmeans(df, ["a", "b"], 4)
    tree = fit_divisive_tree(df, ["a", "b"])
    assert model.converged and sorted(model.sizes) == [1, 1, 2000]
    assert sorted(to_sorted_pandas(tree.transform(df)).leaf_path.value_counts()) == [
        1,
        1,
        2000,
    ]


def test_kmeans_breaks_ties_by_lowest_index_and_keeps_empty_cluster_centres(spark):
    df = make_df(spark, x=[-1.0, 1.0, 10.0])
    model = refine_centres(df, ["x"], [[0], [0], [9]])
    assert (model.centres.tolist(), model.iterations, model.converged) == (
        [[0], [0], [10]],
        2,
        True,
    )
    assert list(to_sorted_pandas(model.transform(df)).cluster_id) == [0, 0, 2]
    assert not refine_centres(df, ["x"], [[-1], [1]], max_iterations=1).converged


def test_ward_linkage_breaks_ties_by_smallest_ids(spark):
    df = make_df(spark, x=[0.0, 1.0, 2.0, 3.0, 4.0])
    tree = fit_agglomerative_tree(df, ["x"], ["id"])
    assert [merge[1:3] for merge in tree.merges] == [(0, 1), (2, 3), (4, 6), (5, 7)]
    assert list(to_sorted_pandas(tree.cut(df, 2)).cluster_id) == [0, 0, 1, 1, 1]
    assert fit_agglomerative_tree(df.where("id = 0"), ["x"], ["id"]).merges == []


def test_cluster_profile_breaks_ties_by_column_and_gives_constant_feature_zero_gap(
    spark,
):
    df = make_df(
        spark, [(0.3, 0, 2), (0.3, 2, 0), (0.3, 9, np.nan)], group=["p", "q", "q"]
    )
    result = to_sorted_pandas(
        cluster_profile(df, "group", list("abc")), "group", "gap_rank"
    )
    assert list(result.feature) == list("bcabca")
    assert_close(result.z_gap, [-1, 1, 0, 1, -1, 0])


@pytest.mark.parametrize("method", ["tree", "forest", "discriminant"])
def test_classifiers_support_multiclass_string_labels(blobs, method):
    train_df = blobs.where("id < 400")
    if method == "discriminant":
        model = fit_discriminant(train_df, ["a", "b"], "kind")
    else:
        model = trees.classify(
            trees.build_training_set(train_df, "id", ["a", "b"], "kind"), method
        )
    result = to_sorted_pandas(model.transform(blobs.where("id >= 400")))
    assert (result.predicted == result.kind).mean() > 0.97


def test_boosting_supports_at_most_two_classes(blobs):
    with pytest.raises(FitError, match="two classes"):
        trees.classify(
            trees.build_training_set(blobs, "id", ["a", "b"], "kind"), "boosting"
        )
    model = trees.classify(
        trees.build_training_set(blobs.where("kind = 'x'"), "id", ["a", "b"], "kind"),
        "boosting",
    )
    assert [model.with_probability(blobs, label, "p").first().p for label in "xy"] == [
        1,
        0,
    ]


def test_tree_without_splits_has_single_rule(spark):
    df = make_df(spark, x=[1, 2, 3], y=[4, 4, 4])
    tree = trees.tree_regression(trees.build_training_set(df, "id", ["x"], "y"))
    assert tree.rule_table(spark).collect() == [(0, "true", 4)]
