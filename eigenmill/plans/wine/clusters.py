"""Clustering jobs on the standardized features or principal components of wines with complete features."""

import math
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill.errors import FitError
from eigenmill.operators import cluster_profile as profiles
from eigenmill.operators.dbscan import dbscan
from eigenmill.operators.hierarchy import (
    AgglomerativeTree,
    fit_agglomerative_tree,
    fit_divisive_tree,
)
from eigenmill.operators.kmeans import (
    CLUSTER,
    KMeansModel,
    best_by_silhouette,
    fit_kmeans,
    fit_kmeans_range,
    refine_centres,
)
from eigenmill.operators.pca import DEFAULT_EXPLAINED_VARIANCE_RATIO, fit_pca
from eigenmill.operators.profiling import preview
from eigenmill.operators.radius import choose_radius
from eigenmill.operators.scaling import fit_scaler, standardize
from eigenmill.plans.wine.inputs import FEATURES, KEY, TARGET, complete, load_samples
from eigenmill.sources.storage import Folder
from eigenmill.sources.tables import create_local_df

__all__ = [
    "cluster_profile",
    "dbscan_choose_radius",
    "dbscan_clusters",
    "hierarchical_cut",
    "hierarchical_merge",
    "hierarchical_split",
    "kmeans_choose_k",
    "kmeans_clusters",
    "kmeans_given_centres",
    "pca_clustering",
    "wine_cluster_study",
]

N_CLUSTERS = 4
CLUSTER_COUNTS = range(2, 9)


def kmeans_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run k-means with k=4 and return each wine's cluster and distance to the cluster mean. Writes the centroids."""
    wines_df = standardize(complete(spark, data_dir), FEATURES)
    model = fit_kmeans(wines_df, FEATURES, N_CLUSTERS)
    Folder.for_output(spark, output_dir).report("kmeans", asdict(model))
    return model.transform(wines_df, from_means=True).select(KEY, CLUSTER, "distance")


def kmeans_given_centres(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run up to 20 k-means iterations, initialized from the four wines with the smallest ids for reproducibility.

    Writes the centroids, the iteration count and whether the fit converged.
    """
    wines_df = standardize(complete(spark, data_dir), FEATURES)
    initial_centroids = preview(wines_df, [KEY], N_CLUSTERS).select(*FEATURES).collect()
    if len(initial_centroids) < N_CLUSTERS:
        raise FitError(
            f"{N_CLUSTERS} centres need at least as many complete rows, found {len(initial_centroids)}"
        )
    model = refine_centres(wines_df, FEATURES, initial_centroids)
    Folder.for_output(spark, output_dir).report("kmeans", asdict(model))
    return model.transform(wines_df).select(KEY, CLUSTER, "distance")


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for k from 2 to 8 and flag the k with the best silhouette score."""
    wines_df = standardize(complete(spark, data_dir), FEATURES)
    return _build_candidate_table(
        spark, fit_kmeans_range(wines_df, FEATURES, CLUSTER_COUNTS)
    )


def pca_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means with k=4 on the principal components that explain over 80% of the variance."""
    wines_df = complete(spark, data_dir)
    pca_model = fit_pca(wines_df, FEATURES, DEFAULT_EXPLAINED_VARIANCE_RATIO)
    scores_df = pca_model.keep(max(pca_model.n_components, 2)).transform(wines_df)
    clustered_df = fit_kmeans(scores_df, pca_model.names, N_CLUSTERS).transform(
        scores_df
    )
    return clustered_df.selectExpr(KEY, "PC1 AS pc1", "PC2 AS pc2", CLUSTER)


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN on the first three principal components, labelling outliers as noise.

    The radius scales inversely with the cube root of the row count to keep the expected neighbour count constant.
    """
    wines_df = complete(spark, data_dir)
    pca_model = fit_pca(wines_df, FEATURES, 3)
    return dbscan(
        pca_model.transform(wines_df),
        KEY,
        pca_model.names,
        6 / math.cbrt(pca_model.n_rows),
        10,
    )


def dbscan_choose_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the DBSCAN radius at the knee of the k-distance curve (k=10) over all wines."""
    wines_df = complete(spark, data_dir)
    pca_model = fit_pca(wines_df, FEATURES, DEFAULT_EXPLAINED_VARIANCE_RATIO)
    return choose_radius(
        pca_model.transform(wines_df), KEY, pca_model.names, min_samples=10
    )


def hierarchical_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run divisive clustering into eight clusters. Writes the `tree` table with each node's size and centroid."""
    wines_df = standardize(complete(spark, data_dir), FEATURES)
    tree = fit_divisive_tree(wines_df, FEATURES, leaves=8)
    with Folder.for_output(spark, output_dir).new_run() as run:
        run.write_table("tree", tree.node_table(spark))
    return tree.transform(wines_df).select(KEY, "leaf_path")


def hierarchical_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run agglomerative clustering with Ward linkage, starting from unit grid cells on the first two components."""
    return _build_ward_tree(spark, data_dir)[0].merge_table(spark)


def hierarchical_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the `hierarchical_merge` dendrogram into four clusters and return each wine's cluster."""
    tree, wines_df = _build_ward_tree(spark, data_dir)
    return tree.cut(wines_df, N_CLUSTERS).select(KEY, CLUSTER)


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each quality grade: row count, feature means and their standardized differences from the overall mean."""
    return profiles.cluster_profile(load_samples(spark, data_dir), TARGET, FEATURES)


def wine_cluster_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select k by silhouette score, write the cluster assignments and return a profile of each cluster.

    Writes `candidates`, the evaluated k values with their scores, and `clusters`, numbered by descending size. The
    profile is computed from the stored `clusters` table.
    """
    wines_df = complete(spark, data_dir)
    scaler = fit_scaler(wines_df, FEATURES)
    scaled_cols = [f"scaled_{feature}" for feature in FEATURES]
    scaled_df = scaler.transform(wines_df, scaled_cols)
    models = fit_kmeans_range(scaled_df, scaled_cols, CLUSTER_COUNTS)
    best_model = best_by_silhouette(models)
    size_rank = F.lit(np.argsort(np.argsort(-best_model.sizes, kind="stable")).tolist())
    clusters_df = best_model.transform(scaled_df).select(
        KEY, F.get(size_rank, CLUSTER).alias(CLUSTER), *FEATURES
    )
    with Folder.for_output(spark, output_dir).new_run() as run:
        stored_df, _ = run.write_tables(
            clusters=clusters_df, candidates=_build_candidate_table(spark, models)
        )
    return profiles.cluster_profile(stored_df, CLUSTER, FEATURES, scaler).drop(
        "gap_rank"
    )


def _build_candidate_table(spark: SparkSession, models: list[KMeansModel]) -> DataFrame:
    best_model = best_by_silhouette(models)
    return create_local_df(
        spark,
        (
            (
                len(m.centres),
                m.sizes.sum(),
                m.centres.tolist(),
                m.inertia,
                m.silhouette,
                m is best_model,
            )
            for m in models
        ),
        "k int, n_rows bigint, centres array<array<double>>, inertia double, silhouette double, best boolean",
    )


def _build_ward_tree(
    spark: SparkSession, data_dir: str
) -> tuple[AgglomerativeTree, DataFrame]:
    wines_df = complete(spark, data_dir)
    pca_model = fit_pca(wines_df, FEATURES, 2)
    grid_cols = {f"floor_{name}": F.floor(name) for name in pca_model.names}
    binned_df = pca_model.scaler.transform(pca_model.transform(wines_df)).withColumns(
        grid_cols
    )
    return fit_agglomerative_tree(binned_df, FEATURES, list(grid_cols)), binned_df
