"""PCA biplot jobs for the wine data: sample scores, loading vectors and derived metrics."""

from pyspark.sql import DataFrame, SparkSession

from eigenmill.operators import biplot
from eigenmill.operators.pca import fit_pca
from eigenmill.plans.wine.inputs import FEATURES, KEY, TARGET, complete, fit_components

__all__ = [
    "arrow_geometry",
    "arrow_similarity",
    "biplot_arrows",
    "biplot_points",
    "sample_alignment",
]


def biplot_points(
    spark: SparkSession, data_dir: str, x: str = "PC1", y: str = "PC2"
) -> DataFrame:
    """Project wines with no missing values onto two components, scaled for display and labelled with quality."""
    wines = complete(spark, data_dir)
    points = biplot.biplot_points(fit_pca(wines, FEATURES), wines, x, y)
    return points.selectExpr(KEY, "x", "y", f"{TARGET} AS target")


def biplot_arrows(
    spark: SparkSession, data_dir: str, x: str = "PC1", y: str = "PC2"
) -> DataFrame:
    """Return the endpoint, label position and label of each feature's loading vector."""
    return biplot.biplot_arrows(spark, fit_components(spark, data_dir, None), x, y)


def arrow_geometry(
    spark: SparkSession, data_dir: str, x: str = "PC1", y: str = "PC2"
) -> DataFrame:
    """Return each feature's importance in the biplot plane, its direction and its dominant component."""
    return biplot.arrow_geometry(spark, fit_components(spark, data_dir, None), x, y)


def arrow_similarity(
    spark: SparkSession, data_dir: str, x: str = "PC1", y: str = "PC2"
) -> DataFrame:
    """Compare the directions of each pair of loading vectors with the actual correlation of their features."""
    return biplot.arrow_similarity(spark, fit_components(spark, data_dir, None), x, y)


def sample_alignment(
    spark: SparkSession, data_dir: str, x: str = "PC1", y: str = "PC2"
) -> DataFrame:
    """Project wines with no missing values onto each loading vector and identify each wine's top feature."""
    wines = complete(spark, data_dir)
    alignments = biplot.sample_alignment(fit_pca(wines, FEATURES), wines, x, y)
    return alignments.select(KEY, "alignments", "top_feature", "top_alignment")
