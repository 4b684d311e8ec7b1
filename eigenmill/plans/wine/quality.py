"""Regression and classification jobs that predict a wine's quality grade from its features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill.operators.discriminant import fit_discriminant
from eigenmill.operators.features import (
    SPLIT,
    get_test_rows,
    train_test_split,
    get_train_rows,
)
from eigenmill.operators.linear import PREDICTED, fit_linear_regression
from eigenmill.operators.neighbours import knn_regression
from eigenmill.operators.pca import DEFAULT_EXPLAINED_VARIANCE_RATIO, fit_pca
from eigenmill.plans.wine.inputs import FEATURES, KEY, TARGET, complete

__all__ = ["knn_regression_approx", "pca_quality_classifier", "pca_regression"]

# Search radius as a fraction of the distance to the fifth-nearest neighbour. Gives about 90% recall in 11 dimensions.
NEIGHBOUR_RADIUS = 0.4


def pca_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of quality on the components that explain over 80% of the variance.

    Rows with a null quality are included in the PCA fit but excluded from the regression.
    """
    wines_df = complete(spark, data_dir)
    pca_model = fit_pca(wines_df, FEATURES, DEFAULT_EXPLAINED_VARIANCE_RATIO)
    model = fit_linear_regression(
        pca_model.transform(wines_df.filter(F.col(TARGET).isNotNull())),
        pca_model.names,
        TARGET,
    )
    metric_cols = {
        "n_rows": F.lit(model.summary.n_rows).cast("bigint"),
        "r2": F.lit(model.summary.r2).cast("double"),
    }
    return (
        model.term_table(spark)
        .select("term", "coefficient", "t_value")
        .withColumns(metric_cols)
    )


def pca_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each complete row's quality from six PCA scores, fitting both models on the training set only."""
    wines_df = train_test_split(complete(spark, data_dir), KEY)
    pca_model = fit_pca(get_train_rows(wines_df), FEATURES, 6)
    scores_df = pca_model.transform(wines_df)
    predictions_df = fit_discriminant(
        get_train_rows(scores_df), pca_model.names, TARGET
    ).transform(scores_df)
    return predictions_df.selectExpr(KEY, SPLIT, f"{TARGET} AS target", PREDICTED)


def knn_regression_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test row's quality from its five approximate nearest neighbours among labelled training rows."""
    wines_df = train_test_split(complete(spark, data_dir), KEY)
    predictions_df = knn_regression(
        get_train_rows(wines_df),
        get_test_rows(wines_df),
        KEY,
        FEATURES,
        TARGET,
        reach=NEIGHBOUR_RADIUS,
        keep=[TARGET],
    )
    return predictions_df.selectExpr(
        KEY,
        f"{TARGET} AS target",
        "sort_array(neighbours.id) AS neighbour_ids",
        PREDICTED,
    )
