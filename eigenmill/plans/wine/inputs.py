"""Shared inputs for the wine jobs. A row is complete if all 11 of its features are finite."""

from pyspark.sql import DataFrame, SparkSession

from eigenmill.functions.columns import all_finite, require_columns, require_numeric
from eigenmill.operators.features import drop_target
from eigenmill.operators.pca import (
    DEFAULT_EXPLAINED_VARIANCE_RATIO,
    ComponentChoice,
    PcaModel,
    fit_pca,
)
from eigenmill.sources.schemas import WINE_FEATURES
from eigenmill.sources.tables import load_table

TABLE = "wine_samples"
KEY = "sample_id"
FEATURES = WINE_FEATURES
TARGET = "quality"


def load_samples(
    spark: SparkSession, data_dir: str, table_name: str = TABLE
) -> DataFrame:
    """Load all wine samples. Raises `SchemaError` unless the key, target and numeric feature columns exist."""
    df = load_table(spark, data_dir, table_name)
    require_columns(df, [KEY])
    require_numeric(drop_target(df, TARGET), FEATURES)
    return df


def complete(spark: SparkSession, data_dir: str, table_name: str = TABLE) -> DataFrame:
    return load_samples(spark, data_dir, table_name).filter(all_finite(FEATURES))


def fit_components(
    spark: SparkSession,
    data_dir: str,
    n_components: ComponentChoice = DEFAULT_EXPLAINED_VARIANCE_RATIO,
) -> PcaModel:
    """Fit a PCA model on the complete rows."""
    return fit_pca(complete(spark, data_dir), FEATURES, n_components)
