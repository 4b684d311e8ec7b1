"""Ingestion, exploratory analysis and preprocessing jobs for the wine features."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill.functions.columns import as_array
from eigenmill.operators import association, exploration, features, profiling
from eigenmill.operators.scaling import standardize
from eigenmill.plans.wine.inputs import FEATURES, KEY, TARGET, complete, load_samples
from eigenmill.sources import lab_csv
from eigenmill.sources.storage import Folder
from eigenmill.sources.tables import load_table

__all__ = [
    "apply_row_function",
    "boxplot_stats_approx",
    "column_moments",
    "correlation_matrix",
    "load_lab_dataset",
    "preview_rows",
    "select_features",
    "standardize_features",
]

# The pKa of sulfurous acid, which determines the fraction of free sulfur dioxide in its active, molecular form.
SULFUROUS_ACID_PKA = 1.81


def load_lab_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str = "lab_samples",
) -> DataFrame:
    """Save the raw lab feed as a named CSV dataset and parse it into a typed wine table.

    Writes the dataset, the typed `samples` table and a `quarantine` table with the raw text of each rejected line.
    """
    with Folder.for_output(spark, output_dir).new_run() as run:
        lab_csv.write_dataset(
            load_table(spark, data_dir, "lab_feed"), run.path, dataset
        )
        parsed_df = lab_csv.read_dataset(spark, run.path, dataset)
        return run.write_tables(
            samples=lab_csv.select_valid_samples(parsed_df),
            quarantine=lab_csv.select_rejected_lines(parsed_df),
        )[0]


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five wines with the smallest ids."""
    return profiling.preview(load_samples(spark, data_dir), [KEY])


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's count, mean, standard deviation and range to compare feature scales."""
    return profiling.column_moments(load_samples(spark, data_dir), FEATURES)


def boxplot_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each feature per winery. Scales to groups of any size."""
    wines_df = load_samples(spark, data_dir).where("winery_id IS NOT NULL")
    return exploration.boxplot_stats_approx(wines_df, FEATURES, by=["winery_id"])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the features over complete rows."""
    return association.correlation_matrix(load_samples(spark, data_dir), FEATURES)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each feature to zero mean and unit variance, fitted on complete rows. Quality is left unchanged."""
    return standardize(
        features.select_features(
            load_samples(spark, data_dir), [KEY, *FEATURES, TARGET]
        ),
        FEATURES,
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce dimensionality by selecting the four features most correlated with quality."""
    wines_df = complete(spark, data_dir)
    selected_cols = features.select_top_correlated(wines_df, FEATURES, TARGET, 4)
    names_col = F.lit(selected_cols).alias("feature_names")
    values_col = as_array(selected_cols).alias("feature_values")
    return wines_df.select(KEY, names_col, values_col, F.col(TARGET).alias("target"))


def apply_row_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each wine's molecular sulfur dioxide with a Python UDF."""
    wines_df = load_samples(spark, data_dir)
    input_cols = ["free_sulfur_dioxide", "ph"]
    result_df = features.apply_function(
        wines_df, _molecular_so2, input_cols, "molecular_so2", "double"
    )
    return result_df.select(KEY, "molecular_so2")


def _molecular_so2(free: pd.Series, ph: pd.Series) -> pd.Series:
    return free.where(np.isfinite(free)) / (
        1 + 10 ** (ph.where(ph.between(0, 14)) - SULFUROUS_ACID_PKA)
    )
