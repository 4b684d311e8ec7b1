"""PCA jobs on the wine spectrometer scans. Only scans with 128 finite bands are used."""

from pyspark.sql import DataFrame, SparkSession

from eigenmill.operators import joins
from eigenmill.operators.array_pca import (
    fit_randomized_pca,
    project_arrays,
    fit_array_pca,
)
from eigenmill.plans.wine.inputs import KEY, TARGET, load_samples
from eigenmill.sources.storage import Folder, checkpoint
from eigenmill.sources.tables import load_table, create_local_df

__all__ = ["attach_target", "pca_wide_approx", "pca_wide_compression"]

TABLE = "wine_spectra"
SPECTRUM = "absorbance"
N_BANDS = 128


def pca_wide_compression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compress scans to PCA scores that retain over 95% of the variance, and save the model for reconstruction."""
    scans_df = load_table(spark, data_dir, TABLE)
    model = fit_array_pca(scans_df, SPECTRUM, N_BANDS, 0.95)
    with Folder.for_output(spark, output_dir).new_run() as run:
        model.save(run)
        return run.write_table(
            "scores", project_arrays(model, scans_df, SPECTRUM, ["scan_id"])
        )


def pca_wide_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top eight components with randomized PCA, which suits data too wide for an exact decomposition."""
    model = fit_randomized_pca(load_table(spark, data_dir, TABLE), SPECTRUM, N_BANDS, 8)
    rows = (
        (i, model.n_rows, *values)
        for i, values in enumerate(zip(model.ratios, model.axes.tolist()), 1)
    )
    return create_local_df(
        spark,
        rows,
        "component int, n_rows bigint, ratio double, loadings array<double>",
    )


def attach_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scan's first two PCA scores with its quality grade from the samples table."""
    scans_df = load_table(spark, data_dir, TABLE)
    scores_df = project_arrays(
        fit_array_pca(scans_df, SPECTRUM, N_BANDS, 2),
        scans_df,
        SPECTRUM,
        ["scan_id", KEY],
    )
    flattened_df = checkpoint(
        scores_df.selectExpr("scan_id", KEY, "scores[0] AS pc1", "scores[1] AS pc2")
    )
    return joins.attach_target(flattened_df, load_samples(spark, data_dir), KEY, TARGET)
