"""PCA on any table, given only its name, key column and target column."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill.functions.columns import all_finite, as_array, column, select_columns
from eigenmill.operators import loadings
from eigenmill.operators.features import numeric_features
from eigenmill.operators.pca import (
    DEFAULT_EXPLAINED_VARIANCE_RATIO,
    ComponentChoice,
    fit_pca,
    pca_scores,
)
from eigenmill.session import run_concurrently
from eigenmill.sources.storage import Folder, cached
from eigenmill.sources.tables import load_table

__all__ = ["pca_any_table"]

TABLES = {
    "car_listings": ("listing_id", "price"),
    "patient_exams": ("exam_id", "diseased"),
}


def pca_any_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Mapping[str, Sequence[str]] = TABLES,
    n_components: ComponentChoice = DEFAULT_EXPLAINED_VARIANCE_RATIO,
) -> DataFrame:
    """Infer each table's numeric features and reduce them to the components that explain over 80% of the variance.

    `tables` maps each table name to its key and target columns. `reduce_table` writes each result to a
    subdirectory named after the table.
    """
    folder = Folder.for_output(spark, output_dir)
    jobs = (
        partial(
            reduce_table,
            data_dir,
            name,
            *tables[name],
            folder.child(name),
            n_components
        )
        for name in tables
    )
    return reduce(lambda a, b: a.union(b), run_concurrently(spark, *jobs))


def reduce_table(
    data_dir: str,
    name: str,
    key: str,
    target: str,
    folder: Folder,
    n_components: ComponentChoice = DEFAULT_EXPLAINED_VARIANCE_RATIO,
) -> DataFrame:
    """Run PCA on the deduplicated, complete rows of one table. Raises `SchemaError` or `FitError` on failure.

    Writes `scores`, `explained_variance`, `loadings`, the model, and a `columns` document that lists the feature
    columns and the excluded columns.
    """
    spark = folder.spark
    source_df = load_table(spark, data_dir, name)
    features = numeric_features(source_df, key, target)
    selected_cols = [key, *features, target]
    with cached(
        select_columns(source_df.filter(all_finite(features)).distinct(), selected_cols)
    ) as valid_df:
        model = fit_pca(valid_df, features, n_components)
        with folder.new_run() as run:
            model.save(run)
            run.write_document(
                "columns",
                {
                    "features": features,
                    "left_out": source_df.drop(*selected_cols).columns,
                },
            )
            scores_df, *_ = run.write_tables(
                scores=pca_scores(model, valid_df, key, target),
                explained_variance=loadings.explained_variance(spark, model),
                loadings=loadings.loadings(spark, model),
            )
    return scores_df.select(
        F.lit(name).alias("table_name"),
        column(key).alias("row_id"),
        F.lit(features).alias("features"),
        as_array(model.names).alias("scores"),
        F.col("target").try_cast("double"),
    )
