"""Streaming jobs. Each processes the input that arrived since its last run and returns its full output table.

Rerun a job with the same `output_dir` to resume it: that directory holds the checkpoint, the output and the model,
which is fitted on the first run and never refitted.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill.functions.columns import (
    all_finite,
    as_array,
    null_if_negative,
    null_if_not_finite,
)
from eigenmill.operators.linear import (
    LinearModel,
    fit_min_norm_model,
    predict_residuals,
)
from eigenmill.operators.moments import compute_moments
from eigenmill.operators.naive_bayes import NaiveBayesClassifier, fit_naive_bayes
from eigenmill.operators.pca import DEFAULT_EXPLAINED_VARIANCE_RATIO, PcaModel
from eigenmill.operators.profiling import STD_DEV, aggregate_per_column
from eigenmill.plans import access, messages
from eigenmill.plans.cars import inputs as cars
from eigenmill.plans.wine import inputs as wine
from eigenmill.session import run_concurrently
from eigenmill.sources import lab_csv
from eigenmill.sources.storage import Folder
from eigenmill.streaming.runner import (
    append_to_table,
    for_each_batch,
    deduplicate_stream,
    read_stream,
)
from eigenmill.streaming.tables import AppendTable, UpsertTable, get_latest_rows

__all__ = [
    "stream_access_alerts",
    "stream_lab_score_upsert",
    "stream_pca_scores",
    "stream_price_residuals",
    "stream_running_moments",
    "stream_spam_filter",
]

MIN_ALERT_ERRORS = 10


def stream_pca_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project incoming wine samples onto the saved principal components. Incomplete samples get null scores."""
    folder = Folder.for_output(spark, output_dir)
    model = PcaModel.load(
        _ensure_saved_model(
            folder,
            lambda: wine.fit_components(
                spark, data_dir, DEFAULT_EXPLAINED_VARIANCE_RATIO
            ),
        )
    )
    scores_col = F.when(F.col("PC1").isNotNull(), as_array(model.names)).alias("scores")
    scored_df = model.transform(read_stream(spark, data_dir, wine.TABLE))
    return append_to_table(
        scored_df.select(wine.KEY, scores_col, F.col(wine.TARGET).alias("target")),
        folder,
        "scores",
    )


def stream_lab_score_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each sample's first two PCA scores from the lab feed, including corrections and late-arriving files.

    The line with the latest export time takes precedence, regardless of arrival order. Lines that cannot be scored,
    other than headers and blank lines, are written to the `quarantine` table.
    """
    folder = Folder.for_output(spark, output_dir)
    model = PcaModel.load(
        _ensure_saved_model(folder, lambda: wine.fit_components(spark, data_dir, 2))
    )
    raw_df = read_stream(spark, data_dir, "lab_feed")
    parsed_df = lab_csv.parse_lines(raw_df)
    is_valid = F.coalesce(all_finite(model.features), F.lit(False))
    order_by = ["exported_at", "line_id"]

    def score_batch(batch_df: DataFrame) -> DataFrame:
        projected_df = model.transform(batch_df.filter(is_valid))
        return projected_df.selectExpr(
            wine.KEY, *order_by, "PC1 AS pc1", "PC2 AS pc2", f"{wine.TARGET} AS target"
        )

    scores_table = UpsertTable(
        folder.child("scores"), score_batch(parsed_df).schema, [wine.KEY], order_by
    )
    quarantine_table = AppendTable(folder.child("quarantine"), raw_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = batch_df.filter(
            ~is_valid & (F.col(lab_csv.STATUS) != lab_csv.SKIPPED)
        ).select(raw_df.columns)
        run_concurrently(
            batch_df.sparkSession,
            lambda: scores_table.write(
                get_latest_rows(score_batch(batch_df), [wine.KEY], order_by), batch_id
            ),
            lambda: quarantine_table.write(invalid_df, batch_id),
        )

    for_each_batch(parsed_df, folder, write_batch)
    return scores_table.read().drop("exported_at")


def stream_price_residuals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the predicted log price and residual once per incoming listing, using the saved regression model."""
    folder = Folder.for_output(spark, output_dir)

    def fit_model() -> LinearModel:
        moments = compute_moments(cars.priced(spark, data_dir), cars.MODEL_COLUMNS)
        return fit_min_norm_model(moments, cars.PREDICTORS, cars.LOG_PRICE)

    model = LinearModel.load(_ensure_saved_model(folder, fit_model))
    listings_df = read_stream(spark, data_dir, cars.TABLE)
    cleaned_df = null_if_negative(listings_df, cars.PREDICTORS).withColumn(
        cars.LOG_PRICE, cars.log_price()
    )
    residuals_df = predict_residuals(model, cleaned_df).select(
        cars.KEY, cars.PRICE, "predicted", "residual"
    )
    return append_to_table(
        deduplicate_stream(residuals_df, cars.KEY), folder, "residuals"
    )


def stream_running_moments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running count, mean and population standard deviation per winery and feature."""
    folder = Folder.for_output(spark, output_dir)
    samples_df = read_stream(spark, data_dir, wine.TABLE).filter(
        "winery_id IS NOT NULL"
    )
    agg_exprs = {"n_values": "count({x})", "mean_value": "avg({x})", "std_dev": STD_DEV}
    moments_df = aggregate_per_column(
        null_if_not_finite(samples_df, wine.FEATURES),
        wine.FEATURES,
        agg_exprs,
        "feature",
        ["winery_id"],
    )
    table = UpsertTable(
        folder.child("moments"), moments_df.schema, ["winery_id", "feature"]
    )
    for_each_batch(
        moments_df.filter("n_values > 0"), folder, table.write, mode="update"
    )
    return table.read()


def stream_access_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count requests per visitor and clock hour, and flag hours with a high error count and error rate."""
    folder = Folder.for_output(spark, output_dir)
    # Avoid date_trunc, which converts through the session time zone and is affected by daylight-saving gaps.
    hour_start_expr = "cast(date(requested_at) AS timestamp_ntz) + make_dt_interval(0, hour(requested_at))"
    requests_df = (
        read_stream(spark, data_dir, access.TABLE)
        .filter("visitor_id IS NOT NULL")
        .selectExpr(
            "request_id",
            "visitor_id",
            f"{hour_start_expr} AS hour_start",
            f"{access.ERROR_CONDITION} AS failed",
        )
    )
    hourly_df = (
        deduplicate_stream(requests_df, "request_id")
        .groupBy("visitor_id", "hour_start")
        .agg(F.count("*").alias("requests"), F.count_if("failed").alias("errors"))
        .withColumn(
            "alert", F.expr(f"errors >= {MIN_ALERT_ERRORS} AND 2 * errors > requests")
        )
    )
    table = UpsertTable(
        folder.child("visitor_hours"), hourly_df.schema, ["visitor_id", "hour_start"]
    )
    for_each_batch(hourly_df, folder, table.write, mode="update")
    return table.read()


def stream_spam_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming messages and classify them with the saved naive Bayes model."""
    folder = Folder.for_output(spark, output_dir)
    key_col, text_col = messages.KEY, messages.TEXT

    def fit_model() -> NaiveBayesClassifier:
        return fit_naive_bayes(
            messages.load_messages(spark, data_dir).distinct(), text_col, messages.LABEL
        )

    model = NaiveBayesClassifier.load(_ensure_saved_model(folder, fit_model))
    messages_df = deduplicate_stream(
        read_stream(spark, data_dir, messages.TABLE).select(key_col, text_col), key_col
    )

    def classify_batch(batch_df: DataFrame) -> DataFrame:
        return model.transform(batch_df, text_col).selectExpr(
            key_col, "log_odds", "log_odds > 0 AS predicted"
        )

    table = AppendTable(
        folder.child("verdicts"),
        classify_batch(spark.createDataFrame([], messages_df.schema)).schema,
    )
    for_each_batch(
        messages_df,
        folder,
        lambda batch_df, batch_id: table.write(classify_batch(batch_df), batch_id),
    )
    return table.read()


def _ensure_saved_model(folder: Folder, fit_model: Callable[[], Any]) -> Folder:
    """Return the folder of the job's saved model, fitting and saving one first if none exists."""
    model_folder = folder.child("model")
    if not model_folder.runs():
        with model_folder.new_run() as run:
            fit_model().save(run)
    return model_folder.latest_run()
