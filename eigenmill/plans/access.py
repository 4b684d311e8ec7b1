"""Anomaly detection on the website's access log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eigenmill.operators import profiling
from eigenmill.operators.anomalies import flag_zscore_outliers, flag_density_outliers
from eigenmill.operators.joins import BLOCK, LookupTable, find_skewed_blocks
from eigenmill.sources.storage import checkpoint
from eigenmill.sources.tables import load_table

__all__ = [
    "detect_access_density_outliers",
    "detect_unusual_access",
    "profile_columns_approx",
]

TABLE = "access_log"
ERROR_CONDITION = "status_code >= 400"
VISITOR_DAY_KEYS = ("visitor_id", "visit_date")

# Maps each visitor-day measure to its source column and SQL aggregate expression.
MEASURES = {
    "requests": ("request_id", "count(*)"),
    "errors": ("status_code", f"count_if({ERROR_CONDITION})"),
    "total_bytes": ("bytes_sent", "sum(if(bytes_sent > 0, bytes_sent, 0))"),
    "paths": ("url_path", "count(DISTINCT url_path)"),
}


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw log cheaply, with exact null counts and approximate distinct counts for every column."""
    return profiling.profile_columns_approx(load_table(spark, data_dir, TABLE))


def detect_unusual_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag visitor-days with a high z-score for requests, errors, bytes or distinct paths."""
    return flag_zscore_outliers(
        _aggregate_visitor_days(spark, data_dir, list(MEASURES)), list(MEASURES)
    )


def detect_access_density_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag visitor-days whose traffic is labeled as noise by density-based clustering."""
    measures = ["requests", "errors", "total_bytes"]
    return flag_density_outliers(
        _aggregate_visitor_days(spark, data_dir, measures), VISITOR_DAY_KEYS, measures
    )


def _aggregate_visitor_days(
    spark: SparkSession, data_dir: str, measures: Sequence[str]
) -> DataFrame:
    """Aggregate the measures by non-null visitor and date, counting duplicate requests once.

    Skewed visitor-days that are too large for one task, such as a shared gateway's, are detected first and
    aggregated separately.
    """
    source_cols = dict.fromkeys(
        ["request_id", *(MEASURES[name][0] for name in measures)]
    )
    requests = (
        load_table(spark, data_dir, TABLE)
        .filter("visitor_id IS NOT NULL")
        .selectExpr("visitor_id", "date(requested_at) AS visit_date", *source_cols)
    )
    keyed_df = requests.withColumn(BLOCK, F.xxhash64(*VISITOR_DAY_KEYS))
    skewed_keys_df = checkpoint(find_skewed_blocks(keyed_df))
    if skewed_keys_df.isEmpty():
        return checkpoint(_measure_whole_days(requests, measures))
    skew_lookup = LookupTable(skewed_keys_df, [BLOCK])
    regular_df, skewed_df = (
        skew_lookup.attach(keyed_df, how).drop(BLOCK) for how in ("anti", "inner")
    )
    return checkpoint(
        _measure_whole_days(regular_df, measures).union(
            _aggregate_skewed_days(skewed_df, measures)
        )
    )


def _measure_whole_days(requests: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate with one shuffle by visitor-day and one sort that makes equal paths and duplicate rows adjacent."""
    agg_exprs = {name: MEASURES[name][1] for name in measures}
    sort_cols = sorted(
        requests.drop(*VISITOR_DAY_KEYS).columns, key=lambda name: name != "url_path"
    )
    day_window = Window.partitionBy(*VISITOR_DAY_KEYS)
    ordered_window = day_window.orderBy(*sort_cols)
    window_cols = {
        "place": F.row_number().over(ordered_window),
        "first_copy": F.rank().over(ordered_window),
    }
    if "paths" in measures:
        window_cols["new_path"] = F.nullif(
            "url_path", F.lag("url_path").over(ordered_window)
        )
        agg_exprs["paths"] = "count(new_path)"
    deduplicated_df = requests.withColumns(window_cols).filter("place = first_copy")
    # A window aggregate reuses the sorted rows, whereas a groupBy would also hold a hash table in memory.
    totals_df = deduplicated_df.withColumns(
        {name: F.expr(sql).over(day_window) for name, sql in agg_exprs.items()}
    )
    return totals_df.filter("place = 1").select(*VISITOR_DAY_KEYS, *measures)


def _aggregate_skewed_days(requests: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate with shuffles by request, path and day, which distribute even a single visitor-day across all tasks."""
    grouped = requests.distinct().groupBy(*VISITOR_DAY_KEYS)
    return grouped.agg(*(F.expr(f"{MEASURES[name][1]} AS {name}") for name in measures))
