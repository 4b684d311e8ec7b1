"""Binary classification metrics at every probability threshold: exact precision-recall and ROC curves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill.functions.columns import column, select_columns, quote, require_columns
from eigenmill.operators.cumulative import running_totals
from eigenmill.operators.joins import LookupTable
from eigenmill.sources.storage import checkpoint

METRICS = ("precision", "recall", "false_alarm_rate", "auc")


def threshold_curve(
    df: DataFrame, probability_col: str, label_col: str, group_col: str
) -> DataFrame:
    """Return `METRICS` per group and distinct probability, classifying rows at or above that threshold as positive.

    `auc` is the group's fraction of correctly ranked positive-negative pairs, with ties counted as half. A metric
    with a zero denominator is null. Rows with a null probability, label or group are dropped. The input is
    scanned twice.
    """
    require_columns(df, [probability_col, label_col, group_col])
    predictions_df = df.select(
        column(group_col), column(probability_col), column(label_col).cast("boolean")
    ).toDF("part", "cutoff", "label")
    label_counts = F.count_if("label").alias("hits"), F.count_if(~F.col("label")).alias(
        "alarms"
    )
    counts_df = predictions_df.dropna().groupBy("part", "cutoff").agg(*label_counts)
    curve_df = checkpoint(
        running_totals(
            counts_df, F.desc("cutoff"), ["hits", "alarms"], ["part"]
        ).selectExpr(
            "part",
            "cutoff",
            "hits_so_far / (hits_so_far + alarms_so_far) AS precision",
            "try_divide(hits_so_far, hits_total) AS recall",
            "try_divide(alarms_so_far, alarms_total) AS false_alarm_rate",
            "try_divide(alarms, alarms_total) * try_divide(hits_so_far - hits / 2, hits_total) AS area",
        )
    )
    auc_lookup = LookupTable(
        checkpoint(curve_df.groupBy("part").agg(F.sum("area").alias("auc"))), ["part"]
    )
    return auc_lookup.attach(curve_df).selectExpr(
        f"part AS {quote(group_col)}", f"cutoff AS {quote(probability_col)}", *METRICS
    )


def with_threshold_metrics(
    df: DataFrame, probability_col: str, label_col: str, group_col: str
) -> DataFrame:
    """Add the `threshold_curve` metrics to each row, using the row's own probability as the threshold."""
    checkpointed_df = checkpoint(df)
    curve_lookup = LookupTable(
        threshold_curve(checkpointed_df, probability_col, label_col, group_col),
        [group_col, probability_col],
    )
    return select_columns(curve_lookup.attach(checkpointed_df), [*df.columns, *METRICS])
