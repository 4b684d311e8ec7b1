"""Per-column summary statistics computed in a single pass."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from eigenmill.functions.columns import (
    column,
    column_name_literal,
    null_if_not_finite,
    quote,
    require_columns,
    require_numeric,
)
from eigenmill.sources.tables import create_local_df

# Merging partial aggregates introduces rounding error, so detect constant columns exactly by comparing min and max.
STD_DEV = "if(min({x}) = max({x}), 0D, stddev_pop({x}))"
SKEWNESS = "if(min({x}) < max({x}), skewness({x}), NULL)"
LOG_SKEWNESS = "if(min({x}) < max({x}) AND min({x}) > -1, skewness(log1p({x})), NULL)"

SKEW_THRESHOLD = 1.0
MAX_CATEGORICAL_LEVELS = 20
# 2^14 registers give the HyperLogLog sketch a standard error of 0.8%.
_SKETCH_PRECISION_BITS = 14


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    aggregations: Mapping[str, str],
    label: str = "column_name",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row of aggregates per group and column. Each aggregation is SQL in which `{x}` is the column.

    The table is aggregated in wide format and only the results are unpivoted. Supports streaming DataFrames.
    """
    require_columns(df, [*columns, *by])

    def build_struct_expr(name: str) -> str:
        fields = (
            f"{sql.format(x=quote(name))} AS {quote(alias)}"
            for alias, sql in aggregations.items()
        )
        return f"struct({column_name_literal(name)} AS {quote(label)}, {', '.join(fields)})"

    records = F.expr(f"array({', '.join(map(build_struct_expr, columns))})").alias(
        "_records"
    )
    return (
        df.groupBy(*map(column, by))
        .agg(records)
        .selectExpr(*map(quote, by), "inline(_records)")
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows in the given order, without a full sort."""
    return df.orderBy(*map(column, order_by)).limit(n)


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, missing count, mean, population stddev, min, max and range of each column's finite values."""
    require_numeric(df, columns)
    aggregations = {
        "n_values": "count({x})",
        "n_missing": "count(*) - count({x})",
        "mean_value": "avg(double({x}))",
        "std_dev": STD_DEV,
        "min_value": "double(min({x}))",
        "max_value": "double(max({x}))",
        "value_range": "double(max({x})) - double(min({x}))",
    }
    return aggregate_per_column(
        null_if_not_finite(df, columns), columns, aggregations, label="feature"
    )


def compute_column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the min and max finite value of each column, omitting columns with no finite values."""
    require_numeric(df, columns)
    aggregations = {"low": "double(min({x}))", "high": "double(max({x}))"}
    rows = aggregate_per_column(
        null_if_not_finite(df, columns), columns, aggregations
    ).collect()
    return {name: (low, high) for name, low, high in rows if low is not None}


def skewness_report(
    df: DataFrame, columns: Sequence[str], threshold: float = SKEW_THRESHOLD
) -> DataFrame:
    """Report each column's population skewness before and after ln(1 + x), and whether it needs a log transform.

    A column with a value of -1 or less is never flagged, because the transform is undefined there.
    """
    require_numeric(df, columns)
    aggregations = {
        "n_values": "count({x})",
        "skewness": SKEWNESS,
        "log_skewness": LOG_SKEWNESS,
    }
    report = aggregate_per_column(
        null_if_not_finite(df, columns), columns, aggregations
    )
    return report.withColumn(
        "needs_log", F.col("log_skewness").isNotNull() & (F.col("skewness") > threshold)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, kind, and the ML task it implies as a target."""
    # One count(DISTINCT) per column would expand each row once per column at full width. Stacking the columns
    # with one value column per data type produces as many rows, but each is only a few fields wide.
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))
    value_cols = [f"slot{i}" for i in range(len(data_types))]
    stack_args = (
        f"{index}, {quote(field.name)} IS NULL, "
        + ", ".join(
            quote(field.name) if field.dataType == data_type else "NULL"
            for data_type in data_types
        )
        for index, field in enumerate(df.schema)
    )
    stacked_df = df.selectExpr(
        f"stack({len(df.columns)}, {', '.join(stack_args)})"
    ).toDF("position", "missing", *value_cols)
    agg_exprs = map(
        F.expr, ["sum(count)", "sum(if(missing, count, 0))", "count_if(NOT missing)"]
    )
    totals_df = (
        stacked_df.groupBy(stacked_df.columns)
        .count()
        .groupBy("position")
        .agg(*agg_exprs)
    )
    counts = {row.position: row[1:] for row in totals_df.collect()}
    task_by_kind = {"continuous": "regression", "categorical": "classification"}
    rows = []
    for index, field in enumerate(df.schema):
        n_rows, n_null, n_distinct = counts.get(index, (0, 0, 0))
        kind = _infer_column_kind(field, n_distinct)
        rows.append(
            (
                field.name,
                index,
                n_rows,
                n_null,
                n_distinct,
                kind,
                task_by_kind.get(kind),
            )
        )
    return create_local_df(
        df.sparkSession,
        rows,
        "column_name string, column_index int, n_rows bigint, n_null bigint, n_distinct bigint, "
        "kind string, task string",
    )


def profile_columns_approx(df: DataFrame) -> DataFrame:
    """Return each column's null count and approximate distinct count. Only one small sketch per task is shuffled."""
    sketch_expr = f"hll_sketch_agg(if({{x}} IS NULL, NULL, xxhash64({{x}})), {_SKETCH_PRECISION_BITS})"
    aggregations = {
        "n_rows": "count(*)",
        "n_null": "count(*) - count({x})",
        "distinct_estimate": f"hll_sketch_estimate({sketch_expr})",
    }
    return aggregate_per_column(df, df.columns, aggregations)


def _infer_column_kind(field: StructField, n_distinct: int) -> str:
    if field.name.endswith("_id"):
        return "id"
    if isinstance(field.dataType, TimestampType | TimestampNTZType | DateType):
        return "time"
    if isinstance(field.dataType, NumericType) and n_distinct > MAX_CATEGORICAL_LEVELS:
        return "continuous"
    return "categorical"
