"""Feature selection, feature engineering and train/test splitting. None of these operations shuffle data."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from eigenmill.functions.columns import (
    all_finite,
    column,
    select_columns,
    require_columns,
    require_numeric,
)
from eigenmill.functions.numeric import argsort_descending
from eigenmill.functions.sampling import TEST, TRAIN, assign_split
from eigenmill.operators.moments import rough_centre, compute_moments
from eigenmill.settings import SEED

CONSTANT = "const"
SPLIT = "split"


class SplitTables(NamedTuple):
    """Features and targets for the training and test sets. Each DataFrame includes the join key."""

    x_train: DataFrame
    x_test: DataFrame
    y_train: DataFrame
    y_test: DataFrame


def drop_target(df: DataFrame, target: str) -> DataFrame:
    """Drop the target column. Unlike `DataFrame.drop`, this raises an error if the column is missing."""
    require_columns(df, [target])
    return df.drop(target)


def numeric_features(df: DataFrame, key: str, target: str) -> list[str]:
    """Return the numeric column names, excluding the key, the target and `*_id` columns. Raise if none remain."""
    require_columns(df, [key, target])
    numeric_columns = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    features = [
        name
        for name in numeric_columns
        if name not in (key, target) and not name.endswith("_id")
    ]
    require_numeric(df, features)
    return features


def select_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reduce dimensionality by selecting only `columns`."""
    require_columns(df, columns)
    return select_columns(df, columns)


def select_top_correlated(
    df: DataFrame, features: Sequence[str], target: str, n: int
) -> list[str]:
    """Return the `n` features with the largest absolute correlation with the target, in input order.

    Incomplete rows are excluded, undefined correlations are treated as 0 and ties go to the earlier feature.
    """
    columns = [*features, target]
    origin = rough_centre(df, columns)
    abs_correlations = np.abs(
        compute_moments(df.where(all_finite(columns)), columns, origin).correlation[
            -1, :-1
        ]
    )
    return [features[i] for i in sorted(argsort_descending(abs_correlations)[:n])]


def derive_features(
    df: DataFrame, expressions: Mapping[str, Column | str]
) -> DataFrame:
    """Add a column for each expression, given as a `Column` or a SQL string."""
    return df.withColumns(
        {
            name: F.expr(e) if isinstance(e, str) else e
            for name, e in expressions.items()
        }
    )


def add_interactions(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add a named product column for each pair of columns. Integer products use exact 64-bit arithmetic."""
    for pair in pairs.values():
        require_numeric(df, pair)

    def upcast(name: str) -> Column:
        return column(name).cast(
            "bigint" if isinstance(df.schema[name].dataType, IntegralType) else "double"
        )

    return df.withColumns(
        {name: upcast(a) * upcast(b) for name, (a, b) in pairs.items()}
    )


def add_constant(df: DataFrame, name: str = CONSTANT) -> DataFrame:
    """Add a column of ones. Its coefficient acts as the intercept in a regression through the origin."""
    return df.withColumn(name, F.lit(1.0))


def apply_function(
    df: DataFrame,
    function: Callable,
    inputs: Iterable[str],
    output: str,
    dtype: DataType | str,
    *,
    vectorized: bool = True,
) -> DataFrame:
    """Add `output = function(*inputs)`, computed by a UDF over Arrow batches.

    A vectorized function takes and returns pandas Series, with nulls represented as NaN. Otherwise it is called
    once per row with scalar values, which is much slower. Prefer `derive_features` for logic expressible in SQL.
    """
    inputs = list(inputs)
    require_columns(df, inputs)

    def apply_to_series(*series: pd.Series) -> pd.Series:
        return pd.Series(function(*series))

    udf = (
        F.pandas_udf(apply_to_series, dtype)
        if vectorized
        else F.udf(function, dtype, useArrow=True)
    )
    return df.withColumn(output, udf(*map(column, inputs)))


def train_test_split(
    df: DataFrame, key: str, train: float = 0.7, seed: int = SEED
) -> DataFrame:
    """Add a `split` column of 'train' or 'test'. The assignment depends only on the row's key and the seed."""
    require_columns(df, [key])
    return df.withColumn(SPLIT, assign_split(key, train, seed))


def get_train_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col(SPLIT) == TRAIN)


def get_test_rows(df: DataFrame) -> DataFrame:
    return df.where(F.col(SPLIT) == TEST)


def split_features_and_target(df: DataFrame, key: str, target: str) -> SplitTables:
    """Separate a DataFrame with a `split` column into training and test features and targets."""
    split_dfs = [get_train_rows(df).drop(SPLIT), get_test_rows(df).drop(SPLIT)]
    feature_dfs = [drop_target(split_df, target) for split_df in split_dfs]
    return SplitTables(
        *feature_dfs,
        *(select_features(split_df, [key, target]) for split_df in split_dfs),
    )
