"""Categorical feature encoding: one-hot, ordinal and out-of-fold target encoding."""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill.functions.columns import column, select_columns, quote, require_columns
from eigenmill.functions.text import normalise_label
from eigenmill.operators.joins import LookupTable
from eigenmill.sources.storage import checkpoint
from eigenmill.sources.tables import collect_bounded

# Each level adds an array element to every row, so use `TargetEncoder` for high-cardinality columns.
MAX_ONE_HOT_LEVELS = 10_000


@dataclass(frozen=True)
class OneHotEncoder:
    """Fitted one-hot encoder for a nominal column. `levels` is in code-point order and excludes a dropped `baseline`."""

    source: str
    levels: tuple[str, ...]
    baseline: str | None = None

    @classmethod
    def from_dict(cls, data: dict) -> Self:
        return cls(data["source"], tuple(data["levels"]), data.get("baseline"))

    @property
    def names(self) -> list[str]:
        """Display name of each indicator, such as 'fuel=petrol'."""
        return [f"{self.source}={level}" for level in self.levels]

    @property
    def columns(self) -> list[str]:
        """Sanitised column name of each indicator, such as 'fuel_2_petrol'. The index prevents name collisions."""
        return [
            re.sub(r"\W", "_", f"{self.source}_{index}_{level}")
            for index, level in enumerate(self.levels, 1)
        ]

    def transform(self, df: DataFrame, output: str) -> DataFrame:
        """Add an array of 0/1 indicators. Baseline, null and unseen values are encoded as all zeros."""
        require_columns(df, [self.source])
        position = F.array_position(
            F.from_json(F.lit(json.dumps(self.levels)), "array<string>"),
            column(self.source),
        )
        n_levels = len(self.levels)
        one_hot_sql = f"concat(array_repeat(0, _position - 1), array(1), array_repeat(0, {n_levels} - _position))"
        indicators = F.expr(
            f"if(_position > 0, {one_hot_sql}, array_repeat(0, {n_levels}))"
        )
        return (
            df.withColumn("_position", position.cast("int"))
            .withColumn(output, indicators)
            .drop("_position")
        )


def fit_one_hot(
    df: DataFrame,
    source: str,
    drop_first: bool = True,
    max_levels: int = MAX_ONE_HOT_LEVELS,
) -> OneHotEncoder:
    """Fit an encoder on the distinct non-null values of a string column, without normalising them.

    Raises `TooLargeError` if there are more than `max_levels` levels.
    """
    require_columns(df, [source])
    distinct_df = (
        select_columns(df, [source]).filter(column(source).isNotNull()).distinct()
    )
    levels = sorted(
        row[0]
        for row in collect_bounded(distinct_df, max_levels, f"levels of {source}")
    )
    return (
        OneHotEncoder(source, tuple(levels[1:]), *levels[:1])
        if drop_first
        else OneHotEncoder(source, tuple(levels))
    )


def ordinal_encode(
    df: DataFrame, source: str, order: Sequence[str], output: str
) -> DataFrame:
    """Add the value's zero-based index in `order`, or null if not found. Ignores case and surrounding spaces."""
    require_columns(df, [source])
    levels = F.lit([level.strip(" ").lower() for level in order])
    position = F.array_position(levels, normalise_label(column(source)))
    return df.withColumn(output, (F.nullif(position, F.lit(0)) - 1).cast("int"))


@dataclass(frozen=True)
class TargetEncoder:
    """Fitted target encoder holding out-of-fold row counts (`_n`) and target sums (`_s`) per level, and global means.

    Element f of each array excludes fold f, and the last element covers all folds.
    """

    categories: tuple[str, ...]
    totals: LookupTable
    means: tuple[float | None, ...]
    smoothing: float

    def transform(self, df: DataFrame, fold: str | None = None) -> DataFrame:
        """Add `<category>_encoded` and `<category>_support`: the level's smoothed target mean and its row count.

        Rows with a `fold` are encoded from the other folds to prevent target leakage. All other rows are
        encoded from all folds. Unseen levels fall back to the global mean.
        """
        require_columns(df, self.categories)
        fold_index = F.coalesce(
            column(fold) if fold else F.lit(None), F.lit(len(self.means) - 1)
        )
        global_mean = F.lit(list(self.means)).cast("array<double>")[fold_index]
        support, target_sum = (
            F.coalesce(F.col(stat_col)[fold_index], F.lit(0))
            for stat_col in ("_n", "_s")
        )
        encoded = F.coalesce(
            F.try_divide(
                target_sum + self.smoothing * global_mean, support + self.smoothing
            ),
            global_mean,
        )
        for index, name in enumerate(self.categories):
            keyed_df = df.selectExpr(
                "*", f"{index} AS _category", f"{_level_sql(name)} AS _level"
            )
            output_cols = encoded.alias(f"{name}_encoded"), support.alias(
                f"{name}_support"
            )
            df = self.totals.attach(keyed_df).select(
                *map(quote, df.columns), *output_cols
            )
        return df


def fit_target_encoder(
    df: DataFrame,
    categories: Sequence[str],
    target: str,
    fold: str,
    n_folds: int,
    smoothing: float = 10.0,
) -> TargetEncoder:
    """Fit all categorical columns in one pass over the rows whose `fold` is 0 to `n_folds` - 1.

    Null categories are treated as the level ''. Each level's mean is shrunk towards the global mean, which acts
    as a prior with a weight of `smoothing` rows (Micci-Barreca 2001).
    """
    require_columns(df, [*categories, target, fold])
    levels_sql = f"posexplode(array({', '.join(map(_level_sql, categories))})) AS (_category, _level)"
    fold_indices = range(n_folds + 1)
    counts = F.expr(
        f"array({', '.join(f'count_if(fold != {f})' for f in fold_indices)})"
    ).alias("_n")
    sums = F.expr(
        f"array({', '.join(f'sum(if(fold != {f}, y, 0D))' for f in fold_indices)})"
    ).alias("_s")
    totals_df = checkpoint(
        df.filter(column(fold).isNotNull() & column(target).isNotNull())
        .selectExpr(
            f"{quote(fold)} AS fold", f"double({quote(target)}) AS y", levels_sql
        )
        .groupBy("_category", "_level")
        .agg(counts, sums)
    )
    means_df = totals_df.filter("_category = 0").selectExpr(
        *(f"try_divide(sum(_s[{f}]), sum(_n[{f}]))" for f in fold_indices)
    )
    return TargetEncoder(
        tuple(categories),
        LookupTable(totals_df, ["_category", "_level"]),
        tuple(means_df.first()),
        smoothing,
    )


def _level_sql(name: str) -> str:
    return f"coalesce(string({quote(name)}), '')"
