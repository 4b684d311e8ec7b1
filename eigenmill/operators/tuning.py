"""Hyperparameter tuning for any learner by cross-validated grid search.

To tune a linear model's penalty, `penalized.tune_penalty` is much cheaper because it needs one pass for all fits.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill.errors import FitError
from eigenmill.functions.columns import (
    as_array,
    column,
    require_columns,
    require_integer_key,
)
from eigenmill.functions.numeric import stable_argmax
from eigenmill.functions.sampling import assign_fold
from eigenmill.operators.ensembles import Regressor, with_predictions
from eigenmill.session import run_concurrently
from eigenmill.sources.storage import checkpoint

FOLD = "fold"


@dataclass(frozen=True, eq=False)
class GridSearchResult:
    """Each candidate's hyperparameters and per-fold RMSE, the index of the `best` one, and its `refit` on all rows.

    `held_out` contains the input rows with their `fold` and each candidate's out-of-fold prediction.
    """

    candidates: list[dict[str, Any]]
    fold_rmse: np.ndarray
    best: int
    refit: Regressor
    held_out: DataFrame


def grid_search(
    df: DataFrame,
    key: str,
    target: str,
    learner: Callable[..., Regressor],
    grid: Mapping[str, Sequence[Any]],
    folds: int = 3,
    prepare: Callable[[DataFrame], Any] = lambda train_df: train_df,
) -> GridSearchResult:
    """Cross-validate `learner(prepare(train_df), **params)` for every grid combination; the last key varies fastest.

    Each fold's training data is prepared once and shared by all candidates. The best candidate has the lowest mean
    RMSE across folds, and ties go to the first. Raises `FitError` if a fold is empty.
    """
    require_integer_key(df, key)
    require_columns(df, [target])
    spark = df.sparkSession
    folds_df = checkpoint(df.withColumn(FOLD, assign_fold(key, folds)))
    fold_col = F.col(FOLD)
    if empty_folds := set(range(folds)) - {
        row[FOLD] for row in folds_df.select(FOLD).distinct().collect()
    }:
        raise FitError(f"folds {sorted(empty_folds)} of {folds} have no rows")
    candidates = [dict(zip(grid, values)) for values in product(*grid.values())]
    prediction_cols = [f"_candidate{i}" for i in range(len(candidates))]

    def score_fold(fold_index: int) -> DataFrame:
        train_data = prepare(folds_df.filter(fold_col != fold_index))
        models = run_concurrently(
            spark, *(partial(learner, train_data, **params) for params in candidates)
        )
        scored_df = with_predictions(
            dict(zip(prediction_cols, models)), folds_df.filter(fold_col == fold_index)
        )
        return checkpoint(
            scored_df.withColumn("held_out", as_array(prediction_cols)).drop(
                *prediction_cols
            )
        )

    held_out_df = reduce(
        lambda a, b: a.union(b),
        run_concurrently(spark, *(partial(score_fold, i) for i in range(folds))),
    )
    rmse_exprs = (
        F.sqrt(F.avg((F.col("held_out")[i] - column(target)) ** 2))
        for i in range(len(candidates))
    )
    fold_rmse = np.array(
        [
            row[1:]
            for row in sorted(held_out_df.groupBy(FOLD).agg(*rmse_exprs).collect())
        ]
    ).T
    best_index = int(stable_argmax(-fold_rmse.mean(axis=1) / (fold_rmse.mean() or 1)))
    return GridSearchResult(
        candidates,
        fold_rmse,
        best_index,
        learner(prepare(folds_df), **candidates[best_index]),
        held_out_df,
    )
