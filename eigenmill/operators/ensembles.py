"""Voting and bagging ensembles for regression, and model comparison on a train/test split."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill.functions.columns import as_array, select_columns, quote, require_columns
from eigenmill.functions.numeric import safe_divide
from eigenmill.functions.sampling import TEST, TRAIN, poisson_count, uniform
from eigenmill.operators.diagnostics import GENERALIZATION_SCHEMA, Generalization
from eigenmill.operators.features import SPLIT
from eigenmill.operators.linear import PREDICTED, fit_min_norm_model
from eigenmill.operators.moments import compute_grouped_moments
from eigenmill.operators.profiling import STD_DEV
from eigenmill.session import run_concurrently
from eigenmill.settings import SEED
from eigenmill.sources.tables import create_local_df


class Regressor(Protocol):
    """A fitted model that adds its prediction to a DataFrame under a given column name."""

    def transform(self, df: DataFrame, output: str = PREDICTED) -> DataFrame: ...


@dataclass(frozen=True)
class VotingEnsemble:
    """Unweighted average of several models, each keyed by the name of its prediction column."""

    members: Mapping[str, Regressor]

    def transform(self, df: DataFrame, output: str = PREDICTED) -> DataFrame:
        mean = F.expr(f"({' + '.join(map(quote, self.members))}) / {len(self.members)}")
        return with_predictions(self.members, df).withColumn(output, mean)


@dataclass(frozen=True)
class PoissonBootstrap:
    """Bootstrap resamples that are never materialised: each row's sample counts are derived from its key.

    Counts follow Poisson(1), which approximates sampling with replacement at the same expected sample size
    (Oza and Russell 2001).
    """

    key: str
    number: int
    seed: int = SEED

    def with_draws(self, df: DataFrame) -> DataFrame:
        """Add `draws`, an array with the row's sample count in each resample."""
        require_columns(df, [self.key])
        uniform_cols = {
            f"_chance{i}": uniform(self.key, seed=self.seed + i)
            for i in range(self.number)
        }
        return (
            df.withColumns(uniform_cols)
            .withColumn("draws", F.array(*map(poisson_count, uniform_cols)))
            .drop(*uniform_cols)
        )


@dataclass(frozen=True)
class BaggingEnsemble:
    """Ensemble of models, each fitted on a separate bootstrap resample of the same training data."""

    members: tuple[Regressor, ...]
    resamples: PoissonBootstrap

    def transform(self, df: DataFrame, output: str = PREDICTED) -> DataFrame:
        """Add the mean prediction, the individual `member_predictions` and their standard deviation (`spread`)."""
        members_by_col = {
            f"_member{i}": member for i, member in enumerate(self.members)
        }
        sum_squares_sql = " + ".join(
            f"pow({name} - {quote(output)}, 2D)" for name in members_by_col
        )
        detail_cols = {
            "member_predictions": as_array(members_by_col),
            "spread": F.expr(f"sqrt(({sum_squares_sql}) / {len(members_by_col)})"),
        }
        return (
            VotingEnsemble(members_by_col)
            .transform(df, output)
            .withColumns(detail_cols)
            .drop(*members_by_col)
        )

    def with_out_of_bag(self, train_df: DataFrame) -> DataFrame:
        """Apply `transform` and add `draws` and `out_of_bag`, the mean prediction of members not trained on the row."""
        oob_predictions_sql = "array_compact(zip_with(member_predictions, draws, (estimate, n) -> if(n = 0, estimate, NULL)))"
        oob_mean = F.expr(
            "try_divide(aggregate(out_of_bag, 0D, (total, estimate) -> total + estimate), size(out_of_bag))"
        )
        scored_df = self.resamples.with_draws(self.transform(train_df))
        return scored_df.withColumn(
            "out_of_bag", F.expr(oob_predictions_sql)
        ).withColumn("out_of_bag", oob_mean)


def fit_bagging(
    df: DataFrame,
    key: str,
    learner: Callable[[DataFrame], Regressor],
    n_models: int = 10,
    seed: int = SEED,
) -> BaggingEnsemble:
    """Fit `learner` on each bootstrap resample, replicating rows by their sample count. Each fit scans `df`."""
    bootstrap = PoissonBootstrap(key, n_models, seed)
    draws_df = bootstrap.with_draws(df)
    sample_dfs = (
        draws_df.withColumn("draws", F.expr(f"explode(array_repeat(0, draws[{i}]))"))
        for i in range(n_models)
    )
    members = run_concurrently(
        df.sparkSession,
        *(partial(learner, sample_df.drop("draws")) for sample_df in sample_dfs),
    )
    return BaggingEnsemble(tuple(members), bootstrap)


def bagging_regression(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    n_models: int = 10,
    seed: int = SEED,
) -> BaggingEnsemble:
    """Least-squares variant of `fit_bagging` that uses sample counts as weights to fit all members in one pass."""
    columns = [*features, target]
    bootstrap = PoissonBootstrap(key, n_models, seed)
    require_columns(df, [key, *columns])
    weighted_df = bootstrap.with_draws(select_columns(df, [key, *columns])).selectExpr(
        "*", "posexplode_outer(draws) AS (_member, _n)"
    )
    moments = compute_grouped_moments(weighted_df, columns, "_member", weight="_n")
    return BaggingEnsemble(
        tuple(
            fit_min_norm_model(moments[i], features, target) for i in range(n_models)
        ),
        bootstrap,
    )


def r2_by_split(
    models: Mapping[str, Regressor], df: DataFrame, target: str
) -> dict[str, Generalization]:
    """Compute train and test R-squared for all models in one pass."""
    require_columns(df, [SPLIT, target])
    models_by_col = {f"_estimate{i}": model for i, model in enumerate(models.values())}
    mse_sql = ", ".join(
        f"avg(pow({quote(target)} - {name}, 2D))" for name in models_by_col
    )
    agg_exprs = (
        "count(*)",
        f"pow({STD_DEV.format(x=quote(target))}, 2D)",
        f"array({mse_sql})",
    )
    metrics_df = (
        with_predictions(models_by_col, df).groupBy(SPLIT).agg(*map(F.expr, agg_exprs))
    )
    metrics_by_split = dict.fromkeys((TRAIN, TEST), (0, [None] * len(models)))
    for split, n_rows, variance, mse_values in metrics_df.collect():
        metrics_by_split[split] = n_rows, [
            safe_divide(variance - mse, variance) for mse in mse_values
        ]
    (n_train, train_scores), (n_test, test_scores) = (
        metrics_by_split[TRAIN],
        metrics_by_split[TEST],
    )
    return {
        name: Generalization.from_r2(n_train, n_test, *r2)
        for name, *r2 in zip(models, train_scores, test_scores)
    }


def compare_regressors(
    models: Mapping[str, Regressor], df: DataFrame, target: str
) -> DataFrame:
    """Return one row of `r2_by_split` metrics per model, ranked by test R-squared with ties broken by name."""
    scores = r2_by_split(models, df, target)
    ranking = sorted(scores, key=lambda name: (-(scores[name].r2_test or 0), name))
    rows = ((name, *scores[name], rank) for rank, name in enumerate(ranking, 1))
    return create_local_df(
        df.sparkSession, rows, f"model string, {GENERALIZATION_SCHEMA}, model_rank int"
    )


def with_predictions(models: Mapping[str, Regressor], df: DataFrame) -> DataFrame:
    """Add one prediction column per model, named by its key in `models`."""
    for output, model in models.items():
        df = model.transform(df, output)
    return df
