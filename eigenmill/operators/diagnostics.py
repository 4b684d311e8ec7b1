"""Regression diagnostics: overfitting checks, interaction screening and residual assumption tests."""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill.errors import FitError, TooLargeError
from eigenmill.functions.columns import bin_sql, column, number, quote, require_columns
from eigenmill.functions.distributions import (
    SIGNIFICANCE,
    chi2_p_value,
    zero_negligible_p_value,
)
from eigenmill.functions.numeric import safe_divide
from eigenmill.functions.sampling import TEST, TRAIN
from eigenmill.operators.features import SPLIT
from eigenmill.operators.linear import (
    PREDICTED,
    LeastSquaresFit,
    fit_min_norm_model,
    fit_least_squares,
    predict_residuals,
)
from eigenmill.operators.moments import (
    Moments,
    rough_centre,
    compute_moments,
    compute_grouped_moments,
)
from eigenmill.operators.profiling import compute_column_ranges
from eigenmill.sources.tables import create_local_df

MAX_R2_GAP = 0.05
# Conventional variance inflation factor (VIF) threshold above which a feature is considered collinear.
MAX_VIF = 10


class Generalization(NamedTuple):
    """Train and test R-squared, and whether the gap between them indicates overfitting."""

    n_train: int
    n_test: int
    r2_train: float | None
    r2_test: float | None
    gap: float | None
    overfit: bool | None

    @classmethod
    def from_r2(
        cls,
        n_train: int,
        n_test: int,
        r2_train: float | None,
        r2_test: float | None,
        max_gap: float = MAX_R2_GAP,
    ) -> "Generalization":
        gap = None if r2_train is None or r2_test is None else r2_train - r2_test
        return cls(
            n_train,
            n_test,
            r2_train,
            r2_test,
            gap,
            None if gap is None else gap > max_gap,
        )


GENERALIZATION_SCHEMA = "n_train bigint, n_test bigint, r2_train double, r2_test double, gap double, overfit boolean"


class AssumptionTest(NamedTuple):
    """Result of a chi-squared test on the residuals. The assumption holds unless the test is significant."""

    assumption: str
    statistic: float | None
    df: int
    p_value: float | None
    holds: bool | None


def overfit_check(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    max_order: int = 2,
    max_gap: float = MAX_R2_GAP,
    origin: np.ndarray | None = None,
) -> DataFrame:
    """Fit polynomials of order 1 to `max_order` on the training split and compare train and test R-squared.

    `origin` is any point near the feature values, used for centring. Pass it if fetching a few rows of `df` would
    trigger a shuffle.
    """
    orders = range(1, max_order + 1)
    factor_groups = [
        group
        for order in orders[1:]
        for group in combinations_with_replacement(features, order)
    ]
    expanded_df, interaction_cols = _with_interaction_terms(
        df, features, factor_groups, origin
    )
    moments_by_split = compute_grouped_moments(
        expanded_df, [*features, *interaction_cols.values(), target], SPLIT
    )
    train = moments_by_split[TRAIN]
    test = moments_by_split[TEST]
    rows = []
    for order in orders:
        terms = [
            *features,
            *(name for group, name in interaction_cols.items() if len(group) <= order),
        ]
        model = fit_least_squares(train, terms, target).model
        metrics = Generalization.from_r2(
            train.count, test.count, model.r2(train), model.r2(test), max_gap
        )
        rows.append((order, *metrics))
    return create_local_df(
        df.sparkSession, rows, f"model_order int, {GENERALIZATION_SCHEMA}"
    )


def screen_interactions(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    origin: np.ndarray | None = None,
) -> DataFrame:
    """Return the coefficient, t-value and model R-squared from adding each pairwise interaction term on its own.

    See `overfit_check` for `origin`.
    """
    expanded_df, interaction_cols = _with_interaction_terms(
        df, features, combinations(features, 2), origin
    )
    moments = compute_moments(
        expanded_df, [*features, *interaction_cols.values(), target]
    )
    rows = []
    for pair, name in interaction_cols.items():
        try:
            fit = fit_least_squares(moments, [*features, name], target)
        except FitError:
            rows.append((*pair, None, None, None))
        else:
            rows.append(
                (
                    *pair,
                    fit.terms[-1].coefficient,
                    fit.terms[-1].t_value,
                    fit.summary.r2,
                )
            )
    schema = "feature_a string, feature_b string, coefficient double, t_value double, r2 double"
    return create_local_df(df.sparkSession, rows, schema)


def assumption_checks(fit: LeastSquaresFit, df: DataFrame) -> list[AssumptionTest]:
    """Test the training residuals for linearity, normality and homoscedasticity in one pass.

    The linearity test checks for a quadratic trend over the fitted values. Normality uses the Jarque-Bera test
    (1980), and homoscedasticity uses the Breusch-Pagan test (1979) in its n * R-squared form.
    """
    features = list(fit.model.features)
    centred_sql = f"({PREDICTED} - {number(fit.moments.mean[-1])})"
    derived_exprs = {
        "_f": centred_sql,
        "_f2": f"pow({centred_sql}, 2D)",
        "_e": "residual",
        "_e2": "pow(residual, 2D)",
    }
    residuals_df = predict_residuals(fit.model, df).withColumns(
        {name: F.expr(sql) for name, sql in derived_exprs.items()}
    )
    moments = compute_moments(
        residuals_df,
        [*features, *derived_exprs],
        np.append(fit.moments.mean[:-1], np.zeros(len(derived_exprs))),
    )

    def run_chi2_test(
        name: str, statistic_per_row: float | None, dof: int
    ) -> AssumptionTest:
        if statistic_per_row is None or not fit.summary.mse:
            return AssumptionTest(name, None, dof, None, None)
        statistic = moments.count * max(statistic_per_row, 0.0)
        p_value = zero_negligible_p_value(chi2_p_value(statistic, dof))
        return AssumptionTest(name, statistic, dof, p_value, p_value >= SIGNIFICANCE)

    return [
        run_chi2_test(
            "linearity", fit_min_norm_model(moments, ["_f", "_f2"], "_e").r2(moments), 1
        ),
        run_chi2_test(
            "normality", _jarque_bera_factor(moments.select(["_e", "_e2"])), 2
        ),
        run_chi2_test(
            "equal_variance",
            fit_min_norm_model(moments, features, "_e2").r2(moments),
            len(features),
        ),
    ]


def assumption_table(
    spark: SparkSession, checks: Iterable[AssumptionTest]
) -> DataFrame:
    return create_local_df(
        spark,
        checks,
        "assumption string, statistic double, df int, p_value double, holds boolean",
    )


def residual_trend(fit: LeastSquaresFit, df: DataFrame, bins: int = 20) -> DataFrame:
    """Return residual plot data: the residual mean and standard deviation per equal-width bin of fitted values.

    `trend` is a quadratic fit to all residuals, evaluated at each bin's mean fitted value. Curvature suggests
    unmodelled nonlinearity, and a growing standard deviation suggests heteroscedasticity.
    """
    residuals_df = predict_residuals(fit.model, df)
    centre = number(fit.moments.mean[-1])
    quadratic_df = residuals_df.selectExpr(
        f"{PREDICTED} - {centre} AS f",
        f"pow({PREDICTED} - {centre}, 2D) AS f2",
        "residual",
    )
    trend_model = fit_min_norm_model(
        compute_moments(quadratic_df, quadratic_df.columns), ["f", "f2"], "residual"
    )
    low, high = compute_column_ranges(residuals_df, [PREDICTED])[PREDICTED]
    binned_df = residuals_df.groupBy(
        F.expr(bin_sql(PREDICTED, low, high, bins)).alias("bin")
    ).agg(
        F.count("*").alias("n_rows"),
        F.avg(PREDICTED).alias("mean_fitted"),
        F.avg("residual").alias("mean_residual"),
        F.stddev_pop("residual").alias("residual_std"),
    )
    bin_features_df = binned_df.selectExpr(
        "*", f"mean_fitted - {centre} AS f", f"pow(mean_fitted - {centre}, 2D) AS f2"
    )
    return trend_model.transform(bin_features_df, "trend").drop("f", "f2")


def variance_inflation(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's variance inflation factor and the `r2` from regressing it on the other features.

    For a constant or perfectly collinear feature, `inflation` is null and `collinear` is true.
    """
    moments = compute_moments(df, features)
    rows = []
    for name in features:
        r2 = fit_min_norm_model(
            moments, [other for other in features if other != name], name
        ).r2(moments)
        vif = None if r2 is None else safe_divide(1, 1 - r2)
        rows.append((name, r2, vif, vif is None or vif > MAX_VIF))
    return create_local_df(
        df.sparkSession,
        rows,
        "feature string, r2 double, inflation double, collinear boolean",
    )


def decompose_r2(
    df: DataFrame, features: Sequence[str], target: str, max_features: int = 16
) -> DataFrame:
    """Decompose R-squared across correlated features using the LMG method (Lindeman, Merenda and Gold 1980).

    `r2_part` is the R-squared gain from adding a feature, averaged over all feature orderings. `r2_alone` and
    `r2_last` are the gains from adding it first and last. A constant target yields nulls. One pass covers all
    feature subsets, but their number grows exponentially, so exceeding `max_features` raises `TooLargeError`.
    """
    if len(features) > max_features:
        raise TooLargeError(f"there are more than {max_features} features to order")
    moments = compute_moments(df, [*features, target])
    n_features = len(features)
    subsets = (
        subset
        for size in range(1, n_features + 1)
        for subset in combinations(features, size)
    )
    r2_by_subset = {
        frozenset(subset): fit_min_norm_model(moments, subset, target).r2(moments)
        for subset in subsets
    }
    full_r2 = r2_by_subset[frozenset(features)]

    def compute_contributions(name: str) -> list[float | None]:
        gains = np.zeros(n_features)
        for subset in (subset for subset in r2_by_subset if name in subset):
            gain = max(
                r2_by_subset[subset] - r2_by_subset.get(subset - {name}, 0.0), 0.0
            )
            gains[len(subset) - 1] += gain / math.comb(n_features - 1, len(subset) - 1)
        return [gains[0], gains[-1], gains.mean(), safe_divide(gains.mean(), full_r2)]

    rows = (
        (name, *([None] * 4 if full_r2 is None else compute_contributions(name)))
        for name in features
    )
    schema = "predictor string, r2_alone double, r2_last double, r2_part double, share double"
    return create_local_df(df.sparkSession, rows, schema)


def durbin_watson(
    df: DataFrame, residual_col: str, order_by: Sequence[str]
) -> float | None:
    """Compute the Durbin-Watson statistic: the sum of squared successive differences over the residual sum of squares.

    A global window would run in a single task. Instead, each sorted range partition returns its partial sums and
    boundary values, and the differences across partitions are added on the driver. `order_by` must be unique.
    """
    require_columns(df, [residual_col, *order_by])
    sort_cols = [f"order{i}" for i in range(len(order_by))]
    residuals_df = df.select(
        column(residual_col).cast("double"), *map(column, order_by)
    ).toDF("residual", *sort_cols)
    sorted_df = residuals_df.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    partials_df = sorted_df.select("residual").mapInArrow(
        _durbin_watson_partials,
        "first double, last double, steps double, squares double",
    )
    partials = sorted(partials_df.select(F.spark_partition_id(), "*").collect())
    sum_squared_diffs = sum(row.steps for row in partials) + sum(
        (b.first - a.last) ** 2 for a, b in zip(partials, partials[1:])
    )
    return safe_divide(sum_squared_diffs, sum(row.squares for row in partials))


def residual_autocorrelation(
    fit: LeastSquaresFit, df: DataFrame, order_by: Sequence[str]
) -> float | None:
    """Return the Durbin-Watson statistic of the training residuals, or None for a perfect fit."""
    return (
        durbin_watson(predict_residuals(fit.model, df), "residual", order_by)
        if fit.summary.mse
        else None
    )


def _durbin_watson_partials(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first = last = None
    sum_squared_diffs = sum_squares = 0.0
    for residuals in (np.asarray(batch["residual"]) for batch in batches if len(batch)):
        if first is None:
            first = last = residuals[0]
        sum_squared_diffs += np.square(np.diff(residuals, prepend=last)).sum()
        sum_squares += residuals @ residuals
        last = residuals[-1]
    if first is not None:
        yield pa.record_batch(
            {
                "first": [first],
                "last": [last],
                "steps": [sum_squared_diffs],
                "squares": [sum_squares],
            }
        )


def _with_interaction_terms(
    df: DataFrame,
    features: Sequence[str],
    factor_groups: Iterable[tuple[str, ...]],
    origin: np.ndarray | None,
) -> tuple[DataFrame, dict[tuple[str, ...], str]]:
    """Add a product column per factor group. Approximate centring fits the same model with far less collinearity."""
    centre = dict(
        zip(features, rough_centre(df, features) if origin is None else origin)
    )
    interaction_cols = {group: "*".join(group) for group in factor_groups}
    interaction_exprs = {
        name: F.expr(
            " * ".join(
                f"({quote(factor)} - {number(centre[factor])})" for factor in group
            )
        )
        for group, name in interaction_cols.items()
    }
    return df.withColumns(interaction_exprs), interaction_cols


def _jarque_bera_factor(moments: Moments) -> float | None:
    """Compute skewness^2 / 6 + (excess kurtosis)^2 / 24 from the moments of a variable and its square."""
    mean = moments.mean[0]
    (m2, cov_x_x2), (_, var_x2) = moments.scatter / moments.count
    if not m2:
        return None
    m3 = cov_x_x2 - 2 * mean * m2
    m4 = var_x2 + m2**2 - 4 * mean * m3 - 4 * mean**2 * m2
    return float(m3**2 / m2**3 / 6 + (m4 / m2**2 - 3) ** 2 / 24)
