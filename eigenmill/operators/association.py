"""Measures of association: correlations, univariate feature screening and two-way ANOVA."""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from eigenmill.errors import FitError
from eigenmill.functions.columns import (
    all_finite,
    column,
    number,
    quote,
    require_columns,
    require_numeric,
)
from eigenmill.functions.distributions import (
    SIGNIFICANCE,
    f_p_value,
    zero_negligible_p_value,
)
from eigenmill.functions.numeric import safe_divide, zero_if_rounding_noise
from eigenmill.operators.moments import rough_centre, compute_moments
from eigenmill.sources.tables import collect_bounded, create_local_df

MAX_ANOVA_CELLS = 10_000


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for every ordered pair of features, using the same complete rows for all pairs."""
    origin = rough_centre(df, features)
    moments = compute_moments(df.filter(all_finite(features)), features, origin)
    rows = (
        (a, b, moments.count, moments.pearson(a, b))
        for a, b in product(features, repeat=2)
    )
    schema = "feature_a string, feature_b string, n_rows bigint, correlation double"
    return create_local_df(df.sparkSession, rows, schema)


def screen_features(
    df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], target: str
) -> DataFrame:
    """Run a univariate F test of each feature against the target, using simple regression or one-way ANOVA.

    Rows with a null or non-finite numeric value are dropped. In categorical features, null is its own level.
    """
    columns = [*numeric, target]
    require_numeric(df, columns)
    require_columns(df, categorical)
    complete_df = df.filter(all_finite(columns))
    moments = compute_moments(complete_df, columns)
    ss_total = moments.scatter[-1, -1]

    def run_f_test(
        feature: str, correlation: float | None, df1: int, ss_explained: float | None
    ) -> tuple:
        df2 = moments.count - df1 - 1
        ss_residual = (
            None
            if ss_explained is None
            else zero_if_rounding_noise(ss_total - ss_explained, ss_total)
        )
        f_value, p_value = f_test(ss_explained, df1, ss_residual, df2)
        return (
            feature,
            correlation,
            df1,
            df2,
            f_value,
            p_value,
            p_value is not None and p_value < SIGNIFICANCE,
        )

    correlations = {name: moments.pearson(name, target) for name in numeric}
    rows = [
        run_f_test(name, r, 1, None if r is None else r * r * ss_total)
        for name, r in correlations.items()
    ]
    for position, n_levels, ss_explained in _between_group_sums_of_squares(
        complete_df, categorical, target, moments.mean[-1]
    ):
        rows.append(run_f_test(categorical[position], None, n_levels - 1, ss_explained))
    return create_local_df(
        df.sparkSession,
        rows,
        "feature string, correlation double, df1 bigint, df2 bigint, f_value double, p_value double, "
        "significant boolean",
    )


def two_way_anova(
    df: DataFrame, a: str, b: str, target: str, max_cells: int = MAX_ANOVA_CELLS
) -> DataFrame:
    """Compute Type II sums of squares and F tests for two factors and their interaction.

    Unbalanced designs are supported. One aggregation computes the sufficient statistics: a count, mean and
    sum of squares per cell. Raises `TooLargeError` if there are more than `max_cells` cells.
    """
    require_columns(df, [a, b])
    require_numeric(df, [target])
    y = f"double({quote(target)})"
    complete_df = df.filter(
        column(a).isNotNull() & column(b).isNotNull() & all_finite([target])
    )
    ss_within_expr = f"if(min({y}) = max({y}), 0D, var_pop({y}) * count(*)) AS squares"
    agg_exprs = map(F.expr, ["count(*) AS n", f"avg({y}) AS mean", ss_within_expr])
    cell_stats = complete_df.groupBy(column(a).alias("a"), column(b).alias("b")).agg(
        *agg_exprs
    )
    cells = collect_bounded(cell_stats, max_cells, f"combinations of {a} and {b}")
    if not cells:
        raise FitError("there are no rows with both factors and the target")
    counts, means = _cell_matrices(cells)
    residuals_a = _row_effect_residuals(counts, means)
    residuals_b = _row_effect_residuals(counts.T, means.T).T
    residuals_additive, rank = _additive_residuals(counts, means)
    sse_a, sse_b, sse_additive = (
        float((counts * e**2).sum())
        for e in (residuals_a, residuals_b, residuals_additive)
    )
    ss_residual = sum(cell.squares for cell in cells)
    residual_dof = int(counts.sum()) - len(cells)
    effects = [
        (a, zero_if_rounding_noise(sse_b - sse_additive, sse_b), counts.shape[0] - 1),
        (b, zero_if_rounding_noise(sse_a - sse_additive, sse_a), counts.shape[1] - 1),
        ("interaction", sse_additive, len(cells) - rank),
    ]
    rows = [
        (name, ss if dof else 0.0, dof, *f_test(ss, dof, ss_residual, residual_dof))
        for name, ss, dof in effects
    ]
    rows.append(("residual", ss_residual, residual_dof, None, None))
    schema = "effect string, sum_sq double, df bigint, f_value double, p_value double"
    return create_local_df(df.sparkSession, rows, schema)


def f_test(
    ss_explained: float | None, df1: int, ss_residual: float | None, df2: int
) -> tuple[float | None, float | None]:
    """Return the F statistic and p-value for two sums of squares. Both are None if a divisor is 0."""
    f_value = safe_divide(
        safe_divide(ss_explained, df1), safe_divide(ss_residual, max(df2, 0))
    )
    return f_value, zero_negligible_p_value(f_p_value(f_value, df1, df2))


def _between_group_sums_of_squares(
    df: DataFrame, categorical: Sequence[str], target: str, mean: float
) -> list[Row]:
    """Return the position, number of levels and between-group sum of squares of each categorical feature."""
    if not categorical:
        return []
    level_exprs = ", ".join(f"string({quote(name)})" for name in categorical)
    return sorted(
        df.selectExpr(
            f"posexplode(array({level_exprs}))",
            f"{quote(target)} - {number(mean)} AS deviation",
        )
        .groupBy("pos", "col")
        .agg(F.expr("pow(sum(deviation), 2) / count(*) AS squares"))
        .groupBy("pos")
        .agg(F.count("*"), F.sum("squares"))
        .collect()
    )


def _cell_matrices(cells: Sequence[Row]) -> tuple[np.ndarray, np.ndarray]:
    """Pivot cell counts and means into matrices, with the first factor as rows and the second as columns."""
    i, j = (
        np.unique(
            np.array([c[factor] for c in cells], dtype=object), return_inverse=True
        )[1]
        for factor in "ab"
    )
    counts, means = np.zeros((2, i.max() + 1, j.max() + 1))
    counts[i, j], means[i, j] = [cell.n for cell in cells], [
        cell.mean for cell in cells
    ]
    return counts, means


def _row_effect_residuals(counts: np.ndarray, means: np.ndarray) -> np.ndarray:
    return means - np.average(means, axis=1, weights=counts, keepdims=True)


def _additive_residuals(
    counts: np.ndarray, means: np.ndarray
) -> tuple[np.ndarray, int]:
    """Fit the additive (row + column) model to the cell means and return its residuals and rank.

    The effects of the factor with more levels are eliminated, so the linear system has the size of the smaller factor.
    """
    if counts.shape[0] < counts.shape[1]:
        residuals, rank = _additive_residuals(counts.T, means.T)
        return residuals.T, rank
    row_residuals = _row_effect_residuals(counts, means)
    sqrt_col_totals = np.sqrt(counts.sum(axis=0))
    scaled_counts = (
        counts / sqrt_col_totals / np.sqrt(counts.sum(axis=1, keepdims=True))
    )
    eigvals, eigvecs = np.linalg.eigh(
        np.eye(len(sqrt_col_totals)) - scaled_counts.T @ scaled_counts
    )
    eigvals, eigvecs = eigvals[eigvals > 1e-12], eigvecs[:, eigvals > 1e-12]
    col_effects = (
        eigvecs
        @ (
            eigvecs.T
            @ ((counts * row_residuals).sum(axis=0) / sqrt_col_totals)
            / eigvals
        )
        / sqrt_col_totals
    )
    return _row_effect_residuals(counts, row_residuals - col_effects), len(
        counts
    ) + len(eigvals)
