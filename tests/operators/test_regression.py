import math

import numpy as np
import pytest

from eigenmill.errors import FitError
from eigenmill.functions.distributions import chi2_p_value, f_p_value, t_p_value
from eigenmill.operators.association import screen_features, two_way_anova
from eigenmill.operators.diagnostics import (
    assumption_checks,
    durbin_watson,
    residual_autocorrelation,
    screen_interactions,
)
from eigenmill.operators.features import add_constant
from eigenmill.operators.linear import (
    fit_min_norm_model,
    fit_linear_regression,
    predict_residuals,
)
from eigenmill.operators.moments import compute_moments
from eigenmill.operators.penalized import lasso, ridge, tune_penalty
from eigenmill.operators.sgd import sgd_regression
from eigenmill.operators.svr import fit_kernel_svr, fit_linear_svr
from tests.support import (
    approx,
    assert_close,
    configured,
    to_sorted_pandas,
    make_df,
    ols,
    r_squared,
    reference_standardize,
)


@pytest.fixture
def five(spark):
    return make_df(spark, x=[1, 2, 3, 4, 5], y=[2, 4, 5, 4, 5], same=[7] * 5)


def test_linear_regression_matches_hand_computed_values(five):
    fit = fit_linear_regression(five, ["x"], "y")
    assert [term.term for term in fit.terms] == ["const", "x"]
    assert (
        fit.terms[0][1:5] == approx((2.2, 0.938083, 2.345208, 0.100743))
        and fit.terms[0].beta is None
    )
    assert fit.terms[1][1:] == approx((0.6, 0.282843, 2.121320, 0.124027, 0.774597))
    assert fit.summary == approx((5, 0.774597, 0.6, 0.466667, 0.48, 0.8, 4.5, 0.124027))
    assert_close(
        to_sorted_pandas(predict_residuals(fit.model, five)).residual,
        [-0.8, 0.6, 1.0, -0.6, -0.2],
    )
    assert residual_autocorrelation(fit, five, ["id"]) == approx(2.016667)


def test_constant_column_acts_as_intercept(five):
    assert_close(
        fit_linear_regression(
            add_constant(five), ["const", "x"], "y", intercept=False
        ).model.weights,
        [2.2, 0.6],
    )


def test_regularized_fits_assign_zero_weight_to_constant_feature(five):
    moments = compute_moments(five, ["x", "same", "y"])
    assert_close(ridge(moments, ["x", "same"], "y", 1).model.weights, [0.5, 0])
    assert_close(
        lasso(moments, ["x", "same"], "y", 0.1 * 2**0.5).model.weights, [0.5, 0]
    )
    assert list(lasso(moments, ["x", "same"], "y", 1).weights) == [0, 0]
    assert_close(fit_min_norm_model(moments, ["x", "same"], "y").weights, [0.6, 0])


def test_fits_without_unique_solution_raise_fit_error(five):
    for df, features in (
        (five, ["x", "same"]),
        (five, ["x", "id"]),
        (five.where("x > 9"), ["x"]),
    ):
        with pytest.raises(FitError, match="no unique solution"):
            fit_linear_regression(df, features, "y")
    with pytest.raises(FitError, match=r"folds \[1\] are empty"):
        tune_penalty(
            five.where("id % 3 != 1"),
            "id",
            ["x", "y"],
            lambda moments, alpha: ridge(moments, ["x"], "y", alpha),
            [1],
        )
    assert screen_interactions(five, ["x", "same"], "y").collect() == [
        ("x", "same", None, None, None)
    ]


def test_perfect_fit_has_undefined_test_statistics(five):
    noiseless_df = five.selectExpr("id", "x", "0.1D + x / 3 AS y")
    fit = fit_linear_regression(noiseless_df, ["x"], "y")
    assert (
        fit.summary.r2,
        fit.summary.mse,
        fit.summary.f_value,
        fit.terms[1].t_value,
    ) == (1, 0, None, None)
    assert residual_autocorrelation(fit, noiseless_df, ["id"]) is None
    assert {check.holds for check in assumption_checks(fit, noiseless_df)} == {None}


def test_durbin_watson_handles_batch_and_partition_boundaries(spark):
    rng = np.random.default_rng(0)
    residuals = rng.normal(size=500)
    time = np.where(rng.random(500) < 0.4, 3, rng.integers(0, 50, 500))
    ordered = residuals[np.argsort(time, kind="stable")]
    small_batch_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with configured(spark, small_batch_conf):
        result = durbin_watson(
            make_df(spark, e=residuals, time=time), "e", ["time", "id"]
        )
    assert_close(result, np.square(np.diff(ordered)).sum() / (ordered @ ordered))


def test_screening_reports_constant_features_as_undefined_and_not_significant(five):
    result = screen_features(
        five.selectExpr("*", "'a' AS kind"), ["same"], ["kind"], "y"
    ).collect()
    assert result == [
        ("same", None, 1, 3, None, None, False),
        ("kind", None, 0, 4, None, None, False),
    ]


def test_anova_degrees_of_freedom_in_disconnected_design(spark):
    a, b = list("ppppqqqqrr"), list("xxyyxxyyzz")
    result = to_sorted_pandas(
        two_way_anova(
            make_df(spark, a=a, b=b, y=[1, 3, 2, 4, 3, 5, 8, 10, 6, 8]), "a", "b", "y"
        )
    )
    assert list(result.df) == [2, 2, 1, 5]
    assert_close(result.sum_sq, [32, 18, 8, 10])


@pytest.mark.parametrize("n", [12, 3000])
def test_sgd_handles_sorted_rows_outliers_and_constant_features(spark, n):
    rng = np.random.default_rng(n)
    trend = np.arange(n)
    x = np.column_stack(
        [trend, rng.normal(size=n), np.ones(n), trend + rng.normal(size=n) * n / 10]
    )
    x[3, 1] = 500
    y = np.sqrt(x[:, 0]) + rng.normal(size=n)
    fit = sgd_regression(make_df(spark, x, y=y), "id", ["a", "b", "c", "d"], "y")
    assert fit.converged and fit.weights[2] == 0
    assert fit.objective <= 1.01 * ols(x[:, [0, 1, 3]], y).sse / n


@pytest.mark.parametrize(("n", "noise"), [(6, 1.0), (40, 0.01), (300, 5.0)])
def test_linear_svr_matches_grid_search_minimum(spark, n, noise):
    rng = np.random.default_rng(n)
    z = reference_standardize(rng.normal(size=n))
    y = 3 + z + rng.standard_t(2, n) * noise
    fit = fit_linear_svr(make_df(spark, x=z, y=y), ["x"], "y")
    offsets = np.concatenate(
        [-np.geomspace(1e-5, 1, 60), [0], np.geomspace(1e-5, 1, 60)]
    )
    intercepts, slopes = np.meshgrid(fit.intercept + offsets, fit.weights[0] + offsets)
    residuals = y - intercepts[..., None] - slopes[..., None] * z
    objectives = (
        np.maximum(np.abs(residuals) - 0.1, 0).mean(axis=-1) + 0.001 * slopes**2
    )
    assert fit.converged and fit.objective <= 1.001 * objectives.min()


def test_linear_svr_fits_constant_target_with_intercept_only(five):
    fit = fit_linear_svr(five, ["x"], "same")
    assert (fit.intercept, list(fit.weights), fit.objective, fit.converged) == (
        7,
        [0],
        0,
        True,
    )


def test_kernel_svr_predicts_nonlinear_target_on_held_out_rows(spark):
    x = np.random.default_rng(0).uniform(-3, 3, 600)
    df = make_df(spark, x=x, y=np.sin(2 * x))
    result = to_sorted_pandas(
        fit_kernel_svr(df.where("id < 400"), ["x"], "y", 0.05, gamma=2.0).transform(
            df.where("id >= 400")
        )
    )
    assert r_squared(result.y, result.predicted) > 0.99


@pytest.mark.parametrize("x", [0, 1e-8, 0.3, 1, 2.5, 9, 40])
def test_p_values_match_closed_forms(x):
    assert_close(chi2_p_value(x, 1), math.erfc(math.sqrt(x / 2)), 1e-11)
    assert_close(chi2_p_value(x, 6), math.exp(-x / 2) * (1 + x / 2 + x * x / 8), 1e-11)
    assert_close(t_p_value(x, 1), 1 - 2 * math.atan(x) / math.pi, 1e-11)
    assert_close(t_p_value(x, 1e13), math.erfc(x / math.sqrt(2)), 1e-11)
    assert_close(f_p_value(x, 900, 2), 1 - (900 * x / (900 * x + 2)) ** 450, 1e-9)
    for df2 in (3, 5e4, 1e9):
        assert_close(
            f_p_value(x, 2, df2), math.exp(-df2 / 2 * math.log1p(2 * x / df2)), 1e-6
        )


def test_p_values_match_critical_value_tables():
    p_values = [
        t_p_value(2.228139, 10),
        f_p_value(2.710890, 5, 20),
        chi2_p_value(124.342113, 100),
    ]
    assert p_values == approx([0.05] * 3)
    assert f_p_value(1, 1e6, 1e6) == approx(0.5)


def test_sgd_stays_accurate_across_many_tasks(spark, monkeypatch):
    monkeypatch.setattr("eigenmill.operators.point_cloud._MIN_TASK_NUMBERS", 1)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(24_000, 3)) @ [[1, 0.8, 0], [0, 0.6, 0], [0, 0, 50]]
    y = x @ [1, -2, 0.1] + rng.normal(size=len(x))
    with configured(
        spark,
        {"spark.sql.shuffle.partitions": "24", "spark.sql.adaptive.enabled": "false"},
    ):
        fit = sgd_regression(make_df(spark, x, y=y), "id", list("abc"), "y")
    assert fit.converged and fit.objective <= 1.02 * ols(x, y).sse / len(x)
