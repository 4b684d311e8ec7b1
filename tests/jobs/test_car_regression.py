"""Tests for the linear model jobs against reference least-squares fits on the row-level data."""

import csv
from functools import cache
from itertools import combinations, combinations_with_replacement, permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eigenmill.errors import FitError
from eigenmill.functions.distributions import chi2_p_value, f_p_value, t_p_value
from eigenmill.operators.preparation import load_preprocessed, save_preprocessed
from eigenmill.plans.cars import exploration, features, inputs, regression
from eigenmill.sources.storage import Folder
from tests.support import (
    PREDICTORS,
    assert_close,
    to_sorted_pandas,
    ols,
    physical_plan,
    read_priced_cars,
    r_squared,
    read,
    reference_standardize,
)

TERMS = ["const", *PREDICTORS]


@pytest.fixture(scope="module")
def cars(tables):
    return read_priced_cars(tables)


def collect_by_term(df):
    return to_sorted_pandas(df).set_index("term").loc[TERMS]


def skewness(values):
    return np.mean(reference_standardize(values) ** 3, axis=0)


def prepared(cars, fit_rows):
    values = cars[[*PREDICTORS, "price"]].to_numpy(dtype=float)
    values = np.where(skewness(values[fit_rows]) > 1, np.log1p(values), values)
    return reference_standardize(values[:, :-1], values[fit_rows, :-1]), values[:, -1]


def test_coefficients_and_t_tests_match_ols(spark, tables, cars):
    fit = ols(cars[PREDICTORS], cars.y)
    result = collect_by_term(regression.regression_coefficients(spark, tables))
    assert_close(
        [result.coefficient / fit.weights, result.std_error / fit.errors],
        np.ones((2, 7)),
    )
    assert_close(result.t_value, fit.t)
    assert_close(result.p_value, [t_p_value(t, fit.dof) for t in fit.t])
    assert_close(
        result.beta, [np.nan, *fit.weights[1:] * cars[PREDICTORS].std() / cars.y.std()]
    )


def test_fit_statistics_match_ols(spark, tables, cars):
    fit, n = ols(cars[PREDICTORS], cars.y), len(cars)
    f_value = fit.r2 / 6 / ((1 - fit.r2) / fit.dof)
    adj_r2 = 1 - (1 - fit.r2) * (n - 1) / fit.dof
    expected = [
        n,
        fit.r2**0.5,
        fit.r2,
        adj_r2,
        fit.sse / n,
        fit.sse / fit.dof,
        f_value,
        0,
    ]
    assert_close(regression.fit_statistics(spark, tables).collect(), [expected])


def test_fits_with_and_without_intercept(spark, tables, cars):
    result = regression.regression_through_origin(spark, tables).toArrow().to_pandas()
    for has_intercept, rows in result.groupby("with_constant"):
        fit = ols(cars[PREDICTORS], cars.y, has_intercept)
        assert list(rows.term) == (TERMS if has_intercept else PREDICTORS)
        assert_close(rows.coefficient / fit.weights, np.ones(len(rows)))
        assert_close(rows.mse.unique(), [fit.sse / len(cars)])


def test_overfit_check_for_linear_and_quadratic_models(spark, tables, cars):
    z = reference_standardize(cars[PREDICTORS])
    is_train = cars.train
    quadratic = np.column_stack(
        [z, *(a * b for a, b in combinations_with_replacement(z.T, 2))]
    )
    expected = []
    for degree, x in enumerate([z, quadratic], 1):
        fit = ols(x[is_train], cars.y[is_train])
        r2_test = r_squared(cars.y[~is_train], fit.predict(x[~is_train]))
        gap = fit.r2 - r2_test
        expected.append(
            [
                degree,
                is_train.sum(),
                (~is_train).sum(),
                fit.r2,
                r2_test,
                gap,
                gap > 0.05,
            ]
        )
    assert_close(to_sorted_pandas(regression.overfit_check(spark, tables)), expected)


def test_each_interaction_is_fitted_separately(spark, tables, cars):
    result = regression.interaction_regression(spark, tables).collect()
    x = cars[PREDICTORS].astype(float)
    for row, (a, b) in zip(result, combinations(PREDICTORS, 2), strict=True):
        fit = ols(x.assign(product=x[a] * x[b]), cars.y)
        assert row[:2] == (a, b)
        assert_close(
            [row.coefficient / fit.weights[-1], row.t_value, row.r2],
            [1, fit.t[-1], fit.r2],
        )


def test_assumption_checks_match_reference_statistics(spark, tables, cars):
    resid = ols(cars[PREDICTORS], cars.y).residuals
    n = len(cars)
    fitted = cars.y - resid
    expected = {
        "linearity": (n * ols(np.column_stack([fitted, fitted**2]), resid).r2, 1),
        "normality": (
            n
            * (
                skewness(resid) ** 2 / 6
                + (np.mean(reference_standardize(resid) ** 4) - 3) ** 2 / 24
            ),
            2,
        ),
        "equal_variance": (n * ols(cars[PREDICTORS], resid**2).r2, 6),
    }
    result = {
        row[0]: row[1:] for row in regression.assumption_checks(spark, tables).collect()
    }
    for name, chi2_args in expected.items():
        assert_close(
            result[name],
            [*chi2_args, chi2_p_value(*chi2_args), chi2_p_value(*chi2_args) >= 0.05],
        )


def test_residuals_are_binned_by_fitted_value_with_global_quadratic_trend(
    spark, tables, cars
):
    resid = pd.Series(ols(cars[PREDICTORS], cars.y).residuals)
    fitted = cars.y - resid
    bins = resid.groupby(np.minimum(20 * (fitted - fitted.min()) // np.ptp(fitted), 19))
    result = to_sorted_pandas(regression.residual_trend(spark, tables))
    assert_close(
        result[["n_rows", "mean_residual", "residual_std"]].T,
        [bins.size(), bins.mean(), bins.std(0)],
    )
    assert_close(
        result.trend, np.polyval(np.polyfit(fitted, resid, 2), result.mean_fitted)
    )


def test_vif_equals_diagonal_of_inverse_correlation_matrix(spark, tables, cars):
    result = (
        to_sorted_pandas(regression.variance_inflation(spark, tables))
        .set_index("feature")
        .loc[PREDICTORS]
    )
    assert_close(result.inflation, np.diag(np.linalg.inv(cars[PREDICTORS].corr())))


def test_feature_screening_matches_univariate_f_tests(spark, tables, cars):
    result = to_sorted_pandas(exploration.screen_features(spark, tables))
    assert len(result) == 11
    for name, *stats in result.itertuples(index=False):
        if name in PREDICTORS:
            r, df1 = cars[name].corr(cars.y), 1
            r2 = r**2
        else:
            groups = cars.groupby(name, dropna=False).y
            r = np.nan
            df1 = groups.ngroups - 1
            r2 = r_squared(cars.y, groups.transform("mean"))
        df2 = len(cars) - df1 - 1
        f_value = r2 / df1 / ((1 - r2) / df2)
        assert_close(
            stats,
            [
                r,
                df1,
                df2,
                f_value,
                f_p_value(f_value, df1, df2),
                f_p_value(f_value, df1, df2) < 0.05,
            ],
        )


def test_two_way_anova_uses_type_ii_sums_of_squares(spark, tables):
    cars = read_priced_cars(tables, []).dropna(subset=["fuel", "gearbox"])

    def fit_factors(*factors):
        return ols(
            np.column_stack(
                [pd.get_dummies(factor, drop_first=True) for factor in factors]
            ),
            cars.y,
        )

    additive = fit_factors(cars.fuel, cars.gearbox)
    saturated = fit_factors(cars.fuel + "/" + cars.gearbox)
    nested_models = {
        "fuel": (fit_factors(cars.gearbox), additive),
        "gearbox": (fit_factors(cars.fuel), additive),
        "interaction": (additive, saturated),
    }
    result = to_sorted_pandas(exploration.two_way_anova(spark, tables)).set_index(
        "effect"
    )
    assert_close(result.loc["residual"], [saturated.sse, saturated.dof, np.nan, np.nan])
    for effect, (reduced, full) in nested_models.items():
        sum_sq = reduced.sse - full.sse
        dof = reduced.dof - full.dof
        f_value = sum_sq / dof / (saturated.sse / saturated.dof)
        assert_close(
            result.loc[effect],
            [sum_sq, dof, f_value, f_p_value(f_value, dof, saturated.dof)],
        )


@pytest.mark.parametrize("split", [True, False])
def test_regression_report_matches_ols_and_writes_output_tables(
    spark, tables, cars, tmp_path, split
):
    is_train = cars.train.to_numpy() | (not split)
    x, y = prepared(cars, is_train)
    fit = ols(x[is_train], y[is_train])
    ordered_resid = fit.residuals[
        np.lexsort((cars.listing_id[is_train], cars.listed_at[is_train]))
    ]
    result = collect_by_term(
        regression.regression_report(spark, tables, str(tmp_path), split)
    )
    assert_close(result[["coefficient", "t_value"]].T, [fit.weights, fit.t])
    assert_close(result.p_value, [t_p_value(t, fit.dof) for t in fit.t])
    expected = {
        "r2_train": fit.r2,
        "r2_test": (
            r_squared(y[~is_train], fit.predict(x[~is_train])) if split else np.nan
        ),
        "adj_r2": 1 - (1 - fit.r2) * (is_train.sum() - 1) / fit.dof,
        "f_value": fit.r2 / 6 / ((1 - fit.r2) / fit.dof),
        "durbin_watson": np.square(np.diff(ordered_resid)).sum() / fit.sse,
    }
    assert_close(result[list(expected)].drop_duplicates(), [list(expected.values())])
    run = Folder(spark, str(tmp_path)).latest_run()
    assert_close(
        collect_by_term(run.read_table("terms")).beta[1:],
        fit.weights[1:] / y[is_train].std(),
    )
    variables = (
        to_sorted_pandas(run.read_table("variables"))
        .set_index("variable")
        .loc[PREDICTORS]
    )
    assert_close(
        variables.correlation, np.corrcoef(x[is_train].T, y[is_train])[-1, :-1]
    )
    assert (
        run.read_table("summary").count(),
        run.read_table("assumptions").count(),
    ) == (1, 3)


def test_regression_rebuilds_incomplete_saved_table_then_runs_without_source(
    spark, tables, cars, tmp_path
):
    x, y = prepared(cars, slice(None))
    dummies = pd.get_dummies(cars.fuel, prefix="fuel", prefix_sep="=", drop_first=True)
    (tmp_path / "run-00000001" / "prepared").mkdir(parents=True)
    for input_dir in (tables, str(tmp_path / "nowhere")):
        result = (
            regression.regression_from_saved_table(spark, input_dir, str(tmp_path))
            .toArrow()
            .to_pandas()
        )
        assert list(result.term) == [*TERMS, *dummies] and set(result.n_rows) == {
            len(cars)
        }
        assert_close(result.coefficient, ols(np.column_stack([x, dummies]), y).weights)


def test_rerunning_preprocessing_replaces_saved_table(spark, tables, tmp_path):
    pq.write_table(
        pq.read_table(f"{tables}/car_listings.parquet").slice(0, 100),
        tmp_path / "car_listings.parquet",
    )
    for input_dir in (tables, str(tmp_path)):
        features.prepare_regression_table(spark, input_dir, str(tmp_path / "saved"))
    saved_df, preprocessor = load_preprocessed(Folder(spark, str(tmp_path / "saved")))
    assert (
        saved_df.count()
        == preprocessor.scaler.n_rows
        == len(read_priced_cars(tmp_path))
    )


def test_train_test_split_writes_features_and_targets_with_matching_keys(
    spark, tables, tmp_path
):
    features.train_test_split(spark, tables, str(tmp_path))
    run = Folder(spark, str(tmp_path)).latest_run()
    listings = read(tables, "car_listings")
    for split, rows in (
        ("train", listings[listings.train]),
        ("test", listings[~listings.train]),
    ):
        assert_close(
            to_sorted_pandas(run.read_table(f"x_{split}")),
            rows[["listing_id", *PREDICTORS]],
            tolerance=0,
        )
        assert_close(
            to_sorted_pandas(run.read_table(f"y_{split}")),
            rows[["listing_id", "price"]],
            tolerance=0,
        )


def test_lasso_satisfies_kkt_conditions(spark, folder, sample_data, tmp_path):
    cars = read_priced_cars(folder)
    result = collect_by_term(regression.lasso_regression(spark, folder, str(tmp_path)))
    z = reference_standardize(cars[PREDICTORS])
    intercept = result.coefficient.iloc[0]
    weights = result.coefficient.to_numpy()[1:]
    neg_gradient = z.T @ (cars.y - intercept - z @ weights) / len(z)
    is_zero = weights == 0
    assert list(result.selected) == [True, *~is_zero]
    if folder == sample_data:
        assert is_zero.any()
    assert_close(
        [intercept, *neg_gradient[~is_zero]],
        [cars.y.mean(), *0.02 * np.sign(weights[~is_zero])],
    )
    assert (np.abs(neg_gradient[is_zero]) <= 0.02).all()
    assert Folder(spark, str(tmp_path)).latest_run().read_document("fit")["converged"]


def test_sgd_converges_close_to_ols_mse(spark, tables, cars, tmp_path):
    result = collect_by_term(regression.sgd_regression(spark, tables, str(tmp_path)))
    z = reference_standardize(cars[PREDICTORS])
    mse = np.mean(
        (cars.y - result.coefficient.iloc[0] - z @ result.coefficient.iloc[1:]) ** 2
    )
    assert_close(result[["n_rows", "mse"]].drop_duplicates(), [[len(z), mse]])
    assert mse <= 1.005 * ols(z, cars.y).sse / len(z)
    report = Folder(spark, str(tmp_path)).latest_run().read_document("fit")
    assert report["converged"] and report["steps"] > 0


def test_linear_svr_objective_is_near_optimal(spark, tables, cars):
    design = np.column_stack(
        [np.ones(len(cars)), reference_standardize(cars[PREDICTORS])]
    )
    y = cars.y.to_numpy()

    def objective(w):
        return (
            np.maximum(np.abs(y - design @ w) - 0.1, 0).mean() + 0.001 * w[1:] @ w[1:]
        )

    weights = ols(design[:, 1:], y).weights
    for step in range(3000):
        residuals = y - design @ weights
        subgradient = -(np.sign(residuals) * (np.abs(residuals) > 0.1)) @ design / len(
            y
        ) + 0.002 * np.append(0, weights[1:])
        weights = weights - 0.2 * 0.998**step * subgradient
    result = collect_by_term(regression.svr_linear(spark, tables))
    assert_close(result.objective.unique(), [objective(result.coefficient.to_numpy())])
    assert result.objective.iloc[0] <= 1.0005 * objective(weights)


def test_ridge_cross_validation_fits_on_training_folds_only(
    spark, tables, cars, tmp_path
):
    def fit_ridge(rows, alpha):
        z = reference_standardize(rows[PREDICTORS])
        return np.linalg.solve(
            z.T @ z / len(z) + alpha * np.eye(6), z.T @ rows.y / len(z)
        )

    def compute_fold_rmse(alpha, fold):
        train_df = cars[cars.listing_id % 3 != fold]
        val_df = cars[cars.listing_id % 3 == fold]
        predicted = train_df.y.mean() + reference_standardize(
            val_df[PREDICTORS], train_df[PREDICTORS]
        ) @ fit_ridge(train_df, alpha)
        return np.sqrt(np.mean((val_df.y - predicted) ** 2))

    result = to_sorted_pandas(regression.tune_ridge(spark, tables, str(tmp_path)))
    expected = np.array(
        [
            [compute_fold_rmse(alpha, fold) for fold in range(3)]
            for alpha in (0.001, 0.01, 0.1, 1)
        ]
    )
    assert_close(result.fold_rmse, expected)
    assert list(result.index[result.best]) == [expected.mean(axis=1).argmin()]
    refit = Folder(spark, str(tmp_path)).latest_run().read_document("fit")
    assert_close(refit["weights"], fit_ridge(cars, result.alpha[result.best].item()))


@pytest.mark.parametrize(
    "job",
    [
        regression.regression_coefficients,
        regression.regression_through_origin,
        regression.overfit_check,
        regression.regression_report,
    ],
)
def test_collinear_predictors_raise_fit_error(spark, tables, tmp_path, job):
    table = pq.read_table(f"{tables}/car_listings.parquet")
    collinear_table = table.drop_columns("photos").append_column(
        "photos", table["owners"]
    )
    pq.write_table(collinear_table, tmp_path / "car_listings.parquet")
    with pytest.raises(FitError, match="no unique solution"):
        job(spark, str(tmp_path))


@pytest.mark.parametrize("split", [True, False])
def test_report_includes_t_tests_for_categorical_and_interaction_terms(
    spark, tables, cars, tmp_path, split
):
    codes = (
        cars.condition_grade.str.strip(" ")
        .str.lower()
        .map({x: i for i, x in enumerate(inputs.CONDITION_ORDER)})
    )
    cars = cars.assign(condition_code=codes).dropna(
        subset=["brand", "fuel", "condition_code"]
    )
    is_train = cars.train | (not split)
    levels = {name: sorted(set(cars[name][is_train])) for name in ("brand", "fuel")}
    dummies = {
        f"{name}={level}": cars[name] == level
        for name in levels
        for level in levels[name][1:]
    }
    interaction = {"age_months*power_kw": cars.age_months * cars.power_kw}
    x = cars[[*PREDICTORS, "condition_code"]].assign(**interaction, **dummies)
    fit = ols(x[is_train], cars.y[is_train])

    result = (
        regression.regression_report_with_categories(
            spark, tables, str(tmp_path), split
        )
        .toArrow()
        .to_pandas()
    )
    assert list(result.term) == ["const", *x.columns]
    assert_close(
        [result.coefficient / fit.weights, result.t_value],
        [np.ones(len(result)), fit.t],
        tolerance=1e-6,
    )
    assert_close(result.p_value, [t_p_value(t, fit.dof) for t in fit.t], tolerance=1e-6)
    r2_test = (
        r_squared(cars.y[~is_train], fit.predict(x[~is_train])) if split else np.nan
    )
    assert_close(
        result.iloc[0][["n_train", "r2_train", "r2_test"]],
        [is_train.sum(), fit.r2, r2_test],
    )
    baselines = Folder(spark, str(tmp_path)).latest_run().read_document("baselines")
    assert baselines == {name: levels[name][0] for name in levels}


def test_duplicate_interaction_terms_raise_fit_error(spark, tables):
    duplicate_pairs = [("owners", "photos"), ("photos", "owners")]
    with pytest.raises(FitError, match="no unique solution"):
        regression.regression_report_with_categories(
            spark, tables, nominal=[], interactions=duplicate_pairs
        )


def test_variance_shares_match_shapley_decomposition_of_r2(spark, tables, cars):
    r2 = cache(lambda subset: ols(cars[list(subset)], cars.y).r2 if subset else 0.0)
    result = regression.predictor_variance_shares(spark, tables).collect()
    for name, row in zip(PREDICTORS, result, strict=True):
        preceding_sets = sorted(
            (
                frozenset(order[: order.index(name)])
                for order in permutations(PREDICTORS)
            ),
            key=len,
        )
        gains = [r2(subset | {name}) - r2(subset) for subset in preceding_sets]
        assert_close(
            row[1:],
            [
                gains[0],
                gains[-1],
                np.mean(gains),
                np.mean(gains) / r2(frozenset(PREDICTORS)),
            ],
        )


def test_csv_round_trip_preserves_values(spark, tables, tmp_path):
    # Synthetic model names that exercise CSV edge cases.
    names = [
        None,
        "",
        " ",
        " a,b ",
        '"',
        '""',
        'a"b',
        "\\",
        '\\"',
        "\\N",
        "x\ny",
        "x\r\ny",
        "x\ry",
        "x\r",
        "\n",
    ]
    names += ["#1", "null", "한글 é", "\ufeffx", "a\0b", "\0", "\t", "long " * 3000]
    table = pq.read_table(f"{tables}/car_listings.parquet")
    ids = table["listing_id"].to_numpy()
    overrides = {
        "model_name": pa.array([names[i % len(names)] for i in ids]),
        "fuel": pa.array(
            [[None, "LPG", "Lpg", "lpg", 'a,"b".`c`'][i % 5] for i in ids]
        ),
        "listed_at": pa.array(1_710_037_000_000_000 + ids % 10**9, pa.timestamp("us")),
    }
    pq.write_table(
        pa.table({**dict(zip(table.column_names, table)), **overrides}),
        tmp_path / "car_listings.parquet",
    )
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    cars = read_priced_cars(tmp_path)

    result = to_sorted_pandas(
        features.export_prepared_csv(spark, input_dir, output_dir)
    )
    parquet_df = to_sorted_pandas(
        features.prepare_regression_table(spark, input_dir, f"{input_dir}/parquet")
    )
    converted_df = save_preprocessed(
        Folder(spark, f"{input_dir}/csv"),
        *load_preprocessed(Folder(spark, f"{input_dir}/parquet")),
        "csv",
    )
    assert (
        to_sorted_pandas(converted_df)
        .drop(columns="fuel_flags")
        .equals(parquet_df.drop(columns="fuel_flags"))
    )
    assert list(result.model_name) == list(cars.model_name) and list(
        result.listed_at
    ) == list(cars.listed_at)
    for name in [*PREDICTORS, "fuel_flags", "target"]:
        assert_close(result[name], parquet_df[name], tolerance=1e-12)
    with next(tmp_path.glob("out/run-*/prepared/*.csv")).open(newline="") as file:
        assert {len(row) for row in csv.reader(file)} == {13}


@pytest.mark.parametrize(
    "job", [regression.overfit_check, regression.interaction_regression]
)
def test_centring_offset_is_estimated_without_shuffle(spark, tables, monkeypatch, job):
    sampled_dfs = []
    rough_centre = regression.rough_centre
    for module in (regression, regression.diagnostics):
        monkeypatch.setattr(
            module,
            "rough_centre",
            lambda df, names: sampled_dfs.append(df) or rough_centre(df, names),
        )
    job(spark, tables)
    assert ["Exchange" in physical_plan(df) for df in sampled_dfs] == [False]
