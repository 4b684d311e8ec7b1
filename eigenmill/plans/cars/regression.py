"""Linear models of used-car prices on six predictors, with regression diagnostics and reports.

The target is ln(1 + price) unless a job does its own preprocessing.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill.operators import diagnostics, linear, report
from eigenmill.operators.features import CONSTANT, SPLIT, get_train_rows
from eigenmill.operators.moments import Moments, rough_centre, compute_moments
from eigenmill.operators.penalized import (
    StandardizedLinearFit,
    lasso,
    ridge,
    tune_penalty,
)
from eigenmill.operators.preparation import OrdinalColumn, load_preprocessed
from eigenmill.operators.sgd import sgd_regression as descend
from eigenmill.operators.svr import fit_linear_svr
from eigenmill.plans.cars.features import CONDITION, prepare_regression_table
from eigenmill.plans.cars.inputs import (
    KEY,
    LOG_PRICE,
    MODEL_COLUMNS,
    PREDICTORS,
    PRICE,
    priced,
    load_priced_rows,
    load_priced_with_split,
)
from eigenmill.sources.storage import Folder, cached
from eigenmill.sources.tables import create_local_df

__all__ = [
    "assumption_checks",
    "durbin_watson",
    "fit_statistics",
    "interaction_regression",
    "lasso_regression",
    "overfit_check",
    "predict_residuals",
    "predictor_variance_shares",
    "regression_coefficients",
    "regression_from_saved_table",
    "regression_report",
    "regression_report_with_categories",
    "regression_through_origin",
    "residual_trend",
    "ridge_regression",
    "sgd_regression",
    "svr_linear",
    "tune_ridge",
    "variance_inflation",
]

RIDGE_ALPHAS = (1, 100, 10_000)
LASSO_ALPHA = 0.02
# These penalties are relative to the mean squared error, whereas RIDGE_ALPHAS are relative to the sum of squared errors.
TUNING_ALPHAS = (0.001, 0.01, 0.1, 1.0)


def regression_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: bool = True,
) -> DataFrame:
    """Run the end-to-end analysis: preprocess, explore, fit, and check overfitting and model assumptions.

    Writes the `variables`, `summary`, `terms` and `assumptions` tables. If `split` is false, fits on all rows.
    """
    cars = priced(spark, data_dir, ["listed_at"])
    results = report.regression_report(
        cars, KEY, PREDICTORS, PRICE, order_by=["listed_at"], split=split
    )
    with Folder.for_output(spark, output_dir).new_run() as run:
        results.save(run)
    metric_columns = (
        "r2_train",
        "r2_test",
        "overfit",
        "adj_r2",
        "f_value",
        "durbin_watson",
    )
    return results.overview_table(spark).select(
        "term", "coefficient", "t_value", "p_value", *metric_columns
    )


def regression_report_with_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: bool = True,
    nominal: Sequence[str] = ("brand", "fuel"),
    ordinal: Sequence[Mapping] = (asdict(CONDITION),),
    interactions: Sequence[Sequence[str]] = (("age_months", "power_kw"),),
) -> DataFrame:
    """Report the price effect and significance of each brand, each fuel, the condition and an interaction term.

    An `ordinal` entry has a `source` column, the `order` of its levels and an `output` name. Features are not scaled,
    so coefficients are per unit. Writes the same tables as `regression_report`; `baselines` holds each nominal
    column's reference (first) level.
    """
    ordinal_columns = [OrdinalColumn(**spec) for spec in ordinal]
    cars = priced(
        spark,
        data_dir,
        ["listed_at", *nominal, *(column.source for column in ordinal_columns)],
    )
    results = report.regression_report(
        cars,
        KEY,
        PREDICTORS,
        LOG_PRICE,
        ["listed_at"],
        split,
        nominal,
        ordinal_columns,
        interactions,
        rescale=False,
    )
    with Folder.for_output(spark, output_dir).new_run() as run:
        results.save(run)
    overview = results.overview_table(spark).withColumn(
        "n_train", F.lit(results.fit.summary.n_rows).cast("bigint")
    )
    return overview.select(
        "term",
        "coefficient",
        "t_value",
        "p_value",
        "n_train",
        "r2_train",
        "r2_test",
        "overfit",
    )


def regression_from_saved_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress the preprocessed price on the scaled predictors and fuel indicators, reading only the saved table.

    Reuses a fully written table in `output_dir` if there is one; otherwise runs preprocessing first.
    """
    folder = Folder.for_output(spark, output_dir)
    if not folder.runs():
        prepare_regression_table(spark, data_dir, folder.path)
    return fit_saved_table(folder)


def fit_saved_table(folder: Folder) -> DataFrame:
    """Fit a regression on the saved table, taking columns and category levels only from the saved metadata."""
    df, preprocessor = load_preprocessed(folder)
    indicator_labels = preprocessor.indicators
    fit = linear.fit_linear_regression(
        preprocessor.spread_flags(df),
        [*preprocessor.scaler.features, *indicator_labels],
        "target",
    )
    rows = (
        (
            indicator_labels.get(term.term, term.term),
            term.coefficient,
            fit.summary.n_rows,
        )
        for term in fit.terms
    )
    return create_local_df(
        folder.spark, rows, "term string, coefficient double, n_rows bigint"
    )


def regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS on all listings and report each term's coefficient, significance and standardized contribution."""
    return _fit_ols(priced(spark, data_dir)).term_table(spark)


def fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report goodness-of-fit statistics: R, R-squared, adjusted R-squared, error variance and the F test."""
    return _fit_ols(priced(spark, data_dir)).summary_table(spark)


def predict_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS on the training rows and return the prediction and residual for every listing."""
    cars = load_priced_with_split(spark, data_dir)
    scored = linear.predict_residuals(_fit_ols(get_train_rows(cars)).model, cars)
    return scored.selectExpr(
        KEY, SPLIT, f"{LOG_PRICE} AS actual", linear.PREDICTED, "residual"
    )


def regression_through_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare OLS fits with and without an intercept."""
    moments = compute_moments(priced(spark, data_dir), MODEL_COLUMNS)
    fits = {
        has_intercept: linear.fit_least_squares(
            moments, PREDICTORS, LOG_PRICE, intercept=has_intercept
        )
        for has_intercept in (True, False)
    }
    rows = (
        (has_intercept, term.term, term.coefficient, fit.summary.mse)
        for has_intercept, fit in fits.items()
        for term in fit.terms
    )
    return create_local_df(
        spark,
        rows,
        "with_constant boolean, term string, coefficient double, mse double",
    )


def overfit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect overfitting by comparing train and test R-squared for a linear and a polynomial regression."""
    origin = rough_centre(load_priced_rows(spark, data_dir), PREDICTORS)
    return diagnostics.overfit_check(
        load_priced_with_split(spark, data_dir), PREDICTORS, LOG_PRICE, origin=origin
    )


def interaction_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen pairwise interaction terms for those that improve the regression."""
    origin = rough_centre(load_priced_rows(spark, data_dir), PREDICTORS)
    return diagnostics.screen_interactions(
        priced(spark, data_dir), PREDICTORS, LOG_PRICE, origin
    )


def durbin_watson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Durbin-Watson statistic for residual autocorrelation, ordering by listing time."""
    with cached(priced(spark, data_dir, ["listed_at"])) as cars:
        fit = _fit_ols(cars)
        statistic = diagnostics.residual_autocorrelation(fit, cars, ["listed_at", KEY])
    return create_local_df(
        spark, [(fit.summary.n_rows, statistic)], "n_rows bigint, durbin_watson double"
    )


def assumption_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the residuals for linearity, normality and homoscedasticity."""
    with cached(priced(spark, data_dir).select(*MODEL_COLUMNS)) as cars:
        return diagnostics.assumption_table(
            spark, diagnostics.assumption_checks(_fit_ols(cars), cars)
        )


def residual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the residuals in 20 bins of the fitted value, with a trend curve."""
    with cached(priced(spark, data_dir).select(*MODEL_COLUMNS)) as cars:
        return diagnostics.residual_trend(_fit_ols(cars), cars)


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute variance inflation factors to detect multicollinearity, which makes coefficients unreliable."""
    return diagnostics.variance_inflation(priced(spark, data_dir), PREDICTORS)


def predictor_variance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose R-squared into each predictor's share of the explained variance."""
    return diagnostics.decompose_r2(priced(spark, data_dir), PREDICTORS, LOG_PRICE)


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge (L2) regression on the standardized predictors at three regularization strengths."""
    moments = compute_moments(priced(spark, data_dir), MODEL_COLUMNS)
    rows = (
        (alpha, *term)
        for alpha in RIDGE_ALPHAS
        for term in ridge(moments, PREDICTORS, LOG_PRICE, alpha).terms
    )
    return create_local_df(spark, rows, "alpha int, term string, coefficient double")


def lasso_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select predictors with lasso (L1) regression. Saves the fit and its convergence status."""
    fit = lasso(
        compute_moments(priced(spark, data_dir), MODEL_COLUMNS),
        PREDICTORS,
        LOG_PRICE,
        LASSO_ALPHA,
    )
    coefficients_df = _build_coefficient_table(spark, output_dir, fit, "objective")
    return coefficients_df.selectExpr(
        "term", "coefficient", f"term = '{CONSTANT}' OR coefficient != 0 AS selected"
    )


def sgd_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit by stochastic gradient descent. Saves the fit, its step count and its convergence status."""
    return _build_coefficient_table(
        spark,
        output_dir,
        descend(priced(spark, data_dir), KEY, PREDICTORS, LOG_PRICE),
        "mse",
    )


def svr_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear support vector regression (epsilon = 0.1). Saves the fit and its convergence status."""
    return _build_coefficient_table(
        spark,
        output_dir,
        fit_linear_svr(priced(spark, data_dir), PREDICTORS, LOG_PRICE),
        "objective",
    )


def tune_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the ridge penalty by three-fold cross-validation. Saves the best model, refitted on all listings."""

    def fit_ridge(moments: Moments, alpha: float) -> StandardizedLinearFit:
        return ridge(moments, PREDICTORS, LOG_PRICE, alpha * moments.count)

    search = tune_penalty(
        priced(spark, data_dir), KEY, MODEL_COLUMNS, fit_ridge, TUNING_ALPHAS
    )
    with Folder.for_output(spark, output_dir).new_run() as run:
        run.write_document(
            "fit", {"alpha": TUNING_ALPHAS[search.best], **asdict(search.refit)}
        )
        search.refit.model.save(run)
    rows = (
        (i + 1, alpha, errors.tolist(), errors.mean(), i == search.best)
        for i, (alpha, errors) in enumerate(zip(search.penalties, search.fold_rmse))
    )
    schema = "candidate int, alpha double, fold_rmse array<double>, mean_rmse double, best boolean"
    return create_local_df(spark, rows, schema)


def _fit_ols(cars: DataFrame) -> linear.LeastSquaresFit:
    return linear.fit_linear_regression(cars, PREDICTORS, LOG_PRICE)


def _build_coefficient_table(
    spark: SparkSession,
    output_dir: str | None,
    fit: StandardizedLinearFit,
    objective: str,
) -> DataFrame:
    Folder.for_output(spark, output_dir).report("fit", asdict(fit))
    rows = ((*term, fit.scaler.n_rows, fit.objective) for term in fit.terms)
    return create_local_df(
        spark,
        rows,
        f"term string, coefficient double, n_rows bigint, {objective} double",
    )
