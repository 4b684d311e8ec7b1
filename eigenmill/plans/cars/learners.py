"""Non-linear and ensemble models of used-car prices. The target is always ln(1 + price)."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eigenmill.functions.columns import null_if_negative
from eigenmill.functions.sampling import TRAIN
from eigenmill.functions.text import normalise_label
from eigenmill.operators import ensembles, neighbours, trees, tuning
from eigenmill.operators.encoding import fit_target_encoder
from eigenmill.operators.features import (
    SPLIT,
    derive_features,
    get_test_rows,
    train_test_split,
    get_train_rows,
)
from eigenmill.operators.imputation import fit_imputer
from eigenmill.operators.linear import PREDICTED, fit_min_norm_model
from eigenmill.operators.moments import rough_centre, compute_moments
from eigenmill.operators.penalized import lasso, ridge
from eigenmill.operators.svr import fit_kernel_svr
from eigenmill.plans.cars.features import ENCODING_FOLDS
from eigenmill.plans.cars.inputs import (
    CATEGORIES,
    KEY,
    LOG_PRICE,
    MODEL_COLUMNS,
    NUMERIC_COLUMNS,
    PREDICTORS,
    PRICE,
    load_listings,
    priced,
    load_priced_with_split,
)
from eigenmill.plans.cars.regression import LASSO_ALPHA
from eigenmill.session import run_concurrently
from eigenmill.sources.storage import Folder, checkpoint
from eigenmill.sources.tables import create_local_df

__all__ = [
    "bagging_out_of_bag",
    "bagging_regression",
    "boosted_regression",
    "categorical_boosting",
    "compare_regressors",
    "estimate_car_prices",
    "forest_feature_importance",
    "knn_regression",
    "random_forest_regression",
    "svr_kernel",
    "tree_regression",
    "tune_tree_grid",
    "voting_regression",
]

RIDGE_ALPHA = 100
SVR_EPSILON = 0.1
MAX_PRICE = 2**31 - 1
# Effects on the log price are nearly additive, so shallow trees do as well as deep ones in fewer passes.
BOOSTING_PARAMS = {"max_depth": 2, "rate": 0.7}
TREE_GRID = {"max_depth": (2, 5, 8), "min_leaf_rows": (5, 50)}
NEIGHBOUR_PREDICTORS = ("age_months", "mileage_km", "power_kw")
ENCODED_COLUMNS = tuple(f"{name}_encoded" for name in CATEGORIES)


def tree_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict prices with a decision tree of depth 5. Writes each leaf's decision rule to the `rules` table."""
    cars = load_priced_with_split(spark, data_dir)
    tree = trees.tree_regression(_build_training_set(cars))
    with Folder.for_output(spark, output_dir).new_run() as run:
        run.write_table("rules", tree.rule_table(spark))
    return _select_predictions(tree.with_leaves(cars), "leaf_id", PREDICTED)


def random_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices with a random forest of 20 trees."""
    cars = load_priced_with_split(spark, data_dir)
    return _select_predictions(
        trees.random_forest_regression(_build_training_set(cars)).transform(cars),
        PREDICTED,
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the predictors by random forest feature importance (share of the total error reduction from splits)."""
    importances = trees.random_forest_regression(
        _build_training_set(load_priced_with_split(spark, data_dir))
    ).importances()
    rows = (
        (name, importances[name], rank)
        for rank, name in enumerate(
            sorted(importances, key=importances.get, reverse=True), 1
        )
    )
    return create_local_df(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def boosted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices with 20 boosted trees, including staged predictions after 1 and 10 trees."""
    cars = load_priced_with_split(spark, data_dir)
    model = trees.boosted_regression(_build_training_set(cars), **BOOSTING_PARAMS)
    return _select_predictions(
        model.transform(model.with_stages(cars, [1, 10])),
        "after_1",
        "after_10",
        PREDICTED,
    )


def categorical_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices with boosted trees, adding out-of-fold target encodings of the five categorical columns."""
    cars = _with_encoded_categories(load_priced_with_split(spark, data_dir, CATEGORIES))
    training_set = trees.build_training_set(
        get_train_rows(cars), KEY, [*PREDICTORS, *ENCODED_COLUMNS], LOG_PRICE
    )
    return _select_predictions(
        trees.boosted_regression(training_set, **BOOSTING_PARAMS).transform(cars),
        PREDICTED,
    )


def estimate_car_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a price for every listing, including those with a missing price or missing predictors.

    Fits a ridge regression of the log price on the target-encoded categories and the numeric predictors, adding
    square root and log transforms to capture non-linear effects. Missing values are imputed with the training mean.
    """
    listings = null_if_negative(
        load_listings(spark, data_dir, [*NUMERIC_COLUMNS, *CATEGORIES]), PREDICTORS
    )
    target = F.when(F.col(PRICE) > 0, F.log1p(PRICE))
    cars = _with_encoded_categories(
        train_test_split(listings, KEY).withColumn(LOG_PRICE, target)
    )
    nonlinear_exprs = {
        f"{function}_{name}": f"{function}({name})"
        for name in PREDICTORS
        for function in ("sqrt", "log1p")
    }
    features_df = derive_features(cars, nonlinear_exprs)
    imputed_df = fit_imputer(
        get_train_rows(features_df), [*PREDICTORS, *nonlinear_exprs]
    ).transform(features_df)
    terms = [*PREDICTORS, *nonlinear_exprs, *ENCODED_COLUMNS]
    train_df = get_train_rows(imputed_df).filter(F.col(PRICE) > 0)
    columns = [*terms, LOG_PRICE]
    moments = compute_moments(train_df, columns, rough_centre(train_df, columns))
    estimate = F.expm1(ridge(moments, terms, LOG_PRICE, alpha=1).model.prediction())
    # Clamp the estimate so that it fits in the price column even for extreme inputs.
    return imputed_df.select(
        KEY,
        SPLIT,
        PRICE,
        F.least(F.greatest(estimate, F.lit(1)), F.lit(MAX_PRICE)).alias("estimate"),
    )


def knn_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test prices as the mean of exactly five nearest training neighbours by age, mileage and power."""
    cars = checkpoint(
        load_priced_with_split(spark, data_dir, predictors=NEIGHBOUR_PREDICTORS)
    )
    predictions = neighbours.knn_regression(
        get_train_rows(cars),
        get_test_rows(cars),
        KEY,
        NEIGHBOUR_PREDICTORS,
        LOG_PRICE,
        keep=[LOG_PRICE],
    )
    max_distance_expr = "array_max(neighbours.distance) AS farthest_distance"
    return predictions.selectExpr(
        KEY, f"{LOG_PRICE} AS actual", PREDICTED, max_distance_expr
    )


def svr_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices with RBF-kernel support vector regression (epsilon = 0.1)."""
    cars = load_priced_with_split(spark, data_dir)
    scored = fit_kernel_svr(
        get_train_rows(cars), PREDICTORS, LOG_PRICE, SVR_EPSILON
    ).transform(cars)
    return _select_predictions(
        scored,
        PREDICTED,
        f"abs({LOG_PRICE} - {PREDICTED}) <= {SVR_EPSILON}D AS inside_margin",
    )


def voting_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices as the unweighted average of a linear, a ridge and a decision tree model."""
    cars = load_priced_with_split(spark, data_dir)
    moments, tree = run_concurrently(
        spark,
        lambda: compute_moments(get_train_rows(cars), MODEL_COLUMNS),
        lambda: trees.tree_regression(_build_training_set(cars)),
    )
    base_models = {
        "linear_prediction": fit_min_norm_model(moments, PREDICTORS, LOG_PRICE),
        "ridge_prediction": ridge(moments, PREDICTORS, LOG_PRICE, RIDGE_ALPHA).model,
        "tree_prediction": tree,
    }
    return _select_predictions(
        ensembles.VotingEnsemble(base_models).transform(cars), *base_models, PREDICTED
    )


def bagging_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices as the mean of ten linear models, each fitted on a bootstrap sample of the training rows."""
    cars = load_priced_with_split(spark, data_dir)
    model = ensembles.bagging_regression(
        get_train_rows(cars), KEY, PREDICTORS, LOG_PRICE
    )
    return _select_predictions(
        model.transform(cars), "member_predictions", PREDICTED, "spread"
    )


def bagging_out_of_bag(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Callable[[trees.TrainingSet], ensembles.Regressor] = trees.tree_regression,
    n_models: int = 10,
) -> DataFrame:
    """Fit a bagging ensemble (ten trees by default) on all listings. Saves the out-of-bag R-squared."""
    cars = checkpoint(priced(spark, data_dir))
    model = ensembles.fit_bagging(
        cars,
        KEY,
        lambda bootstrap_df: learner(_build_full_training_set(bootstrap_df)),
        n_models,
    )
    columns = (
        KEY,
        f"{LOG_PRICE} AS actual",
        "draws",
        "member_predictions",
        PREDICTED,
        "out_of_bag",
    )
    scored = checkpoint(model.with_out_of_bag(cars).selectExpr(*columns))
    r2_expr = "1 - try_divide(avg(pow(actual - out_of_bag, 2D)), var_pop(actual)) AS r2"
    oob_metrics = scored.filter("out_of_bag IS NOT NULL").selectExpr(
        "count(*) AS n_rows", r2_expr
    )
    Folder.for_output(spark, output_dir).report(
        "out_of_bag", oob_metrics.first().asDict()
    )
    return scored


def tune_tree_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Callable[..., ensembles.Regressor] = trees.tree_regression,
    grid: Mapping[str, Sequence] = TREE_GRID,
) -> DataFrame:
    """Tune tree depth and leaf size by cross-validated grid search, then refit the best candidate on all listings.

    Saves each candidate's hyperparameters and its RMSE on each of the three folds.
    """
    search = tuning.grid_search(
        priced(spark, data_dir),
        KEY,
        LOG_PRICE,
        learner,
        grid,
        prepare=_build_full_training_set,
    )
    cv_results = [
        {"settings": params, "fold_rmse": errors}
        for params, errors in zip(search.candidates, search.fold_rmse)
    ]
    Folder.for_output(spark, output_dir).report("candidates", cv_results)
    cv_columns = {
        "cv_rmse": F.lit(search.fold_rmse.mean(axis=1).tolist()),
        "best_candidate": F.lit(search.best + 1),
    }
    scored = search.refit.transform(search.held_out).withColumns(cv_columns)
    return scored.selectExpr(
        KEY, f"{LOG_PRICE} AS actual", tuning.FOLD, "held_out", *cv_columns, PREDICTED
    )


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit six regression models on the same train/test split and rank them by test R-squared."""
    cars = load_priced_with_split(spark, data_dir)
    training_set = _build_training_set(cars)
    moments, tree, forest, boosting = run_concurrently(
        spark,
        lambda: compute_moments(get_train_rows(cars), MODEL_COLUMNS),
        lambda: trees.tree_regression(training_set),
        lambda: trees.random_forest_regression(training_set),
        lambda: trees.boosted_regression(training_set, **BOOSTING_PARAMS),
    )
    models = {
        "linear": fit_min_norm_model(moments, PREDICTORS, LOG_PRICE),
        "ridge": ridge(moments, PREDICTORS, LOG_PRICE, RIDGE_ALPHA).model,
        "lasso": lasso(moments, PREDICTORS, LOG_PRICE, LASSO_ALPHA).model,
        "tree": tree,
        "forest": forest,
        "boosting": boosting,
    }
    return ensembles.compare_regressors(models, cars, LOG_PRICE).drop("gap")


def _build_training_set(cars: DataFrame) -> trees.TrainingSet:
    return _build_full_training_set(get_train_rows(cars))


def _build_full_training_set(cars: DataFrame) -> trees.TrainingSet:
    return trees.build_training_set(cars, KEY, PREDICTORS, LOG_PRICE)


def _select_predictions(scored: DataFrame, *columns: str) -> DataFrame:
    return scored.selectExpr(KEY, SPLIT, f"{LOG_PRICE} AS actual", *columns)


def _with_encoded_categories(cars: DataFrame) -> DataFrame:
    """Target-encode the categorical columns: out of fold for training rows, from all training rows for test rows."""
    fold = F.expr(
        f"if({SPLIT} = '{TRAIN}', int(pmod(xxhash64({KEY}), {ENCODING_FOLDS})), NULL)"
    )
    cleaned = checkpoint(
        cars.withColumns(
            {
                "fold": fold,
                **{name: normalise_label(F.col(name)) for name in CATEGORIES},
            }
        )
    )
    encoder = fit_target_encoder(cleaned, CATEGORIES, LOG_PRICE, "fold", ENCODING_FOLDS)
    return encoder.transform(cleaned, "fold").fillna(0.0, ENCODED_COLUMNS)
