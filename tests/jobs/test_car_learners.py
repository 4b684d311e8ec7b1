"""Tests for the non-linear and ensemble price models, evaluated on held-out rows against an OLS baseline."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from eigenmill.errors import FitError
from eigenmill.operators import trees
from eigenmill.operators.point_cloud import PointCloud
from eigenmill.plans.cars import learners, regression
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


@pytest.fixture(scope="module")
def cars(sample_data):
    return read_priced_cars(sample_data)


@pytest.fixture(scope="module")
def straight_line(cars):
    return ols(cars[PREDICTORS][cars.train], cars.y[cars.train]).predict(
        cars[PREDICTORS]
    )


@pytest.fixture(scope="module")
def gain(cars, straight_line):
    """Return a function that validates a result's rows and computes its test R-squared gain over the OLS baseline."""

    def compute_r2_gain(result):
        assert list(result.listing_id) == list(cars.listing_id)
        assert list(result.split == "train") == list(cars.train)
        assert_close(result.actual, cars.y)
        is_test = ~cars.train
        return r_squared(cars.y[is_test], result.predicted[is_test]) - r_squared(
            cars.y[is_test], straight_line[is_test]
        )

    return compute_r2_gain


def test_tree_predicts_leaf_means_and_rules_match_leaf_assignments(
    spark, sample_data, cars, gain, tmp_path
):
    result = to_sorted_pandas(
        learners.tree_regression(spark, sample_data, str(tmp_path))
    )
    assert gain(result) >= -0.05
    rules = to_sorted_pandas(
        Folder(spark, str(tmp_path)).latest_run().read_table("rules")
    )
    assert set(rules.leaf_id) == set(result.leaf_id) and len(rules) <= 32
    for leaf_id, rule, predicted in rules.itertuples(index=False):
        in_leaf = result.leaf_id == leaf_id
        assert cars.eval(rule.replace(" AND ", " and ")).equals(in_leaf)
        assert_close(
            [predicted, *result.predicted[in_leaf].unique()],
            [cars.y[in_leaf & cars.train].mean()] * 2,
        )


def test_random_forest_outperforms_ols(spark, sample_data, cars, gain):
    result = to_sorted_pandas(learners.random_forest_regression(spark, sample_data))
    assert gain(result) >= 0.01
    assert result.predicted.between(
        cars.y[cars.train].min(), cars.y[cars.train].max()
    ).all()


def test_feature_importance_ranks_age_above_photo_count(spark, tables):
    result = to_sorted_pandas(
        learners.forest_feature_importance(spark, tables), "importance_rank"
    ).set_index("feature")
    assert (
        result.importance.is_monotonic_decreasing
        and result.importance.sum() == pytest.approx(1)
    )
    assert result.importance.age_months > 2 * result.importance.photos


def test_boosting_reduces_training_error_across_stages(spark, sample_data, cars, gain):
    result = to_sorted_pandas(learners.boosted_regression(spark, sample_data))
    assert gain(result) >= 0.01
    first_mse, tenth_mse, last_mse = (
        np.mean((result[stage] - cars.y)[cars.train] ** 2)
        for stage in result.columns[3:]
    )
    assert first_mse > tenth_mse > last_mse


def test_categorical_features_improve_boosting(spark, sample_data, gain):
    assert (
        gain(to_sorted_pandas(learners.categorical_boosting(spark, sample_data)))
        >= 0.06
    )


def test_kernel_svr_outperforms_ols(spark, sample_data, gain):
    result = to_sorted_pandas(learners.svr_kernel(spark, sample_data))
    assert gain(result) >= 0.01
    assert result.inside_margin.equals((result.actual - result.predicted).abs() <= 0.1)


def test_voting_averages_three_base_models(
    spark, sample_data, cars, straight_line, gain
):
    result = to_sorted_pandas(learners.voting_regression(spark, sample_data))
    train_df = cars[cars.train]
    z = reference_standardize(cars[PREDICTORS], train_df[PREDICTORS])
    weights = np.linalg.solve(
        z[cars.train].T @ z[cars.train] + 100 * np.eye(6), z[cars.train].T @ train_df.y
    )
    assert gain(result) >= 0 and result.tree_prediction.nunique() <= 32
    assert_close(result.linear_prediction, straight_line)
    assert_close(result.ridge_prediction, train_df.y.mean() + z @ weights)
    assert_close(result.predicted, result.filter(like="_prediction").mean(axis=1))


def test_bagging_averages_ten_distinct_linear_models(spark, sample_data, cars, gain):
    result = to_sorted_pandas(learners.bagging_regression(spark, sample_data))
    member_preds = np.stack(result.member_predictions)
    assert gain(result) >= -0.01 and len(set(member_preds[0])) == 10
    assert_close(
        result[["predicted", "spread"]].T,
        [member_preds.mean(axis=1), member_preds.std(axis=1)],
    )
    assert_close(
        [ols(cars[PREDICTORS], preds).r2 for preds in member_preds.T], np.ones(10)
    )


def test_models_are_ranked_by_test_r2(spark, sample_data, cars, straight_line):
    result = to_sorted_pandas(
        learners.compare_regressors(spark, sample_data), "model_rank"
    ).set_index("model")
    ols_r2 = [
        r_squared(cars.y[mask], straight_line[mask])
        for mask in (cars.train, ~cars.train)
    ]
    assert set(result.index) == {
        "linear",
        "ridge",
        "lasso",
        "tree",
        "forest",
        "boosting",
    }
    assert_close(
        result.loc["linear"].iloc[:4], [cars.train.sum(), (~cars.train).sum(), *ols_r2]
    )
    assert (
        list(result.model_rank) == [1, 2, 3, 4, 5, 6]
        and result.r2_test.is_monotonic_decreasing
    )
    assert result.overfit.equals(result.r2_train - result.r2_test > 0.05)
    assert (
        result.r2_test.min() >= ols_r2[1] - 0.05
        and result.r2_test.max() >= ols_r2[1] + 0.01
    )


def test_price_estimates_cover_all_listings_and_are_accurate(spark, sample_data):
    listings = read(sample_data, "car_listings")
    result = to_sorted_pandas(learners.estimate_car_prices(spark, sample_data))
    assert_close(
        result[["listing_id", "price"]], listings[["listing_id", "price"]], tolerance=0
    )
    assert (result.estimate > 0).all() and np.isfinite(result.estimate).all()
    is_test = ~listings.train & (listings.price > 0)
    assert (
        r_squared(np.log1p(listings.price[is_test]), np.log1p(result.estimate[is_test]))
        >= 0.8
    )


def test_knn_regression_matches_brute_force(spark, tables):
    feature_cols = list(learners.NEIGHBOUR_PREDICTORS)
    cars = read_priced_cars(tables, feature_cols)
    train_df = cars[cars.train]
    test_df = cars[~cars.train]
    x_train = train_df[feature_cols].to_numpy(dtype=float)
    y_train = train_df.y.to_numpy()
    expected = []
    scale = x_train.std(axis=0)
    for point in test_df[feature_cols].to_numpy(dtype=float):
        distances = np.sqrt(np.square((x_train - point) / scale).sum(axis=1))
        nearest = np.argsort(distances, kind="stable")[:5]
        expected.append([y_train[nearest].mean(), distances[nearest[-1]]])
    result = to_sorted_pandas(learners.knn_regression(spark, tables))
    assert list(result.listing_id) == list(test_df.listing_id)
    assert_close(result[["predicted", "farthest_distance"]], expected)


@pytest.mark.parametrize(
    ("job", "output"),
    [
        (learners.random_forest_regression, "predicted"),
        (learners.svr_kernel, "predicted"),
        (learners.bagging_regression, "predicted"),
        (learners.estimate_car_prices, "estimate"),
        (learners.tree_regression, "predicted"),
        (learners.boosted_regression, "predicted"),
        (learners.categorical_boosting, "predicted"),
        (learners.voting_regression, "predicted"),
        (regression.predict_residuals, "predicted"),
    ],
)
def test_predictions_are_independent_of_held_out_prices_and_row_order(
    spark, tables, tmp_path, job, output
):
    table = pq.read_table(f"{tables}/car_listings.parquet")
    listings = read(tables, "car_listings")
    held_out_ids = pa.array(
        listings.listing_id[~listings.train & (listings.price >= 0)]
    )
    prices = pc.if_else(
        pc.is_in(table["listing_id"], held_out_ids),
        pa.scalar(77, pa.int32()),
        table["price"],
    )
    modified_table = table.drop_columns("price").append_column("price", prices)
    pq.write_table(
        modified_table.take(np.arange(len(table))[::-1]),
        tmp_path / "car_listings.parquet",
    )
    before, after = (
        to_sorted_pandas(job(spark, input_dir))[output]
        for input_dir in (tables, str(tmp_path))
    )
    assert before.notna().all()
    assert_close(after, before)


def test_listings_are_shuffled_once_before_training(spark, tables, monkeypatch):
    plans = []
    checkpoint = trees.checkpoint
    from_columns = PointCloud.from_columns
    monkeypatch.setattr(
        trees,
        "checkpoint",
        lambda df: plans.append(physical_plan(df)) or checkpoint(df),
    )
    monkeypatch.setattr(
        PointCloud,
        "from_columns",
        lambda *args: plans.append(physical_plan(args[0])) or from_columns(*args),
    )
    learners.tree_regression(spark, tables)
    regression.sgd_regression(spark, tables)
    assert [plan.count("Exchange") for plan in plans] == [1, 1]


def test_bagged_trees_are_evaluated_on_out_of_bag_rows(
    spark, sample_data, cars, tmp_path
):
    result = to_sorted_pandas(
        learners.bagging_out_of_bag(spark, sample_data, str(tmp_path))
    )
    draw_counts = np.stack(result.draws)
    member_preds = np.stack(result.member_predictions)
    assert (
        list(result.listing_id) == list(cars.listing_id) and draw_counts.shape[1] == 10
    )
    assert (np.abs((draw_counts == 0).mean(axis=0) - 0.37) < 0.04).all()
    for weights, preds in zip(draw_counts.T, member_preds.T):
        leaf_values, leaf_ids = np.unique(preds, return_inverse=True)
        assert len(leaf_values) <= 32
        assert_close(
            leaf_values,
            np.bincount(leaf_ids, weights * cars.y) / np.bincount(leaf_ids, weights),
        )
    assert_close(result.predicted, member_preds.mean(axis=1))
    assert_close(
        result.out_of_bag,
        np.ma.array(member_preds, mask=draw_counts > 0).mean(axis=1).filled(np.nan),
    )
    oob_df = result.dropna()
    reported_r2 = (
        Folder(spark, str(tmp_path)).latest_run().read_document("out_of_bag")["r2"]
    )
    assert reported_r2 == pytest.approx(r_squared(oob_df.actual, oob_df.out_of_bag))
    assert reported_r2 >= ols(cars[PREDICTORS], cars.y).r2 - 0.01


def test_tree_grid_search_cross_validates_and_refits_best_candidate(
    spark, sample_data, cars, tmp_path
):
    result = to_sorted_pandas(
        learners.tune_tree_grid(spark, sample_data, str(tmp_path))
    )
    errors = np.stack(result.held_out) - cars.y.to_numpy()[:, None]
    fold_rmse = np.array(
        [
            np.sqrt(np.square(errors[cars.listing_id % 3 == fold]).mean(axis=0))
            for fold in range(3)
        ]
    )
    candidates = Folder(spark, str(tmp_path)).latest_run().read_document("candidates")
    assert [tuple(c["settings"].values()) for c in candidates] == [
        (2, 5),
        (2, 50),
        (5, 5),
        (5, 50),
        (8, 5),
        (8, 50),
    ]
    assert_close([c["fold_rmse"] for c in candidates], fold_rmse.T)
    assert_close(result.cv_rmse[0], fold_rmse.mean(axis=0))
    assert set(result.best_candidate) == {fold_rmse.mean(axis=0).argmin() + 1}
    assert min(result.cv_rmse[0]) <= 1.05 * np.sqrt(
        ols(cars[PREDICTORS], cars.y).sse / len(cars)
    )
    assert_close(
        result.predicted, result.actual.groupby(result.predicted).transform("mean")
    )


def test_tree_grid_search_avoids_target_leakage_and_rejects_empty_folds(
    spark, tables, tmp_path
):
    table = pq.read_table(f"{tables}/car_listings.parquet")
    grid = {"max_depth": [3]}
    in_fold = pa.array(table["listing_id"].to_numpy() % 3 == 1)
    prices = pc.if_else(
        pc.and_(in_fold, pc.greater(table["price"], 0)),
        pa.scalar(77, pa.int32()),
        table["price"],
    )
    pq.write_table(
        table.drop_columns("price").append_column("price", prices),
        tmp_path / "car_listings.parquet",
    )
    before, after = (
        to_sorted_pandas(learners.tune_tree_grid(spark, input_dir, grid=grid))
        for input_dir in (tables, str(tmp_path))
    )
    assert_close(after.held_out[after.fold == 1], before.held_out[before.fold == 1])

    pq.write_table(table.filter(in_fold), tmp_path / "car_listings.parquet")
    with pytest.raises(FitError, match="no rows"):
        learners.tune_tree_grid(spark, str(tmp_path), grid=grid)
