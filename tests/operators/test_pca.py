import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from eigenmill.errors import FitError, SchemaError
from eigenmill.operators import biplot, loadings
from eigenmill.operators.array_pca import fit_randomized_pca, fit_array_pca
from eigenmill.operators.grouped_pca import pca_by_group
from eigenmill.operators.moments import (
    Moments,
    block_product_sums,
    compute_moments,
    compute_grouped_moments,
)
from eigenmill.operators.pca import fit_pca, select_n_components_mle, pca_reconstruct
from eigenmill.operators.scaling import standardize
from tests.support import (
    assert_close,
    to_sorted_pandas,
    make_df,
    reference_standardize,
    svd_pca,
)

FOUR_POINTS = [(1, 2), (2, 1), (3, 4), (4, 3)]
SQRT_HALF = 0.5**0.5


def make_correlated_data(n_rows, n_features, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n_rows, n_features)) @ rng.normal(
        size=(n_features, n_features)
    )


@pytest.mark.parametrize("width", [3, 15])
def test_grouped_weighted_moments_match_repeated_rows(spark, width):
    values = make_correlated_data(200, width) + 1e7
    rng = np.random.default_rng(1)
    values[:, 1] = 0.1
    group_keys = rng.choice(["x", "y", None], 200)
    weights = rng.integers(0, 4, 200)
    df = make_df(spark, values, part=group_keys, times=weights)
    groups = compute_grouped_moments(
        df, df.columns[1 : width + 1], "part", weight="times"
    )
    for key in ("x", "y", None):
        rows = np.repeat(values, weights * (group_keys == key), axis=0)
        assert groups[key].count == len(rows) and groups[key].std[1] == 0
        assert_close(groups[key].mean, rows.mean(axis=0), 1e-12)
        assert_close(groups[key].scatter / len(rows), np.cov(rows.T, ddof=0))
    assert groups["absent"].count == 0


@given(arrays(float, (12, 3), elements=st.integers(-50, 50)), st.integers(0, 12))
def test_merged_partial_moments_match_full_dataset(values, split_index):
    def build_moments(rows):
        return Moments.from_sums("abc", block_product_sums(rows), np.zeros(3))

    merged = build_moments(values[:split_index]) + build_moments(values[split_index:])
    assert_close(merged.mean, values.mean(axis=0))
    assert_close(merged.scatter / merged.count, np.cov(values.T, ddof=0))


def test_moments_of_empty_input_have_zero_count(spark):
    assert (
        compute_moments(make_df(spark, FOUR_POINTS).where("a > 9"), ["a", "b"]).count
        == 0
    )


def test_pca_matches_hand_computed_example(spark):
    df = make_df(spark, FOUR_POINTS)
    model = fit_pca(df, ["a", "b"])
    assert_close(model.axes, [(SQRT_HALF, SQRT_HALF), (SQRT_HALF, -SQRT_HALF)])
    spectrum = to_sorted_pandas(loadings.explained_variance(spark, model))
    assert_close(spectrum[["variance", "ratio"]], [(32 / 15, 0.8), (8 / 15, 0.2)])
    signs = np.array([(-1, -1), (-1, 1), (1, -1), (1, 1)])
    assert_close(
        to_sorted_pandas(model.transform(df))[["PC1", "PC2"]],
        signs * np.sqrt([1.6, 0.4]),
    )
    assert_close(
        to_sorted_pandas(biplot.biplot_points(model, df))[["x", "y"]], signs / 2
    )
    assert [
        model.keep(variance_ratio).n_components for variance_ratio in (0.79, 0.8, 0.81)
    ] == [1, 2, 2]
    assert list(to_sorted_pandas(loadings.top_loadings(spark, model, 1)).feature) == [
        "a",
        "a",
    ]


def test_scores_are_invariant_to_feature_shift_and_scale(spark):
    values = np.round(make_correlated_data(100, 3), 2)
    rescaled_df = make_df(spark, values * [1000, 1e-6, 1] + [1e9, 0, -5e4])
    scores = to_sorted_pandas(
        fit_pca(rescaled_df, ["a", "b", "c"]).transform(rescaled_df)
    ).filter(like="PC")
    assert_close(scores, svd_pca(values).scores)


def test_constant_and_duplicate_features_yield_zeros_without_raising(spark):
    x, y = make_correlated_data(50, 2).T
    df = make_df(spark, np.column_stack([np.full(50, 0.3), x, x, y]))
    model = fit_pca(df, ["a", "b", "c", "d"])
    assert list(model.eigenvalues[2:]) == [0, 0]
    assert_close(model.axes @ model.axes.T, np.eye(4))
    assert set(to_sorted_pandas(standardize(df, ["a", "b"])).a) == {0}
    assert biplot.arrow_geometry(spark, model).first() == ("a", 0, None, None)
    assert biplot.arrow_similarity(spark, model).first() == ("a", "b", None, None)
    assert loadings.loadings(spark, model).first() == (1, "a", 0, None)
    assert "c" not in set(
        to_sorted_pandas(biplot.sample_alignment(model, df)).top_feature
    )


def test_reconstruction_with_all_components_is_exact(spark):
    values = make_correlated_data(30, 3)
    df = make_df(spark, values)
    result = to_sorted_pandas(pca_reconstruct(fit_pca(df, ["a", "b", "c"]), df))
    assert_close(result.rebuilt, values)
    assert set(result.squared_error) == {0}


def test_preserves_column_names_with_special_characters(spark):
    columns = ["fixed acidity", "so2.free", "odd`name's"]
    values = make_correlated_data(20, 3)
    df = make_df(spark, values).toDF("id", *columns)
    assert_close(
        to_sorted_pandas(standardize(df, columns))[columns],
        reference_standardize(values),
    )
    model = fit_pca(df, columns, 2)
    assert model.transform(df).columns == ["id", *columns, "PC1", "PC2"]
    assert [
        row.feature for row in biplot.biplot_arrows(spark, model).collect()
    ] == columns


@pytest.mark.parametrize("odd", [None, np.nan, np.inf])
def test_null_or_non_finite_rows_are_rejected_or_dropped(spark, odd):
    df = make_df(spark, a=pa.array([1.0, 2.0, 3.0, 4.0, odd]), b=[2, 1, 4, 3, 9])
    with pytest.raises(FitError, match="null, NaN"):
        fit_pca(df, ["a", "b"])
    model = fit_pca(df, ["a", "b"], missing="drop")
    assert_close(model.ratios, [0.8, 0.2])
    assert model.transform(df).where("id = 4").first()[-2:] == (None, None)


def test_invalid_arguments_raise_descriptive_errors(spark):
    df = make_df(spark, FOUR_POINTS, text=list("wxyz"))
    model = fit_pca(df, ["a", "b"], 1)
    with pytest.raises(SchemaError, match="no axis 'PC2'"):
        biplot.biplot_points(model, df)
    with pytest.raises(SchemaError, match="missing"):
        model.transform(df.drop("b"))
    with pytest.raises(SchemaError, match="not numeric"):
        fit_pca(df, ["a", "text"])
    with pytest.raises(SchemaError, match="not an array"):
        fit_array_pca(df, "a", 4)
    for n_components in (0, 3, 1.5, "auto"):
        with pytest.raises(ValueError, match="n_components"):
            model.keep(n_components)


def test_mle_recovers_true_number_of_components():
    rng = np.random.default_rng(3)
    values = (
        rng.normal(size=(2000, 3)) @ rng.normal(size=(3, 9))
        + rng.normal(size=(2000, 9)) / 3
    )
    assert (
        select_n_components_mle(np.linalg.eigvalsh(np.cov(values.T))[::-1], 2000) == 3
    )


def test_grouped_pca_is_unaffected_by_magnitude_of_other_groups(spark, any_limits):
    values = np.round(make_correlated_data(300, 3), 2)
    rows = np.vstack(
        [values, values[:40] * 1e3 + 1e12, np.full((40, 3), 0.7), values[:5]]
    )
    df = make_df(
        spark,
        rows,
        maker=["large"] * 300 + ["shifted"] * 40 + ["constant"] * 40 + ["small"] * 5,
    )
    result = to_sorted_pandas(pca_by_group(df, "id", "maker", ["a", "b", "c"]))
    assert list(result.maker) == ["large", "shifted"]
    assert_close(
        result[["pc1_ratio", "pc2_ratio"]],
        [svd_pca(values).ratios[:2], svd_pca(values[:40]).ratios[:2]],
    )


def test_randomized_pca_handles_low_rank_input_and_constant_features(spark):
    values = make_correlated_data(40, 2) @ np.random.default_rng(0).normal(size=(2, 30))
    values[:, 7] = 0.1
    model = fit_randomized_pca(make_df(spark, bands=values.tolist()), "bands", 30, 4)
    assert model.converged
    assert_close(model.axes @ model.axes.T, np.eye(4))
    assert_close(model.ratios, svd_pca(values).ratios[:4])
