import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eigenmill.errors import SchemaError
from eigenmill.functions.sampling import poisson_count, uniform
from eigenmill.operators.encoding import fit_one_hot, fit_target_encoder, ordinal_encode
from eigenmill.operators.exploration import boxplot_stats, histogram, scatter_bins
from eigenmill.operators.features import (
    add_interactions,
    apply_function,
    drop_target,
    train_test_split,
)
from eigenmill.operators.preparation import fit_preprocessing, log_transform
from eigenmill.operators.profiling import (
    column_moments,
    compute_column_ranges,
    skewness_report,
)
from tests.support import assert_close, to_sorted_pandas, make_df


@pytest.fixture
def degenerate(spark):
    return make_df(
        spark,
        same=[0.1] * 7,
        empty=pa.array([None, np.nan, np.inf, *[None] * 4], pa.float64()),
    )


def test_profiling_handles_constant_and_empty_columns(degenerate):
    columns = ["same", "empty"]
    constant_stats, empty_stats = column_moments(degenerate, columns).collect()
    assert (constant_stats.std_dev, constant_stats.value_range, empty_stats) == (
        0,
        0,
        ("empty", 0, 7, *[None] * 5),
    )
    assert compute_column_ranges(degenerate, columns) == {"same": (0.1, 0.1)}
    skewness_rows = skewness_report(degenerate, columns).collect()
    assert skewness_rows == [
        ("same", 7, None, None, False),
        ("empty", 0, None, None, False),
    ]
    assert boxplot_stats(degenerate, columns).collect() == [
        ("same", 7, *[0.1] * 5, 0, 0)
    ]
    assert [row.n_values for row in histogram(degenerate, columns).collect()] == [
        7,
        *[0] * 19,
    ]
    assert (
        boxplot_stats(degenerate, ["empty"]).collect()
        == histogram(degenerate, ["empty"]).collect()
        == []
    )
    assert scatter_bins(degenerate, ["same"], "empty").collect() == []


def test_quartiles_are_exact_with_ties_and_extreme_magnitudes(spark):
    rng = np.random.default_rng(0)
    values = np.column_stack(
        [
            np.where(rng.random(402) < 0.4, 7, rng.normal(7, 1e-9, 402)),
            10 ** rng.uniform(-12, 12, 402),
            np.append(rng.integers(-3, 3, 400), [-1e12, 1e12]),
        ]
    )
    result = to_sorted_pandas(boxplot_stats(make_df(spark, values), ["a", "b", "c"]))
    np.testing.assert_allclose(
        result[["q1", "q2", "q3"]].T,
        np.quantile(values, [0.25, 0.5, 0.75], axis=0),
        rtol=1e-15,
    )


def test_histogram_assigns_edge_values_to_upper_bin(spark):
    result = to_sorted_pandas(
        histogram(
            make_df(spark, x=np.arange(0, 61, 3, dtype=np.int32) * 35_000_000), ["x"]
        ),
        "bin",
    )
    assert list(result.n_values) == [*[1] * 19, 2]


def test_log_transform_applies_only_to_right_skewed_columns_in_log_domain(spark):
    long_tail = np.array([0, 0, 0, 1, 1, 2, 90.0])
    result = to_sorted_pandas(
        log_transform(
            make_df(spark, a=long_tail, b=90 - long_tail, c=long_tail - 5), list("abc")
        )
    )
    assert list(result.logged[0]) == ["a"]
    assert_close(result[["a", "c"]].T, [np.log1p(long_tail), long_tail - 5])


def test_preprocessing_leaves_target_unscaled_and_inverts_log_transform(spark):
    df = make_df(spark, x=[1, 2, 3, 4, 5, 6, 7], y=[0, 0, 0, 1, 1, 2, 90])
    preprocessor = fit_preprocessing(df, ["x"], "y")
    result = to_sorted_pandas(
        preprocessor.transform(df).withColumn(
            "back", preprocessor.in_target_units(F.col("y"))
        )
    )
    assert_close(
        [result.x.iloc[-1], result.y.iloc[-1], result.back.iloc[-1]],
        [1.5, math.log(91), 90],
    )


def test_encoders_handle_baseline_null_and_unseen_categories(spark):
    df = make_df(spark, colour=["red", "Red", "écru", None, "new"])
    encoder = fit_one_hot(df.where("id < 4"), "colour")
    assert encoder.names == ["colour=red", "colour=écru"]
    assert_close(
        to_sorted_pandas(encoder.transform(df, "hot")).hot,
        [[1, 0], [0, 0], [0, 1], [0, 0], [0, 0]],
    )
    assert (
        fit_one_hot(df.where("id = 0"), "colour").transform(df, "hot").first().hot == []
    )
    assert_close(
        to_sorted_pandas(ordinal_encode(df, "colour", ["Écru", "red"], "code")).code,
        [1, 1, 0, np.nan, np.nan],
    )


def test_target_encoding_uses_only_out_of_fold_rows(spark, any_limits):
    rng = np.random.default_rng(0)
    level = np.where(
        rng.random(900) < 0.5, "hot", rng.integers(0, 200, 900).astype(str)
    )
    y = rng.normal(size=900)
    fold = rng.integers(0, 4, 900)
    df = make_df(spark, level=level, y=y, fold=pa.array(fold, mask=fold == 3))
    result = to_sorted_pandas(
        fit_target_encoder(df, ["level"], "y", "fold", 3).transform(df, "fold")
    )
    out_of_fold = (fold[:, None] != fold) & (fold != 3)
    same_level = out_of_fold & (level[:, None] == level)
    assert list(result.level_support) == list(same_level.sum(axis=1))
    assert_close(
        result.level_encoded,
        (same_level @ y + 10 * out_of_fold @ y / out_of_fold.sum(axis=1))
        / (same_level.sum(axis=1) + 10),
    )


def test_target_encoding_is_null_without_out_of_fold_rows(spark):
    df = make_df(spark, level=["a"], y=[1.0], fold=[2])
    assert fit_target_encoder(df, ["level"], "y", "fold", 3).transform(
        df, "fold"
    ).first()[-2:] == (None, 0)


def test_integer_interactions_do_not_overflow(spark):
    df = make_df(spark, x=np.array([2**31 - 1], dtype=np.int32))
    assert (
        add_interactions(df, {"square": ("x", "x")}).first().square == (2**31 - 1) ** 2
    )


def test_apply_function_supports_vectorized_and_row_wise_modes(spark):
    df = make_df(spark, word=["ab", "c"], times=[2, 3])
    for vectorized in (True, False):
        result = apply_function(
            df,
            lambda word, n: word * n,
            ["word", "times"],
            "out",
            "string",
            vectorized=vectorized,
        )
        assert list(to_sorted_pandas(result).out) == ["abab", "ccc"]


def test_drop_target_raises_on_missing_column(degenerate):
    with pytest.raises(SchemaError, match="quality"):
        drop_target(degenerate, "quality")


def test_key_based_sampling_matches_expected_distributions(spark):
    sampled_df = train_test_split(spark.range(50_000), "id", train=0.25).withColumn(
        "draw", uniform("id")
    )
    result = to_sorted_pandas(sampled_df.withColumn("times", poisson_count("draw")))
    stats = [(result.split == "train").mean(), result.times.mean(), result.times.var()]
    assert stats == pytest.approx([0.25, 1, 1], rel=0.03)
