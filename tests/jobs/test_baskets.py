"""Tests for basket metrics on synthetic order lines: edge cases and shuffle behavior."""

import math

import pytest

from eigenmill.plans import baskets
from eigenmill.sources.storage import checkpoint
from eigenmill.sources.tables import create_local_df, table_path
from tests.support import assert_close, to_sorted_pandas, physical_plan, svd_pca

LINEITEM_SCHEMA = "l_orderkey long, l_quantity double, l_extendedprice double, l_discount double, l_tax double, l_returnflag string"
VALID_ROWS = [
    (1, 2.0, 100.0, 0.25, 0.0, "R"),
    (1, 2.0, 100.0, 0.25, 0.0, "R"),
    (1, 5.0, 40.0, 0.1, 0.3, None),
    (2, 6.0, 50.0, 0.0, 0.2, "r"),
    (None, 1.0, 10.0, 0.5, 0.0, "R"),
    (None, 3.0, 30.0, 0.0, 0.1, ""),
]
INVALID_ROWS = [
    (1, None, 9.0, 0.1, 0.1, "R"),
    (2, 9.0, math.inf, 0.1, 0.1, "R"),
    (2, 9.0, 9.0, None, 0.1, "R"),
    (2, 9.0, 9.0, 0.1, None, "R"),
    (3, 9.0, 9.0, 0.1, math.nan, "R"),
]


@pytest.fixture
def lines(spark, tmp_path):
    create_local_df(spark, VALID_ROWS + INVALID_ROWS, LINEITEM_SCHEMA).write.parquet(
        table_path(tmp_path, "lineitem")
    )
    return str(tmp_path)


def test_means_include_duplicates_and_null_order_key_but_exclude_invalid_lines(
    spark, lines
):
    expected = svd_pca(
        [
            [3, 9, 3, 5, 240, 80, 100, 0.2, 0.25, 0.1, 2 / 3],
            [1, 6, 6, 6, 50, 50, 50, 0, 0, 0.2, 0],
            [2, 4, 2, 3, 40, 20, 30, 0.25, 0.5, 0.05, 1 / 2],
        ]
    )
    result = to_sorted_pandas(baskets.order_basket_pca(spark, lines))
    assert_close([result.row_id, result.target], [[1, 2, math.nan], [186, 50, 35]])
    assert_close(result.scores, expected.scores[:, : expected.kept])


def test_plan_has_no_redundant_partial_aggregates(spark, lines, monkeypatch):
    plans = []
    monkeypatch.setattr(
        baskets,
        "checkpoint",
        lambda df: plans.append(physical_plan(df)) or checkpoint(df),
    )
    baskets.order_basket_pca(spark, lines)
    assert "partial_avg" not in plans[0] and plans[0].count("partial_") == 10
