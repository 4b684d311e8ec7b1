"""Job tests on small synthetic inputs with hand-computed expected results."""

import math
from datetime import date, datetime

import numpy as np
import pytest

from eigenmill.operators.evaluation import threshold_curve
from eigenmill.plans import access, baskets
from eigenmill.plans.cars import exploration
from eigenmill.plans.wine import features
from eigenmill.sources.schemas import SCHEMAS
from eigenmill.streaming import jobs as streams
from tests.support import FEATURES, PREDICTORS, assert_close, to_sorted_pandas, make_df

LINEITEM_SCHEMA = "l_orderkey long, l_quantity double, l_extendedprice double, l_discount double, l_tax double, l_returnflag string"
ROOT_2, ROOT_3 = math.sqrt(2), math.sqrt(3)


@pytest.fixture
def write(spark, tmp_path):
    def write_table(table_name, rows):
        df = spark.createDataFrame(rows, SCHEMAS.get(table_name, LINEITEM_SCHEMA))
        df.coalesce(1).write.parquet(f"{tmp_path}/{table_name}.parquet")
        return str(tmp_path)

    return write_table


@pytest.fixture
def wines(write):
    """Three features are linear in u (one with a negative slope) and two in v, so component variances are 3 and 2."""
    rows = [
        {"sample_id": i, "winery_id": 1, "quality": 5 + 2 * u + v}
        | dict(zip(FEATURES, map(float, [7 + u, -u, 3 * u, v, 9 + 2 * v, *[1] * 6])))
        for i, (u, v) in enumerate([(1, 1), (1, -1), (-1, 1), (-1, -1)])
    ]
    return write(
        "wine_samples",
        [
            *rows,
            {"sample_id": 4, "winery_id": 1, "fixed_acidity": 12.0, "ph": math.nan},
        ],
    )


@pytest.fixture
def cars(write):
    """The log price falls by ln 2 every ten months. Listing 1 is duplicated, and listing 4 has an unknown price."""
    rows = [
        (1, 0, 15, "a"),
        (1, 0, 15, "a"),
        (2, 10, 7, "A"),
        (3, 40, 0, None),
        (4, 20, -1, ""),
    ]
    defaults = dict.fromkeys(PREDICTORS, 1)
    return write(
        "car_listings",
        [
            defaults | dict(zip(["listing_id", "age_months", "price", "brand"], row))
            for row in rows
        ],
    )


@pytest.fixture
def requests(write):
    """Sixteen visitors make one successful request each. Visitor 99 makes ten failed requests, one logged twice."""
    normal_rows = [(i, i, 200) for i in range(16)]
    rows = [
        *normal_rows,
        *((100 + i, 99, 404) for i in [*range(10), 0]),
        (200, None, 500),
    ]
    defaults = {
        "requested_at": datetime(2024, 3, 1, 9, 30),
        "url_path": "/",
        "bytes_sent": 5,
    }
    return write(
        "access_log",
        [
            defaults | dict(zip(["request_id", "visitor_id", "status_code"], row))
            for row in rows
        ],
    )


def test_feature_selection_breaks_ties_by_position(spark, wines):
    result = to_sorted_pandas(features.select_features(spark, wines))
    assert list(result.feature_names[0]) == FEATURES[:4] and list(result.target) == [
        8,
        6,
        4,
        2,
    ]
    assert list(result.feature_values[1]) == [8, -1, 3, -1]


def test_streaming_pca_scores_and_moments(spark, wines):
    scores = to_sorted_pandas(streams.stream_pca_scores(spark, wines)).scores
    assert_close(
        scores[:4], np.array([(1, 1), (1, -1), (-1, 1), (-1, -1)]) * [ROOT_3, ROOT_2]
    )
    assert scores[4] is None
    moments = to_sorted_pandas(streams.stream_running_moments(spark, wines)).set_index(
        "feature"
    )
    assert_close(
        moments.loc[["fixed_acidity", "ph"]], [[1, 5, 8, math.sqrt(4.8)], [1, 4, 1, 0]]
    )


def test_lab_upsert_ignores_stale_late_arriving_line(spark, wines, write):
    lines = [
        (1, 1, datetime(2024, 5, 2), "7,9,-2,6,0,9,1,1,1,1,1,1,6"),
        (2, 2, datetime(2024, 5, 1), "7" + ",0" * 12),
    ]
    assert_close(
        streams.stream_lab_score_upsert(spark, write("lab_feed", lines)).collect(),
        [[7, 1, 2 * ROOT_3, 0, 6]],
    )


def test_column_profile(spark, cars):
    result = {
        row.column_name: row[2:]
        for row in exploration.profile_columns(spark, cars).collect()
    }
    assert result["listing_id"] == (5, 0, 4, "id", None) and result["listed_at"] == (
        5,
        5,
        0,
        "time",
        None,
    )
    assert result["brand"] == (5, 1, 3, "categorical", "classification")


def test_scatter_bins(spark, cars):
    bins_df = (
        exploration.scatter_bins(spark, cars)
        .where("predictor = 'age_months'")
        .drop("predictor")
    )
    assert sorted(bins_df.collect()) == [
        (0, 19, 1, 0, 15),
        (5, 9, 1, 10, 7),
        (19, 0, 1, 40, 0),
    ]


def test_streaming_price_residuals(spark, cars):
    result = to_sorted_pandas(streams.stream_price_residuals(spark, cars))
    assert_close(
        [result.predicted / math.log(2), result.residual],
        [[4, 3, 0, 2], [0, 0, 0, math.nan]],
    )


def test_single_outlier_among_seventeen_visitors_has_z_score_of_four(spark, requests):
    result = to_sorted_pandas(access.detect_unusual_access(spark, requests))
    assert list(result.iloc[-1][:6]) == [99, date(2024, 3, 1), 10, 10, 50, 1]
    assert_close([result.score, result.unusual], [[0] * 16 + [4], [0] * 16 + [1]])


def test_ten_failed_requests_in_an_hour_trigger_alert(spark, requests):
    result = streams.stream_access_alerts(spark, requests)
    assert result.count() == 17 and result.where("alert").collect() == [
        (99, datetime(2024, 3, 1, 9), 10, 10, True)
    ]


def test_basket_pca_with_orders_differing_only_in_quantity(spark, write):
    lines = [
        (1, 2.0, 100.0, 0.25, 0.0, "N"),
        (2, 6.0, 100.0, 0.25, 0.0, None),
        (2, math.nan, 5.0, 0.0, 0.0, "R"),
    ]
    result = to_sorted_pandas(baskets.order_basket_pca(spark, write("lineitem", lines)))
    assert_close(result.scores, [[-ROOT_3], [ROOT_3]])
    assert list(result.target) == [75, 75]


def test_threshold_curve_handles_ties_and_group_without_positives(spark):
    df = make_df(
        spark,
        p=[0.9, 0.5, 0.5, 0.1, 0.3],
        sick=[True, True, False, False, False],
        side=list("aaaab"),
    )
    assert sorted(threshold_curve(df, "p", "sick", "side").collect()) == [
        ("a", 0.1, 1 / 2, 1, 1, 7 / 8),
        ("a", 0.5, 2 / 3, 1, 1 / 2, 7 / 8),
        ("a", 0.9, 1, 1 / 2, 0, 7 / 8),
        ("b", 0.3, 0, None, 1, None),
    ]
