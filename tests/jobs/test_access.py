"""Tests for visitor-day aggregation on a synthetic access log: edge cases, hot keys and shuffle behavior."""

from datetime import date, datetime

import pytest

from eigenmill import settings
from eigenmill.plans import access
from eigenmill.sources.storage import checkpoint
from eigenmill.sources.tables import create_local_df, table_path
from tests.support import configured, physical_plan

ACCESS_LOG_SCHEMA = "request_id long, visitor_id long, requested_at timestamp_ntz, url_path string, status_code int, bytes_sent long"
DAY = date(2024, 3, 1)
MORNING = datetime(2024, 3, 1, 9)
EVENING = datetime(2024, 3, 1, 21)

# All of these requests are synthetic test data.
EDGE_CASE_ROWS = [
    (1, 1, MORNING, "/a", 200, 10),
    (1, 1, MORNING, "/a", 200, 10),
    (1, 1, EVENING, "/a", 200, 10),
    (1, 1, MORNING, "/A", 200, 10),
    (1, 1, MORNING, "/a", 404, 10),
    (1, 1, MORNING, "/a", 500, 10),
    (2, 1, MORNING, "", 200, -1),
    (3, 1, MORNING, None, None, None),
    (3, 1, MORNING, None, None, None),
    (4, 1, None, "/a", 200, 5),
    (5, 2, MORNING, None, None, None),
    (6, None, MORNING, "/a", 200, 10),
]
HOT_KEY_ROWS = [(100 + i, 1, EVENING, "/login", 401, 1) for i in range(300)] * 2


@pytest.fixture
def log(spark, tmp_path):
    def write_log(rows):
        create_local_df(spark, rows, ACCESS_LOG_SCHEMA).write.parquet(
            table_path(tmp_path, access.TABLE)
        )
        return str(tmp_path)

    return write_log


@pytest.mark.parametrize(
    ("rows", "measures"),
    [
        (EDGE_CASE_ROWS, (6, 2, 40, 3)),
        (EDGE_CASE_ROWS + HOT_KEY_ROWS, (306, 302, 340, 4)),
    ],
)
def test_handles_nulls_duplicates_and_reused_ids_with_and_without_skew(
    spark, any_limits, log, rows, measures
):
    result = {
        row[:2]: row[2:6]
        for row in access.detect_unusual_access(spark, log(rows)).collect()
    }
    assert result == {
        (1, DAY): measures,
        (1, None): (1, 0, 5, 1),
        (2, DAY): (1, 0, 0, 0),
    }


def test_empty_log_returns_no_rows(spark, log):
    assert access.detect_unusual_access(spark, log([])).isEmpty()


def test_unskewed_input_is_shuffled_and_sorted_once(spark, log, monkeypatch):
    plans = []
    monkeypatch.setattr(
        access,
        "checkpoint",
        lambda df: plans.append(physical_plan(df)) or checkpoint(df),
    )
    access.detect_unusual_access(spark, log(EDGE_CASE_ROWS))
    assert plans[-1].count("Exchange") == plans[-1].count("Sort") == 1


def test_hot_key_is_not_sent_to_a_single_task(spark, log, monkeypatch):
    original_measure = access._measure_whole_days
    captured_dfs = []
    monkeypatch.setattr(
        access,
        "_measure_whole_days",
        lambda df, names: captured_dfs.append(df) or original_measure(df, names),
    )
    with configured(spark, {settings.BLOCK_ROWS_KEY: "120"}):
        assert (
            access.detect_unusual_access(
                spark, log(EDGE_CASE_ROWS + HOT_KEY_ROWS)
            ).count()
            == 3
        )
    assert sorted(row.request_id for df in captured_dfs for row in df.collect()) == [
        4,
        5,
    ]
