"""Tests that streaming jobs match their batch results regardless of batch boundaries, arrival order and restarts."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from eigenmill.sources.storage import Folder
from eigenmill.streaming import jobs, sql
from eigenmill.streaming.runner import BATCH_BYTES_KEY
from eigenmill.streaming.tables import AppendTable, UpsertTable
from tests.support import assert_same_table, configured, make_df, run_sql

STREAMS = {
    jobs.stream_pca_scores: ("wine_samples", sql.ALL_WINE_SCORES),
    jobs.stream_lab_score_upsert: ("lab_feed", sql.LATEST_LAB_SCORES),
    jobs.stream_price_residuals: ("car_listings", sql.PRICE_RESIDUALS),
    jobs.stream_running_moments: ("wine_samples", sql.WINERY_MOMENTS),
    jobs.stream_access_alerts: ("access_log", sql.VISITOR_HOURS),
    jobs.stream_spam_filter: ("inbox_messages", sql.SPAM_LOG_ODDS),
}


def delete_last_commit(output_dir):
    """Simulate a crash after a micro-batch is written but before Spark commits it to the checkpoint."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_batch_sql_in_single_run_and_across_restarts(
    spark, tables, tmp_path, job
):
    table_name, query = STREAMS[job]
    expected = run_sql(tables, query)
    single_run_dir = tmp_path / "whole"
    incremental_dir = tmp_path / "pieces"
    # This time zone has a DST gap on a day covered by the synthetic access log.
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_same_table(job(spark, tables, str(single_run_dir)).toArrow(), expected)

    if (single_run_dir / "model").exists():
        shutil.copytree(single_run_dir / "model", incremental_dir / "model")
    table = pq.read_table(f"{tables}/{table_name}.parquet")
    landing_dir = tmp_path / f"{table_name}.parquet"
    chunks = [
        table.take(indices)
        for indices in np.array_split(
            np.random.default_rng(1).permutation(len(table)), 3
        )
    ]
    landing_dir.mkdir()
    with configured(spark, {BATCH_BYTES_KEY: "1", "spark.sql.shuffle.partitions": "2"}):
        pq.write_table(chunks[0], landing_dir / "0.parquet")
        job(spark, str(tmp_path), str(incremental_dir))
        delete_last_commit(incremental_dir)
        pq.write_table(chunks[1], landing_dir / "1.parquet")
        pq.write_table(chunks[2], landing_dir / "2.parquet")
        assert_same_table(
            job(spark, str(tmp_path), str(incremental_dir)).toArrow(), expected
        )
    assert len(list((incremental_dir / "progress" / "commits").glob("[0-9]*"))) == 3


def test_invalid_lab_lines_are_quarantined(spark, tables, tmp_path):
    jobs.stream_lab_score_upsert(spark, tables, str(tmp_path))
    feed_df = spark.read.parquet(f"{tables}/lab_feed.parquet")
    valid_ids = set(
        run_sql(tables, sql.VALID_LAB_LINES)
        .to_pandas()
        .drop(columns="quality")
        .dropna()
        .line_id
    )
    data_line_ids = {
        row.line_id
        for row in feed_df.collect()
        if (row.raw_line or "").strip(" ")
        and row.raw_line.split(",")[0].strip(" ") != "sample id"
    }
    quarantine_df = AppendTable(
        Folder(spark, str(tmp_path / "quarantine")), feed_df.schema
    ).read()
    assert (
        {row.line_id for row in quarantine_df.collect()}
        == data_line_ids - valid_ids
        != set()
    )


def test_upsert_keeps_latest_row_across_snapshots_replays_and_failed_writes(
    spark, tmp_path
):
    batches = [[(0, 5), (1, 1)], [(0, 3), (1, 2)], [(0, 4), (2, 1)], [(1, 9)], [(2, 0)]]
    batch_dfs = [make_df(spark, rows).drop("id") for rows in batches]
    table = UpsertTable(
        Folder(spark, str(tmp_path)), batch_dfs[0].schema, ["a"], ["b"], merge_every=2
    )
    assert table.read().collect() == []
    make_df(spark, [(0, 99)]).write.parquet(
        str(tmp_path / "000000000004-changes-broken")
    )
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        table.write(batch_dfs[batch_id], batch_id)
    assert sorted(table.read().collect()) == [(0, 5), (1, 9), (2, 1)]
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) == 2


def test_small_upserts_do_not_rewrite_large_snapshot(spark, tmp_path):
    batches = [
        [(key, 5) for key in range(20)],
        [(0, 6)],
        [(0, 7), (1, 2)],
        [(20, 1)],
        [(0, 8)],
    ]
    batch_dfs = [make_df(spark, rows).drop("id") for rows in batches]
    table = UpsertTable(
        Folder(spark, str(tmp_path)), batch_dfs[0].schema, ["a"], ["b"], merge_every=2
    )
    for batch_id, batch_df in enumerate(batch_dfs):
        table.write(batch_df, batch_id)
    assert sorted(table.read().collect()) == [
        (0, 8),
        *((key, 5) for key in range(1, 20)),
        (20, 1),
    ]
    dir_labels = sorted(
        {path.split("/")[-2][11:-9] for path in table.read().inputFiles()}
    )
    assert dir_labels == ["1-snapshot", "3-merged", "4-changes"]
