from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eigenmill import cli, settings
from eigenmill.errors import TooLargeError
from eigenmill.operators.joins import (
    BLOCK,
    BlockPartitioner,
    LookupTable,
    attach_target,
)
from eigenmill.sources.storage import CHECKPOINT_DIR_KEY, Folder, cached, get_shared_dir
from eigenmill.sources.tables import collect_bounded, load_table
from tests.support import (
    assert_close,
    configured,
    to_sorted_pandas,
    make_df,
    physical_plan,
)


def test_failed_run_does_not_replace_latest_run(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "with space"))
    with pytest.raises(FileNotFoundError):
        folder.latest_run()
    folder.report("note", {"values": np.arange(2)})
    with pytest.raises(ZeroDivisionError), folder.new_run() as run:
        run.write_document("note", "half done")
        raise ZeroDivisionError
    assert folder.latest_run().read_document("note") == {"values": [0, 1]}
    folder.report("note", "한글")
    assert folder.latest_run().read_document("note") == "한글"


def test_output_defaults_to_shared_dir_and_cluster_requires_checkpoint_dir(spark):
    assert Folder.for_output(spark, None).path.startswith(get_shared_dir(spark))
    yarn_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    assert (
        get_shared_dir(
            SimpleNamespace(
                conf={CHECKPOINT_DIR_KEY: "/shared"}, sparkContext=yarn_context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=yarn_context))


def test_cached_unpersists_only_dataframes_it_persisted(spark):
    with cached(spark.range(17)) as cached_df:
        with cached(cached_df):
            pass
        assert cached_df.storageLevel.useMemory
    assert not cached_df.storageLevel.useMemory


def test_load_table_reads_csv_by_name(spark, tmp_path):
    (tmp_path / "wines.csv").write_text("fixed acidity,quality\n7.4,5\n")
    assert load_table(spark, str(tmp_path), "wines", "csv").first().asDict() == {
        "fixed acidity": 7.4,
        "quality": 5,
    }


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "levels")) == 3
    with pytest.raises(TooLargeError, match="more than 3 levels"):
        collect_bounded(spark.range(4), 3, "levels")


def test_attach_target_preserves_null_unmatched_and_hot_keys(spark, any_limits):
    keys = [*[None] * 300, *[1] * 300, 2, 99]
    result = attach_target(
        make_df(spark, key=keys),
        make_df(spark, key=[1, 2, 3], y=[10, 20, 30]),
        "key",
        "y",
    )
    assert_close(
        to_sorted_pandas(result).target,
        [{1: 10, 2: 20}.get(key, np.nan) for key in keys],
    )


def test_large_lookup_is_not_broadcast_and_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup_df = spark.range(6000).selectExpr("id AS key", "-id AS value")
    assert "BroadcastHashJoin" in physical_plan(
        LookupTable(lookup_df, ["key"]).attach(skewed_df)
    )
    limits = {
        settings.BROADCAST_BYTES_KEY: "1000",
        settings.BLOCK_ROWS_KEY: "50",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, limits):
        joined = to_sorted_pandas(
            LookupTable(lookup_df, ["key"])
            .attach(skewed_df)
            .withColumn("task", F.spark_partition_id())
        )
    assert len(joined) == 6000 and (joined.value == -joined.key).all()
    assert joined.task.value_counts().max() < 1500


def test_cogroup_splits_blocks_into_bounded_groups_covering_each_pair_once(spark):
    left_df = spark.range(900).selectExpr("id", f"least(id, 2) AS {BLOCK}")
    right_df = spark.range(1, 500).selectExpr("id", f"least(id, 2) AS {BLOCK}")

    def count_rows(a, b):
        return pa.table({"a": [len(a)], "b": [len(b)]})

    with configured(spark, {settings.BLOCK_ROWS_KEY: "100"}):
        group_sizes = to_sorted_pandas(
            BlockPartitioner.measure(left_df, right_df).cogroup(
                left_df, right_df, count_rows, "a bigint, b bigint"
            )
        )
    assert (
        group_sizes.a @ group_sizes.b == 898 * 498 + 1
        and group_sizes.to_numpy().max() < 150
    )


def test_cogroup_splits_skewed_blocks_beyond_max_heavy_keys(spark, monkeypatch):
    monkeypatch.setattr("eigenmill.operators.joins.MAX_HEAVY_KEYS", 1)
    df = spark.range(900).selectExpr("id", f"id % 3 AS {BLOCK}")

    def count_pairs(a, b):
        return pa.table({"n": [len(a) * len(b)]})

    with configured(spark, {settings.BLOCK_ROWS_KEY: "100"}):
        pair_counts = to_sorted_pandas(
            BlockPartitioner.measure(df, df).cogroup(df, df, count_pairs, "n bigint")
        ).n
    assert pair_counts.sum() == 3 * 300**2 and pair_counts.max() < 150**2


def test_cli_runs_job_and_writes_result(spark, tables, tmp_path, capsys):
    cli.main(["preview_rows", tables, "--result-dir", str(tmp_path)])
    assert "sample_id" in capsys.readouterr().out
    assert Folder(spark, str(tmp_path)).latest_run().read_table("result").count() == 5
    with pytest.raises(SystemExit):
        cli.main(["preview_rows", tables, "--output-dir", str(tmp_path)])
