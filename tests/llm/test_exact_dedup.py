import pytest
from pyspark.sql import functions as F

from eigenmill.errors import SchemaError
from eigenmill.llm import exact_dedup, jobs, sql
from tests.llm import corpus
from tests.support import assert_same_table, physical_plan, run_sql


def test_job_matches_reference_sql(spark, corpus_folder):
    result = jobs.find_exact_duplicates(spark, corpus_folder).toArrow()
    assert_same_table(result, run_sql(corpus_folder, sql.EXACT_DUPLICATES))


def test_skewed_group_is_range_partitioned_in_one_shuffle_and_merged(
    spark, monkeypatch
):
    checkpoint_inputs = []
    original_checkpoint = exact_dedup.checkpoint
    monkeypatch.setattr(
        exact_dedup,
        "checkpoint",
        lambda df: checkpoint_inputs.append(df) or original_checkpoint(df),
    )
    prefix = "an opening that is longer than any splitter " * 3
    rows = [(i, prefix + ("copy" if i % 2 else str(i // 4))) for i in range(800)]
    result = exact_dedup.exact_duplicates(
        corpus.with_conflicting_columns(corpus.documents(spark, rows))
    ).collect()

    expected = [
        (i, 1, 400, i == 1) if i % 2 else (i, i // 4 * 4, 2, i % 4 == 0)
        for i in range(800)
    ]
    assert sorted(row[:4] for row in result) == expected
    assert (
        checkpoint_inputs[0].groupBy("range").count().agg(F.max("count")).first()[0]
        < 200
    )
    assert physical_plan(checkpoint_inputs[0].select("*")).count("Exchange") == 1


def test_supports_custom_normalization_and_column_names(spark):
    docs = corpus.documents(spark, [(None, "a b"), (7, "A B"), (3, "ab")]).toDF(
        "page.id", "body", "a", "b", "c"
    )
    result = exact_dedup.exact_duplicates(docs, F.lower, key="page.id", text="body")
    assert {row[0]: row[1:4] for row in result.collect()} == {
        None: (7, 2, False),
        7: (7, 2, True),
        3: (3, 1, True),
    }
    with pytest.raises(SchemaError):
        exact_dedup.exact_duplicates(docs, key="page.id", text="c")
