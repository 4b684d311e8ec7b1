import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from eigenmill.llm import jobs
from eigenmill.sources.storage import Folder
from eigenmill.sources.tables import load_table
from tests.llm import corpus


def test_each_stage_transforms_previous_stage_output(
    spark, tmp_path, library_tokenizer
):
    clean = [(i, corpus.generate_text(i), "en", "abc"[i % 3]) for i in range(60)]
    single_line_text = corpus.generate_text("one line", 3_000, per_line=3_000)
    # Low-quality documents are synthetic: prose with symbols inserted between words.
    low_quality = [
        (i, corpus.generate_text(i).replace(" ", "$$$ "), "en", "a")
        for i in range(100, 130)
    ]
    exact_duplicate = (200, clean[1][1], "en", "a")
    partial_duplicate = (201, f"{clean[2][1]}\n{corpus.generate_text(201)}", "en", "a")
    original = (202, single_line_text, "en", "c")
    near_duplicate = (203, single_line_text + " more", "en", "c")
    labels = [(row[0], 1) for row in clean[:40]] + [
        (row[0], 0) for row in low_quality[:20]
    ]
    folder = corpus.write(
        tmp_path,
        [
            *clean,
            *low_quality,
            exact_duplicate,
            partial_duplicate,
            original,
            near_duplicate,
        ],
        labels,
    )

    result = corpus_pipeline.run(spark, folder, f"{folder}/out").collect()
    run = Folder(spark, f"{folder}/out").latest_run()
    stage_dfs = [run.read_table(name) for name, _ in corpus_pipeline.STAGES[:-1]]
    assert all(
        df.schema == load_table(spark, folder, "documents").schema for df in stage_dfs
    )
    filtered, line_deduped, near_deduped, mixed = (
        Counter(row[:4] for row in df.collect()) for df in stage_dfs
    )
    trimmed = (201, corpus.generate_text(201), "en", "a")
    assert filtered == Counter(
        [*clean, exact_duplicate, partial_duplicate, original, near_duplicate]
    )
    assert line_deduped == Counter([*clean, trimmed, original, near_duplicate])
    assert all(row.n_chars == len(row.text) for row in stage_dfs[1].collect())
    assert near_deduped == Counter([*clean, trimmed, original])
    assert mixed.keys() <= near_deduped.keys() and {
        mixed[row] for row in near_deduped if row[3] == "a"
    } == {2}
    assert {mixed[row] for row in near_deduped if row[3] == "c"} == {1, 2}

    encoded = [
        (row[0], library_tokenizer.encode(row[1]).ids, row[1].encode())
        for row in mixed.elements()
    ]
    assert sorted(result) == sorted(
        (i, ids, len(ids), hashlib.sha256(text).hexdigest()) for i, ids, text in encoded
    )


def test_every_stage_handles_edge_case_rows_and_extra_columns(spark, odd_corpus):
    docs = corpus.with_conflicting_columns(load_table(spark, odd_corpus, "documents"))
    input_ids = {row.doc_id for row in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, odd_corpus)
        assert result.columns == docs.columns or name == "bpe_encoding"
        assert set() < {row.doc_id for row in result.collect()} <= input_ids


def test_empty_corpus_returns_empty_result(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("name", [*jobs.__all__, "pipeline"])
def test_handles_all_null_corpus(spark, tmp_path, name):
    folder = corpus.write(tmp_path, [(None, None)] * 3, [(None, None)])
    job, expected_count = (
        (corpus_pipeline.run, 0) if name == "pipeline" else (getattr(jobs, name), 3)
    )
    assert len(job(spark, folder).collect()) == expected_count
