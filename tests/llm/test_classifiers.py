import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eigenmill.llm import jobs
from eigenmill.llm.language import LanguageIdentifier, fit_language_identifier
from eigenmill.llm.quality import FtrlOptimizer, HashedNgrams, fit_quality_model
from tests.llm import corpus
from tests.support import to_sorted_pandas, physical_plan


def test_quality_classifier_accuracy_on_held_out_documents(spark, sample_data):
    labels = {
        row["doc_id"]: row["quality"] for row in corpus.read(sample_data, "labels")
    }
    result = jobs.score_quality(spark, sample_data)
    assert physical_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(result)
    rows = [row for row in result.collect() if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted for row in rows if labels[row.doc_id] == 1]) > 0.98
    assert np.mean([row.predicted for row in rows if labels[row.doc_id] == 0]) < 0.15


def test_every_edge_case_row_gets_a_quality_score(spark, corpus_folder):
    rows = jobs.score_quality(spark, corpus_folder).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc["doc_id"] for doc in corpus.read(corpus_folder)
    )
    for row in rows:
        assert 0 < row.score < 1 and row.predicted == (row.score >= 0.3)
        assert row.held_out == corpus.in_fold(row.doc_id, 0, 5)


def test_held_out_labels_and_unrelated_columns_do_not_affect_predictions(
    spark, tmp_path_factory
):
    def collect_predictions(perturb):
        languages = [
            "fr" if perturb and corpus.in_fold(i, 2, 4) else ["en", "de"][i % 2]
            for i in range(40)
        ]
        rows = [
            (
                i,
                corpus.generate_text(i, lang=["en", "de"][i % 2]),
                languages[i],
                str(perturb),
            )
            for i in range(40)
        ]
        labels = [
            (i, (i + (perturb and corpus.in_fold(i, 0, 5))) % 2) for i in range(40)
        ]
        folder = corpus.write(
            tmp_path_factory.mktemp("labels"), rows[:: -1 if perturb else 1], labels
        )
        return [
            sorted(job(spark, folder).collect())
            for job in (jobs.score_quality, jobs.identify_languages)
        ]

    assert collect_predictions(False) == collect_predictions(True)


def test_ftrl_updates_match_published_algorithm():
    optimizer = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.2, l2=0.3)
    rng = np.random.default_rng(1)
    examples = [
        (rng.permutation(6)[:3].tolist(), rng.random(3).tolist(), float(i % 2))
        for i in range(30)
    ]
    z, n = [0.0] * 7, [0.0] * 7
    for features, values, label in examples:
        x = dict(zip(features, values)) | {6: 1.0}
        w = {
            i: -(z[i] - math.copysign(0.2, z[i]))
            / ((1 + n[i] ** 0.5) / 0.5 + 0.3)
            * (abs(z[i]) > 0.2)
            for i in x
        }
        error = 1 / (1 + math.exp(-sum(w[i] * x[i] for i in x))) - label
        for i, gradient in ((i, error * x[i]) for i in x):
            z[i] += gradient - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / 0.5 * w[i]
            n[i] += gradient**2
    batch = pa.record_batch(
        list(map(list, zip(*examples))), names=["features", "values", "label"]
    )
    np.testing.assert_allclose(
        optimizer.learn(np.zeros((2, 7)), iter([batch[:9], batch[9:]])), [z, n]
    )


def test_ngrams_do_not_cross_document_boundaries():
    vectors = (
        HashedNgrams(order=3)
        .vectors(pa.array(["one two, three", "", "one", "one two, three"]))
        .to_pylist()
    )
    assert [len(vector["features"]) for vector in vectors] == [4 + 3 + 2, 0, 1, 9]
    assert vectors[0] == vectors[3] and np.linalg.norm(
        vectors[0]["values"]
    ) == pytest.approx(1)


def test_quality_model_trains_on_capped_sample_across_shards(spark):
    # Low-quality documents are synthetic: prose with symbols inserted between words.
    rows = [
        (i, corpus.generate_text(i).replace(" ", " " if i % 2 else "## "))
        for i in range(200)
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    labels = docs.withColumn("quality", F.col("doc_id") % 2)
    model = fit_quality_model(docs, labels, max_examples=60, shard_examples=20)
    assert (
        list(
            to_sorted_pandas(
                docs.select("doc_id", F.round(model.score()).alias("guess"))
            ).guess
        )
        == [0, 1] * 100
    )
    assert docs.select(
        fit_quality_model(docs, labels.limit(0)).score()
    ).distinct().collect() == [(0.5,)]


def test_language_identification_accuracy_on_held_out_documents(spark, sample_data):
    languages = {doc["doc_id"]: doc["lang"] for doc in corpus.read(sample_data)}
    rows = [
        row
        for row in jobs.identify_languages(spark, sample_data).collect()
        if row.held_out
    ]
    accepted_matches = [
        row.lang_accepted == languages[row.doc_id]
        for row in rows
        if row.lang_accepted != "und"
    ]
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in rows]) > 0.97
    assert np.mean(accepted_matches) > 0.99 and len(accepted_matches) > 0.9 * len(rows)


def test_predicted_language_is_undetermined_only_for_texts_without_letters(
    spark, corpus_folder
):
    docs = corpus.read(corpus_folder)
    rows = jobs.identify_languages(spark, corpus_folder).collect()
    expected = Counter(
        (doc["doc_id"], any(map(str.isalpha, doc["text"] or ""))) for doc in docs
    )
    assert Counter((row.doc_id, row.lang_pred != "und") for row in rows) == expected
    for row in rows:
        assert 0 <= row.score <= 1 and row.lang_pred in {"und", *corpus.SYLLABLES}
        assert row.held_out == corpus.in_fold(row.doc_id, 2, 4)


def test_word_separators_do_not_affect_language_prediction(spark):
    train_rows = [
        (0, corpus.generate_text(0, 2_000), "en"),
        (1, corpus.generate_text(1, 2_000, "de").replace(" ", " | "), "de"),
    ]
    model = fit_language_identifier(corpus.documents(spark, train_rows))
    test_rows = [
        (i, sep.join(corpus.generate_text(2, 20).split()))
        for i, sep in enumerate([" ", " | ", "\n", " \t "])
    ]
    (prediction,) = {
        row[1:] for row in model.identify(corpus.documents(spark, test_rows)).collect()
    }
    assert prediction[0] == "en"


def test_boilerplate_in_one_dictionary_does_not_determine_language(spark):
    footer = corpus.generate_text("footer", 24)
    train_rows = [
        (i, corpus.generate_text(i, 30, lang), lang)
        for i in range(40)
        for lang in ("en", "de")
    ]
    model = fit_language_identifier(
        corpus.documents(spark, [*train_rows, (99, footer, "de")])
    )
    (row,) = model.identify(
        corpus.documents(spark, [(0, f"{corpus.generate_text('own', 4)}\n{footer}")])
    ).collect()
    assert row.closest == "en"


def test_low_margin_predictions_are_rejected_and_long_texts_are_not_truncated(spark):
    train_rows = [
        (0, corpus.generate_text(0, 3_000, lang), lang)
        for lang in ("en", "fr", "de", "fr")
    ] + [(1, "unnamed", None)]
    model = fit_language_identifier(
        corpus.documents(spark, train_rows), dictionary_bytes=8_192
    )
    assert model.dictionaries.keys() == corpus.SYLLABLES.keys()
    assert all(4_000 < len(content) <= 8_192 for content in model.dictionaries.values())

    texts = [
        corpus.generate_text(1, lang="fr"),
        "한국어 문장",
        corpus.generate_text(2, 2_000) + corpus.generate_text(3, 9_000, "de"),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, list(enumerate(texts)))
    )
    assert [row[1:3] for row in sorted(model.identify(docs).collect())] == [
        ("fr", "fr"),
        ("und", "fr"),
        ("de", "de"),
    ]
    assert {row[1:] for row in LanguageIdentifier({}).identify(docs).collect()} == {
        ("und", "und", 0, 0)
    }
    assert {
        row[1:] for row in LanguageIdentifier({"en": b"x"}).identify(docs).collect()
    } == {("en", "en", 1, 1)}
