"""Tests for the text operators. All input texts are synthetic."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from eigenmill import settings
from eigenmill.functions.blocks import matrix_to_list_array
from eigenmill.functions.text import passages, tokens
from eigenmill.operators import topics
from eigenmill.operators.key_terms import key_terms, summarize_texts
from eigenmill.operators.naive_bayes import fit_naive_bayes
from eigenmill.operators.topics import fit_topic_model
from tests.support import assert_close, configured, to_sorted_pandas, make_df


def test_splits_text_into_tokens_and_passages(spark):
    df = make_df(
        spark, body=["Été_2024, 한글🙂x²  is\there. Pi is 3.14!\n a b c d e", None]
    )
    result = df.select(tokens(F.col("body")), passages(F.col("body"), 4)).collect()
    assert result[0][0][:6] == ["été", "2024", "한글", "x²", "is", "here"]
    assert result[0][1] == [
        "Été_2024, 한글🙂x² is here.",
        "Pi is 3.14!",
        "a b c d",
        "e",
    ]
    assert result[1] == ([], None)


def test_key_terms_score_zero_for_term_in_every_document(spark, any_limits):
    df = make_df(spark, body=["the pear the Pear fig apple", "…", *["the"] * 499])
    result = to_sorted_pandas(key_terms(df, "id", "body", n=3), "id", "term_rank")
    assert list(result.term) == ["pear", "apple", "fig", *["the"] * 499]
    assert_close(result.score[:4], np.array([2, 1, 1, 0]) * math.log(500))


def test_summary_selects_key_passages_at_end_of_long_document(spark):
    filler = "It was a day. "
    df = make_df(
        spark,
        body=[filler * 3000 + "Otters swim. Otters swim. Herons wait.", filler, "?"],
    )
    result = to_sorted_pandas(summarize_texts(df, "id", "body"))
    assert list(result.summary) == ["Otters swim. Herons wait.", "It was a day."]


def test_summary_of_text_without_spaces_is_bounded_and_considers_all_passages(spark):
    filler = "天気が良い。"
    undelimited_text = "".join(map(chr, range(0x4E00, 0x6E00)))
    suffixes = [
        filler * 2000 + "獺が泳ぐ！獺が泳ぐ！鷺が待つ？",
        "",
        undelimited_text,
        "ab," * 3000,
    ]
    df = make_df(spark, body=[filler + suffix for suffix in suffixes])
    result = to_sorted_pandas(summarize_texts(df, "id", "body"))
    assert list(result.summary[:2]) == ["獺が泳ぐ！ 鷺が待つ？", "天気が良い。"]
    assert result.summary.str.len().between(1, 501).all()
    for body, chunks in df.select("body", passages(F.col("body"), 25)).collect():
        assert "".join(chunks) == body and max(map(len, chunks)) <= 250


def test_naive_bayes_matches_hand_computed_values(spark, any_limits):
    train_df = make_df(
        spark,
        body=["win win cash", "lunch", None, "ignored"],
        spam=[True, False, False, None],
    )
    test_df = make_df(spark, body=["WIN  lunch win", None, *["unseen"] * 400])
    result = to_sorted_pandas(
        fit_naive_bayes(train_df, "body", "spam").transform(test_df, "body")
    )
    assert_close(np.exp(result.log_odds), [2 / 3 * 2**2 / 3, *[2 / 3] * 401])


def test_naive_bayes_without_labels_predicts_even_odds(spark):
    df = make_df(spark, body=["hello"], spam=pa.nulls(1, pa.bool_()))
    assert (
        fit_naive_bayes(df, "body", "spam").transform(df, "body").first().probability
        == 0.5
    )


def test_topic_model_keeps_full_vocabulary_for_small_corpus(spark):
    df = make_df(spark, body=["red wine", "red car", ""])
    result = to_sorted_pandas(
        fit_topic_model(df, "id", "body", 6).transform(df, "id", "body"), "id"
    )
    assert list(result.id) == [0, 1] and set(result.topic_terms[0]) == {
        "red",
        "wine",
        "car",
    }


def test_topic_model_recovers_true_topics_and_gives_unseen_terms_uniform_weights(spark):
    rng = np.random.default_rng(0)
    true_topics = rng.choice(list("pqrstu"), 300)
    df = make_df(
        spark,
        body=[
            " ".join(f"the {t}{i}" for i in rng.integers(0, 40, 15))
            for t in true_topics
        ],
    )
    model = fit_topic_model(df, "id", "body", 6)
    result = to_sorted_pandas(model.transform(df, "id", "body"), "id")
    assert [{term[0] for term in terms} for terms in result.topic_terms] == [
        {topic} for topic in true_topics
    ]
    assert_close(
        model.transform(make_df(spark, body=["unknown"]), "id", "body")
        .first()
        .topic_weights,
        [1 / 6] * 6,
    )


def test_topic_inference_uses_bounded_memory_on_large_batch():
    rng = np.random.default_rng(0)
    offsets = np.cumsum(
        [0, *rng.integers(1, 200, 5000), 70_000, *rng.integers(1, 200, 5000)],
        dtype=np.int32,
    )
    term_ids, counts = rng.integers(1, 9, (2, offsets[-1]))
    fields = (
        pa.array(term_ids),
        pa.array(counts),
        matrix_to_list_array(rng.random((offsets[-1], 6))),
    )
    entries = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, ["term", "count", "weights"])
    )
    tracemalloc.start()
    try:
        mixtures = topics._infer_topic_mixtures(entries)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(mixtures) == len(entries) and peak_bytes < entries.nbytes / 2
    for doc_index in range(0, len(entries), 500):
        assert_close(
            mixtures[doc_index].as_py(),
            topics._infer_topic_mixtures(entries.take([doc_index]))[0].as_py(),
        )


def test_topic_model_processes_batches_of_long_documents_in_chunks(spark, monkeypatch):
    original_attribute = topics._attribute

    def bounded_attribute(counts):
        if len(counts.term) > 70_000:
            raise ValueError("too many entries are worked on at once")
        return original_attribute(counts)

    monkeypatch.setattr(topics, "_attribute", bounded_attribute)
    true_topics = np.random.default_rng(0).choice(list("pqrst"), 600)
    df = make_df(
        spark,
        body=[" ".join(f"{topic}{i}" for i in range(250)) for topic in true_topics],
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        result = to_sorted_pandas(
            fit_topic_model(df, "id", "body", 5).transform(df, "id", "body"), "id"
        )
    assert [{term[0] for term in terms} for terms in result.topic_terms] == [
        {topic} for topic in true_topics
    ]


def test_topic_model_recovers_topic_of_rarest_terms_in_large_vocabulary(spark):
    rng = np.random.default_rng(0)
    true_topics = []
    documents = []
    for topic, n_terms, doc_frequency in [
        ("p", 10_500, 9),
        ("q", 10_500, 9),
        ("r", 3_000, 7),
    ]:
        for _ in range(doc_frequency):
            for terms in rng.permutation(n_terms).reshape(-1, 300):
                true_topics.append(topic)
                documents.append(" ".join(f"{topic}{term}" for term in terms))
    df = make_df(spark, body=documents)
    with configured(spark, {settings.BROADCAST_BYTES_KEY: "0"}):
        model = fit_topic_model(df, "id", "body", 3)
        result = to_sorted_pandas(model.transform(df, "id", "body"), "id")
    assert model.converged and model.term_weights.count() == 24_000
    assert [{term[0] for term in terms} for terms in result.topic_terms] == [
        {topic} for topic in true_topics
    ]
