from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eigenmill.llm import jobs, sql
from eigenmill.llm.attention import Attention
from eigenmill.llm.batches import EncodedWords
from eigenmill.llm.documents import in_fold
from eigenmill.llm.language_model import (
    LanguageModel,
    SubwordEncoder,
    Vocabulary,
    fit_language_model,
    subword_ids,
)
from eigenmill.llm.likelihood import score_documents
from eigenmill.sources.storage import checkpoint
from eigenmill.sources.tables import load_table
from tests.llm import corpus
from tests.support import assert_same_table, run_sql

NETWORK = Attention(inputs=7, outputs=3, width=4, window=6, fast_exp=False)
VOCABULARY = Vocabulary(
    np.arange(7),
    np.array([0, 0, 1, 1, 1, 2, 2]),
    np.log([0.5, 0.5, 0.2, 0.3, 0.5, 0.9, 0.1]),
)
END = 6


def random_weights():
    return 5 * NETWORK.initial_weights(1).astype(np.float64)


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum()


def next_token_probabilities(weights, context):
    x = weights.embedding[context]
    attention = softmax(
        x @ (x[-1] @ weights.affinity) + weights.distance_bias[: len(x)][::-1]
    )
    class_probs = softmax(weights.output @ (x[-1] + attention @ x @ weights.value))
    return class_probs[VOCABULARY.classes] * np.exp(VOCABULARY.log_shares)


def test_job_matches_reference_sql_and_scores_every_row(spark, corpus_folder):
    result = jobs.score_likelihood(spark, corpus_folder).toArrow()
    assert_same_table(
        result.drop_columns("score"), run_sql(corpus_folder, sql.UNIGRAM_SCORES)
    )
    assert all(-np.inf < score < 0 for score in result["score"].to_pylist())


def test_join_path_for_rare_words_matches_reference_sql(spark, odd_corpus, tokenizer):
    docs = corpus.with_conflicting_columns(load_table(spark, odd_corpus, "documents"))
    result = score_documents(
        docs, ~in_fold("doc_id", 2, 7), tokenizer, frequent_words=20
    )
    assert_same_table(
        result.drop("score").toArrow(), run_sql(odd_corpus, sql.UNIGRAM_SCORES)
    )


def test_subword_encoder_tokenizes_lowercased_words_and_appends_end_token(
    tokenizer, library_tokenizer
):
    texts = [text or "" for text in corpus.EDGE_CASE_TEXTS]
    packed = SubwordEncoder.of(tokenizer, pa.array([b"words", b"absent", b"!!!"])).pack(
        EncodedWords.folded(pa.array(texts))
    )
    for text, ids in zip(texts, packed.to_pylist(), strict=True):
        normalized = b"".join(
            b" " + word for word in text.encode().lower().split()
        ).decode()
        assert np.frombuffer(ids, np.uint16).tolist() == [
            *library_tokenizer.encode(normalized).ids,
            50_257,
        ]


def test_empty_training_set_gives_near_uniform_probabilities(spark, tmp_path):
    held_out_id = next(i for i in range(99) if corpus.in_fold(i, 2, 7))
    (row,) = jobs.score_likelihood(
        spark, corpus.write(tmp_path, [(held_out_id, "two words")])
    ).collect()
    assert row[1:6] == (True, 3, 0, 0, 0.0) and row.score == pytest.approx(
        -3 * np.log10(50_258), rel=0.05
    )


@pytest.mark.parametrize("overlap", [0, 2, 5])
def test_overlapping_windows_score_each_token_once_with_causal_context(overlap):
    rng = np.random.default_rng(1)
    flat_weights = random_weights()
    sequences = [
        [*rng.integers(0, END, length), END] for length in (0, 3, 5, 6, 9, 10, 900)
    ]
    expected = np.zeros(len(sequences))
    for i, sequence in enumerate(sequences):
        for position, token in enumerate(sequence):
            stride = NETWORK.window - overlap
            start = max(position - overlap, 0) // stride * stride
            probabilities = next_token_probabilities(
                NETWORK.unpack(flat_weights), [END, *sequence][start : position + 1]
            )
            assert probabilities.sum() == pytest.approx(1)
            expected[i] += np.log10(probabilities[token])
    packed = pa.array([bytes(sequence) for sequence in sequences])
    model = LanguageModel(NETWORK, VOCABULARY, flat_weights, np.ones_like(flat_weights))
    np.testing.assert_allclose(model.log10_probabilities(packed, overlap), expected)


def test_fast_exp_probabilities_are_close_to_exact_and_sum_to_one():
    weights = NETWORK.unpack(random_weights().astype(np.float32))
    inputs = np.arange(60).reshape(10, 6) % 7
    exact, fast = (
        np.exp(
            [
                network.log_probabilities(weights, inputs, np.full_like(inputs, target))
                for target in range(3)
            ]
        )
        for network in (NETWORK, replace(NETWORK, fast_exp=True))
    )
    np.testing.assert_allclose(fast.sum(axis=0), 1, rtol=1e-6)
    np.testing.assert_allclose(fast, exact, rtol=0.07)


@pytest.mark.parametrize("fast_exp", [False, True])
def test_softmax_is_numerically_stable_for_large_logits(fast_exp):
    network = replace(NETWORK, fast_exp=fast_exp)
    inputs = np.arange(60).reshape(10, 6) % 7
    weights = network.unpack(20 * random_weights().astype(np.float32))
    probabilities = np.exp(
        [
            network.log_probabilities(weights, inputs, np.full_like(inputs, target))
            for target in range(3)
        ]
    )
    assert (probabilities > 0).all()
    np.testing.assert_allclose(probabilities.sum(axis=0), 1, rtol=1e-6)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    flat_weights = random_weights()
    inputs = rng.integers(0, 7, (5, 6))
    targets = rng.integers(0, 3, (5, 6))
    loss_mask = rng.random((5, 6)) < 0.7

    def loss(weights):
        return -NETWORK.log_probabilities(NETWORK.unpack(weights), inputs, targets)[
            loss_mask
        ].sum()

    numerical_gradient = [
        (loss(flat_weights + step) - loss(flat_weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(flat_weights))
    ]
    np.testing.assert_allclose(
        NETWORK.gradient(NETWORK.unpack(flat_weights), inputs, targets, loss_mask),
        numerical_gradient,
        atol=1e-6,
    )


def test_model_beats_unigram_baseline_on_held_out_text(spark, sample_data, tokenizer):
    docs = load_table(spark, sample_data, "documents").repartition(3, "doc_id")
    encoded_df = checkpoint(
        docs.select(
            in_fold("doc_id", 2, 7).alias("held_out"),
            subword_ids(tokenizer).alias("ids"),
        )
    )
    model = fit_language_model(encoded_df.filter("NOT held_out"), tokenizer)
    rows = encoded_df.withColumn("score", model.score(F.col("ids"))).collect()

    train_ids, held_out_ids = (
        np.frombuffer(b"".join(r.ids for r in rows if r.held_out == x), np.uint16)
        for x in (0, 1)
    )
    counts = np.bincount(train_ids) + 0.01
    unigram_score = np.log10(counts / counts.sum())[held_out_ids].sum()
    assert sum(row.score for row in rows if row.held_out) > 0.9 * unigram_score
