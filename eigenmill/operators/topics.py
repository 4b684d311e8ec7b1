"""Unsupervised topic modeling. Each document is a mixture of topics, and each topic is a distribution over terms.

With random initialization, as in MLlib's LDA, such a model often merges two topics and leaves another empty. The
topics are therefore initialized from the corpus's leading TF-IDF singular vectors, varimax-rotated for sparsity
(Rohe and Zeng 2023), and refined by expectation maximization (EM, Hofmann 1999). Every pass scans all documents.

The vocabulary grows with the corpus, so term weights are kept in a DataFrame that each pass joins to the documents.
Only the initialization, which can be approximate, hashes terms into a fixed number of buckets and is shipped in
the task closure.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eigenmill import settings
from eigenmill.errors import FitError
from eigenmill.functions import blocks
from eigenmill.functions.columns import as_array, column, require_columns
from eigenmill.functions.text import TOKEN_PATTERN, tokens
from eigenmill.operators.joins import LookupTable
from eigenmill.sources.storage import checkpoint
from eigenmill.sources.tables import create_local_df

log = logging.getLogger(__name__)

# Smoothing pseudo-counts for the document-topic and topic-term distributions.
_TOPIC_PRIOR, _TERM_PRIOR = 0.1, 0.01
# Added to every term's initial membership in every topic, because EM cannot recover from a zero weight.
_INIT_FLOOR = 0.05
_INIT_HASH_BUCKETS = 2**16
# Initialization stops once the relative change in the leading singular values is below this tolerance.
_INIT_TOLERANCE = 0.03
_MIXTURE_STEPS = 6
# Spark sizes Arrow batches by document count, but the computation needs several arrays of size entries x topics.
_ENTRIES_PER_BATCH = 2**16


class _Counts(NamedTuple):
    """A batch's sparse document-term matrix in COO format. Each nonzero entry carries the `weights` of its term."""

    n_texts: int
    text: np.ndarray
    term: np.ndarray
    count: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, entries: pa.ListArray) -> "_Counts":
        term, count, weights = entries.flatten().flatten()
        weights = blocks.list_array_to_matrix(weights, len(weights[0])).T.copy()
        return cls(
            len(entries),
            *map(np.asarray, (entries.value_parent_indices(), term, count)),
            weights,
        )

    @classmethod
    def in_slices(cls, columns: Iterable[pa.ListArray]) -> Iterator["_Counts"]:
        """Yield slices of whole documents, in order. Only a slice's last document can overrun `_ENTRIES_PER_BATCH`."""
        for entries in columns:
            slice_starts = np.unique(
                np.asarray(entries.offsets)[:-1] // _ENTRIES_PER_BATCH,
                return_index=True,
            )[1]
            yield from (
                cls.of(entries[start:end])
                for start, end in pairwise([*slice_starts, len(entries)])
            )

    @property
    def bucket(self) -> np.ndarray:
        return self.term % _INIT_HASH_BUCKETS

    def per_text(self, entries: np.ndarray) -> np.ndarray:
        """Sum each row of per-entry values by document."""
        return np.array([np.bincount(self.text, row, self.n_texts) for row in entries])


@dataclass(frozen=True, eq=False)
class TopicModel:
    """A fitted topic model: each `term`'s probability per topic, each topic's top words, and the convergence status.

    A term is the 64-bit hash of its word.
    """

    term_weights: DataFrame
    descriptions: list[list[str]]
    passes: int
    converged: bool

    def topic_table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark,
            enumerate(self.descriptions),
            "topic_id int, topic_terms array<string>",
        )

    def transform(self, df: DataFrame, key: str, text: str) -> DataFrame:
        """Add `topic_weights`, the dominant `topic_id` and its `topic_terms`, dropping rows that have no tokens.

        A document with only out-of-vocabulary terms gets uniform weights. `key` must be unique.
        """
        k = len(self.descriptions)
        docs_df = _filter_texts_with_tokens(df, key, text)
        mixture_udf = F.arrow_udf(_infer_topic_mixtures, "array<double>")
        mixtures_df = _build_document_entries(
            _count_terms(docs_df, key, text), self.term_weights
        ).select("id", mixture_udf("entries"))
        scored_df = docs_df.join(mixtures_df.toDF(key, "topic_weights"), key, "left")
        scored_df = scored_df.withColumn(
            "topic_weights", F.coalesce("topic_weights", F.lit([1 / k] * k))
        )
        dominant_topic = F.expr(
            "int(array_position(topic_weights, array_max(topic_weights))) - 1"
        )
        topics_df = F.broadcast(self.topic_table(df.sparkSession))
        return scored_df.withColumn("topic_id", dominant_topic).join(
            topics_df, "topic_id", "left"
        )


def fit_topic_model(
    df: DataFrame,
    key: str,
    text: str,
    k: int,
    *,
    n_terms: int = 10,
    min_texts: int = 2,
    max_text_share: float = 0.3,
    tolerance: float = 1e-3,
    max_passes: int = 20,
    seed: int = settings.SEED,
) -> TopicModel:
    """Fit `k` topics and describe each by its top `n_terms` words. `key` must be unique.

    Tokens that occur in fewer than `min_texts` documents, or in more than the fraction `max_text_share` of them, do
    not discriminate between topics and get no weights; all others do. The fit has converged when the relative
    change in log likelihood between passes is within `tolerance`.
    """
    docs_df = _filter_texts_with_tokens(df, key, text)
    if not (n_texts := docs_df.count()):
        raise FitError("no text has a token")
    counts = checkpoint(_count_terms(docs_df, key, text))
    vocabulary = checkpoint(
        counts.groupBy("term", "word").agg(F.count("*").alias("spread"))
    )
    filtered_vocabulary = vocabulary.filter(
        F.col("spread").between(min_texts, max_text_share * n_texts)
    )
    idf_weights = filtered_vocabulary.select(
        "term", F.array(F.log1p(n_texts / F.col("spread"))).alias("weights")
    )
    texts = checkpoint(_build_document_entries(counts, idf_weights))

    initial_weights = _spectral_init(texts, k, max_passes, seed)
    weights, log_likelihood = _run_em_step(
        texts,
        k,
        lambda batch: batch._replace(
            weights=initial_weights.take(batch.bucket, axis=1)
        ),
    )
    passes, converged = 1, False
    while not converged and passes < max_passes:
        prev_log_likelihood = log_likelihood
        passes = passes + 1
        weights, log_likelihood = _run_em_step(
            _build_document_entries(counts, weights), k
        )
        converged = abs(log_likelihood - prev_log_likelihood) <= tolerance * abs(
            log_likelihood
        )
    if not converged:
        log.warning("the topics stopped after %d passes without converging", passes)
    return TopicModel(
        weights, _get_top_terms(vocabulary, weights, k, n_terms), passes, converged
    )


def _filter_texts_with_tokens(df: DataFrame, key: str, text: str) -> DataFrame:
    require_columns(df, [key, text])
    return df.filter(column(text).rlike(TOKEN_PATTERN))


def _count_terms(df: DataFrame, key: str, text: str) -> DataFrame:
    words_df = df.select(
        column(key).alias("id"), F.explode(tokens(column(text))).alias("word")
    )
    return words_df.groupBy("id", "word").count().withColumn("term", F.xxhash64("word"))


def _build_document_entries(counts: DataFrame, weights: DataFrame) -> DataFrame:
    """Inner join term counts to term weights and collect them into one `entries` array per document."""
    weighted_df = LookupTable(weights, ["term"]).attach(counts.drop("word"), "inner")
    return weighted_df.groupBy("id").agg(
        F.collect_list(F.struct("term", "count", "weights")).alias("entries")
    )


def _run_em_step(
    texts: DataFrame, k: int, assign_weights: Callable[[_Counts], _Counts] = lambda x: x
) -> tuple[DataFrame, float]:
    """Run one EM iteration. Return the updated weights and the log likelihood under the previous weights."""
    topic_cols = [f"topic{i}" for i in range(k)]

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in map(
            assign_weights, _Counts.in_slices(batch["entries"] for batch in batches)
        ):
            mixtures, expected_counts = _attribute(counts)
            log_likelihoods = counts.count * np.log(
                (counts.weights * mixtures.take(counts.text, axis=1)).sum(axis=0)
            )
            terms, term_indices = np.unique(counts.term, return_inverse=True)
            sums = (
                np.bincount(term_indices, row)
                for row in (log_likelihoods, *expected_counts)
            )
            yield pa.record_batch([terms, *sums], names=["term", "logs", *topic_cols])

    partial_sums = texts.mapInArrow(
        run_e_step,
        f"term bigint, logs double, {', '.join(f'{x} double' for x in topic_cols)}",
    )
    smoothed_counts = ((F.sum(name) + _TERM_PRIOR).alias(name) for name in topic_cols)
    expected_counts_df = checkpoint(
        partial_sums.groupBy("term").agg(F.sum("logs").alias("logs"), *smoothed_counts)
    )
    log_likelihood, *topic_totals = (
        expected_counts_df.groupBy().sum("logs", *topic_cols).first()
    )
    weights = F.zip_with(
        as_array(topic_cols),
        F.lit(topic_totals).cast("array<double>"),
        lambda count, total: count / total,
    )
    return (
        expected_counts_df.select("term", weights.alias("weights")),
        log_likelihood or 0.0,
    )


def _get_top_terms(
    vocabulary: DataFrame, weights: DataFrame, k: int, n_terms: int
) -> list[list[str]]:
    """Return each topic's top words: those frequent in it and rare in other topics. Words without weights rank last."""
    words_df = vocabulary.join(weights, "term", "left").withColumn(
        "weights", F.coalesce("weights", F.lit([0.0] * k))
    )
    relevance = F.expr("try_divide(col * col, total)")
    rank = F.row_number().over(
        Window.partitionBy("pos").orderBy(relevance.desc(), F.desc("spread"), "word")
    )
    totals_df = words_df.withColumn(
        "total", F.expr("aggregate(weights, 0D, (total, weight) -> total + weight)")
    )
    ranked_df = totals_df.select("*", F.posexplode("weights")).select(
        "pos", rank.alias("place"), "word"
    )
    top_rows = sorted(ranked_df.filter(F.col("place") <= n_terms).collect())
    return [[row.word for row in top_rows if row.pos == topic] for topic in range(k)]


def _spectral_init(texts: DataFrame, k: int, max_passes: int, seed: int) -> np.ndarray:
    """Initialize each topic's distribution over the hash buckets by subspace iteration on the hashed documents."""
    basis = np.random.default_rng(seed).standard_normal((2 * k + 4, _INIT_HASH_BUCKETS))
    singular_values = np.zeros(k)
    for _ in range(max_passes):
        active_buckets, sums = _multiply_by_cooccurrence(
            texts, basis.astype(np.float32)
        )
        if not len(active_buckets):
            return np.ones((k, _INIT_HASH_BUCKETS))
        prev_singular_values = singular_values
        _, s, vt = np.linalg.svd(sums[1:], full_matrices=False)
        basis = np.zeros_like(basis)
        singular_values = np.pad(s, (0, k))[:k]
        basis[: len(vt), active_buckets] = vt
        if np.allclose(
            singular_values, prev_singular_values, rtol=_INIT_TOLERANCE, atol=1e-3
        ):
            break
    topics = np.zeros((k, _INIT_HASH_BUCKETS))
    topics[:, active_buckets] = _init_topics_from_loadings(vt[:k], sums[0], k)
    return topics


def _multiply_by_cooccurrence(
    texts: DataFrame, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty buckets and a matrix over them: a row of entry counts, then each basis vector times X'X.

    X is the TF-IDF matrix with L2-normalized rows. The per-task partial sums are aggregated in Spark because they
    are too large to collect to the driver.
    """
    sum_cols = [f"sum{i}" for i in range(1 + len(basis))]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(sum_cols), _INIT_HASH_BUCKETS))
        for counts in _Counts.in_slices(batch["entries"] for batch in batches):
            bucket, tfidf = counts.bucket, np.sqrt(counts.count) * counts.weights[0]
            tfidf /= np.sqrt(np.bincount(counts.text, tfidf**2))[counts.text]
            scores = counts.per_text(vector[bucket] * tfidf for vector in basis)
            np.add.at(sums[0], bucket, 1.0)
            for total, score in zip(sums[1:], scores):
                np.add.at(total, bucket, score[counts.text] * tfidf)
        active_buckets = np.flatnonzero(sums[0])
        yield pa.record_batch(
            [active_buckets, *(total[active_buckets] for total in sums)],
            names=["bucket", *sum_cols],
        )

    schema = f"bucket bigint, {', '.join(f'{x} double' for x in sum_cols)}"
    partial_sums = texts.coalesce(
        settings.get_shuffle_partitions(texts.sparkSession)
    ).mapInArrow(multiply_partition, schema)
    totals = (
        partial_sums.groupBy("bucket")
        .agg(*(F.sum(x).alias(x) for x in sum_cols))
        .toArrow()
        .sort_by("bucket")
    )
    return np.asarray(totals["bucket"]), blocks.from_columns(totals, sum_cols).T


def _init_topics_from_loadings(
    components: np.ndarray, spread: np.ndarray, k: int
) -> np.ndarray:
    """Split each term's document frequency (`spread`) across topics by its loadings on the rotated components."""
    rotated = np.pad(_varimax(components), ((0, k - len(components)), (0, 0)))
    loadings = np.maximum(rotated * np.sign((rotated**3).sum(axis=1, keepdims=True)), 0)
    membership = _normalize(loadings**2 + np.finfo(float).tiny, axis=0)
    return _normalize(spread * (membership + _INIT_FLOOR), axis=1)


def _varimax(components: np.ndarray, max_steps: int = 100) -> np.ndarray:
    """Apply a varimax rotation to orthonormal rows so that each has few large entries (Kaiser 1958)."""
    rotated, objective = components, 0.0
    for _ in range(max_steps):
        squares = rotated**2
        u, s, vt = np.linalg.svd(
            rotated * (squares - squares.mean(axis=1, keepdims=True)) @ components.T
        )
        if s.sum() <= objective * (1 + 1e-6):
            break
        rotated, objective = u @ vt @ components, s.sum()
    return rotated


def _infer_topic_mixtures(entries: pa.Array) -> pa.Array:
    return blocks.matrix_to_list_array(
        np.concatenate(
            [_attribute(counts)[0].T for counts in _Counts.in_slices([entries])]
        )
    )


def _attribute(counts: _Counts) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each document's topic mixture and each entry's expected count per topic."""
    mixtures = np.ones((len(counts.weights), counts.n_texts))
    for _ in range(_MIXTURE_STEPS):
        expected_counts = counts.weights * mixtures.take(counts.text, axis=1)
        expected_counts *= counts.count / expected_counts.sum(axis=0)
        mixtures = counts.per_text(expected_counts) + _TOPIC_PRIOR
    return _normalize(mixtures, axis=0), expected_counts


def _normalize(values: np.ndarray, axis: int) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
