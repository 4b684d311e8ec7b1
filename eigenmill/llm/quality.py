"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal (McMahan et al. 2013).

Each shard of the training examples runs one online pass from the shared state, and the states are averaged after
every pass. Scoring takes one sparse dot product per text and requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eigenmill.functions.columns import column, require_columns
from eigenmill.llm.batches import (
    EncodedWords,
    apply_arrow_kernel,
    combine_hashes,
    owners,
)
from eigenmill.llm.documents import require_document_schema, whole_text
from eigenmill.operators.passes import tree_aggregate
from eigenmill.sources.storage import cached, checkpoint


def _classify_byte(byte: bytes) -> int:
    """Return the byte's class. Runs of alphanumerics, newlines or symbols form words; other whitespace does not."""
    return (
        1
        if byte.isalnum() or not byte.isascii()
        else 2 if byte == b"\n" else 0 if byte.isspace() else 3
    )


_BYTE_CLASSES = bytes(_classify_byte(bytes([byte])) for byte in range(256))
# Sentinel hash for a word equal to the one two positions earlier, so repetition is a feature regardless of the word.
_REPEAT_MARKER = np.uint64(1)


@dataclass(frozen=True)
class HashedNgrams:
    """Encode texts as sparse unit vectors of square-rooted hashed n-gram frequencies, for n up to `order`."""

    order: int = 2
    bits: int = 18

    def sparse(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nonzero entries in COO format as (text index, feature index, value), sorted by text index."""
        words = EncodedWords.split(texts, _BYTE_CLASSES)
        text_idx = owners(words.bounds)
        hashes = words.hashes()
        hashes[2:][
            (hashes[2:] == hashes[:-2]) & (text_idx[2:] == text_idx[:-2])
        ] = _REPEAT_MARKER
        ngrams = hashes
        packed_keys = []
        mask = 2**self.bits - 1
        for offset in range(self.order):
            same_text = text_idx[offset:] == text_idx[: len(ngrams)]
            packed_keys.append(
                (text_idx[offset:] << self.bits | ngrams.view(np.int64) & mask)[
                    same_text
                ]
            )
            ngrams = combine_hashes(ngrams[:-1], hashes[offset + 1 :])
        unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
        text_idx = unique_keys >> self.bits
        return (
            text_idx,
            unique_keys & mask,
            np.sqrt(counts / np.bincount(text_idx, counts)[text_idx]),
        )

    def vectors(self, texts: pa.Array) -> pa.Array:
        text_idx, features, values = self.sparse(texts)
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        lists = [
            pa.ListArray.from_arrays(offsets, x)
            for x in (features.astype(np.int32), values.astype(np.float32))
        ]
        return pa.StructArray.from_arrays(lists, ["features", "values"])


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal update rule.

    The state has two rows: adjusted gradient sums (`z`) and squared gradient sums (`n`). The last column is the bias.
    """

    alpha: float = 10.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(self, state: np.ndarray, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Return a new state after applying one update per example."""
        z, n = state = state.copy()
        for batch in batches:
            features, values = (
                batch[name].flatten().to_numpy() for name in ("features", "values")
            )
            offsets = np.append(0, np.cumsum(batch["features"].value_lengths()))
            for (start, stop), label in zip(
                pairwise(offsets), batch["label"].to_pylist()
            ):
                i = np.append(features[start:stop], -1)
                x = np.append(values[start:stop], 1.0)
                old_z, old_n = z[i], n[i]
                w = self.weights(old_z, old_n)
                gradient = (_sigmoid(w @ x) - label) * x
                n[i] = new_n = old_n + gradient**2
                z[i] = (
                    old_z
                    + gradient
                    - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * w
                )
        return state


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. `weights` holds one weight per hashed n-gram, followed by the bias."""

    ngrams: HashedNgrams
    weights: np.ndarray

    def score(self, text: str = "text") -> Column:
        """Return the probability of label 1. It depends only on the full text, so identical texts score equally.

        A text that is null, empty or has no words is scored using only the bias.
        """
        return apply_arrow_kernel(self._probabilities, "double", whole_text(text))

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        text_idx, features, values = self.ngrams.sparse(texts)
        return pa.array(
            _sigmoid(
                np.bincount(text_idx, self.weights[features] * values, len(texts))
                + self.weights[-1]
            )
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    shard_examples: int = 2_500,
    passes: int = 4,
    ngrams: HashedNgrams = HashedNgrams(),
    rule: FtrlOptimizer = FtrlOptimizer(),
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Train a classifier for the 0/1 `label` on the full texts of at most `max_examples` documents, sampled by id.

    Rows of `labels` with a null label, a null id or no matching document are ignored. Multiple labels for one id are
    averaged, and if several texts share an id, the first in sort order is used. With no examples, every score is 0.5.
    """
    require_document_schema(docs, key, text)
    require_columns(labels, [key, label])
    texts = docs.select(column(key).alias("id"), whole_text(text).alias("text"))
    avg_labels = (
        labels.groupBy(column(key).alias("id"))
        .agg(F.avg(column(label).cast("double")).alias("label"))
        .dropna()
    )
    matched = avg_labels.join(texts.select("id").distinct(), "id")
    sampled = checkpoint(matched.orderBy(F.xxhash64("id"), "id").limit(max_examples))

    state = np.zeros((2, 2**ngrams.bits + 1), np.float32)
    if num_shards := math.ceil(sampled.count() / shard_examples):
        examples = (
            texts.join(F.broadcast(sampled), "id")
            .groupBy("id", "label")
            .agg(F.min("text").alias("text"))
        )
        shuffled = examples.repartition(
            num_shards, F.xxhash64("id")
        ).sortWithinPartitions(F.xxhash64("id"))
        vector = apply_arrow_kernel(
            ngrams.vectors, "features array<int>, values array<float>", F.col("text")
        )
        with cached(
            shuffled.select(vector.alias("vector"), "label").select("vector.*", "label")
        ) as train_df:
            for _ in range(passes):
                total, count = tree_aggregate(
                    train_df,
                    num_shards,
                    partial(_train_one_pass, rule, state),
                    _add_pairs,
                )
                state = total / count
    return QualityModel(ngrams, rule.weights(*state))


def _train_one_pass(
    rule: FtrlOptimizer, state: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> tuple[np.ndarray, int]:
    return rule.learn(state, batches), 1


def _add_pairs(left: tuple, right: tuple) -> tuple:
    return left[0] + right[0], left[1] + right[1]


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
