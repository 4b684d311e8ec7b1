"""Text scoring with a small causal self-attention model trained on the corpus itself.

Each text is encoded as the subwords of its lower-cased words, followed by an end-of-sequence (EOS) token. The
network predicts the class of the next subword, and corpus counts give the subword's probability within that class
(Goodman 2001), so probabilities sum to one without a softmax over the full vocabulary. Training uses parameter
averaging and reads every training token once per epoch: tasks run gradient descent from the same weights, and
their results are averaged after each of a few phases of increasing size.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eigenmill import settings
from eigenmill.llm.attention import Attention
from eigenmill.llm.batches import (
    EncodedWords,
    apply_arrow_kernel,
    to_flat_bytes,
    from_flat_bytes,
    owners,
    pieces,
)
from eigenmill.llm.bpe import ByteBpe
from eigenmill.llm.documents import whole_text
from eigenmill.operators.passes import tree_aggregate

# Texts are hashed into 512 buckets. Each phase trains on the buckets from one boundary up to, but excluding, the next.
_PHASES = (0, 1, 8, 64, 512)
_WINDOWS_PER_STEP = 128
_SCORING_BATCH_WINDOWS = 240
_WORD_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SubwordEncoder:
    """Encodes words as subword ids, using precomputed ids for the `common` words."""

    tokenizer: ByteBpe
    common: pa.Array
    common_ids: pa.ListArray

    @classmethod
    def of(cls, tokenizer: ByteBpe, common: pa.Array) -> Self:
        batches = (
            common[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(common) + 1, _WORD_BATCH_SIZE)
        )
        return cls(
            tokenizer,
            common.cast(pa.large_binary()),
            pa.concat_arrays([_encode_words(tokenizer, x) for x in batches]),
        )

    def pack(self, words: EncodedWords) -> pa.Array:
        """Pack each text's subword ids, followed by the EOS id, into one binary value."""
        index = pc.index_in(words.distinct, self.common)
        eos_id = len(self.tokenizer.spellings)
        is_rare = np.asarray(index.is_null())
        lookup = pa.concat_arrays(
            [
                self.common_ids,
                _encode_words(self.tokenizer, words.distinct.filter(is_rare)),
            ]
        )
        ids = words.joined(
            lookup.take(
                np.where(
                    is_rare,
                    len(self.common) + np.cumsum(is_rare) - 1,
                    index.fill_null(0),
                )
            )
        )
        offsets = ids.offsets.to_numpy()
        with_eos = np.insert(
            ids.values.to_numpy().astype(np.min_scalar_type(eos_id)),
            offsets[1:],
            eos_id,
        )
        return from_flat_bytes(
            with_eos, (offsets + np.arange(len(offsets))) * with_eos.itemsize
        ).cast(pa.binary())


def subword_ids(tokenizer: ByteBpe, text: str = "text") -> Column:
    """Encode a text column as packed subword ids. Null texts and texts without words encode to just the EOS token."""
    encoder = SubwordEncoder.of(tokenizer, pa.array([], pa.binary()))
    return apply_arrow_kernel(
        lambda texts: encoder.pack(EncodedWords.folded(texts)),
        "binary",
        whole_text(text),
    )


@dataclass(frozen=True)
class Vocabulary:
    """Maps each subword id to its network input index, its output class, and its log probability within that class."""

    inputs: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def of(cls, tokenizer: ByteBpe, counts: np.ndarray, network: Attention) -> Self:
        """Bin the lexicographically sorted subwords into equal-frequency classes. Rare ones use their class's input."""
        smoothed = counts + 0.01
        sorted_ids = np.append(
            len(counts) - 1, pc.sort_indices(tokenizer.spellings).to_numpy().astype(int)
        )
        classes = np.empty(len(counts), np.int32)
        cumulative = np.append(0, np.cumsum(smoothed[sorted_ids]))
        start = 0
        for class_id in range(network.outputs):
            classes[sorted_ids[start:]] = class_id
            target_count = (cumulative[-1] - cumulative[start]) / (
                network.outputs - class_id
            )
            start = min(
                max(
                    np.abs(cumulative - cumulative[start] - target_count).argmin(),
                    start + 1,
                ),
                len(counts),
            )

        inputs = classes.copy()
        frequent_ids = np.argsort(-counts, kind="stable")[
            : network.inputs - network.outputs
        ]
        inputs[frequent_ids] = network.outputs + np.arange(len(frequent_ids))
        return cls(
            inputs, classes, np.log(smoothed / np.bincount(classes, smoothed)[classes])
        )


@dataclass(frozen=True)
class LanguageModel:
    """A network with its flattened `weights` and AdaGrad's accumulated squared gradients (`squares`)."""

    network: Attention
    vocabulary: Vocabulary
    weights: np.ndarray
    squares: np.ndarray

    def score(self, ids: Column, overlap: int = 4) -> Column:
        """Compute the log10 probability of each text in a `subword_ids` column.

        Each sliding window reuses the last `overlap` tokens of the previous one as context and scores only the rest,
        so texts of any length are scored in full. Null and empty texts are scored on the EOS token alone. Identical
        texts get the same score, up to rounding, regardless of other rows and columns.
        """
        if not 0 <= overlap < self.network.window:
            raise ValueError(
                f"the overlap must be less than the window of {self.network.window} tokens"
            )
        return apply_arrow_kernel(
            partial(self.log10_probabilities, overlap=overlap), "double", ids
        )

    def log10_probabilities(self, packed: pa.Array, overlap: int) -> pa.Array:
        ids, offsets = _unpack_ids(packed, len(self.vocabulary.classes))
        totals = np.add.reduceat(self.vocabulary.log_shares.take(ids), offsets[:-1])
        weights = self.network.unpack(self.weights)
        for text_indices, inputs, targets, mask in self._windows(
            ids, offsets, _SCORING_BATCH_WINDOWS, overlap
        ):
            log_probs = self.network.log_probabilities(weights, inputs, targets)
            np.add.at(
                totals, text_indices, (log_probs * mask).sum(axis=1, dtype=np.float64)
            )
        return pa.array(totals / np.log(10))

    def descend(self, batches: Iterator[pa.RecordBatch], rate: float) -> np.ndarray:
        """Run one AdaGrad pass. Return [1, *weights, *squares] scaled by the token count, for weighted averaging."""
        # A plain copy would keep the unpickled dtype object, which makes `np.add.at` thirty times slower.
        flat_weights = self.weights.astype(np.float32)
        grad_squares = self.squares.astype(np.float32)
        num_tokens = 0
        weights = self.network.unpack(flat_weights)
        for packed in (
            batch["ids"][rows] for batch in batches for rows in pieces(batch["ids"])
        ):
            ids, offsets = _unpack_ids(packed, len(self.vocabulary.classes))
            num_tokens += len(ids)
            for _, inputs, targets, mask in self._windows(
                ids, offsets, _WINDOWS_PER_STEP, overlap=0
            ):
                gradient = self.network.gradient(weights, inputs, targets, mask)
                grad_squares += gradient**2
                flat_weights -= rate * gradient / np.sqrt(grad_squares)
        return num_tokens * np.concatenate([[1.0], flat_weights, grad_squares])

    def _windows(
        self, ids: np.ndarray, offsets: np.ndarray, batch_size: int, overlap: int
    ) -> Iterator[list[np.ndarray]]:
        """Yield mini-batches of windows, interleaved across the texts, as [text indices, inputs, targets, loss mask].

        Context-only inputs have no target. The EOS token of one text is the first input of the next; apart from
        that, no position attends to another text.
        """
        length = self.network.window
        stride = self.network.window - overlap
        window_offsets = np.append(
            0, np.cumsum(np.maximum(-((overlap - np.diff(offsets)) // stride), 1))
        )
        text_index = owners(window_offsets)
        start = (
            offsets[text_index]
            + (np.arange(len(text_index)) - window_offsets[text_index]) * stride
        )
        context_lengths = np.where(start > offsets[text_index], overlap, 0)
        windows = np.column_stack(
            [text_index, start, np.minimum(offsets[text_index + 1] - start, length)]
        )
        inputs, targets = (
            np.lib.stride_tricks.sliding_window_view(
                np.pad(values, (0, length)), length
            )
            for values in (
                self.vocabulary.inputs.take(np.roll(ids, 1)),
                self.vocabulary.classes.take(ids),
            )
        )
        for skip in np.unique(context_lengths):
            indices = np.flatnonzero(context_lengths == skip)
            num_steps = -(-len(indices) // batch_size)
            masks = np.arange(skip, length) < np.arange(length + 1)[:, None]
            for step in range(num_steps):
                batch_texts, batch_starts, batch_lengths = windows.take(
                    indices[step::num_steps], axis=0
                ).T
                yield [
                    batch_texts,
                    inputs[batch_starts],
                    targets[batch_starts, skip:],
                    masks.take(batch_lengths, axis=0),
                ]


def fit_language_model(
    encoded: DataFrame,
    tokenizer: ByteBpe,
    network: Attention = Attention(),
    rate: float = 0.15,
    epochs: int = 1,
    seed: int = settings.SEED,
) -> LanguageModel:
    """Train a language model on the `ids` column produced by `subword_ids`.

    The input is scanned five times for a single epoch, so checkpoint it first. Duplicate rows count each time, and
    empty input leaves the model near uniform. The weights depend on the partitioning, but task retries are
    deterministic.
    """
    vocab_size = len(tokenizer.spellings) + 1
    num_partitions = settings.get_shuffle_partitions(encoded.sparkSession)
    encoded = encoded.select("ids")

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            np.bincount(_unpack_ids(batch["ids"], vocab_size)[0], minlength=vocab_size)
            for batch in batches
        )

    counts = tree_aggregate(encoded, num_partitions, count_subwords, np.add)
    vocabulary = Vocabulary.of(
        tokenizer, np.zeros(vocab_size) if counts is None else counts, network
    )
    weights = network.initial_weights(seed)
    model = LanguageModel(network, vocabulary, weights, np.ones_like(weights))
    for epoch in range(epochs):
        bucket = F.pmod(F.xxhash64("ids", F.lit(seed + epoch)), _PHASES[-1])
        for low, high in pairwise(_PHASES):
            phase_df = encoded.filter(bucket.between(low, high - 1))
            if (
                sums := tree_aggregate(
                    phase_df, num_partitions, partial(model.descend, rate=rate), np.add
                )
            ) is not None:
                weights, grad_squares = np.split(
                    (sums[1:] / sums[0]).astype(np.float32), 2
                )
                model = replace(model, weights=weights, squares=grad_squares)
    return model


def _encode_words(tokenizer: ByteBpe, words: pa.Array) -> pa.ListArray:
    return tokenizer.encode(pc.binary_replace_slice(words, 0, 0, b" "))


def _unpack_ids(packed: pa.Array, vocab_size: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_flat_bytes(packed)
    ids = data.view(np.min_scalar_type(vocab_size - 1))
    return ids, offsets // ids.itemsize
