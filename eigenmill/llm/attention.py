"""A single causal self-attention layer in NumPy, operating on batches of fixed-length context windows.

Given the embeddings x of a window, each position attends to itself and all earlier positions:

    attention = softmax(x A x' + relative position bias + mask)
    P(next) = softmax((x + attention x V) O)

A is the product of the usual query and key projections, which a single head can learn as one matrix.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np

# Logits are clipped to this magnitude, which is cheaper than subtracting each row's maximum.
_MAX_LOGIT = 30.0
# Constants for the IEEE 754 float32 bit layout.
_FLOAT_EXPONENT_UNIT = 2**23
_FLOAT_EXPONENT_BIAS = 127


class Weights(NamedTuple):
    embedding: np.ndarray
    affinity: np.ndarray
    distance_bias: np.ndarray
    value: np.ndarray
    output: np.ndarray


class _Activations(NamedTuple):
    x: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray
    totals: np.ndarray


@dataclass(frozen=True)
class Attention:
    """The network architecture. Weights are stored as one flat vector to simplify updates and averaging.

    With `fast_exp`, the softmax approximates exp by linear interpolation between powers of two (Schraudolph 1999).
    The error is at most 6%, which training adapts to, and the probabilities still sum to exactly one.
    """

    inputs: int = 1024
    outputs: int = 64
    width: int = 16
    window: int = 16
    fast_exp: bool = True

    def __post_init__(self) -> None:
        if self.width % 2:
            raise ValueError(f"the width must be even, not {self.width}")

    def initial_weights(self, seed: int) -> np.ndarray:
        num_params = sum(map(math.prod, self._shapes))
        return np.random.default_rng(seed).normal(0, 0.1, num_params).astype(np.float32)

    def unpack(self, params: np.ndarray) -> Weights:
        ends = accumulate(map(math.prod, self._shapes))
        return Weights(
            *(
                params[end - math.prod(shape) : end].reshape(shape)
                for shape, end in zip(self._shapes, ends)
            )
        )

    def log_probabilities(
        self, weights: Weights, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target, given its window's inputs up to and including its position.

        If there are fewer targets than inputs, they align with the last positions; earlier ones serve only as context.
        """
        *_, exp_logits, exp_sums = self._forward(
            weights, inputs, self.window - targets.shape[1]
        )
        return np.log(exp_logits.take(self._places(targets)) / exp_sums).reshape(
            targets.shape
        )

    def gradient(
        self,
        weights: Weights,
        inputs: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
    ) -> np.ndarray:
        """Return the flattened gradient of the negative log-likelihood, summed over the positions in `loss_mask`."""
        x, keys, queries, attention, context, hidden, exp_logits, exp_sums = (
            self._forward(weights, inputs)
        )
        np.subtract.at(exp_logits.ravel(), self._places(targets), exp_sums)
        scale = (loss_mask.ravel() / exp_sums).repeat(self.width).reshape(x.shape)
        d_output = _sum_outer_products(exp_logits, hidden * scale)
        d_hidden = exp_logits @ weights.output
        d_hidden *= scale

        d_context = _project(d_hidden, weights.value.T)
        d_scores = d_context @ keys
        d_scores -= _project(
            d_context * context, np.ones((self.width, self.window), x.dtype)
        )
        d_scores *= attention
        d_queries = d_scores @ x
        d_x = attention.mT @ d_context
        d_x += d_scores.mT @ queries
        d_x += _project(d_queries, weights.affinity.T)
        d_x += d_hidden

        d_bias = np.bincount(self._distances.ravel(), d_scores.sum(axis=0).ravel())
        grads = (
            self._by_input(inputs, d_x),
            _sum_outer_products(x, d_queries),
            d_bias,
            _sum_outer_products(context, d_hidden),
            d_output,
        )
        return np.concatenate([grad.ravel() for grad in grads], dtype=x.dtype)

    def _forward(
        self, weights: Weights, inputs: np.ndarray, query_start: int = 0
    ) -> _Activations:
        """Run the forward pass.

        `x` and `keys` cover the full window; the other activations cover positions from `query_start` onward.
        `odds` holds the exponentiated logits and `totals` their flattened per-position sums.
        """
        x = weights.embedding.take(inputs, axis=0)
        keys = x.mT.copy()
        query_embeddings = np.ascontiguousarray(x[:, query_start:])
        queries = _project(query_embeddings, weights.affinity)
        attention = self._exp_of_product(queries, keys)
        attention *= (
            np.exp(weights.distance_bias)[self._distances] * self._causal_mask
        )[query_start:]
        attention /= _project(attention, np.ones((self.window, self.window), x.dtype))
        context = attention @ x
        hidden = _project(context, weights.value)
        hidden += query_embeddings
        exp_logits = self._exp_of_product(hidden, weights.output.T.copy())
        exp_sums = exp_logits.reshape(-1, self.outputs) @ np.ones(self.outputs, x.dtype)
        return _Activations(
            x, keys, queries, attention, context, hidden, exp_logits, exp_sums
        )

    def _exp_of_product(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        scale = _FLOAT_EXPONENT_UNIT / math.log(2) if self.fast_exp else 1
        logits = left @ (right * scale)
        limit = _MAX_LOGIT * scale
        if max(logits.max(), -logits.min()) > limit:
            logits.clip(-limit, limit, out=logits)
        if not self.fast_exp:
            return np.exp(logits, out=logits)
        bits = logits.view(np.int32)
        np.copyto(bits.ravel(), logits.ravel(), casting="unsafe")
        bits += _FLOAT_EXPONENT_BIAS * _FLOAT_EXPONENT_UNIT
        return logits

    def _by_input(self, inputs: np.ndarray, grads: np.ndarray) -> np.ndarray:
        """Sum gradient rows by input id. Viewing them as complex numbers scatter-adds two values at a time."""
        pairs = grads.view(np.result_type(grads, np.complex64)).ravel()
        sums = np.zeros(self._cells.size, pairs.dtype)
        np.add.at(sums, self._cells.take(inputs.ravel(), axis=0).ravel(), pairs)
        return sums.view(grads.dtype)

    def _places(self, targets: np.ndarray) -> np.ndarray:
        return np.arange(0, targets.size * self.outputs, self.outputs) + targets.ravel()

    @cached_property
    def _shapes(self) -> list[tuple[int, ...]]:
        square_shape = self.width, self.width
        return [
            (self.inputs, self.width),
            square_shape,
            (self.window,),
            square_shape,
            (self.outputs, self.width),
        ]

    @cached_property
    def _distances(self) -> np.ndarray:
        return np.abs(np.arange(self.window)[:, None] - np.arange(self.window))

    @cached_property
    def _causal_mask(self) -> np.ndarray:
        return np.tri(self.window, dtype=bool)

    @cached_property
    def _cells(self) -> np.ndarray:
        return np.arange(self.inputs * self.width // 2).reshape(self.inputs, -1)


def _project(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply the vector at each position by `matrix`.

    With a matrix of ones, this replicates each row sum across columns faster than broadcasting does.
    """
    return (vectors.reshape(-1, len(matrix)) @ np.ascontiguousarray(matrix)).reshape(
        *vectors.shape[:-1], -1
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of `left` and `right` over all positions."""
    return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])
