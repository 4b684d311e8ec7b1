"""The three steps of speculative byte-pair encoding (BPE), each vectorized over all words in a batch.

Words are passed as a flat byte array with offsets. A segmentation has one entry per byte: the id of the token that
starts there, or -1.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

from eigenmill.llm.batches import to_flat_bytes, owners

_NO_MERGE_RANK = np.iinfo(np.int32).max
# Restart matching at this interval within very long words, so their chunks can be matched in parallel.
_RESTART_BYTES = 256


@dataclass(frozen=True)
class Trie:
    """Prefix tree over a vocabulary. Edge i, keyed by (parent node, byte), leads to node i + 1; the root is 0."""

    edges: pd.Index
    token_of: np.ndarray

    @classmethod
    def of(cls, vocabulary: Mapping[bytes, int]) -> Self:
        prefixes = [
            b"",
            *sorted(
                {
                    token[:length]
                    for token in vocabulary
                    for length in range(1, len(token) + 1)
                }
            ),
        ]
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        edges = pd.Index(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]],
            dtype=np.int64,
        )
        return cls(
            edges,
            np.array([vocabulary.get(prefix, -1) for prefix in prefixes], np.int32),
        )

    def propose(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a candidate segmentation using greedy longest-prefix matching."""
        tokens = np.full(len(data), -1, np.int32)
        start = np.flatnonzero(
            (np.arange(len(data)) - offsets[owners(offsets)]) % _RESTART_BYTES == 0
        )
        end = np.append(start[1:], len(data))
        while len(start):
            next_start = start + 1
            active = np.arange(len(start))
            node = np.zeros(len(start), np.int64)
            pos = start
            while len(active):
                node = self.edges.get_indexer(node << 8 | data[pos]) + 1
                pos = pos + 1
                token = self.token_of[node]
                matched = np.flatnonzero(token >= 0)
                tokens[start[active[matched]]], next_start[active[matched]] = (
                    token[matched],
                    pos[matched],
                )
                extendable = np.flatnonzero((node > 0) & (pos < end[active]))
                active = active[extendable]
                node = node[extendable]
                pos = pos[extendable]
            unfinished = np.flatnonzero(next_start < end)
            start = next_start[unfinished]
            end = end[unfinished]
        return tokens


@dataclass(frozen=True)
class MergeRules:
    """BPE merge table. The merge of rank r combines `lefts[r]` and `rights[r]` into `results[r]`.

    `rank_of` is -1 for single-byte tokens. `joinable` indicates whether any merge crosses the boundary between two
    adjacent bytes.
    """

    byte_tokens: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    results: np.ndarray
    pairs: pd.Index
    rank_of: np.ndarray
    joinable: np.ndarray

    @classmethod
    def of(
        cls,
        byte_tokens: list[int],
        merges: list[tuple[int, int, int]],
        vocabulary: pa.Array,
    ) -> Self:
        lefts, rights, results = np.array(merges, np.int32).T.copy()
        ranks = np.arange(len(merges))
        rank_of = np.full(len(vocabulary), -1, np.int32)
        rank_of[results] = ranks
        if (
            (rank_of[results] != ranks)
            | (rank_of[lefts] >= ranks)
            | (rank_of[rights] >= ranks)
        ).any():
            raise NotImplementedError(
                "every token must come from one merge of earlier tokens"
            )
        data, offsets = to_flat_bytes(vocabulary)
        pairs = pd.Index(_pair_key(lefts, rights))
        joinable = np.zeros((256, 256), bool)
        joinable[data[offsets[lefts + 1] - 1], data[offsets[rights]]] = True
        return cls(
            np.array(byte_tokens, np.int32),
            lefts,
            rights,
            results,
            pairs,
            rank_of,
            joinable,
        )

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE on the concatenated bytes of two adjacent tokens yields exactly those tokens.

        Their merges are undone in descending rank order. The tokens conflict if the subtokens at their boundary
        would have merged before the merge that was just undone. On a rank tie, the leftmost merge applies first.
        """
        is_compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        undone_rank = _NO_MERGE_RANK
        while len(active):
            conflict = self._rank(left, right) < undone_rank
            is_compatible[active[conflict]] = False
            left_rank = self.rank_of[left]
            right_rank = self.rank_of[right]
            undo_left = left_rank > right_rank
            remaining = np.flatnonzero(~conflict & (undo_left | (right_rank >= 0)))
            active = active[remaining]
            undone_rank = np.where(undo_left, left_rank, right_rank + 1)[remaining]
            left = np.where(undo_left, self.rights[left_rank], left)[remaining]
            right = np.where(undo_left, right, self.lefts[right_rank])[remaining]
        return is_compatible

    def merge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact BPE segmentation by repeatedly applying each unfinished word's lowest-rank merge.

        Words are first split at boundaries that no merge can cross, which breaks even very long words into short ones.
        """
        tokens = np.full(len(data), -1, np.int32)
        is_word_start = ~self.joinable[np.roll(data, 1), data]
        is_word_start[offsets[offsets < len(data)]] = True
        ids = self.byte_tokens[data]
        positions = np.arange(len(data))
        word_ids = np.cumsum(is_word_start)
        ranks = np.empty(len(data), np.int32)
        stale = np.ones(len(data), bool)
        while len(ids):
            ranks[stale] = _NO_MERGE_RANK
            stale_pairs = np.flatnonzero(stale[:-1] & (word_ids[:-1] == word_ids[1:]))
            ranks[stale_pairs] = self._rank(ids[stale_pairs], ids[stale_pairs + 1])
            min_rank = np.full(word_ids[-1] + 1, _NO_MERGE_RANK, np.int32)
            np.minimum.at(min_rank, word_ids, ranks)
            min_rank = min_rank[word_ids]
            active = min_rank < _NO_MERGE_RANK
            tokens[positions[~active]] = ids[~active]

            to_merge = np.flatnonzero(active & (ranks == min_rank))
            # When pairs overlap, as in "aaaaa", merge only every other pair.
            run_start = np.maximum.accumulate(
                np.where(np.diff(to_merge, prepend=-2) > 1, to_merge, 0)
            )
            to_merge = to_merge[(to_merge - run_start) & 1 == 0]
            ids[to_merge], active[to_merge + 1] = self.results[ranks[to_merge]], False
            stale = np.zeros(len(ids), bool)
            stale[to_merge] = stale[to_merge - 1] = True
            keep = np.flatnonzero(active)
            ids = ids[keep]
            positions = positions[keep]
            word_ids = word_ids[keep]
            ranks = ranks[keep]
            stale = stale[keep]
        return tokens

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # get_indexer returns -1 for a pair with no merge, which the mask maps to the maximum rank.
        return self.pairs.get_indexer(_pair_key(left, right)) & _NO_MERGE_RANK


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) * 1_000_000_007 + right
