"""Speculative byte-pair encoding (BPE) with verification, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own
bytes. The distinct words of a batch are therefore tokenized by greedy longest match, all adjacent pairs are
verified, and only the words that fail fall back to the full merge algorithm. The token ids match those of the
tokenizers library. No shuffle is required.
"""

import json
import os
from dataclasses import dataclass
from pathlib import Path
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill.functions.columns import column
from eigenmill.llm.batches import (
    apply_arrow_kernel,
    to_flat_bytes,
    from_flat_bytes,
    owners,
)
from eigenmill.llm.documents import require_document_schema, whole_text
from eigenmill.llm.merges import MergeRules, Trie
from eigenmill.llm.pretokens import pretokenize


def tokenizer_path(name: str) -> Path:
    """Return a tokenizer file's path on the driver. Relative names resolve against TOKENIZER_DIR, if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name)


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer for Arrow batches. `spellings` maps each token id to its bytes."""

    spellings: pa.Array
    added: dict[str, int]
    rules: MergeRules
    trie: Trie

    @classmethod
    def load(cls, name: str) -> Self:
        """Load a JSON file in the tokenizers library's format. Unsupported tokenizers raise `NotImplementedError`."""
        spec = json.loads(tokenizer_path(name).read_bytes())
        _require_plain_byte_bpe(spec)
        vocab = spec["model"]["vocab"]
        alphabet = _byte_level_alphabet()
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        to_bytes = str.maketrans(alphabet, "".join(map(chr, range(256))))
        by_id = {
            i: token.translate(to_bytes).encode("latin-1")
            for token, i in vocab.items()
            if token not in added
        }
        by_id |= {i: token.encode() for token, i in added.items()}
        token_bytes = pa.array(
            [by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary()
        )

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        rules = MergeRules.of([vocab[char] for char in alphabet], merges, token_bytes)
        # Exclude tokens whose bytes do not merge back into the same token: the trie must never propose them.
        data, offsets = to_flat_bytes(token_bytes)
        ids = rules.merge(data, offsets)
        return cls(
            token_bytes,
            added,
            rules,
            Trie.of({by_id[i]: i for i in ids[ids == owners(offsets)].tolist()}),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = pretokenize(texts, self.added)
        return words.joined(self._encode_words(words.distinct))

    def count(self, texts: pa.Array) -> pa.Array:
        words = pretokenize(texts, self.added)
        return pa.array(
            words.sums(self._encode_words(words.distinct).value_lengths().to_numpy()),
            pa.int64(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self.spellings.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.spellings)))
        )
        data, offsets = to_flat_bytes(token_bytes.fill_null(b""))
        row_ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        texts = from_flat_bytes(data, offsets[np.append(0, row_ends)]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_flat_bytes(words)
        word_index = owners(offsets)
        tokens = self.trie.propose(data, offsets)

        positions = np.flatnonzero(tokens >= 0)
        pair_starts = np.flatnonzero(np.diff(word_index[positions]) == 0)
        is_compatible = self.rules.compatible(
            tokens[positions[pair_starts]], tokens[positions[pair_starts + 1]]
        )
        needs_fallback = np.zeros(len(words), bool)
        needs_fallback[word_index[positions[pair_starts[~is_compatible]]]] = True
        tokens[needs_fallback[word_index]] = self.rules.merge(
            *to_flat_bytes(words.filter(needs_fallback))
        )

        added_index = pc.index_in(
            words, pa.array([token.encode() for token in self.added], words.type)
        )
        is_added = np.asarray(added_index.is_valid())
        tokens[is_added[word_index]] = -1
        tokens[offsets[:-1][is_added]] = np.array(list(self.added.values()), int)[
            added_index.drop_null().to_numpy()
        ]
        positions = np.flatnonzero(tokens >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, offsets), tokens[positions]
        )


def encode(
    docs: DataFrame, tokenizer: ByteBpe, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize each text and return (id, `ids`) for every row, including duplicate rows and null ids.

    No special tokens are inserted and nothing is truncated, but an added token that appears in a text is encoded as
    its id. Null and empty texts produce no tokens. Other columns are ignored.
    """
    require_document_schema(docs, key, text)
    return docs.select(
        column(key),
        apply_arrow_kernel(tokenizer.encode, "array<int>", whole_text(text)).alias(
            "ids"
        ),
    )


def decode(
    df: DataFrame, tokenizer: ByteBpe, key: str = "doc_id", ids: str = "ids"
) -> DataFrame:
    """Return (id, `decoded`). Null and unknown token ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
    return df.select(
        column(key),
        apply_arrow_kernel(tokenizer.decode, "string", column(ids)).alias("decoded"),
    )


def round_trip(
    docs: DataFrame, tokenizer: ByteBpe, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode and then decode each text in a single Python UDF, returning (id, `ids`, `decoded`)."""
    require_document_schema(docs, key, text)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["ids", "decoded"]
        )

    result = apply_arrow_kernel(
        encode_and_decode, "ids array<int>, decoded string", whole_text(text)
    )
    return (
        docs.select(column(key), result)
        .toDF("id", "coded")
        .select(F.col("id").alias(key), "coded.*")
    )


def _byte_level_alphabet() -> str:
    """Return the vocabulary characters for bytes 0 to 255: visible bytes as is, the rest from U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(substitutes)
        for byte in range(256)
    )


def _require_plain_byte_bpe(spec: dict[str, Any]) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ["dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"],
    )
    options += (
        token.get(option)
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not model.get("merges")
        or any(options)
    ):
        raise NotImplementedError(
            "only byte-level BPE without normalisation or further options is supported"
        )
