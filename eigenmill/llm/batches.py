"""Helpers for text batches within a task: size-bounded chunks, flat byte buffers and dictionary-encoded words."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Kernels use tens of bytes of memory per byte of text, so input is processed in chunks of about this size.
PIECE_BYTES = 4 * 2**20

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to `PIECE_BYTES`, unless the session already sets a byte limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, PIECE_BYTES)


def pieces(*columns: pa.Array) -> Iterator[slice]:
    """Return row slices that split text or list columns into chunks of about `PIECE_BYTES`. Rows are never split."""
    lengths = (
        pc.list_value_length(c) if pa.types.is_nested(c.type) else pc.binary_length(c)
        for c in columns
    )
    row_sizes = sum(
        length.fill_null(0).to_numpy().astype(np.int64) for length in lengths
    )
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(row_sizes) - row_sizes) // PIECE_BYTES)) + 1
    )
    return (
        slice(*row_range)
        for row_range in pairwise([0, *split_points.tolist(), len(row_sizes)])
    )


def apply_arrow_kernel(
    kernel: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply `kernel` to `columns` as an Arrow UDF, processing each batch in chunks."""

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*(array[row_slice] for array in arrays))
                for row_slice in pieces(*arrays)
            ]
        )

    return F.arrow_udf(apply_in_chunks, result_type)(*columns)


def to_flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten non-null strings to (data, offsets), where value i is `data[offsets[i]:offsets[i + 1]]`."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, values.offset + len(values) + 1)[
        values.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from (data, offsets); the inverse of `to_flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent row index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of 64-bit hashes into a single 64-bit hash."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + second
    return mixed ^ (mixed >> np.uint64(29))


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words for a batch of texts.

    Text i consists of `distinct[code]` for each code in `codes[bounds[i]:bounds[i + 1]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> Self:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array, class_table: bytes) -> Self:
        """Tokenize texts into runs of bytes of the same character class.

        `class_table` maps each byte value to its class. Bytes in class 0 are dropped.
        """
        data, offsets = to_flat_bytes(texts)
        byte_classes = np.frombuffer(data.tobytes().translate(class_table), np.uint8)
        is_word_byte = byte_classes > 0
        is_run_start = np.ones(len(data) + 1, bool)
        is_run_start[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_run_start[offsets] = True
        words = from_flat_bytes(
            data[is_word_byte],
            np.flatnonzero(np.append(is_run_start[:-1][is_word_byte], True)),
        )
        return cls.of(
            words,
            np.searchsorted(np.flatnonzero(is_run_start[:-1] & is_word_byte), offsets),
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> Self:
        """Lowercase ASCII letters and tokenize on ASCII whitespace."""
        return cls.split(
            pc.ascii_lower(texts),
            bytes(not bytes([byte]).isspace() for byte in range(256)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, in text order."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.distinct.to_pylist()), np.uint64
        )[self.codes]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over the words of each text, given one value per distinct word."""
        return np.bincount(
            owners(self.bounds), values[self.codes], len(self.bounds) - 1
        ).astype(np.float64)

    def joined(self, lists: pa.ListArray) -> pa.ListArray:
        """Concatenate `lists` over the words of each text, given one list per distinct word."""
        per_word_lists = lists.take(self.codes)
        return pa.ListArray.from_arrays(
            per_word_lists.offsets.take(self.bounds), per_word_lists.values
        )
