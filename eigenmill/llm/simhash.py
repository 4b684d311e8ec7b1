"""Near-duplicate detection with SimHash (Charikar 2002), using Golay-code bucket keys to generate candidates.

A fingerprint consists of two 23-bit segments and an 18-bit tail. If two fingerprints are within Hamming distance
d <= 5, the pigeonhole principle leaves three cases, each with its own bucket keys:

- one segment is identical: the segment itself;
- both segments differ in one or two bits: a Golay key of each, plus one of d - 1 parts of the tail;
- one segment differs in three or more bits: a Golay key of the other, plus one of d - 3 parts of the tail.

Every near-duplicate pair therefore shares a key, while about one in half a million unrelated pairs collides at d = 4.
Keys are generated only for distinct fingerprints, so exact duplicates add no cost, and clustering never shuffles texts.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill import settings
from eigenmill.functions.columns import column
from eigenmill.llm import golay, linking
from eigenmill.llm.batches import apply_arrow_kernel
from eigenmill.llm.documents import (
    document_identity,
    require_document_schema,
    whole_text,
)
from eigenmill.operators.components import merge_labels
from eigenmill.sources.storage import checkpoint

HASH_SEED = 42
MAX_DISTANCE = 5

_TAIL_BITS = 64 - 2 * golay.WORD_BITS
# Approximate number of fingerprints sampled per piece to estimate bucket sizes.
_SAMPLES_PER_PIECE = 64
# The largest batch of shingles that cannot overflow a 16-bit counter.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    piece_rows: int = 1024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return (id, hex `fingerprint`, `component_id`) per row, labelling each connected component by its smallest id.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Texts that are null or have no words
    get fingerprint zero, which is linked like any other. Different texts with the same id are separate documents,
    duplicate rows are preserved, and null ids sort last. Long texts are not truncated, other columns are ignored,
    and empty input gives empty output. A task compares about twice `piece_rows` fingerprints at a time; this setting
    does not affect the result.
    """
    clusters = _cluster_documents(
        docs, shingle_words, max_distance, piece_rows, key, text
    )
    fingerprint = F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint")
    return clusters.select(
        F.col("doc.id").alias(key),
        fingerprint,
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    piece_rows: int = 1024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate `docs` to exactly one full row per `near_duplicates` component, keeping the smallest id."""
    return linking.keep_representatives(
        docs,
        _cluster_documents(docs, shingle_words, max_distance, piece_rows, key, text),
        key,
        text,
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the 64-bit SimHash of each text.

    A bit is set if it is set in the XXH64 hashes of more than half of the text's shingles, counting duplicates.
    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle.
    """
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, start, None)
                    for start in range(min(shingle_words, len(words)))
                )
            ),
        )
        digests = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
        votes = np.zeros(64)
        while digest_batch := b"".join(islice(digests, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(digest_batch, np.uint8)).reshape(-1, 64)
            votes += bits.sum(axis=0, dtype=np.uint16) - len(bits) / 2
        majority_bits[row] = votes > 0
    return pa.array(np.packbits(majority_bits).view(">i8").astype(np.int64))


def bucket_keys(hashes: np.ndarray, max_distance: int) -> np.ndarray:
    """Return one row of bucket keys per fingerprint; negative entries are padding."""
    first, second = (
        hashes >> shift & 2**golay.WORD_BITS - 1 for shift in (0, golay.WORD_BITS)
    )
    near_first = golay.nearby_codeword_indices(first)
    near_second = golay.nearby_codeword_indices(second)
    near_both = (
        near_first[:, :, None] << golay.INDEX_BITS | near_second[:, None, :]
    ).reshape(len(hashes), -1)

    def append_tail(indices: np.ndarray, parts: int) -> list[np.ndarray]:
        bounds = (
            [64 - _TAIL_BITS * part // parts for part in range(parts + 1)]
            if parts > 0
            else []
        )
        return [
            indices << _TAIL_BITS | hashes[:, None] >> low & 2 ** (high - low) - 1
            for high, low in pairwise(bounds)
        ]

    tables = [
        first[:, None],
        second[:, None],
        *append_tail(near_both, max_distance - 1),
    ]
    tables += append_tail(near_first, max_distance - 3) + append_tail(
        near_second, max_distance - 3
    )
    return np.hstack(
        [keys * len(tables) + table_id for table_id, keys in enumerate(tables)]
    )


def link_fingerprints(
    nodes: DataFrame, max_distance: int, piece_rows: int
) -> DataFrame:
    """Return links that connect exactly those distinct `node` fingerprints that are transitively near duplicates."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"two Golay segments cover distances from 0 to {MAX_DISTANCE}, not {max_distance}"
        )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["node"].to_numpy()
            keys = bucket_keys(hashes, max_distance)
            yield pa.record_batch(
                {
                    "bucket": keys[keys >= 0],
                    "node": np.repeat(hashes, (keys >= 0).sum(axis=1)),
                }
            )

    sample_interval = max(piece_rows // _SAMPLES_PER_PIECE, 1)
    sample = nodes.filter(
        F.pmod(F.xxhash64("node", F.lit(sample_interval)), sample_interval) == 0
    )
    members, sampled_members = (
        df.mapInArrow(assign_buckets, "bucket long, node long")
        for df in (nodes, sample)
    )
    sizes = sampled_members.groupBy("bucket").agg(
        (F.count("*") * sample_interval).alias("size")
    )
    return linking.find_verified_links(
        members,
        sizes,
        piece_rows,
        partial(_verify_candidates, max_distance=max_distance),
    )


def _cluster_documents(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    piece_rows: int,
    key: str,
    text: str,
) -> DataFrame:
    require_document_schema(docs, key, text)
    fingerprint = apply_arrow_kernel(
        partial(fingerprints, shingle_words=shingle_words), "long", whole_text(text)
    )
    hashed_docs = checkpoint(
        docs.select(
            document_identity(key, column(text)).alias("doc"), fingerprint.alias("node")
        )
    )
    # Each fingerprint expands to about 100 rows, so this small shuffle must not be coalesced into a few partitions.
    num_partitions = settings.get_shuffle_partitions(docs.sparkSession)
    distinct_nodes = (
        hashed_docs.select("node")
        .distinct()
        .repartition(num_partitions, F.xxhash64("node"))
    )
    return linking.with_representatives(
        hashed_docs, link_fingerprints(distinct_nodes, max_distance, piece_rows)
    )


def _verify_candidates(
    table: pa.Table, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link fingerprints within `max_distance` by comparing rows at lag 1, 2, ... across all tiles, largest first."""
    tile_sizes = np.diff(linking.tile_bounds(table))
    tile_sizes = np.repeat(tile_sizes, tile_sizes)
    order = np.argsort(-tile_sizes, kind="stable")[: np.count_nonzero(tile_sizes > 1)]
    hashes = table["node"].to_numpy()[order]
    nodes, node_idx = np.unique(hashes, return_inverse=True)
    labels = np.arange(len(nodes))
    row_labels = node_idx
    for lag, end in enumerate(
        np.searchsorted(-tile_sizes[order], -np.arange(1, tile_sizes.max())), 1
    ):
        is_match = (
            np.bitwise_count((hashes[: end - lag] ^ hashes[lag:end]).view(np.uint64))
            <= max_distance
        )
        if len(
            new_matches := np.flatnonzero(
                is_match & (row_labels[: end - lag] != row_labels[lag:end])
            )
        ):
            labels = merge_labels(
                labels, node_idx[new_matches], node_idx[new_matches + lag]
            )
            row_labels = labels[node_idx]
    linked = labels != np.arange(len(nodes))
    return nodes[linked], nodes[labels[linked]]
