"""SpotSigs fingerprints for near-duplicate detection (Theobald, Siddharth and Paepcke 2008).

Stop words are frequent in prose and rare in boilerplate such as menus and banners. A spot signature is a stop word
(the anchor) plus the chain of content words that follows it, so signatures capture a text's prose. Texts are compared
by the multiset Jaccard similarity of their signatures. Sets of very different lengths cannot be similar,
so only sets in the same or in adjacent length partitions are compared.
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eigenmill.functions.columns import column, quote, require_columns
from eigenmill.llm import linking
from eigenmill.llm.batches import (
    EncodedWords,
    apply_arrow_kernel,
    combine_hashes,
    owners,
)
from eigenmill.llm.documents import (
    document_identity,
    pack_row,
    require_document_schema,
    whole_text,
)
from eigenmill.llm.partitioning import salted_join
from eigenmill.sources.storage import checkpoint

# The most common stop words in English, German, French and Spanish.
COMMON_WORDS = frozenset("""
    a an and are as at be by for from has have in is it not of on or that the this to was were will with
    als auch auf das dem den der des die ein eine es für im ist mit nicht sich sie und von zu
    au avec dans de des du en est et il la le les par pas pour que qui sur un une
    al con de del el en es la las lo los no para por que se su un una y
    """.split())

_BYTE_CLASSES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
# Widen bounds by this much so that rounding error never prunes a pair that lies exactly on the threshold.
_TOLERANCE = 1e-9
_COMPARISON_BATCH_SIZE = 256


@dataclass(frozen=True)
class SpotSigs:
    """Build signatures from `chain_length` content words after an anchor, taking every `distance`-th word.

    Words are lowercased runs of letters and digits. A run of more than `max_gap` words without an anchor is assumed
    to be a table or another language rather than a menu, so every word in it is used as an anchor. The same fallback
    applies to a text with no chains.

    Null, empty and wordless texts have no signatures and match only each other. Long texts are not truncated.
    Every row gets a result, including duplicates, regardless of its other columns. Null ids sort last.
    """

    anchors: frozenset[str] = COMMON_WORDS
    chain_length: int = 2
    distance: int = 1
    max_gap: int = 24

    def fingerprint(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return (id, `signatures`, `fingerprint`): the sorted signature hashes and their SHA-256 hex digest."""
        require_document_schema(docs, key, text)
        return self._described(docs, key, text).select(
            F.col("doc.id").alias(key), "signatures", "fingerprint"
        )

    def compare(
        self,
        df: DataFrame,
        text: str,
        other_cols: Sequence[str],
        min_similarity: float = 0.05,
    ) -> DataFrame:
        """Add the `fingerprint` of a text column, plus `<other>_fingerprint` and `near_<other>` for each other column.

        Similarities of at least `min_similarity` are exact; lower ones are pruned to 0. Existing columns with these
        names are replaced.
        """
        require_columns(df, [text, *other_cols])
        fingerprint_cols = ["fingerprint", *(f"{x}_fingerprint" for x in other_cols)]
        similarity_cols = [f"near_{x}" for x in other_cols]

        def kernel(*columns: pa.Array) -> pa.Array:
            base_sets, *other_sets = sets = [self.extract(texts) for texts in columns]
            similarities = [
                pa.array(
                    map(partial(jaccard, threshold=min_similarity), base_sets, other),
                    pa.float64(),
                )
                for other in other_sets
            ]
            return pa.StructArray.from_arrays(
                [*map(_hash_signature_sets, sets), *similarities],
                fingerprint_cols + similarity_cols,
            )

        fields = ", ".join(
            [
                *(f"{quote(x)} string" for x in fingerprint_cols),
                *(f"{quote(x)} double" for x in similarity_cols),
            ]
        )
        result_col = apply_arrow_kernel(
            kernel, fields, *map(whole_text, [text, *other_cols])
        ).alias("found")
        return df.select(
            pack_row(df.drop(*fingerprint_cols, *similarity_cols)), result_col
        ).select("row.*", "found.*")

    def near_duplicates(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        chunk_rows: int = 256,
        key: str = "doc_id",
        text: str = "text",
    ) -> DataFrame:
        """Return (id, `class_id`), where `class_id` is the smallest id in the document's near-duplicate cluster.

        Clusters are the connected components of pairs with a similarity of at least `threshold`, with no false
        negatives. Identical signature sets are deduplicated before the search, and a task compares about twice
        `chunk_rows` sets at a time.
        """
        require_document_schema(docs, key, text)
        doc_signatures = self._described(docs, key, text).select(
            "doc", F.xxhash64("fingerprint").alias("node"), "signatures"
        )
        doc_signatures = checkpoint(doc_signatures)
        sets = checkpoint(
            doc_signatures.select("node", "signatures").dropDuplicates(["node"])
        )
        prefix_index = checkpoint(_build_prefix_index(sets, threshold))
        # Long texts can share many signatures, so deduplicate buckets with the same members before verifying them.
        buckets = prefix_index.groupBy("bucket").agg(
            F.count("*").alias("size"), F.bit_xor("node").alias("members")
        )
        buckets = checkpoint(
            buckets.filter("size > 1")
            .groupBy("size", "members")
            .agg(F.min("bucket").alias("bucket"))
        )
        candidates = salted_join(
            prefix_index, buckets.select("bucket"), "bucket", "node"
        ).join(sets, "node")
        edges = linking.find_verified_links(
            candidates,
            buckets,
            chunk_rows,
            partial(_verify_candidates, threshold=threshold),
        )
        clusters = linking.with_representatives(
            doc_signatures.select("doc", "node"), edges
        )
        return clusters.select(
            F.col("doc.id").alias(key), F.col("leader.id").alias("class_id")
        )

    def extract(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted signature hashes. The n-th repeat of a signature is encoded as its hash plus n."""
        words = EncodedWords.split(pc.utf8_lower(texts), _BYTE_CLASSES)
        text_idx = owners(words.bounds)
        hashes = words.hashes()
        anchors = pa.array(
            [anchor.lower().encode() for anchor in self.anchors], words.distinct.type
        )
        is_content = ~np.asarray(pc.is_in(words.distinct, anchors))[words.codes]
        content_hashes = np.append(hashes[is_content], np.uint64(0))
        content_offsets = np.append(0, np.cumsum(is_content))
        chain_start = content_offsets[1:] + self.distance - 1
        text_end = content_offsets[words.bounds[1:]][text_idx]

        run_ids = np.cumsum(~is_content) + text_idx
        is_spot = np.where(
            is_content,
            (np.bincount(run_ids, is_content) > self.max_gap)[run_ids],
            chain_start < text_end,
        )
        spots = np.flatnonzero(
            is_spot
            | (np.bincount(text_idx[is_spot], minlength=len(texts)) == 0)[text_idx]
        )
        signatures, text_idx, chain_start, text_end = (
            hashes[spots],
            text_idx[spots],
            chain_start[spots],
            text_end[spots],
        )
        for step in range(0, self.chain_length * self.distance, self.distance):
            signatures = combine_hashes(
                signatures,
                content_hashes[
                    np.where(chain_start + step < text_end, chain_start + step, -1)
                ],
            )

        bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1)).tolist()
        sorted_signatures = (
            np.sort(signatures[start:stop].view(np.int64))
            for start, stop in pairwise(bounds)
        )
        return [
            sigs + np.arange(len(sigs)) - sigs.searchsorted(sigs)
            for sigs in sorted_signatures
        ]

    def _described(self, docs: DataFrame, key: str, text: str) -> DataFrame:
        def kernel(texts: pa.Array) -> pa.Array:
            sets = self.extract(texts)
            columns = pa.array(sets, pa.list_(pa.int64())), _hash_signature_sets(sets)
            return pa.StructArray.from_arrays(columns, ["signatures", "fingerprint"])

        result_col = apply_arrow_kernel(
            kernel, "signatures array<long>, fingerprint string", whole_text(text)
        )
        return (
            docs.select(document_identity(key, column(text)), result_col)
            .toDF("doc", "found")
            .select("doc", "found.*")
        )


def jaccard(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Return the Jaccard similarity of two sorted sets, exiting early with 0 once it cannot reach `threshold`."""
    shorter, longer = sorted((a, b), key=len)
    if not len(shorter):
        return float(not len(longer))
    width = _partition_width(threshold)
    if math.log(len(longer)) // width > math.log(len(shorter)) // width + 1:
        return 0.0
    overlap = len(shorter)
    min_overlap = (len(a) + len(b)) * threshold / (1 + threshold) - _TOLERANCE
    for start in range(0, len(shorter), _COMPARISON_BATCH_SIZE):
        batch = shorter[start : start + _COMPARISON_BATCH_SIZE]
        overlap -= np.count_nonzero(
            longer.take(longer.searchsorted(batch), mode="clip") != batch
        )
        if overlap < min_overlap:
            return 0.0
    return overlap / (len(a) + len(b) - overlap)


def _partition_width(threshold: float) -> float:
    """Return the partition width in log length. Sets that meet the threshold differ by less than this."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return _TOLERANCE - math.log(threshold)


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Return (`bucket`, `node`) for each set's rarest signatures, in its own length partition and the next.

    This is prefix filtering: two sets whose prefixes share no signature cannot reach the threshold.
    """
    exploded = sets.select(
        "node",
        F.size("signatures").alias("length"),
        F.explode("signatures").alias("signature"),
    )
    with_counts = salted_join(
        exploded, exploded.groupBy("signature").count(), "signature", "node"
    )
    ranked = with_counts.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("node").orderBy("count", "signature")),
    )
    length = F.col("length")
    prefixes = ranked.filter(
        (F.col("rank") <= length - F.ceil(length * threshold - _TOLERANCE) + 1)
        & (F.col("count") > 1)
    )
    partition = F.floor(F.log(length) / _partition_width(threshold))
    buckets = F.array(
        F.xxhash64("signature", partition), F.xxhash64("signature", partition + 1)
    )
    return prefixes.select(F.explode(buckets).alias("bucket"), "node")


def _verify_candidates(
    table: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that link each set to every existing cluster in its tile that contains a similar set."""
    sets, edges = table["signatures"].to_numpy(), []
    for start, stop in pairwise(linking.tile_bounds(table)):
        clusters = []
        for row in range(start, stop):
            matches = [
                any(jaccard(sets[row], sets[other], threshold) for other in members)
                for members in clusters
            ]
            matched_clusters = [
                members for members, is_match in zip(clusters, matches) if is_match
            ]
            edges += [(row, members[0]) for members in matched_clusters]
            clusters = [
                members for members, is_match in zip(clusters, matches) if not is_match
            ] + [sum(matched_clusters, [row])]
    return tuple(table["node"].to_numpy()[np.array(edges, int).reshape(-1, 2).T])


def _hash_signature_sets(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(signatures.astype("<i8")).hexdigest() for signatures in sets],
        pa.string(),
    )
