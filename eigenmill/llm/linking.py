"""Cluster near duplicates from candidate buckets without materializing the candidate pairs.

Each bucket is verified in a single task, which emits at most one link per member. An oversized bucket is split into
pieces, and the first pass compares only adjacent pieces, one pair per tile. This connects most of a large cluster in
linear time. A second pass compares the members outside the bucket's largest component with every piece, so no link
is missed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eigenmill.functions.columns import column
from eigenmill.llm.documents import document_identity, pack_row
from eigenmill.llm.partitioning import salted_join
from eigenmill.operators.components import connected_components
from eigenmill.operators.joins import LookupTable
from eigenmill.settings import get_shuffle_partitions
from eigenmill.sources.storage import checkpoint

# Tiles are buffered until they reach this size, then verified as one batch.
_VERIFIED_BYTES = 4 * 2**20


def find_verified_links(
    members: DataFrame,
    sizes: DataFrame,
    piece_rows: int,
    verify: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Return node pairs that form the same connected components as running `verify` on each entire bucket.

    `members` has bigint columns `bucket` and `node`, plus any columns that `verify` needs. `sizes` has the `size` of
    each `bucket`, which may be an estimate. `verify` receives complete tiles, sorted by the `tile` column.
    """
    oversized = sizes.filter(F.col("size") > 2 * piece_rows)
    oversized = checkpoint(
        oversized.select("bucket", F.ceil(F.col("size") / piece_rows).alias("pieces"))
    )
    payload_cols = members.drop("bucket").columns
    members = LookupTable(oversized, ["bucket"]).attach(members).fillna(1, ["pieces"])

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _iter_complete_tiles(batches):
            yield pa.record_batch(
                list(verify(table)), pa.schema({"a": pa.int64(), "b": pa.int64()})
            )

    def verify_tiles(df: DataFrame, tiles: Column) -> DataFrame:
        tiled = df.select(F.explode(tiles).alias("tile"), *payload_cols)
        tasks = get_shuffle_partitions(df.sparkSession)
        return (
            tiled.repartition(tasks, "tile")
            .sortWithinPartitions("tile")
            .mapInArrow(verify_partition, "a long, b long")
        )

    tile, next_tile = (
        F.xxhash64("bucket", (_piece_id("pieces") + step) % F.col("pieces"))
        for step in (0, 1)
    )
    links = verify_tiles(
        members,
        F.when(F.col("pieces") == 1, F.array(tile)).otherwise(F.array(tile, next_tile)),
    )
    if oversized.isEmpty():
        return links
    components = connected_components(links)
    return components.union(
        verify_tiles(
            *_tile_unresolved_buckets(
                members.filter("pieces > 1"), components, piece_rows
            )
        )
    )


def with_representatives(df: DataFrame, links: DataFrame) -> DataFrame:
    """Add `leader`, the smallest `doc` in each connected component, to checkpointed (`doc`, `node`) rows."""
    joined = salted_join(df, connected_components(links), "node", "doc", "left")
    labelled = checkpoint(
        joined.withColumn("component", F.coalesce("component", "node"))
    )
    representatives = labelled.groupBy("component").agg(F.min("doc").alias("leader"))
    return salted_join(labelled, representatives, "component", "doc").drop("component")


def keep_representatives(
    docs: DataFrame, clusters: DataFrame, key: str, text: str
) -> DataFrame:
    """Return one row of `docs` per cluster from `with_representatives`, even if that row has duplicates."""
    deduped = docs.select(
        document_identity(key, column(text)).alias("doc"), pack_row(docs)
    ).dropDuplicates(["doc"])
    return deduped.join(
        clusters.select(F.col("leader").alias("doc")).distinct(), "doc", "semi"
    ).select("row.*")


def tile_bounds(table: pa.Table) -> np.ndarray:
    """Return the tile offsets of a table passed to `verify`: tile i spans rows `bounds[i]:bounds[i + 1]`."""
    tiles = table["tile"].to_numpy()
    return np.flatnonzero(np.concatenate([[True], tiles[1:] != tiles[:-1], [True]]))


def _piece_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("node", "bucket"), count_col)


def _tile_unresolved_buckets(
    members: DataFrame, components: DataFrame, piece_rows: int
) -> tuple[DataFrame, Column]:
    """Return the members of buckets that still contain multiple components, and their second-pass tile ids."""
    members = checkpoint(
        members.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    component_sizes = members.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max_by("component", "count").alias("main"),
        F.ceil(F.max("count") / piece_rows).alias("main_pieces"),
        F.ceil((F.sum("count") - F.max("count")) / piece_rows).alias("stray_pieces"),
    )
    unresolved = LookupTable(
        checkpoint(bucket_stats.filter("stray_pieces > 0")), ["bucket"]
    ).attach(members, "inner")

    # Pieces outside the main (largest) component are numbered first. Pieces within it need no mutual comparison.
    in_main = F.col("component") == F.col("main")
    minor_pieces = F.col("stray_pieces")
    piece = F.when(in_main, minor_pieces + _piece_id("main_pieces")).otherwise(
        _piece_id("stray_pieces")
    )
    last_piece = (
        F.when(in_main, minor_pieces).otherwise(minor_pieces + F.col("main_pieces")) - 1
    )
    others = F.array_remove(F.sequence(F.lit(0), last_piece), piece)
    return unresolved, F.transform(
        others, lambda x: F.xxhash64("bucket", F.least(piece, x), F.greatest(piece, x))
    )


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _VERIFIED_BYTES and (
            last_tile_start := np.searchsorted(tiles, tiles[-1])
        ):
            yield pa.Table.from_batches([*buffer, batch[:last_tile_start]])
            buffer = []
            buffered_bytes = 0
            batch = batch[last_tile_start:]
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
