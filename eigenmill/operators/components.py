"""Connected components by repeated local contraction.

Each task contracts the components in its partition into their smallest node. A node that appears in several
partitions links their local roots, and those links become the edges of the next iteration, until none remain. Each
iteration partitions the edges by a pseudo-randomly chosen endpoint, so even a long chain shrinks by a constant factor.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eigenmill import settings
from eigenmill.operators.joins import LookupTable
from eigenmill.sources.storage import checkpoint

# An edge is only two integers, so a task can hold many more edges than table rows.
_EDGES_PER_BLOCK_ROW = 10


def connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Return (`node`, `component`) for each node connected to another. The component id is its smallest node.

    `edges` must have two bigint columns.
    """
    canonical_edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )
    canonical_edges = checkpoint(canonical_edges.distinct())
    n_partitions = math.ceil(
        canonical_edges.count()
        / (_EDGES_PER_BLOCK_ROW * settings.get_block_rows(edges.sparkSession))
    )
    # Range partitioning co-locates a low-degree node's edges but still splits a high-degree node's, avoiding skew.
    partition_key = F.least(
        F.xxhash64("a", F.lit(depth)), F.xxhash64("b", F.lit(depth))
    )
    local_roots = canonical_edges.repartitionByRange(
        max(n_partitions, 1), partition_key, "a", "b"
    ).mapInArrow(_contract_edges, "node long, root long")
    roots = checkpoint(
        local_roots.groupBy("node").agg(F.collect_set("root").alias("roots"))
    )

    merged = roots.select("node", F.array_min("roots").alias("merged"))
    unresolved = roots.filter("size(roots) > 1").select(
        F.array_min("roots").alias("merged"), "roots"
    )
    if unresolved.isEmpty():
        return merged.toDF("node", "component")
    root_components = connected_components(
        unresolved.select("merged", F.explode("roots")), depth + 1
    )
    resolved = LookupTable(
        root_components.toDF("merged", "component"), ["merged"]
    ).attach(merged)
    return checkpoint(
        resolved.selectExpr("node", "coalesce(component, merged) AS component")
    )


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components of nodes a[i] and b[i] with an in-memory, vectorized union-find.

    Both `labels` and the result map each node to the smallest node in its component.
    """
    labels = labels.copy()
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != (compressed := labels[labels])).any():
            labels = compressed
    return labels


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        nodes, endpoints = np.unique(
            np.concatenate([edges["a"], edges["b"]]), return_inverse=True
        )
        labels = merge_labels(np.arange(len(nodes)), *np.split(endpoints, 2))
        yield pa.record_batch({"node": nodes, "root": nodes[labels]})
